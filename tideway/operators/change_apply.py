"""Per-event apply rules: drop stale events, then upsert or delete by key.

The stale test compares each event with the largest order key of the
earlier-arriving events of its key.  A single window over the whole key
would put a hot key into one task, so the running maximum is computed as a
two-level prefix scan: arrival time is cut into chunks, each (key, chunk)
is scanned on its own, and the maximum of all earlier chunks of the key is
carried in from a small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, keys: Sequence[str], arrival: str, value: str, chunk: Column,
              out: str = "prior_max", inclusive: bool = False) -> DataFrame:
    """Adds ``out``: the largest ``value`` over rows of the same key that
    arrive strictly before this row (NULL for the first row of a key), or
    up to and including it with ``inclusive``.

    ``arrival`` must be an orderable column that is unique per row (copies of
    one row may share it); ``chunk`` must be non-decreasing in ``arrival``.
    """
    framed = df.withColumn("_chunk", chunk)
    summary = framed.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(arrival).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    return (
        framed.join(carry, [*keys, "_chunk"], "inner")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inner)))
        .drop("_chunk", "_carry")
    )


def drop_stale(df: DataFrame, keys: Sequence[str], arrival: str, order: str, chunk: Column,
               keyed: Column | None = None) -> DataFrame:
    """Keep a row only when its ``order`` is strictly greater than that of
    every earlier-arriving row of its key.

    Because a dropped row never exceeds the running maximum, the largest
    earlier order key of *all* rows equals that of the passed rows, so the
    test needs no iteration.  Rows where ``keyed`` is false always pass.
    """
    if keyed is None:
        scanned = prior_max(df, keys, arrival, order, chunk)
        return scanned.where(F.col("prior_max").isNull() | (F.col(order) > F.col("prior_max"))).drop("prior_max")
    flagged = df.withColumn("_keyed", keyed)
    keyless = flagged.where(~F.col("_keyed")).drop("_keyed")
    with_key = drop_stale(flagged.where(F.col("_keyed")).drop("_keyed"), keys, arrival, order, chunk)
    return with_key.unionByName(keyless)


def replay_partial_rows(applied: DataFrame, key: str, arrival: str, deleted: str,
                        columns: Sequence[str], present: str = "present_keys") -> DataFrame:
    """Final table after applying events in arrival order, column by column.

    A delete removes the key.  Any other event writes only the columns named
    in its ``present`` list, so each column holds the value of the latest
    applied event since the key's last delete that carries it, else NULL.
    One aggregation, partially combined on the map side; no join back.
    """
    last_delete = F.max(F.when(F.col(deleted), F.col(arrival)))
    aggs = [
        F.max_by(F.col(deleted), F.col(arrival)).alias("_ends_deleted"),
        last_delete.alias("_last_delete"),
    ]
    for c in columns:
        carries = (~F.col(deleted)) & F.array_contains(F.col(present), F.lit(c))
        aggs.append(F.max_by(F.col(c), F.when(carries, F.col(arrival))).alias(c))
        aggs.append(F.max(F.when(carries, F.col(arrival))).alias(f"_at_{c}"))
    folded = applied.groupBy(key).agg(*aggs).where(~F.col("_ends_deleted"))
    after_delete = [
        F.when(F.col("_last_delete").isNull() | (F.col(f"_at_{c}") > F.col("_last_delete")), F.col(c)).alias(c)
        for c in columns
    ]
    return folded.select(key, *after_delete)
