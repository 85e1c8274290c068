"""Monitoring and archiving views of change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.json import is_json_object, json_text_map
from tideway.operators.changes import deleted_flag

META_FIELDS = ("_metadata_timestamp", "_metadata_deleted", "_metadata_change_type")


def ingest_counters(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per source table: events in, converted, failed, deletes and late reads.

    One hash aggregation; counters are combined on the map side.
    """
    lag_us = F.unix_micros("read_timestamp") - F.unix_micros("source_timestamp")
    ok = is_json_object("payload")
    return events.groupBy("object").agg(
        F.count(F.lit(1)).alias("events_in"),
        F.count_if(ok).alias("converted"),
        F.count_if(~ok).alias("failed"),
        F.count_if(F.col("source_metadata.is_deleted") == F.lit(True)).alias("deletes"),
        F.count_if(lag_us > F.lit(late_after_seconds * 1_000_000)).alias("late"),
    )


def lag_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Capture lag (read minus commit time, seconds) p50/p99 per table and hour.

    Copies of one event count once.  De-duplication is its own aggregation
    keyed by uuid, so a hot (table, hour) group never lands in one task; the
    percentile sketches are then merged per group.
    """
    lag = (F.unix_micros("read_timestamp") - F.unix_micros("source_timestamp")) / F.lit(1_000_000.0)
    once = events.groupBy(
        "object", F.date_trunc("hour", "source_timestamp").alias("hour"), "uuid"
    ).agg(F.first(lag).alias("lag"))
    return once.groupBy("object", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_p"),
    ).select("object", "hour", "events", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p99"))


def time_partitions(df: DataFrame, ts: str, grain: str = "day") -> DataFrame:
    """``year``, ``month`` (and ``day``, ``hour``) columns of a UTC time, unpadded."""
    parts = [F.year(ts).alias("year"), F.month(ts).alias("month")]
    if grain in ("day", "hour"):
        parts.append(F.dayofmonth(ts).alias("day"))
    if grain == "hour":
        parts.append(F.hour(ts).alias("hour"))
    return df.select("*", *parts)


def partition_directory(grain: str = "day"):
    names = ["year", "month"] + (["day"] if grain in ("day", "hour") else []) + (["hour"] if grain == "hour" else [])
    return names, F.concat_ws("/", *[F.concat(F.lit(f"{n}="), F.col(n).cast("string")) for n in names])


def partition_counts(df: DataFrame, ts: str, grain: str = "day") -> DataFrame:
    """Rows per ``year=Y/month=M/day=D`` folder of a time column."""
    names, directory = partition_directory(grain)
    return time_partitions(df, ts, grain).groupBy(directory.alias("directory")).agg(F.count(F.lit(1)).alias("rows"))


def windowed(df: DataFrame, ts: str, duration: str = "5 minutes") -> DataFrame:
    """Adds fixed event-time windows aligned to the epoch and their folder
    (window end as ``yyyy/MM/dd/HH/mm`` in UTC).  Nothing is aggregated."""
    w = F.window(ts, duration)
    return df.select(
        "*",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        F.date_format(w.end, "yyyy/MM/dd/HH/mm").alias("directory"),
    )


def replica_findings(replica: DataFrame, latest: DataFrame) -> DataFrame:
    """Accounts whose replica row disagrees with their newest change: (account_id, finding, lag_seconds).

    ``missing``: a live account has no row.  ``stale``: its row is older than
    the change.  ``undeleted``: the row of a deleted account is still there
    and not newer than the delete.  ``latest`` holds the newest change of each
    account as (account_id, source_seconds, deleted).
    """
    rows = replica.select("account_id", F.unix_micros("_metadata_timestamp").alias("_at"), F.lit(True).alias("_there"))
    both = latest.join(rows, "account_id", "left")
    behind = F.col("source_seconds") * 1_000_000 - F.col("_at")
    finding = (F.when(F.col("_there").isNull(), F.when(~F.col("deleted"), "missing"))
               .when(~F.col("deleted") & (behind > 0), "stale")
               .when(F.col("deleted") & (behind >= 0), "undeleted"))
    return both.select("account_id", finding.alias("finding"), F.floor(behind / 1_000_000).alias("lag_seconds")).where(
        "finding is not null")


def document_history(events: DataFrame) -> DataFrame:
    """Append-only documents of change events with lower-cased field names.

    Each event with a JSON-object payload becomes a document of the
    collection named after its lower-cased source table; deletes are kept as
    documents, not applied.
    """
    m = json_text_map("payload")
    keys = F.transform(F.map_keys(m), lambda k: F.lower(k))
    fields = F.array_sort(F.concat(keys, F.array(*[F.lit(x) for x in META_FIELDS])))
    return events.where(m.isNotNull()).select(
        "uuid",
        F.lower("source_metadata.table").alias("collection"),
        fields.alias("field_names"),
        F.unix_seconds("source_timestamp").alias("_metadata_timestamp"),
        deleted_flag().alias("_metadata_deleted"),
        F.col("source_metadata.change_type").alias("_metadata_change_type"),
        "payload",
    )
