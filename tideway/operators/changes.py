"""Change-capture operators: normalise raw change records, pick the latest
change per key and merge it into a replica.

Every operator is a plain ``DataFrame -> DataFrame`` function.  Per-key
selection uses ``max_by`` over an ordering struct: Spark aggregates it
partially on the map side, so a hot key (one account holding a large share
of all events) is reduced inside every input task before the shuffle instead
of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.changes import decimal_9, descending_text, epoch_seconds, iso_timestamp
from tideway.functions.json import json_text_map, json_value

MYSQL = "mysql"


def source_type(read_method: Column | str = "read_method") -> Column:
    """Source database kind: ``read_method`` up to its first ``-``."""
    rm = F.col(read_method) if isinstance(read_method, str) else read_method
    return F.substring_index(rm, "-", 1)


def with_payload_map(events: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``payload_map``: the payload's top-level keys as text, NULL unless an object."""
    return events.withColumn("payload_map", json_text_map(payload))


def deleted_flag(events_col: str = "source_metadata") -> Column:
    return F.coalesce(F.col(f"{events_col}.is_deleted"), F.lit(False))


def normalize_changes(events: DataFrame) -> DataFrame:
    """Flatten raw change records into payload plus ``_metadata_*`` fields.

    Records whose payload is not a JSON object are dropped.  Times are cut to
    whole epoch seconds; MySQL rows carry log file and position, other
    sources the SCN.
    """
    sm = "source_metadata"
    is_mysql = source_type() == MYSQL
    return (
        events.where(json_text_map("payload").isNotNull())
        .select(
            "uuid",
            "object",
            source_type().alias("_metadata_source_type"),
            epoch_seconds("source_timestamp").alias("_metadata_timestamp"),
            epoch_seconds("read_timestamp").alias("_metadata_read_timestamp"),
            deleted_flag().alias("_metadata_deleted"),
            F.col(f"{sm}.change_type").alias("_metadata_change_type"),
            F.col(f"{sm}.schema").alias("_metadata_schema"),
            F.col(f"{sm}.table").alias("_metadata_table"),
            F.when(is_mysql, F.col(f"{sm}.log_file")).alias("_metadata_log_file"),
            F.when(is_mysql, F.col(f"{sm}.log_position")).cast("bigint").alias("_metadata_log_position"),
            F.when(~is_mysql, F.col(f"{sm}.scn")).cast("bigint").alias("_metadata_scn"),
            "payload",
        )
    )


def change_order(seconds: Column, log_file: Column, log_position: Column, scn: Column,
                 deleted: Column, uuid: Column) -> Column:
    """Ordering struct for "newest change wins".

    Larger is newer: commit second, then log file and position (MySQL) or
    SCN (Oracle), NULL lowest; on a full tie a live row beats a delete, and
    the smallest uuid breaks what is left.
    """
    return F.struct(
        seconds.alias("seconds"),
        log_file.alias("log_file"),
        log_position.alias("log_position"),
        scn.alias("scn"),
        (~deleted).alias("live"),
        descending_text(uuid).alias("uuid_desc"),
    )


def source_change_order(events: DataFrame | None = None) -> Column:
    """``change_order`` for raw change records (``source_metadata`` struct)."""
    sm = "source_metadata"
    is_mysql = source_type() == MYSQL
    return change_order(
        epoch_seconds("source_timestamp"),
        F.when(is_mysql, F.col(f"{sm}.log_file")),
        F.when(is_mysql, F.col(f"{sm}.log_position").cast("bigint")),
        F.when(~is_mysql, F.col(f"{sm}.scn").cast("bigint")),
        deleted_flag(),
        F.col("uuid"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                   columns: Sequence[str]) -> DataFrame:
    """Top one row per key by ``order`` (largest wins), as ``keys + columns``.

    A single aggregation with map-side partial aggregation; repeated
    copies of a row are harmless because they carry equal values.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_w")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def primary_key_text(payload_map: Column, primary_keys: Column, sep: str = "#") -> Column:
    """Payload values of the primary-key columns as text joined by ``sep``."""
    return F.array_join(
        F.transform(primary_keys, lambda k: F.coalesce(F.try_element_at(payload_map, k), F.lit(""))), sep
    )


def keyed_changes(events: DataFrame) -> DataFrame:
    """Changes of tables with primary keys, with the key as text and their order; unreadable payloads are left out."""
    keyed = with_payload_map(events).where(
        F.col("payload_map").isNotNull() & (F.size("source_metadata.primary_keys") > 0)
    )
    return keyed.select(
        "object",
        primary_key_text(F.col("payload_map"), F.col("source_metadata.primary_keys")).alias("row_key"),
        "uuid",
        epoch_seconds("source_timestamp").alias("source_seconds"),
        deleted_flag().alias("deleted"),
        source_change_order().alias("change_order"),
        "payload",
    )


def latest_change_per_key(events: DataFrame) -> DataFrame:
    """Newest change per (object, primary-key text); keyless tables skipped."""
    return latest_per_key(keyed_changes(events), ["object", "row_key"], F.col("change_order"), ["uuid", "source_seconds", "deleted"])


ACCOUNT_COLUMNS = ("account_id", "email", "display_name", "balance", "tier", "updated_at", "is_active")


def _lookup(payload_map: Column, case_insensitive: bool):
    if not case_insensitive:
        return lambda k: json_value(payload_map, k)

    def ci(k: str) -> Column:
        hit = F.filter(F.map_entries(payload_map), lambda e: F.lower(e["key"]) == F.lit(k.lower()))
        return F.try_element_at(hit, F.lit(1))["value"]

    return ci


def typed_account_values(payload_map: Column, case_insensitive: bool = False,
                         extra_text: tuple[str, ...] = ()) -> list[Column]:
    """Account payload text map → typed account columns (absent key → NULL)."""
    v = _lookup(payload_map, case_insensitive)
    return [
        v("account_id").try_cast("bigint").alias("account_id"),
        v("email").alias("email"),
        v("display_name").alias("display_name"),
        decimal_9(v("balance")).alias("balance"),
        v("tier").alias("tier"),
        iso_timestamp(v("updated_at")).alias("updated_at"),
        v("is_active").try_cast("boolean").alias("is_active"),
        *[v(c).alias(c) for c in extra_text],
    ]


def account_changes(events: DataFrame, object_name: str = "shop_accounts", case_insensitive: bool = False,
                    extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Typed account change events with their ordering struct.

    Only events of ``object_name`` whose payload is a JSON object holding a
    non-null ``account_id`` qualify.  ``present_keys`` lists the payload's
    keys (lower-cased when matching case-insensitively), so partial row
    images can be told apart from explicit NULLs.
    """
    m = json_text_map("payload")
    is_mysql = source_type() == MYSQL
    keys = F.map_keys(F.col("payload_map"))
    return (
        events.where((F.col("object") == object_name))
        .select("*", m.alias("payload_map"))
        .where(F.col("payload_map").isNotNull())
        .select(
            *typed_account_values(F.col("payload_map"), case_insensitive, extra_text),
            "uuid",
            "read_timestamp",
            "source_timestamp",
            F.col("source_metadata.change_type").alias("change_type"),
            (F.transform(keys, lambda k: F.lower(k)) if case_insensitive else keys).alias("present_keys"),
            F.timestamp_seconds(epoch_seconds("source_timestamp")).alias("change_time"),
            F.when(is_mysql, F.col("source_metadata.log_file")).alias("log_file"),
            F.when(is_mysql, F.col("source_metadata.log_position")).cast("bigint").alias("log_position"),
            deleted_flag().alias("deleted"),
            source_change_order().alias("change_order"),
        )
        .where(F.col("account_id").isNotNull())
    )


def merge_replica(replica: DataFrame, winners: DataFrame, key: str, data_columns: Sequence[str],
                  replica_time: str = "_metadata_timestamp", change_time: str = "change_time",
                  deleted: str = "deleted", carried: dict[str, str] | None = None) -> DataFrame:
    """Merge the latest change per key into a replica (full outer join on key).

    A change applies when the key is new, or when the replica row is not
    newer than the change (``replica_time <= change_time``).  An applied
    delete removes the row, any other applied change replaces every data
    column.  ``carried`` maps replica metadata columns to the change columns
    that fill them when a change applies.  Rows without a change stay as
    they are.  Both sides are shuffled once on the key; with a replica stored
    bucketed by the key only the (small) change side moves.
    """
    carried = dict(carried or {})
    carried.setdefault(replica_time, change_time)
    out_cols = [key, *data_columns, *carried.keys()]
    r = replica.select(*out_cols).withColumn("_r", F.lit(True))
    w = winners.select(key, deleted, *data_columns, *set(carried.values())).withColumn("_w", F.lit(True))
    j = r.alias("r").join(w.alias("w"), on=key, how="full_outer")
    applies = F.col("w._w").isNotNull() & (
        F.col("r._r").isNull() | (F.col(f"r.{replica_time}") <= F.col(f"w.{change_time}"))
    )
    keep = F.when(applies, ~F.col(f"w.{deleted}")).otherwise(F.col("r._r").isNotNull())

    def pick(rc: str, wc: str) -> Column:
        return F.when(applies, F.col(f"w.{wc}")).otherwise(F.col(f"r.{rc}"))

    return j.where(keep).select(
        F.col(key),
        *[pick(c, c).alias(c) for c in data_columns],
        *[pick(rc, wc).alias(rc) for rc, wc in carried.items()],
    )


def retain_recent(events: DataFrame, today: str, days: int = 1) -> DataFrame:
    """Keep changes ingested since ``today - days``; deletes one day longer.

    The ingest date is the UTC date of ``read_timestamp``.
    """
    ingest = F.to_date("read_timestamp")
    since = F.date_sub(F.lit(today).cast("date"), days)
    deleted = F.col("source_metadata.is_deleted") == F.lit(True)
    keep = (ingest >= since) | (deleted & (ingest >= F.date_sub(since, 1)))
    return events.where(keep).withColumn("ingest_date", ingest)


def plan_dml(events: DataFrame) -> DataFrame:
    """Per change: ``delete`` (keyed, deleted), ``upsert`` (keyed) or ``insert`` (keyless).

    Deletes of keyless tables yield no row.
    """
    ev = with_payload_map(events).where(F.col("payload_map").isNotNull())
    keyed = F.size("source_metadata.primary_keys") > 0
    deleted = deleted_flag()
    action = (
        F.when(keyed & deleted, "delete").when(keyed, "upsert").when(~deleted, "insert")
    )
    return ev.select(
        "uuid",
        F.lower("source_metadata.table").alias("target_table"),
        action.alias("action"),
        F.when(keyed, primary_key_text(F.col("payload_map"), F.col("source_metadata.primary_keys"))).alias(
            "key_values"
        ),
    ).where(F.col("action").isNotNull())
