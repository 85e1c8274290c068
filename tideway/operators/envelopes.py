"""Change envelopes of a log-based connector (op, ts_ms, source, key, before,
after) translated to changelog rows and applied to replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.changes import latest_per_key

# Envelope operation codes and the changelog operations they become.
OPERATIONS = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "READ"}
RECORD_FIELDS = ("qty", "unit_price", "label", "updated_ms")
KEY_FIELDS = ("table_name", "store_id", "sku")


def to_changelog(envelopes: DataFrame) -> DataFrame:
    """One changelog row per envelope with a known op; other ops and
    tombstones are dropped.  ``after`` becomes the full record."""
    op_map = F.create_map(*[x for kv in OPERATIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    op = F.try_element_at(op_map, F.col("op"))
    return envelopes.where(op.isNotNull()).select(
        op.alias("operation"),
        F.col("source.table").alias("table_name"),
        F.col("key.store_id").alias("store_id"),
        F.col("key.sku").alias("sku"),
        *[F.col(f"after.{c}").alias(c) for c in RECORD_FIELDS],
        F.col("ts_ms").alias("timestamp_ms"),
        F.col("source.lsn").alias("lsn"),
    )


def replica_from_changelog(changelog: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Replica rows: per key the latest change by time, then higher log
    sequence; keys whose latest change is a delete are absent.  With
    ``as_of_ms`` only changes up to that time count (a snapshot read)."""
    log = changelog if as_of_ms is None else changelog.where(F.col("timestamp_ms") <= F.lit(as_of_ms))
    order = F.struct("timestamp_ms", "lsn", (F.col("operation") != "DELETE").alias("live"))
    latest = latest_per_key(log, list(KEY_FIELDS), order, ["operation", *RECORD_FIELDS])
    return latest.where(F.col("operation") != "DELETE").select(*KEY_FIELDS, *RECORD_FIELDS)
