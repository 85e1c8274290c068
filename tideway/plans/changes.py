"""Change-capture jobs over landed change records (``change_events``) and the
account replica (``replica_accounts``).

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.  Jobs that write files take ``out_dir``; without
it they write to a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.functions.changes import row_id_to_long as row_id_number
from tideway.functions.json import json_text_map
from tideway.operators import change_reports as reports
from tideway.operators.change_apply import drop_stale, replay_partial_rows
from tideway.operators.change_schema import coerce_account_changes, evolve_columns, route_to_tables
from tideway.operators.changes import (
    ACCOUNT_COLUMNS,
    account_changes,
    deleted_flag,
    latest_change_per_key as latest_changes,
    latest_per_key,
    merge_replica,
    normalize_changes,
    plan_dml,
    primary_key_text,
    retain_recent,
    source_type,
)
from tideway.operators.deadletters import failed_changes
from tideway.operators.udf import RecordFn, expand_records
from tideway.session import checkpoint_root, scratch_dir, use_utc
from tideway.sinks.files import write_time_partitioned
from tideway.sinks.folders import write_lines
from tideway.sources.tables import read_table, stream_table
from tideway.streaming import tables
from tideway.streaming.fresh import pass_fresh

# Source objects of the shop database and the replica tables they feed.
TABLE_OF_OBJECT = {"shop_accounts": "accounts", "shop_carts": "carts", "FIN_LEDGER": "ledger"}

REPLICA_OUTPUT = (*ACCOUNT_COLUMNS, "_metadata_timestamp", "_metadata_log_file", "_metadata_log_position")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "change_events")


def replica_after_changes(replica: DataFrame, events: DataFrame) -> DataFrame:
    """The account replica after ``events`` are merged into ``replica``."""
    changes = account_changes(events)
    winners = latest_per_key(
        changes, ["account_id"], F.col("change_order"),
        [c for c in ACCOUNT_COLUMNS if c != "account_id"] + ["change_time", "log_file", "log_position", "deleted"],
    )
    merged = merge_replica(
        replica, winners, "account_id", [c for c in ACCOUNT_COLUMNS if c != "account_id"],
        carried={"_metadata_timestamp": "change_time", "_metadata_log_file": "log_file",
                 "_metadata_log_position": "log_position"},
    )
    return merged.select(*REPLICA_OUTPUT)


def change_files_to_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica of ``shop.accounts`` after every change event is merged in."""
    events = _events(spark, tables_dir)
    replica = read_table(spark, tables_dir, "replica_accounts")
    return replica_after_changes(replica, events)


def replicate_all_tables(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the changes of every captured table into its own log and replica
    below ``state_dir``, where a later run goes on; returns all replicas, one
    row for each key and field that holds a value."""
    use_utc(spark)
    state_dir = state_dir or scratch_dir(spark, "replicas")
    changes = stream_table(spark, tables_dir, "change_events", maxFilesPerTrigger=100)
    tables.start(changes, state_dir).awaitTermination()
    return tables.replica_values(spark, state_dir)


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change per source table and primary key."""
    return latest_changes(_events(spark, tables_dir))


def normalize_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records flattened to payload plus ``_metadata_*`` fields."""
    return normalize_changes(_events(spark, tables_dir))


def row_id_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oracle row ids as 64-bit fallback keys, one row per change."""
    ev = _events(spark, tables_dir).where(F.col("read_method").startswith("oracle"))
    return (
        ev.select("uuid", F.col("source_metadata.row_id").alias("row_id"))
        .dropDuplicates(["uuid"])
        .select("uuid", "row_id", row_id_number("row_id").alias("row_id_long"))
    )


def retain_recent_changes(spark: SparkSession, tables_dir: str, today: str = "2026-09-05",
                          days: int = 1) -> DataFrame:
    """Change log limited to recent ingests; deletes kept one day longer."""
    kept = retain_recent(_events(spark, tables_dir), today, days)
    return kept.select("uuid", "object", "ingest_date", F.col("source_metadata.is_deleted").alias("is_deleted"))


def route_changes_to_tables(spark: SparkSession, tables_dir: str,
                            dataset_template: str = "replica_{_metadata_schema}",
                            table_template: str = "{_metadata_table}_log") -> DataFrame:
    """Destination dataset and table of each change from name templates."""
    return route_to_tables(_events(spark, tables_dir), dataset_template, table_template)


def plan_dml_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change: delete, upsert or insert in the target database."""
    return plan_dml(_events(spark, tables_dir))


def evolve_replica_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica columns once new payload fields are added as STRING columns."""
    targets = read_table(spark, tables_dir, "target_columns")
    return evolve_columns(_events(spark, tables_dir), targets, TABLE_OF_OBJECT)


def coerce_changes_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account changes converted to the target types, or marked as errors."""
    targets = read_table(spark, tables_dir, "target_columns")
    return coerce_account_changes(_events(spark, tables_dir), targets)


def ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in, converted, failed, deletes and late reads per source table."""
    return reports.ingest_counters(_events(spark, tables_dir))


def replication_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture-lag p50 and p99 per source table and hour."""
    return reports.lag_percentiles(_events(spark, tables_dir))


def time_partitioned_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write change records into ``year=/month=/day=`` folders of their commit time; returns the rows of each."""
    out_dir = out_dir or scratch_dir(spark, "partitioned") + "/changes"
    return write_time_partitioned(_events(spark, tables_dir), "source_timestamp", out_dir, "day")


def change_records_to_windowed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write change records as JSON lines into the folder of their five-minute
    commit-time window; returns window and folder of each."""
    events = _events(spark, tables_dir)
    framed = reports.windowed(events, "source_timestamp")
    write_lines(framed, "directory", F.to_json(F.struct(*events.columns)), out_dir or scratch_dir(spark, "windows"))
    return framed.select("uuid", "window_start", "window_end", "directory")


def failed_changes_to_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write events that cannot be replicated, with their errors, to one-minute
    dead-letter folders: ``retry`` for unreadable payloads, ``severe`` for
    values that do not convert.  Returns one row for each line."""
    errors = coerce_changes_to_target(spark, tables_dir).select("uuid", "error")
    checkpoint_root(spark)
    failed = failed_changes(_events(spark, tables_dir), errors).checkpoint()
    write_lines(failed, "directory", "line", out_dir or scratch_dir(spark, "dead-letters"))
    return failed.drop("line")


def replica_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that are missing, stale or undeleted in the replica, by their newest captured change."""
    latest = latest_change_per_key(spark, tables_dir).where("object = 'shop_accounts'").select(
        F.col("row_key").try_cast("bigint").alias("account_id"), "source_seconds", "deleted")
    return reports.replica_findings(read_table(spark, tables_dir, "replica_accounts"), latest.where("account_id is not null"))


def changes_to_document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only change documents per lower-cased source table."""
    return reports.document_history(_events(spark, tables_dir)).select("uuid", "collection", "field_names")


def cart_items(cart: dict) -> list[dict]:
    """Example of a user function: the items of a cart, each with its place and the cart's id."""
    items = cart.get("items")
    if items is None:
        return []
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError("items is not a list of objects")
    return [{"position": at, "cart_id": cart.get("cart_id"), "sku": item.get("sku"), "qty": item.get("qty")} for at, item in enumerate(items)]


def expand_records_with_udf(spark: SparkSession, tables_dir: str, fn: RecordFn = cart_items, dead_letters: str | None = None) -> DataFrame:
    """Cart changes turned into one row for each record that a user function
    returns; carts it fails on go whole to ``dead_letters``."""
    carts = _events(spark, tables_dir).filter("object = 'shop_carts'").select("uuid", "payload")
    returns = StructType().add("position", "integer").add("cart_id", "long").add("sku", "string").add("qty", "long")
    expanded = expand_records(carts, "payload", fn, returns)
    expanded.filter("udf_error is not null").drop("records").write.parquet(dead_letters or scratch_dir(spark, "dead-letters") + "/carts")
    return expanded.select("uuid", F.inline("records"))


def arrival_chunk() -> F.Column:
    """The hour in which a change arrived."""
    return F.date_trunc("hour", "read_timestamp")


def ordered_changes(events: DataFrame) -> DataFrame:
    """Changes with a JSON payload, their key, and what orders them by arrival and by commit."""
    is_mysql, sm = source_type() == "mysql", "source_metadata"
    return events.select("*", json_text_map("payload").alias("payload_map")).where(F.col("payload_map").isNotNull()).select(
        "uuid", "object", "source_timestamp", "read_timestamp",
        primary_key_text(F.col("payload_map"), F.col(f"{sm}.primary_keys")).alias("row_key"),
        (F.size(f"{sm}.primary_keys") > 0).alias("keyed"), deleted_flag().alias("deleted"), "payload",
        F.struct("read_timestamp", "uuid").alias("arrival"),
        F.struct(
            F.col("source_timestamp").alias("ts"),
            F.when(is_mysql, F.col(f"{sm}.log_file")).alias("log_file"),
            F.when(is_mysql, F.col(f"{sm}.log_position").cast("bigint")).alias("log_position"),
            F.when(~is_mysql, F.col(f"{sm}.scn").cast("bigint")).alias("scn"),
        ).alias("order_key"),
    )


def drop_stale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes passed on only when newer than every earlier-arriving passed
    change of their key; keyless tables always pass."""
    rows = ordered_changes(_events(spark, tables_dir))
    passed = drop_stale(rows, ["object", "row_key"], "arrival", "order_key", arrival_chunk(), F.col("keyed"))
    return passed.select("uuid", "object", "source_timestamp")


def stream_fresh_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same as a stream: each run passes on what is new since the last, to
    a table in ``out_dir`` that also keeps the newest order of each key;
    returns all that ever passed."""
    use_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "fresh")
    rows = ordered_changes(stream_table(spark, tables_dir, "change_events", maxFilesPerTrigger=100))
    columns = ["uuid", "object", "source_timestamp"]

    def write(changes: DataFrame, batch: int) -> None:
        passed = pass_fresh(changes, batch, ["object", "row_key"], "arrival", "order_key", arrival_chunk(), out_dir, "keyed")
        passed.select(*columns).write.mode("overwrite").parquet(f"{out_dir}/passed/batch={batch}")

    rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    return spark.read.schema(rows.select(*columns).schema).parquet(f"{out_dir}/passed").select(*columns)


def _account_events_in_arrival(ev: DataFrame, strip_nul: bool, case_insensitive: bool = False,
                               extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Account events with the keys each payload carries and an arrival key."""
    rows = account_changes(ev, case_insensitive=case_insensitive, extra_text=extra_text)
    if strip_nul:
        for c in ("email", "display_name", "tier", *extra_text):
            rows = rows.withColumn(c, F.regexp_replace(c, "\u0000", ""))
    return rows.withColumn("arrival", F.struct("read_timestamp", "uuid"))


def change_files_to_sql_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts table of a relational replica fed by per-event upserts and
    deletes, skipping events not newer than the last applied one."""
    ev = _events(spark, tables_dir)
    rows = _account_events_in_arrival(ev, strip_nul=True).withColumn(
        "order_key", F.struct("source_timestamp", "log_file", "log_position")
    )
    applied = drop_stale(rows, ["account_id"], "arrival", "order_key", arrival_chunk())
    return replay_partial_rows(applied, "account_id", "arrival", "deleted",
                               [c for c in ACCOUNT_COLUMNS if c != "account_id"]).select(*ACCOUNT_COLUMNS)


SEQUENCED_COLUMNS = (*ACCOUNT_COLUMNS, "referral_code")


def change_files_to_sequenced_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts table of a transactional replica guarded by a shadow table of
    sequences: an event applies only when its sequence is strictly above
    the key's shadow entry, which survives deletes, so an old event never
    revives a deleted key.  Events that fail conversion are not applied."""
    ev = _events(spark, tables_dir)
    targets = read_table(spark, tables_dir, "target_columns")
    failed = coerce_account_changes(ev, targets).where(F.col("error").isNotNull()).select("uuid")
    rows = (
        _account_events_in_arrival(ev, strip_nul=False, case_insensitive=True, extra_text=("referral_code",))
        .join(failed, "uuid", "left_anti")
        .withColumn("sequence", F.struct(
            "source_timestamp",
            F.coalesce("log_file", F.lit("")).alias("log_file"),
            F.coalesce("log_position", F.lit(-1).cast("bigint")).alias("log_position"),
        ))
    )
    applied = drop_stale(rows, ["account_id"], "arrival", "sequence", arrival_chunk())
    columns = [c for c in SEQUENCED_COLUMNS if c != "account_id"]
    return replay_partial_rows(applied, "account_id", "arrival", "deleted", columns).select(*SEQUENCED_COLUMNS)
