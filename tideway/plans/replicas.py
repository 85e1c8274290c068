"""Jobs around the replicas: their history, their consumers, and the changes that failed at first.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.  Files, stream checkpoints and state go to a
folder argument; a later run with the same folder goes on where the last one
stopped.  Without it they go to a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.changes import ACCOUNT_COLUMNS
from tideway.operators.history import key_history
from tideway.operators.index_updates import bulk_requests, document_changes
from tideway.operators.references import broken_references
from tideway.plans.changes import arrival_chunk, change_files_to_replica, ordered_changes, replicate_all_tables
from tideway.plans.stores import RETRY_ROOT
from tideway.session import checkpoint_root, scratch_dir, use_utc
from tideway.sources.tables import read_table, stream_table
from tideway.streaming import retries, tables
from tideway.streaming.fresh import pass_fresh

#: Fields that refer to an account, by source table.
ACCOUNT_REFERENCES = {"shop_carts": "account_id", "FIN_LEDGER": "ACCOUNT_REF"}


def change_log_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every keyed row with the period in which it held."""
    use_utc(spark)
    return key_history(read_table(spark, tables_dir, "change_events"))


def find_broken_references(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replicated carts and ledger entries whose account was deleted or never came."""
    state_dir = state_dir or scratch_dir(spark, "replicas")
    replicate_all_tables(spark, tables_dir, state_dir)
    accounts = tables.field_values(spark, state_dir, "shop_accounts", "account_id")
    rows = [tables.field_values(spark, state_dir, table, name).filter("not deleted").select(
        F.lit(table).alias("object"), "row_key", F.col("value").alias("reference")) for table, name in ACCOUNT_REFERENCES.items()]
    targets = accounts.select(F.when(F.col("deleted"), F.col("row_key")).otherwise(F.col("value")).alias("target"), "deleted")
    return broken_references(reduce(DataFrame.unionByName, rows), targets).withColumnRenamed("missing", "missing_account")


def replica_changes_to_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring an index of the accounts up to date after a merge.

    Writes the bodies of the bulk requests to ``out_dir`` and returns what
    they change: an update with its fields, or a delete, for each document.
    """
    checkpoint_root(spark)
    indexed = read_table(spark, tables_dir, "replica_accounts")
    changes = document_changes(indexed, change_files_to_replica(spark, tables_dir), "account_id", ACCOUNT_COLUMNS).checkpoint()
    bulk_requests(changes).write.parquet(f"{out_dir or scratch_dir(spark, 'index')}/requests")
    return changes.drop("document")


def changes_to_keyed_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream changes that are newer than all before them as broker records, one topic for each source table.

    A record has the row's key and its payload, or no value after a delete.
    Each run adds the new ones to the records in ``out_dir``, in order within
    a key by batch, file name and row; returns all of them.  Tables without primary keys have no topic.
    """
    use_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "topics")
    rows = ordered_changes(stream_table(spark, tables_dir, "change_events", maxFilesPerTrigger=100)).filter("keyed")
    record = {"uuid": F.col("uuid"), "topic": F.col("object"), "record_key": F.col("row_key"), "value": F.when(~F.col("deleted"), F.col("payload"))}
    columns = [column.alias(name) for name, column in record.items()]

    def write(changes: DataFrame, batch: int) -> None:
        passed = pass_fresh(changes, batch, ["object", "row_key"], "arrival", "order_key", arrival_chunk(), out_dir)
        passed.orderBy("object", "row_key", "arrival").select(*columns).write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch}")

    rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    return spark.read.schema(rows.select(*columns).schema).parquet(f"{out_dir}/records").select(*record)


def retry_files_into_replica(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The account replica after the changes in retry files are tried again; hopeless lines go to ``severe`` in ``state_dir``."""
    use_utc(spark)
    state_dir = state_dir or scratch_dir(spark, "retries")
    lines = stream_table(spark, tables_dir, "retry_records", maxFilesPerTrigger=100).filter(F.col("file_path").startswith(RETRY_ROOT))
    retries.replay_retries(lines.select("line"), state_dir)
    return retries.apply_retries(read_table(spark, tables_dir, "replica_accounts"), retries.replayed_changes(spark, state_dir))
