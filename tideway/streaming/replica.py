"""Change files to a replica table as a Structured Streaming job.

Each micro-batch appends its events to a change log and folds them into a
table of the newest change per key (deletes kept as tombstones, so an old
insert arriving after a delete cannot revive a row).  The replica is the
base table merged with that winners table.  Because "newest change per
key" is associative, folding batch by batch gives the same replica as one
merge over all events.

Every write goes to a folder named by batch id and is committed by one row
in a commit table written last, so a batch replayed after a restart finds
its commit and changes nothing.  Source offsets and batch ids live in the
stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideway.operators.changes import ACCOUNT_COLUMNS, account_changes, latest_per_key, merge_replica
from tideway.plans.changes import REPLICA_OUTPUT

WINNER_COLUMNS = [c for c in ACCOUNT_COLUMNS if c != "account_id"] + [
    "change_time", "log_file", "log_position", "deleted", "change_order"]


def _committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state_dir}/commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_commit(spark: SparkSession, state_dir: str) -> int | None:
    """The highest committed batch id (one small aggregate over the commit table)."""
    commits = _committed(spark, state_dir)
    if commits is None:
        return None
    return commits.agg(F.max("batch_id")).first()[0]


def winners(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Newest change per key as of the last committed batch."""
    last = latest_commit(spark, state_dir)
    if last is None:
        return None
    return spark.read.parquet(f"{state_dir}/winners/batch={last}")


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Appends one micro-batch to the change log and folds it into the
    winners table; a batch id that is already committed is skipped."""
    commits = _committed(spark, state_dir)
    if commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return
    # Writing by day sorts the rows of each task, so large days are dealt over several.
    log = batch.withColumn("ingest_date", F.to_date("read_timestamp")).hint("rebalance", "ingest_date")
    log.write.mode("overwrite").partitionBy("ingest_date").parquet(f"{state_dir}/accounts_log/batch={batch_id}")
    changes = account_changes(batch).select("account_id", *WINNER_COLUMNS)
    prev = winners(spark, state_dir)
    both = changes if prev is None else prev.unionByName(changes)
    folded = latest_per_key(both, ["account_id"], F.col("change_order"), WINNER_COLUMNS)
    folded.write.mode("overwrite").parquet(f"{state_dir}/winners/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("append").parquet(f"{state_dir}/commits")


def replica(spark: SparkSession, base: DataFrame, state_dir: str) -> DataFrame:
    """The replica: ``base`` merged with the newest change per key so far."""
    w = winners(spark, state_dir)
    if w is None:
        return base.select(*REPLICA_OUTPUT)
    merged = merge_replica(
        base, w, "account_id", [c for c in ACCOUNT_COLUMNS if c != "account_id"],
        carried={"_metadata_timestamp": "change_time", "_metadata_log_file": "log_file",
                 "_metadata_log_position": "log_position"},
    )
    return merged.select(*REPLICA_OUTPUT)


def start(spark: SparkSession, change_dir: str, schema: StructType, state_dir: str, checkpoint_dir: str,
          files_per_batch: int = 10, every: str | None = None, start_time: str | None = None) -> StreamingQuery:
    """Starts the replica stream over Parquet change files.

    ``every`` is the merge interval (default: run what is available, then
    stop); ``start_time`` skips change files modified before it.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if start_time:
        reader = reader.option("modifiedAfter", start_time)
    stream = reader.parquet(change_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: fold_batch(spark, df, batch_id, state_dir))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
