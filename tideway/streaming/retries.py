"""Failed account changes replayed from their retry files into the account replica.

Each micro-batch sorts its lines into two folders below the state folder:
``changes`` holds those that can be applied, ``severe`` the lines that are
unreadable, were tried too often or hold values that never convert.  A
repeated batch writes the same folders again, and the stream's checkpoint sees
to it that each line is read once; the retry files themselves stay for their
owner to remove.  The replica follows from all changes together, so neither
the order of files nor the size of batches matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.json import json_value
from tideway.operators.changes import ACCOUNT_COLUMNS, latest_per_key, typed_account_values
from tideway.operators.deadletters import replay

#: Times that a change may be tried again.
RETRIES = 5
VALUES = [c for c in ACCOUNT_COLUMNS if c != "account_id"]


def _place(seconds: Column, log_file: Column, log_position: Column) -> Column:
    """Where a change stands in the source's log; larger is newer, null lowest."""
    return F.struct(seconds.alias("seconds"), log_file.alias("log_file"), log_position.alias("log_position"))


def read_retries(lines: DataFrame, retries: int = RETRIES) -> DataFrame:
    """Typed account changes of retry lines, with ``severe`` for those that can't be applied."""
    message = F.col("message")
    about = {c: json_value(message, f"_metadata_{c}") for c in ("timestamp", "log_file", "log_position", "deleted")}
    rows = replay(lines).withColumnRenamed("severe", "unread").select(
        "line", "unread", "_metadata_retry_count", *typed_account_values(message), message,
        F.coalesce(about["deleted"].try_cast("boolean"), F.lit(False)).alias("deleted"), F.map_keys(message).alias("present"),
        _place(about["timestamp"].try_cast("long"), about["log_file"], about["log_position"].try_cast("long")).alias("place"))
    wrong = F.lit(False)
    for name in VALUES:
        wrong = wrong | (json_value(message, name).isNotNull() & F.col(name).isNull())
    severe = (F.col("unread") | (F.col("_metadata_retry_count") > retries) | F.col("account_id").isNull() | (~F.col("deleted") & wrong))
    return rows.select("line", *ACCOUNT_COLUMNS, "deleted", "present", "place", severe.alias("severe"))


def sort_batch(lines: DataFrame, batch: int, state_dir: str, retries: int = RETRIES) -> None:
    """Write one micro-batch of retry lines to the folders of changes and of severe lines."""
    rows = read_retries(lines, retries)
    rows.filter("severe").select(F.coalesce("line", F.lit(""))).write.mode("overwrite").text(f"{state_dir}/severe/batch={batch}")
    rows.filter("not severe").drop("severe").write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch}")


def replay_retries(lines: DataFrame, state_dir: str, retries: int = RETRIES) -> None:
    """Read what is new in a stream of retry lines (column ``line``), then stop."""
    lines.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).foreachBatch(
        lambda some, batch: sort_batch(some, batch, state_dir, retries)).start().awaitTermination()


def replayed_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All changes that were read so far and can be applied."""
    like = read_retries(spark.createDataFrame([], "line string")).drop("severe")
    spark.createDataFrame([], like.schema).write.mode("append").parquet(f"{state_dir}/changes/batch=-1")  # there may have been no batch
    return spark.read.schema(like.schema).parquet(f"{state_dir}/changes")


def apply_retries(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """The accounts once the newest replayed change of each is applied, if the replica's row is older.

    A change writes the columns that it carries, null included, and leaves the
    others as they are.
    """
    order = F.struct("place", (~F.col("deleted")).alias("live"), F.xxhash64("line").alias("line"))
    newest = latest_per_key(changes.withColumn("order", order), ["account_id"], F.col("order"), [*VALUES, "deleted", "present", "place"])
    there = replica.select("account_id", F.struct(*VALUES).alias("old"), _place(
        F.unix_seconds("_metadata_timestamp"), F.col("_metadata_log_file"), F.col("_metadata_log_position").cast("long")).alias("old_place"))
    both = there.join(newest, "account_id", "full_outer")
    applies = F.col("place").isNotNull() & (F.col("old").isNull() | (F.col("old_place") < F.col("place")))
    kept = both.withColumn("applies", F.coalesce(applies, F.lit(False))).filter(~(F.col("applies") & F.col("deleted")))
    return kept.filter(F.col("applies") | F.col("old").isNotNull()).select("account_id", *[
        F.when(F.col("applies") & F.array_contains("present", c), F.col(c)).otherwise(F.col("old")[c]).alias(c) for c in VALUES])
