"""Every captured table replicated into a change log and a replica of its own.

One stream carries the changes of all tables.  Each micro-batch appends its
events to the logs, folds the newest change of each key into the replicas, and
widens both by the fields that are new.  Columns hold text, so no value ever
forces a column to another type.

A replica is cut into parts by a hash of the key.  A batch writes new versions
of those parts only that it touches, so its cost follows the batch and not the
replica.  Deletes stay as rows without values, because an older change may
still arrive.  The last thing that a batch writes is its commit, one row that
names the current version of every part and every column.  Readers go by the
newest commit: what an interrupted batch left behind is never seen, and the
batch writes the same folders again when it is repeated.  Versions that no part
names any more stay until the owner of the folder removes them.

Events that can't be read go to ``retry`` as lines of JSON.  The stream reads
that folder, too, so lines written there, also by hand with a mended payload,
come back with the next batch; the checkpoint sees to it that each is read
once.  Events that fail too often end in ``severe``.

Below the state folder: ``logs/<table>/batch=N/ingest_date=D``,
``replicas/<table>/batch=N/part=P``, ``retry/batch=N``, ``severe/batch=N`` and
``commits``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tideway.operators.changes import deleted_flag, latest_per_key, primary_key_text, source_change_order, with_payload_map

#: Parts of each replica.
PARTS = 64
#: Events of a batch that one task should hold at most; they take about a kilobyte each.
ROWS = 100_000
#: Times that an unreadable event is tried again.
RETRIES = 3
#: Columns of replicas and logs besides the fields; the first letter keeps them apart.
KEY, ORDER, DELETED = "_row_key", "_change_order", "_deleted"


@dataclass
class Commit:
    """State after a batch: for each table its columns by field, and the batch that wrote each part of its replica."""

    batch: int = -1
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    parts: dict[str, dict[str, int]] = field(default_factory=dict)


def last_commit(spark: SparkSession, state_dir: str) -> Commit:
    """What the newest complete batch left; an empty commit before the first."""
    try:
        commits = spark.read.schema("batch long, state string").parquet(f"{state_dir}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return Commit()
    newest = commits.agg(F.max("batch")).first()[0]
    if newest is None:
        return Commit()
    return Commit(**json.loads(commits.filter(F.col("batch") == newest).first()["state"]))


def commit(spark: SparkSession, state: Commit, batch: int, state_dir: str) -> None:
    """Make a batch visible, after all else is written."""
    state.batch = batch
    spark.createDataFrame([(batch, json.dumps(asdict(state)))], "batch long, state string").coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")


def at_once(write: Callable[..., None], tables: Sequence[tuple]) -> None:
    """Write several tables at a time, as one small table leaves most of a cluster idle; the first failure is raised."""
    with ThreadPoolExecutor(8) as pool:
        for done in [pool.submit(write, *table) for table in tables]:
            done.result()


def table_folder(state_dir: str, kind: str, table: str) -> str:
    return f"{state_dir}/{kind}/{quote(table, safe=' ')}"


def widen(columns: dict[str, str], fields: Sequence[str], merge_case: bool = False) -> None:
    """Give each new field a column.

    Names that a warehouse takes for the same one are told apart by a number;
    with ``merge_case`` fields that differ only in case share a column.
    """
    taken = {c.lower() for c in columns.values()}
    for name in sorted(set(fields) - columns.keys()):
        same = [column for other, column in columns.items() if merge_case and other.lower() == name.lower()]
        if same:
            columns[name] = same[0]
            continue
        plain = re.sub(r"\W", "_", name).lstrip("_") or "field"
        column, number = plain, 1
        while column.lower() in taken:
            number += 1
            column = f"{plain}_{number}"
        columns[name] = column
        taken.add(column.lower())


def _values(columns: dict[str, str]) -> list[Column]:
    return [F.try_element_at("payload_map", F.lit(name)).alias(column) for name, column in columns.items()]


def retried_events(spark: SparkSession, state_dir: str, schema: StructType) -> DataFrame:
    """Stream of the events in the retry folder, each with the number of times that it was tried again.

    A line that holds no event comes back as the payload of one without a table.
    """
    folder = f"{state_dir}/retry"
    spark.createDataFrame([], "value string").write.mode("append").text(folder)  # a stream needs its folder to exist
    lines = spark.readStream.option("recursiveFileLookup", "true").text(folder)
    message = F.from_json("value", StructType().add("message", StructType([*schema.fields, StructField("retries", IntegerType())])))["message"]
    return lines.select("value", message.alias("m")).select(
        *[(F.coalesce("m.payload", F.when(F.col("m.object").isNull(), F.col("value"))) if c == "payload" else F.col(f"m.{c}")).alias(c) for c in schema.names],
        (F.coalesce("m.retries", F.lit(0)) + 1).alias("retries"))


def _divert(failed: DataFrame, batch: int, state_dir: str) -> None:
    """Write events that can't be read to the retry folder, or to the severe one after the last try."""
    line = F.to_json(F.struct(F.struct("*").alias("message"), F.lit("payload is not a JSON object").alias("error_message")), {"ignoreNullFields": "false"})
    for folder, some in (("retry", F.col("retries") < RETRIES), ("severe", F.col("retries") >= RETRIES)):
        failed.filter(some).select(line).write.mode("overwrite").text(f"{state_dir}/{folder}/batch={batch}")


def apply_batch(events: DataFrame, batch: int, state_dir: str, parts: int = PARTS) -> None:
    """Apply one micro-batch of raw change records; a batch that was applied before changes nothing."""
    spark = events.sparkSession
    state = last_commit(spark, state_dir)
    if batch <= state.batch:
        return
    events = events if "retries" in events.columns else events.withColumn("retries", F.lit(0))
    # What a task reads of the kept rows must follow neither the size of the files that they came in nor that of the batch.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), events.count() // ROWS)
    events = with_payload_map(events.hint("rebalance", tasks, "uuid", "payload")).persist()
    unread = F.col("payload_map").isNull() | F.col("object").isNull()
    _divert(events.filter(unread).drop("payload_map"), batch, state_dir)
    seen = (events.filter(~unread).groupBy("object")
            .agg(F.array_distinct(F.flatten(F.collect_set(F.map_keys("payload_map")))).alias("fields"),
                 F.bool_or(F.size("source_metadata.primary_keys") > 0).alias("keyed")).collect())
    for table, fields, _ in seen:  # names of tables and columns only
        widen(state.columns.setdefault(table, {}), fields)

    def apply(table: str, keyed: bool) -> None:
        own = events.filter(~unread & (F.col("object") == table))
        _append_log(own, state.columns[table], f"{table_folder(state_dir, 'logs', table)}/batch={batch}")
        if keyed:
            _fold(spark, own, table, batch, state_dir, state, parts)

    at_once(apply, [(table, keyed) for table, _, keyed in seen])
    events.unpersist()
    commit(spark, state, batch, state_dir)


def _append_log(events: DataFrame, columns: dict[str, str], path: str) -> None:
    about = ["uuid", "read_timestamp", "source_timestamp"]
    events.select(*[F.col(c).alias(f"_{c}") for c in about], F.col("source_metadata.change_type").alias("_change_type"),
                  deleted_flag().alias(DELETED), *_values(columns), F.to_date("read_timestamp").alias("ingest_date")
                  ).write.mode("overwrite").partitionBy("ingest_date").parquet(path)


def _fold(spark: SparkSession, events: DataFrame, table: str, batch: int, state_dir: str, state: Commit, parts: int) -> None:
    """Write new versions of those parts of a replica that hold keys of the batch."""
    columns = state.columns[table]
    kept = [ORDER, DELETED, *columns.values()]
    rows = events.filter(F.size("source_metadata.primary_keys") > 0).select(
        primary_key_text(F.col("payload_map"), F.col("source_metadata.primary_keys")).alias(KEY),
        source_change_order().alias(ORDER), deleted_flag().alias(DELETED), *_values(columns))
    part = F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int")
    newest = latest_per_key(rows, [KEY], F.col(ORDER), kept)
    touched = [str(r[0]) for r in newest.select(part).distinct().collect()]
    current = state.parts.setdefault(table, {})
    before = {p: current[p] for p in touched if p in current}
    if before:
        newest = latest_per_key(newest.unionByName(_read_parts(spark, table, before, state_dir, rows)),
                                [KEY], F.col(ORDER), kept)
    gone = [F.when(~F.col(DELETED), F.col(c)).alias(c) for c in columns.values()]
    (newest.select(KEY, ORDER, DELETED, *gone, part.alias("part")).repartition("part").write.mode("overwrite")
     .partitionBy("part").parquet(f"{table_folder(state_dir, 'replicas', table)}/batch={batch}"))
    current.update(dict.fromkeys(touched, batch))


def _read_parts(spark: SparkSession, table: str, versions: dict[str, int], state_dir: str, like: DataFrame) -> DataFrame:
    """The named versions of the parts of a replica; columns that a file lacks are null."""
    paths = [f"{table_folder(state_dir, 'replicas', table)}/batch={batch}/part={part}" for part, batch in versions.items()]
    return spark.read.schema(like.schema).parquet(*paths)


def read_replica(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The rows of one table as of the last commit: its key as text and a text column for each field."""
    state = last_commit(spark, state_dir)
    columns = list(state.columns[table].values())
    like = spark.createDataFrame([], ", ".join(["_row_key string", "_deleted boolean", *[f"`{c}` string" for c in columns]]))
    versions = state.parts.get(table)
    return (_read_parts(spark, table, versions, state_dir, like) if versions else like).filter(~F.col(DELETED)).drop(DELETED)


def field_values(spark: SparkSession, state_dir: str, table: str, name: str) -> DataFrame:
    """One field of every key of a table as of the last commit: (row_key, deleted, value), deleted keys included.

    Empty for a table without any change; a field that never came is null.
    """
    state = last_commit(spark, state_dir)
    column = state.columns.get(table, {}).get(name)
    like = spark.createDataFrame([], f"{KEY} string, {DELETED} boolean" + (f", `{column}` string" if column else ""))
    versions = state.parts.get(table)
    rows = _read_parts(spark, table, versions, state_dir, like) if versions else like
    return rows.select(F.col(KEY).alias("row_key"), F.col(DELETED).alias("deleted"), (F.col(column) if column else F.lit(None).cast("string")).alias("value"))


def read_log(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """All changes of one table up to the last commit, with the batch and the day that brought them."""
    last = last_commit(spark, state_dir).batch
    return spark.read.option("mergeSchema", "true").parquet(table_folder(state_dir, "logs", table)).filter(F.col("batch") <= last)


def replica_values(spark: SparkSession, state_dir: str) -> DataFrame:
    """All replicas as one row for each key and field that holds a value: (object, row_key, column_name, value)."""
    state, tables = last_commit(spark, state_dir), []
    for table in sorted(state.parts):
        fields = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(column).alias("value"))
                           for name, column in state.columns[table].items()])
        tables.append(read_replica(spark, state_dir, table).select(F.lit(table).alias("object"), F.col(KEY).alias("row_key"), F.inline(fields)))
    none = spark.createDataFrame([], "object string, row_key string, column_name string, value string")
    return reduce(DataFrame.unionByName, tables, none).filter("value is not null")


def start(changes: DataFrame, state_dir: str, every: str | None = None, parts: int = PARTS) -> StreamingQuery:
    """Replicate a stream of raw change records; merge once per interval ``every``, or what there is and then stop."""
    retried = retried_events(changes.sparkSession, state_dir, changes.schema)
    writer = changes.withColumn("retries", F.lit(0)).unionByName(retried).writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(
        lambda events, batch: apply_batch(events, batch, state_dir, parts))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
