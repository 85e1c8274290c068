"""Messages of many kinds loaded into tables that grow with them.

A template names the table of each message from the message's own fields.
Tables and columns are created when they are first needed; columns hold text,
so they are never dropped or given another type.  Messages that are not a JSON
object go to dead letters with payload and error.  Batches are committed as in
:mod:`tideway.streaming.tables`, so that a repeated batch loads nothing twice.

Below the state folder: ``tables/<table>/batch=N``, ``dead_letters/batch=N``
and ``commits``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideway.functions.text import PLACEHOLDER, format_template
from tideway.operators.messages import dead_letters, with_text
from tideway.streaming.tables import at_once, commit, last_commit, table_folder, widen

MESSAGE = "_message_id"


def with_table(messages: DataFrame, template: str) -> DataFrame:
    """Add ``table``: the template filled from the top-level fields of each JSON message that hold text."""
    value = F.try_parse_json("text")

    def text_field(name: str) -> F.Column:
        kind = F.schema_of_variant(F.try_variant_get(value, f"$['{name}']", "variant"))
        return F.when(kind == "STRING", F.try_element_at("doc", F.lit(name)))

    return messages.withColumn("table", format_template(template, {name: text_field(name) for name in PLACEHOLDER.findall(template)}))


def load_batch(messages: DataFrame, batch: int, template: str, state_dir: str) -> None:
    """Load one micro-batch; a batch that was loaded before changes nothing."""
    spark = messages.sparkSession
    state = last_commit(spark, state_dir)
    if batch <= state.batch:
        return
    dead_letters(messages).write.mode("overwrite").parquet(f"{state_dir}/dead_letters/batch={batch}")
    good = with_table(with_text(messages).filter("doc is not null"), template).select("table", "message_id", "doc").persist()
    fields = good.select("table", F.explode_outer(F.map_keys("doc")).alias("field")).groupBy("table").agg(F.collect_set("field").alias("fields")).collect()
    for table, names in fields:  # names of tables and columns only
        widen(state.columns.setdefault(table, {}), names, merge_case=True)

    def append(table: str) -> None:
        columns: dict[str, list[F.Column]] = {}
        for name, column in state.columns[table].items():
            columns.setdefault(column, []).append(F.try_element_at("doc", F.lit(name)))
        good.filter(F.col("table") == table).select(F.col("message_id").alias(MESSAGE), *[F.coalesce(*v).alias(c) for c, v in columns.items()]).write.mode(
            "overwrite").parquet(f"{table_folder(state_dir, 'tables', table)}/batch={batch}")

    at_once(append, [(table,) for table, _ in fields])
    good.unpersist()
    commit(spark, state, batch, state_dir)


def read_routed(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """All rows of one table up to the last commit; fields that a message lacks are null."""
    state = last_commit(spark, state_dir)
    columns = dict.fromkeys(state.columns[table].values())
    schema = ", ".join([f"{MESSAGE} string", *[f"`{c}` string" for c in columns], "batch long"])
    return spark.read.schema(schema).parquet(table_folder(state_dir, "tables", table)).filter(F.col("batch") <= state.batch).drop("batch")


def filled_columns(spark: SparkSession, state_dir: str) -> DataFrame:
    """For each table and column the number of rows with a value, and of all rows."""
    state, found = last_commit(spark, state_dir), []
    for table, fields in sorted(state.columns.items()):
        columns = {column: field.lower() for field, column in fields.items()}
        if not columns:
            continue
        counts = read_routed(spark, state_dir, table).agg(F.count("*").alias("row_count"), F.array(*[
            F.struct(F.lit(field).alias("column_name"), F.count(column).alias("filled")) for column, field in columns.items()]).alias("c"))
        found.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.inline("c")))
    none = spark.createDataFrame([], "table_name string, row_count long, column_name string, filled long")
    return reduce(DataFrame.unionByName, found, none).select("table_name", "column_name", "filled", "row_count")


def start(messages: DataFrame, template: str, state_dir: str, every: str | None = None) -> StreamingQuery:
    """Load a stream of messages, once per interval ``every``, or what there is and then stop."""
    writer = messages.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(
        lambda rows, batch: load_batch(rows, batch, template, state_dir))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
