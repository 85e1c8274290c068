"""Changes passed on only if they are newer than all that passed before, as a stream.

Each micro-batch leaves one text for each key and span of arrival time: the
order key of the newest change.  What came before a change is then known from
the earlier batches, the earlier spans and the change's own span, so no task
ever holds all changes of a key.

Below the output folder: ``newest/batch=N`` and, for all batches before N,
``merged/batch=N``.  A batch that was interrupted writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWEST = -(1 << 63)
#: Batches after which the newest order of all keys is written as one table.
MERGE_EVERY = 10


def sortable(value: Column, kind: T.DataType) -> Column:
    """Text whose order is that of the values, null lowest; no text is the start of another with more to follow."""
    if isinstance(kind, T.StructType):
        return F.concat(*[sortable(value[f.name], f.dataType) for f in kind.fields])
    if isinstance(kind, T.StringType):
        text = F.concat(F.hex(F.encode(value, "UTF-8")), F.lit("!"))
    elif isinstance(kind, (T.TimestampType, T.IntegralType, T.BooleanType)):
        number = F.unix_micros(value) if isinstance(kind, T.TimestampType) else value.cast("long")
        text = F.lpad(F.hex(number.bitwiseXOR(F.lit(LOWEST))), 16, "0")
    else:
        raise TypeError(f"{kind.simpleString()} has no sortable text")
    return F.when(value.isNull(), "0").otherwise(F.concat(F.lit("1"), text))


def _newest_before(changes: DataFrame, batch: int, out_dir: str) -> DataFrame:
    """The newest order of each key in all batches before this one: (_key, _order)."""
    spark, schema = changes.sparkSession, changes.select("_key", "_order").schema
    start = batch - batch % MERGE_EVERY

    def read(first: int, last: int) -> DataFrame:
        paths = [f"{out_dir}/merged/batch={first}"] * (first > 0) + [f"{out_dir}/newest/batch={n}" for n in range(first, last)]
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return rows.groupBy("_key").agg(F.max("_order").alias("_order"))

    if batch == start > 0:
        read(start - MERGE_EVERY, start).write.mode("overwrite").parquet(f"{out_dir}/merged/batch={start}")
    return read(start, batch)


def pass_fresh(changes: DataFrame, batch: int, keys: list[str], arrival: str, order: str, span: Column, out_dir: str,
               keyed: str | None = None) -> DataFrame:
    """The changes of a micro-batch whose ``order`` is strictly above that of every change of their key that came before.

    Changes of one batch are taken in the order of ``arrival``; batches should
    come in that order, too.  ``span`` cuts the time of arrival into pieces and
    never falls as ``arrival`` grows.  Rows where ``keyed`` is false belong to
    no key and always pass.
    """
    # Structs are equal if their nulls are in the same places, so null keys are keys as well.
    rows = changes.withColumns({"_key": F.struct(*keys), "_span": F.struct(span), "_order": sortable(F.col(order), changes.schema[order].dataType)})
    newest = f"{out_dir}/newest/batch={batch}"
    own = rows.groupBy("_key", "_span").agg(F.max("_order").alias("_order"))
    own.write.mode("overwrite").parquet(newest)
    spans = changes.sparkSession.read.schema(own.schema).parquet(newest)
    before = _newest_before(rows, batch, out_dir).select("_key", F.lit(None).cast(own.schema["_span"].dataType).alias("_span"), "_order")
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.unionByName(before).select("_key", "_span", F.max("_order").over(earlier).alias("_carried")).filter("_span is not null")
    within = Window.partitionBy("_key", "_span").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("_order") > F.coalesce(F.greatest("_carried", "_last"), F.lit(""))
    return (rows.join(carried, ["_key", "_span"]).withColumn("_last", F.max("_order").over(within))
            .filter(F.when(F.col(keyed), fresh).otherwise(~F.col(keyed)) if keyed else fresh).select(*changes.columns))
