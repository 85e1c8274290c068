"""User text functions over a column, with failures diverted, not fatal.

A user function takes one text and returns text, or ``None`` to drop the
row, or takes one record and returns several (:func:`expand_records`); an exception marks the row as failed with its message and trace.
Functions run in Arrow batches through ``mapInPandas``, one Python worker
per task, so the JVM-side plan around them stays intact.
"""

from __future__ import annotations

import json
import sys
import traceback
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TextFn = Callable[[str], "str | None"]
RecordFn = Callable[[dict], "dict | list[dict] | None"]


def _ship_by_value(fn: Callable) -> None:
    """User functions travel with the job: their module is pickled by value,
    so executors need no installed copy of it."""
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)


def try_map_text(df: DataFrame, column: str, fn: TextFn, out: str = "result") -> DataFrame:
    """Adds ``out`` (the function's text), ``udf_dropped`` and ``udf_error``
    / ``udf_trace`` (set when the function raised or returned a non-text)."""
    _ship_by_value(fn)
    fields = list(df.schema.fields) + [
        StructField(out, StringType()),
        StructField("udf_error", StringType()),
        StructField("udf_trace", StringType()),
    ]
    schema = StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results, errors, traces = [], [], []
            for value in pdf[column]:
                try:
                    if value is None:
                        raise ValueError("input is null")
                    res = fn(value)
                    if res is not None and not isinstance(res, str):
                        raise TypeError(f"function returned {type(res).__name__}, not text")
                    results.append(res)
                    errors.append(None)
                    traces.append(None)
                except Exception as exc:
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}" or type(exc).__name__)
                    traces.append(traceback.format_exc())
            pdf = pdf.copy()
            pdf[out] = results
            pdf["udf_error"] = errors
            pdf["udf_trace"] = traces
            yield pdf

    mapped = df.mapInPandas(run, schema)
    return mapped.withColumn("udf_dropped", F.col("udf_error").isNull() & F.col(out).isNull())


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def expand_records(df: DataFrame, column: str, fn: RecordFn, returns: StructType) -> DataFrame:
    """Adds ``records``: what a user function makes of the JSON object in ``column``.

    The function takes one record and returns one, a list of any length, or
    ``None`` for none; ``returns`` is the schema of what it returns, and fields
    left out are null.  It is all or nothing for each row: when the function
    fails, a returned record does not fit the schema, or the text is not a JSON
    object, ``records`` is null and ``udf_error`` and ``udf_trace`` say why.
    Other rows are not affected.
    """
    _ship_by_value(fn)
    rows = df.select(F.struct("*").alias("row"), F.col(column).alias("text"))
    schema = StructType([rows.schema["row"], StructField("records", ArrayType(returns)), StructField("udf_error", StringType()),
                         StructField("udf_trace", StringType())])
    arrow, names = pa.list_(to_arrow_type(returns)), set(returns.names)

    def expand(text: str | None) -> list[dict]:
        record = json.loads(text, parse_constant=_no_number) if text is not None else None
        if not isinstance(record, dict):
            raise ValueError("the text is not a JSON object")
        made = fn(record)
        made = [made] if isinstance(made, dict) else made or []
        for one in made:
            if not isinstance(one, dict) or one.keys() - names:
                raise TypeError(f"the function returned {one!r}, which is no record of the schema")
        pa.scalar(made, arrow)  # fails if a value does not fit
        return made

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, errors, traces = [], [], []
            for text in batch["text"].to_pylist():
                try:
                    records.append(expand(text))
                    errors.append(None)
                    traces.append(None)
                except Exception as failure:
                    records.append(None)
                    errors.append(f"{type(failure).__name__}: {failure}")
                    traces.append(traceback.format_exc())
            yield pa.record_batch({"row": batch["row"], "records": pa.array(records, arrow), "udf_error": pa.array(errors, pa.string()),
                                   "udf_trace": pa.array(traces, pa.string())})

    return rows.mapInArrow(run, schema).select("row.*", "records", "udf_error", "udf_trace")


def map_text(df: DataFrame, column: str, fn: TextFn | None, out: str = "result") -> DataFrame:
    """Strict form: no function is the identity, ``None`` drops the row and a
    failure fails the job."""
    if fn is None:
        return df.withColumn(out, F.col(column))
    mapped = try_map_text(df, column, fn, out)
    failed = F.raise_error(F.concat(F.lit("user function failed: "), F.col("udf_error")))
    return (
        mapped.withColumn(out, F.when(F.col("udf_error").isNull(), F.col(out)).otherwise(failed))
        .where(~F.col("udf_dropped"))
        .drop("udf_error", "udf_trace", "udf_dropped")
    )
