"""File sinks: time-partitioned folders, event-time window folders, JSON
lines, and fully quoted CSV with a column-type sidecar."""

from __future__ import annotations

import json

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from tideway.sources.paths import as_uri
from tideway.operators.change_reports import partition_counts, partition_directory, time_partitions


def write_time_partitioned(df: DataFrame, ts: str, out_dir: str, grain: str = "day",
                           fmt: str = "parquet") -> DataFrame:
    """Writes rows into ``year=Y/month=M[/day=D[/hour=H]]`` folders (UTC,
    unpadded), one file per partition, and returns rows per folder."""
    names, _ = partition_directory(grain)
    parts = time_partitions(df, ts, grain)
    parts.repartition(*names).write.mode("overwrite").partitionBy(*names).format(fmt).save(out_dir)
    return partition_counts(df, ts, grain)


def write_windowed(df: DataFrame, ts: str, out_dir: str, duration: str = "5 minutes",
                   fmt: str = "json") -> None:
    """Writes rows into folders of their event-time window end
    (``y=/m=/d=/h=/min=``); late rows land in their own window's folder."""
    end = F.window(ts, duration).end
    cols = {"y": F.year(end), "m": F.month(end), "d": F.dayofmonth(end), "h": F.hour(end), "min": F.minute(end)}
    framed = df.select("*", *[c.alias(n) for n, c in cols.items()])
    framed.repartition(*cols).write.mode("append").partitionBy(*cols).format(fmt).save(out_dir)


def exportable(df: DataFrame) -> DataFrame:
    """Text-friendly columns: bytes as base64, arrays, maps and structs as JSON."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, BinaryType):
            out.append(F.base64(f.name).alias(f.name))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def quoted_line(df: DataFrame) -> Column:
    """The columns as one CSV line: every value in quotes, nulls as nothing, so that they differ from empty text."""
    fields = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(f"`{c}`").cast("string"), F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for c in df.columns]
    return F.concat(*[part for f in fields for part in (F.lit(","), f)][1:])


def write_quoted_csv(df: DataFrame, out_dir: str, sidecar: str | None = None, folder: str | None = None) -> None:
    """Quoted CSV without a header line, plus a ``column -> type`` sidecar that
    names the columns in their order.  With ``folder`` the rows of each value of
    that column have a folder of their own."""
    text = exportable(df)
    text.select(quoted_line(text).alias("value"), *([folder] if folder else [])).write.partitionBy(*([folder] if folder else [])).text(out_dir)
    if sidecar:
        fs, inner = pafs.FileSystem.from_uri(as_uri(sidecar))
        with fs.open_output_stream(inner) as outf:
            outf.write(json.dumps({f.name: f.dataType.simpleString() for f in df.schema.fields}).encode())
