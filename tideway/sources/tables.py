"""Load the Parquet tables of a dataset folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options: str | int) -> DataFrame:
    """The files of one table as a stream, whether it is a folder or a single file."""
    path = f"{tables_dir.rstrip('/')}/{name}[.]parquet"  # a pattern may name a file, a plain stream path only a folder
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).options(**options).parquet(path)
