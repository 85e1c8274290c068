"""Database export and restore through Avro files with checksummed manifests.

Each table is written by one distributed write; its row count is observed
during that write (no second pass).  File checksums are computed on the
executors, streaming each file in chunks, so no file passes through the
driver.  Only table-level metadata (names, counts, file lists) is gathered
on the driver to write the small manifest files.
"""

from __future__ import annotations

import base64
import fnmatch
import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tideway.operators.catalog import link_closure, parent_depths
from tideway.operators.conform import TargetColumn, conform
from tideway.sources.paths import as_uri

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
EXPORT_MANIFEST = "export.json"
CHUNK = 8 << 20


def portable(df: DataFrame) -> DataFrame:
    """Export form: decimals as ``DECIMAL(38,9)``; other types as they are."""
    return df.select(*[F.col(f.name).cast(DecimalType(38, 9)) if isinstance(f.dataType, DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def _md5_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sums = []
        for path in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(as_uri(path))
            digest = hashlib.md5()
            with fs.open_input_stream(inner, compression=None) as stream:
                while True:
                    block = stream.read(CHUNK)
                    if not block:
                        break
                    digest.update(block)
            sums.append(base64.b64encode(digest.digest()).decode("ascii"))
        yield pd.DataFrame({"path": pdf["path"], "md5": sums})


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Paths, sizes and names within the folder of the files below it, empty ones included
    (a metadata listing, as Spark's own file index makes; contents are not
    read).  Hidden and temporary files (``_``/``.`` prefixes) are skipped."""
    fs, inner = pafs.FileSystem.from_uri(as_uri(folder.rstrip("/")))
    infos = fs.get_file_info(pafs.FileSelector(inner, recursive=True))
    top = inner.rstrip("/") + "/"
    scheme = as_uri(folder).partition("://")[0]
    rows = [
        (f"{scheme}://{quote(i.path)}", i.size, i.path.removeprefix(top))
        for i in infos
        if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))
        and fnmatch.fnmatch(i.base_name, pattern)
    ]
    return spark.createDataFrame(rows, "path STRING, length BIGINT, name STRING")


def checksums(files: DataFrame) -> DataFrame:
    """Base64 MD5 of each file, computed on the executors."""
    return files.select("path").mapInPandas(_md5_files, "path STRING, md5 STRING")


def _write_text(path: str, text: str) -> None:
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_output_stream(inner) as out:
        out.write(text.encode("utf-8"))


def _read_text(path: str) -> str:
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as stream:
        return stream.read().decode("utf-8")


def _uri(path: str) -> str:
    return as_uri(path)


def export_database(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                    links: DataFrame, requested: Sequence[str], related: bool = True) -> DataFrame:
    """Exports ``requested`` tables (plus parents and foreign-key targets
    when ``related``) to Avro with per-table and export manifests.

    Returns one row per exported table with its row and column counts.
    Without ``related`` a request that misses a linked table is an error.
    """
    closure = {r.table_name for r in link_closure(spark, links, list(requested)).collect()}
    if not related and closure - set(requested):
        raise ValueError(f"export needs related tables {sorted(closure - set(requested))}")
    out_dir = _uri(out_dir.rstrip("/"))
    summary = []
    for name in sorted(closure):
        df = portable(tables[name])
        seen = Observation(f"export_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(AVRO).save(
            f"{out_dir}/{name}")
        rows = seen.get["rows"]
        files = checksums(list_files(spark, f"{out_dir}/{name}", "*.avro")).collect()
        manifest = {"files": sorted(({"name": r.path.rsplit("/", 1)[-1], "md5": r.md5} for r in files),
                                    key=lambda f: f["name"]),
                    "schema": df.schema.json()}
        _write_text(f"{out_dir}/{name}-manifest.json", json.dumps(manifest, indent=1))
        summary.append((name, int(rows), len(df.columns)))
    _write_text(f"{out_dir}/{EXPORT_MANIFEST}", json.dumps({"tables": [
        {"name": n, "manifestFile": f"{n}-manifest.json"} for n, _, _ in summary]}, indent=1))
    return spark.createDataFrame(summary, "table_name STRING, row_count BIGINT, column_count INT")


def verify_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each exported file with its manifest and actual checksums and ``ok``."""
    export_dir = _uri(export_dir.rstrip("/"))
    listed = json.loads(_read_text(f"{export_dir}/{EXPORT_MANIFEST}"))["tables"]
    expected = []
    for t in listed:
        manifest = json.loads(_read_text(f"{export_dir}/{t['manifestFile']}"))
        expected += [(t["name"], f["name"], f["md5"]) for f in manifest["files"]]
    exp = spark.createDataFrame(expected, "table_name STRING, file STRING, expected STRING")
    actual = checksums(list_files(spark, export_dir, "*.avro")).select(
        F.regexp_extract("path", r"([^/]+)/([^/]+)$", 1).alias("table_name"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file"), F.col("md5").alias("actual"))
    joined = exp.join(actual, ["table_name", "file"], "full_outer")
    return joined.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


def load_order(names: Sequence[str], links: Sequence[tuple[str, str]]) -> list[str]:
    """Table names so that parents and referenced tables come first; a cycle is entered by name."""
    wanted: dict[str, list[str]] = {name: [] for name in sorted(names)}
    for table, linked in sorted(links):
        if table in wanted and linked in wanted:
            wanted[table].append(linked)
    order: list[str] = []
    seen: set[str] = set()

    def visit(name: str) -> None:
        if name not in seen:
            seen.add(name)
            for linked in wanted[name]:
                visit(linked)
            order.append(name)

    for name in wanted:
        visit(name)
    return order


def import_database(spark: SparkSession, export_dir: str, out_dir: str, links: DataFrame,
                    keys: Mapping[str, Sequence[str]], max_depth: int = 8) -> DataFrame:
    """Restores an export: verifies every checksum (a mismatch fails), then
    loads the tables, each after those that it is linked to.  Every row is
    restored; a repeated primary key fails the restore.

    Returns one row per restored table with its row count.
    """
    checked = verify_export(spark, export_dir)
    if checked.where(~F.col("ok")).limit(1).count() > 0:
        raise ValueError("export checksum mismatch")
    export_dir = _uri(export_dir.rstrip("/"))
    names = [t["name"] for t in json.loads(_read_text(f"{export_dir}/{EXPORT_MANIFEST}"))["tables"]]
    levels = parent_depths(spark.createDataFrame([(n,) for n in names], "table_name STRING"), links)
    order = {r.table_name: r.depth for r in levels.collect()}
    too_deep = [n for n, d in order.items() if d is None or d >= max_depth]
    if too_deep:
        raise ValueError(f"tables nested too deep to restore: {sorted(too_deep)}")
    summary = []
    for name in load_order(names, [(r.table_name, r.linked_table) for r in links.collect()]):
        rows = spark.read.format(AVRO).load(f"{export_dir}/{name}")
        key = list(keys.get(name, []))
        if key and rows.groupBy(*key).count().where("count > 1").limit(1).count():
            raise ValueError(f"the key of {name} repeats")
        seen = Observation(f"import_{name}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{_uri(out_dir.rstrip('/'))}/{name}")
        summary.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(summary, "table_name STRING, row_count BIGINT")


def restore_table(spark: SparkSession, export_dir: str, name: str, target: Sequence[TargetColumn], out_dir: str) -> DataFrame:
    """Restores one exported table into a table whose columns have changed since.

    First every file's checksum is verified and the exported fields are checked
    against the target's columns; only then rows are appended to ``out_dir``.
    Every exported row is restored, also if it has no key or repeats.  Returns
    the table.
    """
    if verify_export(spark, export_dir).where(~F.col("ok")).limit(1).count():
        raise ValueError("export checksum mismatch")
    rows = conform(spark.read.format(AVRO).load(f"{_uri(export_dir.rstrip('/'))}/{name}"), list(target))
    rows.write.mode("append").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)
