"""Datasets of many files converted to Parquet, one file for each, in the same folders."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tideway.functions.json import STRICT
from tideway.session import checkpoint_root
from tideway.sinks.database import AVRO, list_files
from tideway.sources.paths import as_uri

#: Characters of text that go on at once.
CHUNK = 1 << 22
MODES = ("skip", "overwrite", "fail")


def resolve_existing(planned: DataFrame, existing: DataFrame, mode: str, key: str = "output") -> DataFrame:
    """The planned outputs to make, given those that exist: only new ones
    (``skip``), all (``overwrite``), or an error if there are any (``fail``)."""
    if mode not in MODES:
        raise ValueError(f"mode is one of {', '.join(MODES)}")
    if mode == "overwrite":
        return planned
    if mode == "skip":
        return planned.join(existing.select(key), key, "left_anti")
    clash = planned.join(existing.select(key), key, "left_semi").first()
    if clash:
        raise FileExistsError(f"{clash[key]} exists")
    return planned


def _shaped(value: Column, kind: T.DataType, what: str, nullable: bool = True) -> Column:
    """A parsed variant as a value of the schema; an error if it has another shape."""
    found = F.schema_of_variant(value)
    absent = value.isNull() | (found == "VOID")
    wrong = F.raise_error(F.concat(F.lit(f"{what} should be {kind.simpleString()}: "), F.coalesce(value.cast("string"), F.lit("null")))).cast(kind)
    if isinstance(kind, T.StructType):
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        typed = F.struct(*[_shaped(F.try_element_at(fields, F.lit(f.name)), f.dataType, f"{what}.{f.name}", f.nullable).alias(f.name) for f in kind.fields])
        fits = found.startswith("OBJECT")
    elif isinstance(kind, T.ArrayType):
        typed = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item: _shaped(item, kind.elementType, f"{what}[]"))
        fits = found.startswith("ARRAY")
    else:
        typed = F.try_variant_get(value, "$", kind.simpleString())
        text = isinstance(kind, T.StringType)
        fits = typed.isNotNull() & ~found.startswith("OBJECT") & ~found.startswith("ARRAY") & (F.lit(text) | (found != "STRING") | F.lit(isinstance(kind, (T.DateType, T.TimestampType))))
        if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):  # 1.5 is no whole number
            fits = fits & (F.try_variant_get(value, "$", "decimal(38,9)") == typed)
    return F.when(absent, F.lit(None).cast(kind) if nullable else wrong).when(fits, typed).otherwise(wrong)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _place(folder: str) -> str:
    """SQL for the name within the folder of the file that a row was read from."""
    base = unquote(as_uri(folder.rstrip("/"))).partition("://")[2] + "/"
    path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return f"substr({path}, instr({path}, {_text(base)}) + {len(base)})"


def _dealt(files: DataFrame) -> DataFrame:
    """Files (name, length) dealt over tasks by number and size; each is read by one task."""
    count, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    return files.select("name").repartition(max(1, -(-count // 100), -(-size // (128 << 20))))


def _lines(files: DataFrame, folder: str) -> DataFrame:
    """(name, value) of every line that is not blank, and one row without a value for each file."""
    root = as_uri(folder.rstrip("/"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            lines, size = [None], 0
            with io.TextIOWrapper(fs.open_input_stream(f"{base}/{name}", compression=None), "utf-8", newline="\n") as text:
                for line in text:
                    if line.strip():
                        lines.append(line)
                        size += len(line)
                    if size > CHUNK:
                        yield pa.record_batch({"name": pa.array([name] * len(lines)), "value": pa.array(lines, pa.string())})
                        lines, size = [], 0
            yield pa.record_batch({"name": pa.array([name] * len(lines), pa.string()), "value": pa.array(lines, pa.string())})

    return _dealt(files).mapInArrow(read, "name string, value string")


def _parquet_records(files: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """(name, record) of every record, by exact column names, and one row without a record for each file."""
    root, arrow = as_uri(folder.rstrip("/")), to_arrow_type(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            yield pa.record_batch({"name": pa.array([name]), "record": pa.nulls(1, arrow)})
            with pq.ParquetFile(f"{base}/{name}", filesystem=fs) as file:
                for some in file.iter_batches(10_000):
                    columns = [some[f.name].cast(f.type) if f.name in some.schema.names else pa.nulls(len(some), f.type) for f in arrow]
                    yield pa.record_batch({"name": pa.array([name] * len(some), pa.string()), "record": pa.StructArray.from_arrays(columns, fields=list(arrow))})

    return _dealt(files).mapInArrow(read, T.StructType().add("name", "string").add("record", schema))


def _read(spark: SparkSession, files: DataFrame, folder: str, schema: T.StructType, source: str) -> DataFrame:
    """(name, record) of every record of the files, and a row without a record for each; the rows of a file are together."""
    if source == "json":
        return _lines(files, folder).select("name", F.when(F.col("value").isNotNull(), _json_record(schema)).alias("record"))
    if source == "parquet":
        return _parquet_records(files, folder, schema)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.{source}").schema(schema)
    rows = reader.format(AVRO).load(folder) if source == "avro" else reader.options(header=True, mode="FAILFAST", enforceSchema=False).csv(folder)
    names = ", ".join(_text(r["name"]) for r in files.select("name").collect())  # Spark passes over all others when it lists the folder
    records = rows.filter(f"{_place(folder)} IN ({names})").select(F.expr(_place(folder)).alias("name"), F.struct(*[F.col(f"`{c}`") for c in schema.names]).alias("record"))
    return records.unionByName(files.select("name", F.lit(None).cast(schema).alias("record"))).repartition("name").sortWithinPartitions("name")


def _json_record(schema: T.StructType) -> Column:
    """A line of JSON by exact field names; other fields are left out, other shapes are an error."""
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit(",null]")), "array<variant>", STRICT | {"mode": "FAILFAST"})
    record = F.when(F.size(parsed) == 2, parsed[0]).otherwise(F.raise_error(F.concat(F.lit("not one JSON object: "), "value")).cast("variant"))
    return _shaped(record, schema, "record", nullable=False)


def convert_dataset(spark: SparkSession, source_dir: str, out_dir: str, schema: T.StructType, source: str = "json",
                    mode: str = "skip", codec: str = "snappy") -> DataFrame:
    """Convert each ``json`` (lines), ``csv``, ``avro`` or ``parquet`` file below
    ``source_dir`` into one Parquet file at the same place below ``out_dir``;
    returns name and length of the files written.

    ``mode`` says what happens to outputs that exist: ``skip`` leaves them and
    does not read their inputs, ``overwrite`` makes all anew, ``fail`` stops
    before anything is written.  A record that does not fit the schema, or a
    null in a column that must not be null, fails the job.  Files get their
    names when they are complete, so a failed run can be repeated.

    A file is written by one task, which holds one batch of its records.
    """
    end = rf"\.{source}$"
    inputs = list_files(spark, source_dir, f"*.{source}").select("name", "length", F.regexp_replace("name", end, ".parquet").alias("output"))
    existing = list_files(spark, out_dir, "*.parquet").select(F.col("name").alias("output")) if _exists(out_dir) else inputs.limit(0)
    records = _read(spark, resolve_existing(inputs, existing, mode), source_dir, schema, source)
    done = records.select(F.regexp_replace("name", end, ".parquet").alias("output"), "record").mapInArrow(
        _writer(as_uri(out_dir.rstrip("/")), schema, codec), "name string, length long")
    checkpoint_root(spark)
    return done.checkpoint()


def _exists(folder: str) -> bool:
    fs, inner = pafs.FileSystem.from_uri(as_uri(folder.rstrip("/")))
    return fs.get_file_info(inner).type == pafs.FileType.Directory


def _writer(root: str, schema: T.StructType, codec: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the records of each output, which come together, to its file.  A repeated task replaces its files."""
    arrow = pa.schema(list(to_arrow_type(schema)))
    run = uuid.uuid4().hex[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        now, out, attempt = None, None, TaskContext.get().taskAttemptId()

        def temporary(name: str) -> str:
            folder, _, last = f"{base}/{name}".rpartition("/")
            return f"{folder}/.{last}.{run}-{attempt}"

        def close() -> pa.RecordBatch:
            out.close()
            fs.move(temporary(now), f"{base}/{now}")
            return pa.record_batch({"name": pa.array([now]), "length": pa.array([fs.get_file_info(f"{base}/{now}").size], pa.int64())})

        for batch in batches:
            names = batch["output"].dictionary_encode()
            for place, name in enumerate(names.dictionary.to_pylist()):
                if name != now:
                    if out:
                        yield close()
                    now = name
                    fs.create_dir(f"{base}/{name}".rpartition("/")[0], recursive=True)
                    out = pq.ParquetWriter(temporary(name), arrow, filesystem=fs, compression=codec)
                some = batch["record"].filter(pc.and_(pc.equal(names.indices, place), batch["record"].is_valid()))
                if len(some):
                    out.write_batch(pa.RecordBatch.from_struct_array(some).cast(arrow))
        if out:
            yield close()

    return write


def read_converted(files: DataFrame, out_dir: str, schema: T.StructType) -> DataFrame:
    """The records of converted files, each with the name of its file in ``output_path``."""
    return _parquet_records(files, out_dir, schema).filter("record is not null").select(F.col("name").alias("output_path"), "record.*")
