"""Tables written as example records for training: one record a row, each with
its length and checksums, in one folder for each part of a split.

A record is a protobuf message that maps the names of features to lists of
64-bit whole numbers, of floats or of bytes.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.session import checkpoint_root
from tideway.sources.paths import as_uri

#: CRC-32C of every byte, from its polynomial in reversed bit order.
POLYNOMIAL = 0x82F63B78


def _crc_table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ (np.uint32(POLYNOMIAL) * (crc & 1))
    return crc


TABLE = _crc_table()


def checksums(messages: list[bytes]) -> np.ndarray:
    """CRC-32C of each message in the masked form that record files use, byte by byte for all messages at once."""
    sizes = np.array([len(m) for m in messages], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    data = np.frombuffer(b"".join(messages), dtype=np.uint8)
    starts = (np.cumsum(sizes) - sizes)[order]
    crc, falling = np.full(len(messages), 0xFFFFFFFF, dtype=np.uint32), np.sort(-sizes)
    for i in range(int(sizes.max(initial=0))):
        some = np.searchsorted(falling, -i, side="left")  # messages longer than i
        crc[:some] = TABLE[(crc[:some] ^ data[starts[:some] + i]) & 255] ^ (crc[:some] >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    out = np.empty_like(crc)
    out[order] = ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
    return out


def _number(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _part(number: int, data: bytes) -> bytes:
    """A field of a message that holds bytes."""
    return _number(number << 3 | 2) + _number(len(data)) + data


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    """One record from its features: kind (``bytes``, ``float`` or ``int``) and values of each."""
    out = []
    for name, (kind, values) in features.items():
        if kind == "bytes":
            number, held = 1, b"".join(_part(1, v) for v in values)
        elif kind == "float":
            number, held = 2, _part(1, struct.pack(f"<{len(values)}f", *values))
        else:
            number, held = 3, _part(1, b"".join(map(_number, values)))
        out.append(_part(1, _part(1, name.encode()) + _part(2, _part(number, held))))
    return _part(1, b"".join(out))


def feature_kind(kind: T.DataType) -> str | None:
    """``int``, ``float`` or ``bytes``; None for types that can't be a feature."""
    if isinstance(kind, T.ArrayType):
        return None if isinstance(kind.elementType, T.ArrayType) else feature_kind(kind.elementType)
    if isinstance(kind, (T.IntegralType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
        return "int"
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return "float"
    return "bytes" if isinstance(kind, (T.StringType, T.DateType, T.DecimalType, T.BinaryType)) else None


def feature(value: Column, kind: T.DataType) -> Column:
    """The value as a list of its feature kind: instants are microseconds since 1970, dates and decimals text."""
    if isinstance(kind, T.ArrayType):
        return F.transform(F.array_compact(value), lambda item: feature(item, kind.elementType)[0])
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(value.cast("timestamp"))
    target = {"int": "bigint", "float": "float", "bytes": "binary"}[feature_kind(kind)]
    value = value.cast("string") if isinstance(kind, (T.DateType, T.DecimalType)) else value
    return F.array(value.cast(target))


def write_examples(rows: DataFrame, split: str, out_dir: str) -> DataFrame:
    """Write each row as a record below the folder that column ``split`` names; returns (path, records) of each file.

    All other columns are features; nulls are left out.  Every task writes its
    rows as they are, one file for each part, so nothing is shuffled.  A file
    gets its name when it is complete, and a repeated task replaces its own.
    """
    fields = [f for f in rows.schema.fields if f.name != split]
    odd = [f.name for f in fields if feature_kind(f.dataType) is None]
    if odd:
        raise TypeError(f"columns that can't be features: {', '.join(odd)}")
    kinds = {f.name: feature_kind(f.dataType) for f in fields}
    lists = rows.select(F.col(f"`{split}`").alias("_part"), *[F.when(F.col(f"`{f.name}`").isNotNull(), feature(F.col(f"`{f.name}`"), f.dataType)).alias(f"f{i}")
                                                             for i, f in enumerate(fields)])
    root, run = as_uri(out_dir.rstrip("/")), uuid.uuid4().hex[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        task = TaskContext.get()
        name = f"part-{run}-{task.partitionId():05d}.tfrecord"
        files: dict[str, list] = {}
        for batch in batches:
            parts, columns = batch.column(0).to_pylist(), [c.to_pylist() for c in batch.columns[1:]]
            records = [encode_example({n: (k, v) for (n, k), v in zip(kinds.items(), values) if v is not None}) for values in zip(*columns)]
            sizes = [struct.pack("<Q", len(r)) for r in records]
            for part, size, record, a, b in zip(parts, sizes, records, checksums(sizes).tolist(), checksums(records).tolist()):
                if part not in files:
                    fs.create_dir(f"{base}/{part}", recursive=True)
                    files[part] = [fs.open_output_stream(f"{base}/{part}/.{name}.{task.taskAttemptId()}"), 0]
                files[part][0].write(size + struct.pack("<I", a) + record + struct.pack("<I", b))
                files[part][1] += 1
        for part, (out, _) in files.items():
            out.close()
            fs.move(f"{base}/{part}/.{name}.{task.taskAttemptId()}", f"{base}/{part}/{name}")
        yield pa.record_batch({"path": pa.array([f"{part}/{name}" for part in files], pa.string()), "records": pa.array([n for _, n in files.values()], pa.int64())})

    checkpoint_root(rows.sparkSession)
    return lists.mapInArrow(write, "path string, records long").checkpoint()
