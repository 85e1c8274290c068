"""Bulk file compression and decompression, one output per input file.

A frame of paths is processed by ``mapInPandas``: each executor streams its
files in chunks (no file passes through the driver or is loaded whole),
writes through a temporary name and renames on success.  Every input yields
a status row; failures never stop the job.
"""

from __future__ import annotations

import bz2
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.sources.paths import as_uri

CHUNK = 8 << 20
SUFFIX = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate"}
CODEC_OF_SUFFIX = {v: k for k, v in SUFFIX.items()}
STATUS = "file_path STRING, output_name STRING, ok BOOLEAN, error STRING"


def _fs(path: str):
    return pafs.FileSystem.from_uri(as_uri(path))


def _compressor(codec: str):
    if codec == "gzip":
        return zlib.compressobj(9, zlib.DEFLATED, 31)
    if codec == "bzip2":
        return bz2.BZ2Compressor()
    if codec == "deflate":
        return zlib.compressobj(9, zlib.DEFLATED, 15)
    raise ValueError(f"unknown codec {codec}")


class _Members:
    """Decompresses all members of a file, one after the other."""

    MAKE = {"gzip": lambda: zlib.decompressobj(31), "bzip2": bz2.BZ2Decompressor, "deflate": lambda: zlib.decompressobj(15)}

    def __init__(self, codec: str):
        self.make = self.MAKE[codec]
        self.now = self.make()

    def add(self, block: bytes) -> bytes:
        out = []
        while block:
            if self.now.eof:
                block = block.lstrip(b"\0")  # padding between members
                if not block:
                    break
                self.now = self.make()
            out.append(self.now.decompress(block))
            block = self.now.unused_data
        return b"".join(out)

    def end(self) -> bytes:
        if not self.now.eof:
            raise ValueError("compressed stream is truncated")
        return b""


def _stream(src: str, dst: str, transform, finish) -> None:
    fs_in, path_in = _fs(src)
    fs_out, path_out = _fs(dst)
    fs_out.create_dir(path_out.rpartition("/")[0], recursive=True)
    tmp = f"{path_out}.{uuid.uuid4().hex}.tmp"  # a repeated task writes a file of its own
    with fs_in.open_input_stream(path_in, compression=None) as inp, fs_out.open_output_stream(tmp, compression=None) as out:
        while True:
            block = inp.read(CHUNK)
            if not block:
                break
            out.write(transform(block))
        out.write(finish())
    fs_out.move(tmp, path_out)


def _compress_batches(out_dir: str, codec: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, name in zip(pdf["path"], pdf["name"]):
                name += SUFFIX[codec]
                try:
                    comp = _compressor(codec)
                    _stream(path, f"{out_dir}/{quote(name)}", comp.compress, comp.flush)
                    rows.append((path, name, True, None))
                except Exception as exc:
                    rows.append((path, name, False, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_path", "output_name", "ok", "error"])
    return run


def _decompress_batches(out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, name in zip(pdf["path"], pdf["name"]):
                stem, dot, ext = name.rpartition(".")
                codec = CODEC_OF_SUFFIX.get(dot + ext)
                if codec is None:
                    rows.append((path, None, False, f"unknown compression extension: {name}"))
                    continue
                try:
                    members = _Members(codec)
                    _stream(path, f"{out_dir}/{quote(stem)}", members.add, members.end)
                    rows.append((path, stem, True, None))
                except Exception as exc:
                    rows.append((path, stem, False, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_path", "output_name", "ok", "error"])
    return run


def compress_files(paths: DataFrame, out_dir: str, codec: str = "gzip", failures: str | None = None) -> DataFrame:
    """Compresses every file of ``paths`` (``path``, and ``name`` within its
    folder) to the same name below ``out_dir`` plus the codec's extension;
    failed files are also written to ``failures`` as ``Filename,Error``."""
    status = paths.select("path", "name").mapInPandas(_compress_batches(as_uri(out_dir.rstrip("/")), codec), STATUS)
    if failures:
        status = status.cache()
        status.where(~F.col("ok")).select(F.col("file_path").alias("Filename"), F.col("error").alias("Error")) \
            .coalesce(1).write.mode("overwrite").option("header", "true").csv(failures)
    return status


def decompress_files(paths: DataFrame, out_dir: str) -> DataFrame:
    """Decompresses every file by its extension; unknown extensions and
    malformed content are reported with ``ok`` false, not raised."""
    return paths.select("path", "name").mapInPandas(_decompress_batches(as_uri(out_dir.rstrip("/"))), STATUS)
