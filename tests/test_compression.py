"""Compression round trip and failure reporting on made-up files."""

import gzip
import os

from tideway.sinks import compression
from tideway.sinks.database import list_files


def test_round_trip_and_reports(spark, tmp_path):
    src, packed, out = tmp_path / "src", tmp_path / "packed", tmp_path / "out"
    for d in (src, packed, out):
        d.mkdir()
    body = ("line one\nzwei ü\n" * 1000).encode()
    (src / "a.log").write_bytes(body)
    (src / "empty.log").write_bytes(b"")
    status = compression.compress_files(list_files(spark, str(src)), str(packed), "gzip",
                                        failures=str(tmp_path / "failures")).collect()
    assert all(r.ok for r in status) and len(status) == 2
    assert gzip.decompress((packed / "a.log.gz").read_bytes()) == body
    (packed / "fake.gz").write_bytes(b"not compressed")
    (packed / "notes.txt").write_bytes(b"x")
    got = {os.path.basename(r.file_path): r for r in
           compression.decompress_files(list_files(spark, str(packed)), str(out)).collect()}
    assert got["a.log.gz"].ok and (out / "a.log").read_bytes() == body
    assert got["empty.log.gz"].ok and (out / "empty.log").read_bytes() == b""
    assert not got["fake.gz"].ok and got["fake.gz"].error
    assert not got["notes.txt"].ok and got["notes.txt"].output_name is None
