"""Text files in folders that each row names, such as one folder for each minute."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.sources.paths import as_uri


def write_lines(rows: DataFrame, folder: Column | str, line: Column | str, out_dir: str) -> DataFrame:
    """Write one line for each row into its folder below ``out_dir``; returns (path, lines) of every file.

    Rows are dealt by ranges of folder and line, so a busy folder is written
    by several tasks, each with a file of its own.  A file gets its name when
    it is complete, and a repeated task replaces its own file.  Rows without a
    folder land in ``out_dir`` itself; null lines are empty lines.
    """
    run = uuid.uuid4().hex[:12]
    root = as_uri(out_dir.rstrip("/"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        task = TaskContext.get()
        name = f"part-{run}-{task.partitionId():05d}.txt"
        now = out = None
        count = 0

        def close() -> pa.RecordBatch:
            out.close()
            fs.move(f"{base}/{now}{name}.{task.taskAttemptId()}", f"{base}/{now}{name}")
            return pa.RecordBatch.from_arrays([pa.array([f"{now}{name}"]), pa.array([count], pa.int64())], ["path", "lines"])

        for batch in batches:
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if place != now:
                    if out:
                        yield close()
                    now, count = place, 0
                    fs.create_dir(f"{base}/{now}", recursive=True)
                    out = fs.open_output_stream(f"{base}/{now}{name}.{task.taskAttemptId()}")
                out.write(text.encode() + b"\n")
                count += 1
        if out:
            yield close()

    place = F.col(folder) if isinstance(folder, str) else folder
    text = F.col(line) if isinstance(line, str) else line
    lines = rows.select(F.coalesce(F.concat(F.rtrim(place, F.lit("/")), F.lit("/")), F.lit("")).alias("folder"),
                        F.coalesce(text, F.lit("")).alias("line"))
    dealt = lines.repartitionByRange("folder", F.xxhash64("line")).sortWithinPartitions("folder")
    return dealt.mapInArrow(write, "path string, lines long").checkpoint()
