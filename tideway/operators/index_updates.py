"""What a search index must be told after a table has changed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _member(name: str) -> Column:
    """One field of the row ``new`` as a member of a JSON object, null included."""
    text = F.to_json(F.struct(F.col("new")[name].alias(name)), {"ignoreNullFields": "false"})
    return F.substring(text, F.lit(2), F.length(text) - 2)


def document_changes(indexed: DataFrame, current: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Partial updates and deletes that turn an index of one table state into that of another.

    Returns (doc_id, action, fields, document) for each document that differs.
    ``action`` is ``delete`` for keys that are gone, else ``update``; an update
    lists the fields whose values differ and holds these as a JSON object.  A
    missing document counts as one whose fields are all null.  Keys are unique
    and not null on both sides.
    """
    old = indexed.select(F.col(key).alias("id"), F.struct(*fields).alias("old"))
    new = current.select(F.col(key).alias("id"), F.struct(*fields).alias("new"))
    differs = {c: ~F.col("old")[c].eqNullSafe(F.col("new")[c]) for c in sorted(fields)}
    gone = F.col("new").isNull()
    names = F.array_compact(F.array(*[F.when(~gone & d, F.lit(c)) for c, d in differs.items()]))
    members = F.array_compact(F.array(*[F.when(d, _member(c)) for c, d in differs.items()]))
    return old.join(new, "id", "full_outer").select(
        F.col("id").cast("string").alias("doc_id"), F.when(gone, "delete").otherwise("update").alias("action"), names.alias("fields"),
        F.when(~gone, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))).alias("document"),
    ).filter((F.col("action") == "delete") | (F.size("fields") > 0))


def bulk_requests(changes: DataFrame, documents: int = 1000, size: int = 5 << 20) -> DataFrame:
    """The changes packed into bulk requests: (body, documents).

    A request is closed before it would exceed ``documents`` documents or
    ``size`` bytes; only a single document may be larger.  An update creates
    the document if it is missing.
    """
    about = F.to_json(F.create_map("action", F.struct(F.col("doc_id").alias("_id"))))
    update = F.concat(F.lit('\n{"doc":'), "document", F.lit(',"doc_as_upsert":true}'))
    lines = changes.select(F.concat(about, F.when(F.col("action") == "update", update).otherwise(""), F.lit("\n")).alias("line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def request() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(["".join(held)]), pa.array([len(held)], pa.int64())], ["body", "documents"])

        held, length = [], 0
        for batch in batches:
            for line in batch.column(0).to_pylist():
                more = len(line.encode())
                if held and (len(held) == documents or length + more > size):
                    yield request()
                    held, length = [], 0
                held.append(line)
                length += more
        if held:
            yield request()

    return lines.mapInArrow(pack, "body string, documents long")
