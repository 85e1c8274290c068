"""Landed-file, wide-column, entity and catalog operators."""

import json
import os

import regex
from tideway.operators import  entities, wide


def test_wide_rows_sorted_and_mutations_chunked(spark):
    cells = [("m", b"q", 5, b"x"), ("a", b"z", 1, b""), ("m", b"q", 9, b"y"), ("m", b"\x00", 1, b"v")]
    df = spark.createDataFrame(
        [(b"r1", [dict(zip(("family", "qualifier", "timestamp", "value"), c)) for c in cells]), (b"r2", [])],
        "row_key BINARY, cells ARRAY<STRUCT<family: STRING, qualifier: BINARY, timestamp: BIGINT, value: BINARY>>")
    out = {r.row_key: r for r in wide.export_rows(df).collect()}
    order = [(c.family, bytes(c.qualifier), c.timestamp) for c in out[b"r1"].cells]
    assert order == [("a", b"z", 1), ("m", b"\x00", 1), ("m", b"q", 9), ("m", b"q", 5)]
    assert out[b"r2"].cell_count == 0
    muts = wide.to_mutations(df, chunk=3).collect()
    assert sorted((m.position, m.chunk) for m in muts) == [(0, 0), (1, 0), (2, 0), (3, 1)]


def test_entity_shape_recursive():
    props = {"b": {"arrayValue": {"values": [{"integerValue": "1"}, {"stringValue": "x"}, {"integerValue": "2"}]}},
             "a": {"entityValue": {"properties": {"z": {"nullValue": None}, "y": {"booleanValue": True}}}},
             "c": {"arrayValue": {}}}
    shape = entities.property_shape(__import__("pandas").Series([json.dumps(props)]))[0]
    assert shape == "{a:{y:boolean,z:null},b:array<integer|string>,c:array<>}"


def test_duplicate_keys_quarantined_entirely(spark):
    ddl = "key STRUCT<project_id: STRING, namespace: STRING, path: ARRAY<STRUCT<kind: STRING, id: BIGINT, name: STRING>>>, properties STRING"

    def k(i):
        return ("p", "", [("K", i, None)])

    df = spark.createDataFrame([(k(1), "{}"), (k(1), "{}"), (k(2), "{}"), (("q", "", [("K", 2, None)]), "{}"),
                                (k(3), "{}")], ddl)
    unique, repeated = entities.quarantine_duplicates(df)
    assert [r.key.path[0].id for r in unique.collect()] == [3]
    assert sorted(r.rows for r in repeated.collect()) == [2, 2]
