"""Files, tables and messages come through whole; all inputs are made up."""

import bz2
import gzip
import time

import pytest

from tideway.functions.changes import decimal_9
from tideway.operators import messages as msg
from tideway.plans import messaging
from tideway.sinks import compression
from tideway.sinks import database as db


def test_names_with_spaces_and_equal_names_round_trip(spark, tmp_path):
    src, packed, out = (str(tmp_path / d) for d in ("s rc", "packed", "out"))
    bodies = {"a/contact export 1.csv": b"one", "b/contact export 1.csv": b"two", "b/50%20 ü#1.csv": b"three" * 9999}
    for name, body in bodies.items():
        path = tmp_path / "s rc" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
    assert all(r.ok for r in compression.compress_files(db.list_files(spark, src), packed).collect())
    assert all(r.ok for r in compression.decompress_files(db.list_files(spark, packed), out).collect())
    assert {n: (tmp_path / "out" / n).read_bytes() for n in bodies} == bodies


def test_all_members_of_a_file_are_kept(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.gz").write_bytes(gzip.compress(b"first ") + gzip.compress(b"second") + b"\0\0")
    (tmp_path / "in" / "b.bz2").write_bytes(bz2.compress(b"first ") + bz2.compress(b"second"))
    (tmp_path / "in" / "c.gz").write_bytes(gzip.compress(b"first ") + gzip.compress(b"second")[:-9])
    got = {r.file_path[-4:]: r.ok for r in compression.decompress_files(db.list_files(spark, str(tmp_path / "in")), str(tmp_path / "out")).collect()}
    assert got == {"a.gz"[-4:]: True, ".bz2": True, "c.gz": False}
    assert (tmp_path / "out" / "a").read_bytes() == (tmp_path / "out" / "b").read_bytes() == b"first second"


PAYLOADS = ['{"a":1.5,"b":{"c":[1]}}', "{'a':1}", '{"a":1,"a":2}', '{"a":1} tail', '{"a":1},{"b":2}', "[1]", "", "{}", '{"a":', "5", None]


def test_rows_and_dead_letters_split_the_input(spark):
    rows = [(str(n), None, [("a", "new"), ("a", "last")] if n == 7 else [], None if p is None else bytearray(p.encode())) for n, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, attributes array<struct<key:string,value:string>>, data binary")
    good = {r.message_id for r in msg.parse_log_records(df).collect()}
    bad = {r.message_id for r in msg.dead_letters(df).collect()}
    assert good == {"0", "7"} and good | bad == {r[0] for r in rows} and not good & bad
    merged = {r.message_id: r for r in msg.merge_attributes(df, ["a"]).collect()}
    assert merged["0"].document == '{"a":1.5,"b":{"c":[1]}}' and merged["0"].a == "1.5"
    assert merged["7"].document == '{"a":"last"}' and merged["2"].error_message


def test_tables_load_after_those_they_need():
    links = [("orders", "customer"), ("customer", "nation"), ("nation", "region"), ("a", "b"), ("b", "a"), ("a", "a")]
    order = db.load_order(["customer", "nation", "orders", "region", "a", "b"], links)
    assert sorted(order) == ["a", "b", "customer", "nation", "orders", "region"]
    assert order.index("region") < order.index("nation") < order.index("customer") < order.index("orders")


def test_restore_keeps_repeated_rows_and_refuses_repeated_keys(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, "x"), (1, 1, "y"), (1, 1, "y")], "k int, n int, v string")
    links = spark.createDataFrame([], "table_name string, linked_table string, link_kind string")
    db.export_database(spark, {"lines": lines}, str(tmp_path / "export"), links, ["lines"])
    db.import_database(spark, str(tmp_path / "export"), str(tmp_path / "back"), links, {})
    assert sorted(spark.read.parquet(str(tmp_path / "back/lines")).collect()) == sorted(lines.collect())
    with pytest.raises(ValueError, match="repeats"):
        db.import_database(spark, str(tmp_path / "export"), str(tmp_path / "again"), links, {"lines": ["k", "n"]})


def test_large_balances_and_future_snapshots(spark, sf001):
    df = spark.createDataFrame([("12345678901234567890123456789.0000000005",)], "t string")
    assert str(df.select(decimal_9("t").alias("d")).first().d) == "12345678901234567890123456789.000000001"
    with pytest.raises(ValueError, match="future"):
        messaging.snapshot_export_csv(spark, sf001, as_of_ms=int(time.time() * 1000) + 10**9)
