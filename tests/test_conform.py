import datetime as dt
import os
from decimal import Decimal

import pytest

from tideway.operators.conform import TargetColumn, conform
from tideway.sinks import database


def one(spark, value, source, target):
    return conform(spark.createDataFrame([(value,)], f"X {source}"), [TargetColumn("x", target)]).first()[0]


@pytest.mark.parametrize("value, source, target, want", [
    (1 << 62, "bigint", "string", str(1 << 62)), (7, "int", "bigint", 7), (7.0, "double", "int", 7), (None, "string", "int", None), ("12", "string", "bigint", 12),
    (Decimal("1.50"), "decimal(9,2)", "decimal(12,1)", Decimal("1.5")), ("-0.25", "string", "decimal(5,2)", Decimal("-0.25")), (b"\xff\0", "binary", "string", "/wA="),
    ("/wA=", "string", "binary", b"\xff\0"), ("2026-09-01", "string", "date", dt.date(2026, 9, 1)), (dt.date(2026, 9, 1), "date", "timestamp", dt.datetime(2026, 9, 1)),
    (["1", None], "array<string>", "array<bigint>", [1, None]), (True, "boolean", "string", "true"), (0.5, "float", "double", 0.5),
    (("5", None), "struct<A:string,b:int>", "struct<a:int,b:string,c:date>", (5, None, None)), (None, "struct<a:int>", "struct<a:bigint>", None)])
def test_values_keep_their_meaning(spark, value, source, target, want):
    assert one(spark, value, source, target) == want


@pytest.mark.parametrize("value, source, target", [
    (1.5, "double", "int"), (1 << 40, "bigint", "int"), ("1x", "string", "int"), ("", "string", "date"), ("1.239", "string", "decimal(5,2)"),
    (Decimal("1.23"), "decimal(9,2)", "decimal(9,1)"), ((1 << 53) + 1, "bigint", "double"), (dt.datetime(2026, 9, 1, 5), "timestamp", "date"), (["1", "b"], "array<string>", "array<int>")])
def test_values_that_do_not_convert_fail(spark, value, source, target):
    with pytest.raises(Exception, match="does not convert to"):
        one(spark, value, source, target)


@pytest.mark.parametrize("source, target, message", [
    ("a int, b int", [("a", "int")], "no column to write for b"), ("a int", [("a", "array<int>")], "can't convert"),
    ("a int, h int", [("a", "int"), ("h", "int", True)], "no column to write for h"), ("a struct<x:int,y:int>", [("a", "struct<x:int>")], "a.y")])
def test_schemas_that_do_not_fit_fail_before_a_row_is_read(spark, source, target, message):
    with pytest.raises(ValueError, match=message):
        conform(spark.createDataFrame([], source), [TargetColumn(*c) for c in target])


def test_restore_keeps_repeats_and_writes_nothing_after_a_failure(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, Name string")
    links = spark.createDataFrame([], "table_name string, linked_table string, link_kind string")
    database.export_database(spark, {"t": rows}, f"{scratch}/export", links, ["t"])
    target = [TargetColumn("id", "string"), TargetColumn("name", "string"), TargetColumn("note", "int"), TargetColumn("made", "int", True)]
    restored = database.restore_table(spark, f"{scratch}/export", "t", target, f"{scratch}/restored")
    assert sorted(map(tuple, restored.collect()), key=str) == [("1", "a", None), ("1", "a", None), ("2", None, None)]
    with pytest.raises(ValueError, match="for Name"):
        database.restore_table(spark, f"{scratch}/export", "t", target[:1], f"{scratch}/missing")
    assert not os.path.exists(f"{scratch}/missing")
    victim = next(f for f in os.listdir(f"{scratch}/export/t") if f.endswith(".avro"))
    with open(f"{scratch}/export/t/{victim}", "ab") as f:
        f.write(b"made-up bytes at the end, for the test")
    with pytest.raises(ValueError, match="checksum"):
        database.restore_table(spark, f"{scratch}/export", "t", target, f"{scratch}/missing")
    assert not os.path.exists(f"{scratch}/missing")
