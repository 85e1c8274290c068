"""File sinks: write, read back and compare with the source."""

import json
import os

from pyspark.sql import functions as F
from tideway.sinks import files as sinks
from tideway.sources.tables import read_table


def test_time_partitioned_round_trip(spark, sf001, scratch):
    events = read_table(spark, sf001, "change_events").select("uuid", "source_timestamp")
    counts = {r.directory: r.rows for r in sinks.write_time_partitioned(events, "source_timestamp", scratch).collect()}
    back = spark.read.parquet(scratch)
    assert back.count() == events.count()
    for d, n in counts.items():
        y, m, day = (int(p.split("=")[1]) for p in d.split("/"))
        assert back.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == day)).count() == n
        folder = os.path.join(scratch, d)
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_quoted_csv_with_sidecar(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", b"\x00\x01", [1, 2]), (2, None, None, None)],
                               "id INT, s STRING, b BINARY, xs ARRAY<INT>").union(spark.sql("SELECT 3, '', X'', array(CAST(NULL AS INT))")).union(
        spark.createDataFrame([(4, 'say "hi"', None, None)], "id INT, s STRING, b BINARY, xs ARRAY<INT>"))
    side = os.path.join(scratch, "types.json")
    sinks.write_quoted_csv(df, os.path.join(scratch, "csv"), side)
    text = "".join(open(os.path.join(scratch, "csv", f)).read()
                   for f in sorted(os.listdir(os.path.join(scratch, "csv"))) if f.endswith(".txt"))
    assert sorted(text.splitlines()) == ['"1","a,b","AAE=","[1,2]"', '"2",,,', '"3","","","[null]"', '"4","say ""hi""",,']
    assert json.load(open(side)) == {"id": "int", "s": "string", "b": "binary", "xs": "array<int>"}


def test_windowed_folders(spark, scratch):
    df = spark.createDataFrame([("x", "2026-09-01 10:03:00"), ("y", "2026-09-01 10:05:00")], "k STRING, t STRING") \
        .withColumn("t", F.col("t").cast("timestamp"))
    sinks.write_windowed(df, "t", scratch)
    back = {r.k: (r.h, r["min"]) for r in spark.read.json(scratch).collect()}
    assert back == {"x": (10, 5), "y": (10, 10)}


def test_snapshot_files_hold_the_rows_of_each_table(spark, sf001, scratch):
    from tideway.plans.messaging import snapshot_export_csv

    rows = snapshot_export_csv(spark, sf001, out_dir=scratch)
    types = json.load(open(f"{scratch}/columns.json"))
    assert list(types) == rows.columns and types["unit_price"] == "double"
    for r in rows.groupBy("table_name").count().collect():
        back = spark.read.schema(", ".join(f"{n} {t}" for n, t in types.items())).option("escape", '"').csv(f"{scratch}/tables/table_name={r.table_name}")
        assert sorted(map(str, back.collect())) == sorted(map(str, rows.filter(F.col("table_name") == r.table_name).collect()))
