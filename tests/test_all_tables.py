import json
import os

import pytest
from pyspark.sql import functions as F

from tideway.plans import changes
from tideway.sources.tables import read_table
from tideway.streaming import tables


def plain(value):
    """A value by what it says: numbers by value, lists and objects parsed."""
    try:
        return json.dumps(json.loads(value), sort_keys=True)
    except ValueError:
        return value


def rows(frame):
    return sorted((r.object, r.row_key, r.column_name, plain(r.value)) for r in frame.collect())


def change(uuid, second, payload, table="shop_pets", deleted=False, keys=("id",)):
    meta = {"database": "d", "schema": "shop", "table": table, "change_type": "INSERT", "is_deleted": deleted, "primary_keys": list(keys),
            "log_file": "a", "log_position": second, "scn": None, "ssn": None, "rs_id": None, "tx_id": None, "row_id": None}
    return json.dumps({"uuid": uuid, "object": table, "payload": payload, "read_method": "mysql-cdc-binlog", "source_metadata": meta,
                       "read_timestamp": f"2026-09-01T00:01:{second:02d}Z", "source_timestamp": f"2026-09-01T00:00:{second:02d}Z"})


@pytest.fixture()
def frame(spark, sf001):
    schema = read_table(spark, sf001, "change_events").schema
    return lambda *lines: spark.createDataFrame([(line,) for line in lines], "line string").select(F.from_json("line", schema).alias("e")).select("e.*")


def test_batches_widen_tables_and_keep_deletes(spark, frame, scratch):
    tables.apply_batch(frame(change("1", 5, '{"id": 1, "Name": "Ada", "legs": 4}'), change("2", 6, '{"id": 2, "Name": " b "}'),
                             change("3", 9, '{"id": 3}', deleted=True), change("4", 1, '{"note": "x"}', table="shop_notes", keys=())), 0, scratch)
    tables.apply_batch(frame(change("5", 7, '{"id": 1, "name": "eve", "tags": ["a", {"b": 1.50}], "legs": null}'),
                             change("6", 4, '{"id": 2, "Name": "too old"}'), change("7", 8, '{"id": 3, "Name": "deleted later"}'),
                             change("8", 8, '{"id": 1, "Name": "cut sh'), change("9", 8, "{'id': 1}"), change("10", 8, None)), 1, scratch)
    assert rows(tables.replica_values(spark, scratch)) == sorted([
        ("shop_pets", "1", "id", "1"), ("shop_pets", "1", "name", "eve"), ("shop_pets", "1", "tags", '["a", {"b": 1.5}]'),
        ("shop_pets", "2", "id", "2"), ("shop_pets", "2", "Name", " b ")])
    # "Name" and "name" are one name to a warehouse, so the second gets a column of its own.
    assert set(tables.read_replica(spark, scratch, "shop_pets").columns) == {"_row_key", "id", "Name", "legs", "name_2", "tags"}
    assert tables.read_log(spark, scratch, "shop_pets").count() == 6
    assert tables.read_log(spark, scratch, "shop_notes").select("note", "_uuid").collect() == [("x", "4")]
    retried = [json.loads(r.value)["message"]["uuid"] for r in spark.read.text(f"{scratch}/retry").collect()]
    assert sorted(retried) == ["10", "8", "9"]


def test_a_batch_rewrites_only_parts_it_touches_and_applies_once(spark, frame, scratch):
    tables.apply_batch(frame(*[change(str(i), 1, f'{{"id": {i}}}') for i in range(200)]), 0, scratch)
    before = tables.last_commit(spark, scratch)
    one = frame(change("new", 2, '{"id": 7, "x": 1}'))
    tables.apply_batch(one, 1, scratch)
    after = tables.last_commit(spark, scratch)
    assert len(after.parts["shop_pets"]) > 40 and sum(v == 1 for v in after.parts["shop_pets"].values()) == 1
    assert set(before.parts["shop_pets"].values()) == {0}
    tables.apply_batch(one, 1, scratch)
    assert tables.last_commit(spark, scratch) == after
    assert tables.read_replica(spark, scratch, "shop_pets").count() == 200 and tables.read_log(spark, scratch, "shop_pets").count() == 201


def test_rows_of_one_large_file_are_dealt_over_the_tasks(spark, frame, scratch, monkeypatch):
    sizes = []
    monkeypatch.setattr(tables, "_divert", lambda failed, *_: sizes.extend(failed.rdd.glom().map(len).collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.apply_batch(frame(*[change(str(i), 1, f'{{"id": {i}') for i in range(200)]).coalesce(1), 0, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 200 and max(sizes) < 100


def test_a_larger_batch_is_dealt_over_more_tasks(spark, frame, scratch, monkeypatch):
    sizes = []
    monkeypatch.setattr(tables, "ROWS", 5)
    monkeypatch.setattr(tables, "_divert", lambda failed, *_: sizes.extend(failed.rdd.glom().map(len).collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.apply_batch(frame(*[change(str(i), 1, f'{{"id": {i}') for i in range(200)]), 0, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 200 and max(sizes) < 20


def test_an_interrupted_batch_is_not_seen_and_is_applied_when_repeated(spark, frame, scratch, monkeypatch):
    tables.apply_batch(frame(change("1", 1, '{"id": 1, "v": "old"}')), 0, scratch)
    second = frame(change("2", 2, '{"id": 1, "v": "new"}'), change("3", 2, '{"id": 2}'))
    with monkeypatch.context() as m:
        m.setattr(tables, "asdict", lambda state: 1 / 0)  # everything is written but the commit
        with pytest.raises(ZeroDivisionError):
            tables.apply_batch(second, 1, scratch)
    assert rows(tables.replica_values(spark, scratch)) == [("shop_pets", "1", "id", "1"), ("shop_pets", "1", "v", "old")]
    assert tables.read_log(spark, scratch, "shop_pets").count() == 1
    tables.apply_batch(second, 1, scratch)
    assert rows(tables.replica_values(spark, scratch)) == [("shop_pets", "1", "id", "1"), ("shop_pets", "1", "v", "new"), ("shop_pets", "2", "id", "2")]
    assert tables.read_log(spark, scratch, "shop_pets").count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_stream_stopped_between_two_drops_equals_the_plain_statement(spark, data_root, duck_views, scratch, folder):
    source = f"{data_root}/{folder}"
    landed = f"{scratch}/tables/change_events.parquet"
    events = read_table(spark, source, "change_events")
    drop = F.crc32("uuid") % 3
    events.filter(drop == 0).coalesce(2).write.parquet(landed)
    first = changes.replicate_all_tables(spark, f"{scratch}/tables", f"{scratch}/state").count()
    events.filter(drop > 0).coalesce(2).write.mode("append").parquet(landed)
    got = changes.replicate_all_tables(spark, f"{scratch}/tables", f"{scratch}/state")
    with open(os.path.join(os.path.dirname(changes.__file__), "all_replicas.sql"), encoding="utf-8") as f:
        want = duck_views(source).execute(f.read()).fetchall()
    assert 0 < first < len(want)
    assert rows(got) == sorted((a, b, c, plain(d)) for a, b, c, d in want)
    assert tables.last_commit(spark, f"{scratch}/state").batch == 1


def test_every_failed_event_is_applied_or_severe_in_the_end(spark, frame, scratch):
    """One event is mended by hand, as an operator would; the other stays broken, as does a line that holds no event."""
    frame(change("1", 1, '{"id": 1'), change("2", 1, '{"id": 2'), change("3", 1, '{"id": 3}')).coalesce(1).write.parquet(f"{scratch}/tables/change_events.parquet")

    def run():
        return rows(changes.replicate_all_tables(spark, f"{scratch}/tables", f"{scratch}/state"))

    def failed(folder):
        return [r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/state/{folder}").collect()]

    assert run() == [("shop_pets", "3", "id", "3")]
    mended = next(line for line in failed("retry") if '"uuid":"1"' in line).replace('{\\"id\\": 1', '{\\"id\\": 1}')
    os.makedirs(f"{scratch}/state/retry/by-hand")
    with open(f"{scratch}/state/retry/by-hand/lines.txt", "w", encoding="utf-8") as f:
        f.write(f"{mended}\nno event\n")
    for _ in range(5):
        got = run()
    assert got == [("shop_pets", "1", "id", "1"), ("shop_pets", "3", "id", "3")]
    severe = [json.loads(line)["message"] for line in failed("severe")]
    assert sorted((m["uuid"] or "", m["payload"], m["retries"]) for m in severe) == [("", "no event", 3), ("1", '{"id": 1', 3), ("2", '{"id": 2', 3)]
    assert tables.read_log(spark, f"{scratch}/state", "shop_pets").count() == 2
