"""Message, broker and user-function operators on hand-built rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tideway.operators import messages as msg
from tideway.operators.udf import try_map_text

DDL = "message_id STRING, publish_time TIMESTAMP, attributes ARRAY<STRUCT<key: STRING, value: STRING>>, data BINARY"
T = dt.datetime(2026, 9, 1, 12, 0, 0)


def make(spark, rows):
    return spark.createDataFrame(
        [(mid, T, [{"key": k, "value": v} for k, v in attrs], data) for mid, attrs, data in rows], DDL)


def sample(spark):
    # made-up payloads for the test, including an invalid UTF-8 byte sequence
    return make(spark, [
        ("m1", [("event_type", "log"), ("tenant", "a")], json.dumps({"severity": "INFO", "tenant": "p"}).encode()),
        ("m2", [("event_type", "Log"), ("event_type", "audit")], b'{"severity": "DEBUG"}'),
        ("m3", [], b""),
        ("m4", [("tenant", "x"), ("tenant", "y")], b"plain text line"),
        ("m5", [("event_type", "audit")], b"\xff\xfe\x00bad"),
        ("m6", [("event_type", "logs")], b"[1, 2]"),
        ("m7", [], b'{"a": 1, "b'),
    ])


def test_filter_by_attribute_first_occurrence_and_full_match(spark):
    df = sample(spark)
    kept = {r.message_id for r in msg.filter_by_attribute(df, "event_type", "log|audit").collect()}
    assert kept == {"m1", "m5"}
    assert {r.message_id for r in msg.filter_by_attribute(df, "event_type", None).collect()} == {"m3", "m4", "m7"}
    assert msg.filter_by_attribute(df, None, "x").count() == 7


def test_parse_and_dead_letters_partition_the_input(spark):
    df = sample(spark)
    ok = {r.message_id for r in msg.parse_log_records(df).collect()}
    dead = {r.message_id: r for r in msg.dead_letters(df).collect()}
    assert ok == {"m1", "m2"}
    assert set(dead) == {"m3", "m4", "m5", "m6", "m7"}
    assert dead["m5"].payload_bytes == b"\xff\xfe\x00bad" and "�" in dead["m5"].payload_string
    assert all(r.error_message for r in dead.values())


def test_merge_attributes_attribute_wins_last_repeat_wins(spark):
    df = sample(spark)
    out = {r.message_id: r for r in msg.merge_attributes(df, ["tenant", "severity"]).collect()}
    assert out["m1"].tenant == "a" and out["m1"].severity == "INFO"
    assert out["m3"].error_message is None and out["m3"].tenant is None
    assert out["m4"].error_message is not None
    assert json.loads(out["m1"].document)["tenant"] == "a"


def test_log_events_metadata_wrapped_and_plain(spark):
    df = make(spark, [
        ("a", [], json.dumps({"timestamp": "2026-09-01T00:00:00Z", "x": 1,
                              "_metadata": {"time": "2026-09-02T00:00:00Z", "host": "h", "index": "i"}}).encode()),
        ("b", [], json.dumps({"data": {"timestamp": "2026-09-03T00:00:00Z"}}).encode()),
        ("c", [], json.dumps({"timestamp": "not a time"}).encode()),
        ("d", [], b"free text"),
        ("e", [], b"\xff"),
    ])
    out = {r.message_id: r for r in msg.log_events(df).collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert out["a"].time_ms == int(dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert out["a"].host == "h" and "_metadata" not in json.loads(out["a"].event)
    assert out["b"].time_ms == int(dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert out["c"].time_ms is None and out["d"].event == "free text"


def shout(text):
    doc = json.loads(text)
    if doc.get("skip"):
        return None
    doc["loud"] = True
    return json.dumps(doc)


def test_user_function_drops_and_diverts(spark):
    df = spark.createDataFrame([("1", '{"a": 1}'), ("2", '{"skip": true}'), ("3", "nope"), ("4", None)],
                               "id STRING, text STRING")
    out = {r.id: r for r in try_map_text(df, "text", shout).collect()}
    assert json.loads(out["1"].result)["loud"] is True
    assert out["2"].udf_dropped and out["2"].udf_error is None
    assert out["3"].udf_error and out["3"].udf_trace
    assert out["4"].udf_error


def parts(record):
    if record.get("fail"):
        raise RuntimeError("made to fail")
    return record["parts"]


def test_a_function_returns_several_records_or_none_at_all(spark):
    from pyspark.sql.types import StructType

    from tideway.operators.udf import expand_records

    lines = ['{"parts": [{"a": 1}, {"b": "x"}]}', '{"parts": {"a": 5, "b": null}}', '{"parts": []}', '{"parts": null}',
             '{"parts": [{"a": 1}, {"a": "not a number"}]}', '{"parts": [{"a": 1}, 7]}', '{"parts": [{"c": 1}]}', '{"fail": true}', "{}", "[1]", '{"parts": [{"a": NaN}]}', None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "id int, text string")
    rows = expand_records(df, "text", parts, StructType().add("a", "long").add("b", "string")).collect()
    out = {r.id: r for r in rows}
    assert [[tuple(x) for x in out[i].records] for i in range(4)] == [[(1, None), (None, "x")], [(5, None)], [], []]
    assert all(out[i].records is None and out[i].udf_error and "Traceback" in out[i].udf_trace for i in range(4, 12))
    assert all(out[i].udf_error is None for i in range(4)) and [r.text for r in sorted(rows)] == lines


def test_items_of_carts_equal_their_payloads(spark, sf001, scratch):
    from tideway.plans.changes import expand_records_with_udf
    from tideway.sources.tables import read_table

    got = expand_records_with_udf(spark, sf001, dead_letters=f"{scratch}/dead").collect()
    want, failed = [], 0
    for r in read_table(spark, sf001, "change_events").filter("object = 'shop_carts'").select("uuid", "payload").collect():
        try:
            want += [(r.uuid, at, json.loads(r.payload)["cart_id"], i["sku"], i["qty"]) for at, i in enumerate(json.loads(r.payload)["items"])]
        except (TypeError, ValueError):
            failed += 1
    assert sorted(map(tuple, got)) == sorted(want)
    assert spark.read.parquet(f"{scratch}/dead").count() == failed > 0
