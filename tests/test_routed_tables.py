import json
from collections import Counter, defaultdict

import pytest

from tideway.plans import messaging
from tideway.sources.tables import read_table
from tideway.streaming import routed


def plain_columns(payloads):
    """(table, column) to filled and all rows, by Python's own JSON reader."""
    rows, filled, columns = Counter(), Counter(), defaultdict(set)
    for data in payloads:
        try:
            doc = json.loads(bytes(data).decode("utf-8")) if data is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        service = doc.get("service")
        table = f"logs_{service if isinstance(service, str) else '{service}'}".replace("$", "_")
        rows[table] += 1
        columns[table] |= {k.lower() for k in doc}
        filled.update({(table, k) for k in {k.lower() for k, v in doc.items() if v is not None}})
    return sorted((t, c, filled[t, c], rows[t]) for t in columns for c in columns[t])


def messages(spark, schema, payloads, first=0):
    return spark.createDataFrame([(str(i), None, None, None, None, data) for i, data in enumerate(payloads, first)], schema)


def test_tables_and_columns_grow_with_messages(spark, sf001, scratch):
    schema = read_table(spark, sf001, "messages").schema
    first = [b'{"service": "a$b", "Level": 1}', b'{"service": 5, "x": {"y": [1]}}', b"{}", b'{"service": null}', b"plain", b"", None, b"[1]", b'{"service": "cut', b'{"a": "\xff"}']
    second = [b'{"service": "a$b", "level": null, "new": [1, 2], "LEVEL": "two"}', b'{"service": "c/d e", "x": true}', b'{"service": "a$b"} more']
    routed.load_batch(messages(spark, schema, first), 0, "logs_{service}", scratch)
    for _ in range(2):  # the second time changes nothing
        routed.load_batch(messages(spark, schema, second, 100), 1, "logs_{service}", scratch)
    assert sorted(map(tuple, routed.filled_columns(spark, scratch).collect())) == plain_columns(first + second)
    rows = routed.read_routed(spark, scratch, "logs_a_b").select("_message_id", "Level", "new").collect()
    assert sorted(map(tuple, rows)) == [("0", "1", None), ("100", "two", "[1,2]")]
    dead = spark.read.parquet(f"{scratch}/dead_letters")
    assert dead.count() == 7 and dead.filter("error_message is null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_is_a_row_or_a_dead_letter(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    got = messaging.messages_to_routed_tables(spark, source, state_dir=scratch)
    payloads = [r.data for r in read_table(spark, source, "messages").select("data").collect()]
    want = plain_columns(payloads)
    assert sorted(map(tuple, got.collect())) == want
    loaded = {table: rows for table, _, _, rows in want}
    assert sum(loaded.values()) + spark.read.parquet(f"{scratch}/dead_letters").count() == len(payloads)
