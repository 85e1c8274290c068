import random

import pytest
from pyspark.sql import functions as F

from tideway.plans import changes
from tideway.sources.tables import read_table
from tideway.streaming.fresh import MERGE_EVERY, pass_fresh, sortable


def test_sortable_text_has_the_order_of_its_values(spark):
    rows = [(None, None), (None, 5), ("", None), ("a", -1), ("a", 0), ("a", 1 << 62), ("a!", -(1 << 63)), ("ab", 3), ("é", 1), ("\U0001f600", 1)]
    frame = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "i int, v struct<s:string,n:long>")
    got = frame.select("i", sortable(F.col("v"), frame.schema["v"].dataType).alias("t")).collect()
    assert [r.i for r in sorted(got, key=lambda r: r.t)] == list(range(len(rows)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_restarted_stream_passes_what_the_batch_job_passes(spark, data_root, scratch, folder):
    """Changes land in two drops by arrival; the stream ends after the first and starts again for the second."""
    source, landed = f"{data_root}/{folder}", f"{scratch}/tables/change_events.parquet"
    events = read_table(spark, source, "change_events")
    late = F.col("read_timestamp") >= F.lit("2026-09-04 00:00:00").cast("timestamp")
    events.filter(~late).coalesce(1).write.parquet(landed)
    first = changes.stream_fresh_events(spark, f"{scratch}/tables", f"{scratch}/out").count()
    events.filter(late).coalesce(1).write.mode("append").parquet(landed)
    got = changes.stream_fresh_events(spark, f"{scratch}/tables", f"{scratch}/out")
    want = changes.drop_stale_events(spark, source)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and 0 < first < want.count()


def test_many_batches_pass_what_a_plain_loop_passes(spark, scratch):
    """Keys may be null, orders repeat, and what passed is remembered beyond the batches that are merged."""
    dice, newest = random.Random(1), {}
    for batch in range(MERGE_EVERY + 2):
        rows = [(batch * 100 + at, dice.choice([None, "a", "b"]), dice.choice([None, *range(40)]), dice.random() < 0.9) for at in range(12)]
        expected = []
        for at, key, order, keyed in rows:
            place = -1 if order is None else order
            if not keyed or place > newest.get(key, -2):
                expected.append(at)
            newest[key] = max(newest.get(key, -2), place) if keyed else newest.get(key, -2)
        # Rows without a key of their own have a name that no key has.
        frame = spark.createDataFrame([(at, key if keyed else "none", order, keyed) for at, key, order, keyed in rows],
                                      "at long, name string, place long, keyed boolean")
        passed = pass_fresh(frame, batch, ["name"], "at", "place", F.floor(F.col("at") / 4), scratch, "keyed")
        assert sorted(r.at for r in passed.collect()) == expected
