"""Jobs around the replicas, on small rows and against plain restatements."""

import glob
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tideway.operators.index_updates import bulk_requests, document_changes
from tideway.operators.references import broken_references
from tideway.plans import changes, replicas
from tideway.sources.tables import read_table
from tideway.streaming import retries

REPLICA = ("account_id long, email string, display_name string, balance decimal(38,9), tier string, updated_at timestamp, is_active boolean, "
           "_metadata_timestamp timestamp, _metadata_log_file string, _metadata_log_position long")


def test_references_compare_by_value(spark):
    rows = spark.createDataFrame([("carts", "a", "7"), ("carts", "b", "7.0"), ("carts", "c", "8"), ("carts", "d", "9"), ("carts", "e", None),
                                  ("carts", "f", "none"), ("carts", "g", "7.5")], "object string, row_key string, reference string")
    targets = spark.createDataFrame([("7", False), ("8", True), (None, False)], "target string, deleted boolean")
    found = {r.row_key: (r.missing, r.cause) for r in broken_references(rows, targets).collect()}
    assert found == {"c": (8, "deleted"), "d": (9, "unknown"), "f": (None, "unknown"), "g": (None, "unknown")}


def test_broken_references_agree_with_the_newest_changes(spark, sf001):
    latest = {(r.object, r.row_key): r for r in changes.latest_change_per_key(spark, sf001).collect()}
    payloads = {r.uuid: r.payload for r in read_table(spark, sf001, "change_events").select("uuid", "payload").collect()}
    expected = set()
    for (table, key), row in latest.items():
        if table in replicas.ACCOUNT_REFERENCES and not row.deleted:
            account = json.loads(payloads[row.uuid]).get(replicas.ACCOUNT_REFERENCES[table])
            target = latest.get(("shop_accounts", str(account)))
            if account is not None and (target is None or target.deleted):
                expected.add((table, key, int(account), "deleted" if target else "unknown"))
    assert expected and {tuple(r) for r in replicas.find_broken_references(spark, sf001).collect()} == expected


def test_index_gets_only_what_differs(spark):
    kind = "id long, name string, price decimal(9,2), seen timestamp"
    old = spark.createDataFrame([(1, "a", Decimal(1), None), (2, "b", Decimal(2), None), (3, "c", None, None)], kind)
    new = spark.createDataFrame([(1, "a", Decimal("1.00"), None), (2, "B ", None, None), (4, None, None, None), (5, 'q"\n', Decimal(3), None)], kind)
    fields = ["id", "name", "price", "seen"]
    found = document_changes(old, new, "id", fields)
    assert {r.doc_id: (r.action, r.fields, r.document and json.loads(r.document)) for r in found.collect()} == {
        "2": ("update", ["name", "price"], {"name": "B ", "price": None}), "3": ("delete", [], None),
        "4": ("update", ["id"], {"id": 4}), "5": ("update", ["id", "name", "price"], {"id": 5, "name": 'q"\n', "price": 3.0})}
    assert document_changes(new, new, "id", fields).count() == 0


def test_bulk_requests_keep_their_limits(spark):
    text = F.format_string('{"n":"%s"}', F.repeat(F.lit("ü"), (F.col("id") % 50).cast("int")))
    rows = spark.range(0, 2500, 1, 1).select(F.col("id").cast("string").alias("doc_id"), F.when(F.col("id") % 5 == 0, "delete").otherwise("update").alias("action"),
                                             F.when(F.col("id") % 5 > 0, text).alias("document"))
    assert [r.documents for r in bulk_requests(rows).collect()] == [1000, 1000, 500]
    small = bulk_requests(rows, size=2000).collect()
    assert all(len(r.body.encode()) <= 2000 for r in small) and sum(r.documents for r in small) == 2500
    lines = [json.loads(line) for r in small for line in r.body.splitlines()]
    assert [next(iter(x.values()))["_id"] for x in lines if "doc" not in x] == [str(n) for n in range(2500)]
    assert sum("doc" in x for x in lines) == 2000
    assert {r.documents for r in bulk_requests(rows, size=1).collect()} == {1}


def test_topics_end_with_the_newest_change(spark, sf001, scratch):
    records = replicas.changes_to_keyed_topics(spark, sf001, scratch)
    passed = changes.drop_stale_events(spark, sf001).join(read_table(spark, sf001, "change_events").filter(
        F.size("source_metadata.primary_keys") > 0).select("uuid").distinct(), "uuid")
    expected = sorted(r.uuid for r in passed.collect())
    assert expected and sorted(r.uuid for r in records.collect()) == expected
    assert replicas.changes_to_keyed_topics(spark, sf001, scratch).count() == len(expected)  # a restart publishes nothing twice
    gone = read_table(spark, sf001, "change_events").filter("source_metadata.is_deleted").select("uuid").distinct()
    assert records.join(gone, "uuid").filter("value is not null").count() == 0 < records.join(gone, "uuid").count()


def test_the_records_of_a_key_are_in_order_and_need_not_share_a_task(spark, scratch):
    """Made-up changes of one account over several hours, each newer than the one before."""
    about = ("named_struct('database', 'd', 'schema', 'shop', 'table', 'accounts', 'change_type', 'UPDATE', 'is_deleted', false, 'primary_keys', array('id'), "
             "'log_file', 'a', 'log_position', id, 'scn', null, 'row_id', null)")
    time = "timestamp_seconds(1788220800 + id * 60)"
    spark.range(0, 600, 1, 1).selectExpr(
        "cast(id as string) uuid", f"{time} read_timestamp", f"{time} source_timestamp", "'shop_accounts' object", "'mysql-cdc' read_method",
        """concat('{"id": 7, "n": ', id, '}') payload""", f"{about} source_metadata").write.parquet(f"{scratch}/change_events.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        replicas.changes_to_keyed_topics(spark, scratch, f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{scratch}/out/records/batch=0/*.parquet"))
    records = [json.loads(r.value)["n"] for path in files for r in spark.read.parquet(path).coalesce(1).collect()]
    assert records == list(range(600)) and sum(spark.read.parquet(path).count() > 0 for path in files) > 1


def retry(account, second, count=0, **values):
    """A made-up line of a retry file."""
    about = {"_metadata_timestamp": second, "_metadata_log_file": "a", "_metadata_log_position": 1, "_metadata_retry_count": count}
    return json.dumps({"message": {"account_id": account, **about, **values}, "error_message": "made up"})


@pytest.mark.parametrize("order", [1, -1])
def test_retries_end_applied_outdated_or_severe(spark, scratch, order):
    base = spark.sql(f"select * from values (1L, 'a@x', 'A', 1.5, 'gold', null, true, timestamp_seconds(100), 'a', 1L), "
                     f"(2L, 'b@x', 'B', 2, null, null, true, timestamp_seconds(100), 'a', 1L), "
                     f"(3L, 'c@x', 'C', 3, null, null, true, timestamp_seconds(100), 'a', 1L)").toDF(*[c.split()[0] for c in REPLICA.split(", ")])
    lines = [retry(1, 101, email="old@x", tier="lost"), retry(1, 102, email=None, balance="7.0000000005"), retry(2, 100, email="same place"),
             retry(3, 101, _metadata_deleted=True, balance="12,5"), retry(4, 5, display_name="new"), retry(5, 5, balance="12,5"),
             retry(6, 5, count=5), retry(7, 5, count=4), retry(None, 5), "{cut", '{"message": "text"}', None]
    for batch, some in enumerate((lines[::order][:6], lines[::order][6:], [])):
        retries.sort_batch(spark.createDataFrame([(x,) for x in some], "line string"), batch, scratch)
    found = retries.replayed_changes(spark, scratch)
    assert found.count() + spark.read.text(f"{scratch}/severe").count() == len(lines)
    got = {r.account_id: (r.email, r.display_name, r.balance, r.tier) for r in retries.apply_retries(base, found).collect()}
    assert got == {1: (None, "A", Decimal("7.000000001"), "gold"), 2: ("b@x", "B", 2, None), 4: (None, "new", None, None), 7: (None,) * 4}


def test_retried_files_match_a_plain_replay(spark, sf001, scratch):
    accounts = {r.account_id: r for r in read_table(spark, sf001, "replica_accounts").withColumn("second", F.unix_seconds("_metadata_timestamp")).collect()}
    newest = {}
    for r in read_table(spark, sf001, "retry_records").filter("file_path like 'dlq/retry/%'").collect():
        try:
            m = json.loads(r.line)["message"]
            if m["account_id"] is None or m.get("_metadata_retry_count", 0) >= 5:
                continue
            if not m.get("_metadata_deleted") and m.get("balance") is not None:
                Decimal(m["balance"])
        except (ValueError, KeyError, TypeError, ArithmeticError):
            continue
        place = (m["_metadata_timestamp"], m.get("_metadata_log_file") or "", m.get("_metadata_log_position") or -1, not m.get("_metadata_deleted"))
        newest[m["account_id"]] = max(newest.get(m["account_id"], (place, m)), (place, m), key=lambda x: x[0])
    expected = {k: (r.email, r.balance) for k, r in accounts.items()}
    for key, (place, m) in newest.items():
        row = accounts.get(key)
        if row and (row.second, row._metadata_log_file or "", row._metadata_log_position or -1) >= place[:3]:
            continue
        if m.get("_metadata_deleted"):
            expected.pop(key, None)
            continue
        email, balance = expected.get(key, (None, None))
        if "balance" in m:
            balance = m["balance"] and Decimal(m["balance"]).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        expected[key] = (m.get("email", email), balance)
    got = {r.account_id: (r.email, r.balance) for r in replicas.retry_files_into_replica(spark, sf001, scratch).collect()}
    assert got == expected
    assert replicas.retry_files_into_replica(spark, sf001, scratch).count() == len(expected)
