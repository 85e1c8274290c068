"""Dead-letter and window folders, and the check of a replica, on hand-built rows."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from tideway.operators import change_reports as reports
from tideway.plans import changes, messaging
from tideway.sinks.folders import write_lines

T = dt.datetime(2026, 9, 1, 12, 0, 59)


def _lines(folder):
    return {os.path.relpath(os.path.dirname(p), folder): open(p, encoding="utf-8").read().splitlines()
            for p in glob.glob(f"{folder}/**/part-*", recursive=True)}


def test_a_busy_folder_keeps_every_line(spark, scratch):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 > 0, "2026/09/01").alias("d"), F.col("id").cast("string").alias("x"))
    files = write_lines(rows, "d", "x", f"{scratch}/with space").collect()
    lines = [x for f in files for x in open(f"{scratch}/with space/{f.path}").read().splitlines()]
    assert sorted(map(int, lines)) == list(range(5000))
    assert write_lines(rows.limit(0), "d", "x", f"{scratch}/none").count() == 0


def test_replica_findings(spark):
    replica = spark.createDataFrame([(k, T + dt.timedelta(milliseconds=500)) for k in (2, 3, 4, 5, 6)],
                                    "account_id long, _metadata_timestamp timestamp")
    at = int(replica.select(F.unix_seconds("_metadata_timestamp")).first()[0])
    latest = spark.createDataFrame(
        [(1, at, False), (2, at + 10, False), (3, at, False), (4, at + 1, True), (5, at, True), (7, at, True)],
        "account_id long, source_seconds long, deleted boolean")
    got = {tuple(r) for r in reports.replica_findings(replica, latest).collect()}
    assert got == {(1, "missing", None), (2, "stale", 9), (4, "undeleted", 0)}


def test_merged_replica_agrees_with_its_changes(spark, sf001):
    assert changes.replica_reconciliation(spark, sf001).count() > 0
    merged = changes.change_files_to_replica(spark, sf001)
    latest = changes.latest_change_per_key(spark, sf001).where("object = 'shop_accounts'").select(
        F.col("row_key").cast("long").alias("account_id"), "source_seconds", "deleted")
    assert reports.replica_findings(merged, latest).count() == 0


def test_windowed_jobs_write_every_record(spark, sf001, scratch):
    for number, job in enumerate((messaging.messages_to_windowed_files, messaging.broker_to_windowed_files,
                                  changes.change_records_to_windowed_files)):
        folder = f"{scratch}/{number}"
        rows = job(spark, sf001, folder)
        paths = glob.glob(f"{folder}/2*/*/*/*/*/part-*")
        assert sum(len(open(p, encoding="utf-8").read().split("\n")) - 1 for p in paths) == rows.count()
