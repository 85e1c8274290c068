"""Message-stream and broker jobs over ``messages``, ``broker_records`` and
``stock_changes``; each returns the rows its sink would receive."""

from __future__ import annotations

import json

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.json import json_text_map, utf8_text
from tideway.operators import broker as brk
from tideway.operators import envelopes as env
from tideway.operators import messages as msg
from tideway.operators.change_apply import prior_max
from tideway.operators.udf import try_map_text
from tideway.session import scratch_dir, use_utc
from tideway.sinks.files import write_quoted_csv
from tideway.sinks.folders import write_lines
from tideway.sources.tables import read_table, stream_table
from tideway.streaming import routed


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "messages")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "broker_records")


def messages_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log rows of every message whose payload is a JSON object."""
    return msg.parse_log_records(_messages(spark, tables_dir))


def message_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter rows (original payload, attributes, error, time) of the
    messages that ``messages_to_table`` cannot parse."""
    return msg.dead_letters(_messages(spark, tables_dir))


def messages_to_routed_tables(spark: SparkSession, tables_dir: str, template: str = "logs_{service}",
                              state_dir: str | None = None) -> DataFrame:
    """Stream JSON messages of many kinds into one table for each kind below
    ``state_dir``; returns how far each column of each table is filled."""
    use_utc(spark)
    state_dir = state_dir or scratch_dir(spark, "routed")
    routed.start(stream_table(spark, tables_dir, "messages", maxFilesPerTrigger=100), template, state_dir).awaitTermination()
    return routed.filled_columns(spark, state_dir)


def filter_messages_by_attribute(spark: SparkSession, tables_dir: str, key: str | None = "event_type",
                                 pattern: str | None = "log|audit") -> DataFrame:
    """Messages relayed because their attribute fully matches a pattern."""
    kept = msg.filter_by_attribute(_messages(spark, tables_dir), key, pattern)
    return kept.select("message_id", "data")


def messages_to_windowed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write archive records of messages (payload in base64, attributes, time) as
    JSON lines into their five-minute window folder; returns the records."""
    records = msg.archive_records(_messages(spark, tables_dir))
    line = F.to_json(F.struct("message", "attributes", "timestamp_ms"))
    write_lines(records, "directory", line, out_dir or scratch_dir(spark, "windows"))
    return records


def messages_to_log_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-collector events built from messages."""
    return msg.log_events(_messages(spark, tables_dir))


DOCUMENT_FIELDS = ["tenant", "event_type", "severity", "service"]


def messages_to_document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of payload plus attributes, read back by a few fields."""
    merged = msg.merge_attributes(_messages(spark, tables_dir), DOCUMENT_FIELDS)
    return merged.where(F.col("error_message").isNull()).select("message_id", *DOCUMENT_FIELDS)


def tag_seen(text: str) -> str | None:
    """Example user function: rejects non-objects, filters DEBUG records and
    marks the rest with ``seen = true``."""
    doc = json.loads(text)
    if not isinstance(doc, dict):
        raise ValueError("payload is not a JSON object")
    if doc.get("severity") == "DEBUG":
        return None
    doc["seen"] = True
    return json.dumps(doc)


def transform_messages_with_udf(spark: SparkSession, tables_dir: str, fn=tag_seen) -> DataFrame:
    """Messages after a user text function; filtered rows vanish and failed
    rows go to dead letters (see :func:`udf_dead_letters`)."""
    out = _udf_applied(spark, tables_dir, fn)
    ok = out.where(F.col("udf_error").isNull() & ~F.col("udf_dropped"))
    rec = F.from_json("result", "severity STRING, service STRING, seen BOOLEAN")
    return ok.select("message_id", rec["severity"].alias("severity"), rec["service"].alias("service"),
                     rec["seen"].alias("seen"))


def _udf_applied(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    m = _messages(spark, tables_dir).withColumn("text", utf8_text("data"))
    return try_map_text(m, "text", fn)


def udf_dead_letters(spark: SparkSession, tables_dir: str, fn=tag_seen) -> DataFrame:
    """Rows the user function failed on, with original payload, message and trace."""
    out = _udf_applied(spark, tables_dir, fn)
    return out.where(F.col("udf_error").isNotNull()).select(
        "message_id", F.col("data").alias("payload_bytes"), "attributes",
        F.col("udf_error").alias("error_message"), F.col("udf_trace").alias("stacktrace"),
        F.col("publish_time").alias("ts"),
    )


STATEMENT_COLUMNS = "service STRING, severity STRING, host STRING, latency_ms DOUBLE"


def messages_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows bound from JSON keys to the insert statement's column list."""
    m = msg.with_text(_messages(spark, tables_dir)).where(F.col("doc").isNotNull())
    rec = F.from_json("text", STATEMENT_COLUMNS)
    return m.select(rec.alias("r")).select("r.*")


def _event_time() -> F.Column:
    doc = json_text_map(utf8_text("data"))
    wrapped = json_text_map(F.try_element_at(doc, F.lit("data")))
    text = F.coalesce(F.try_element_at(doc, F.lit("timestamp")), F.try_element_at(wrapped, F.lit("timestamp")))
    return F.coalesce(text.try_cast("timestamp"), F.col("publish_time"))


def drop_late_messages(spark: SparkSession, tables_dir: str, window: str = "5 minutes") -> DataFrame:
    """Messages kept by five-minute event-time windows with no allowed
    lateness: a row is dropped when the watermark (largest event time of the
    messages published before it) has already passed its window's end.

    The watermark is a running maximum in publish order, computed in hourly
    chunks so no single task scans the whole stream.
    """
    m = _messages(spark, tables_dir).select(
        "message_id", "publish_time", _event_time().alias("event_time"),
        F.struct("publish_time", "message_id").alias("arrival"),
    )
    scanned = prior_max(m, [], "arrival", "event_time", F.date_trunc("hour", "publish_time"), out="watermark")
    w = F.window("event_time", window)
    out = scanned.select("message_id", "publish_time", "event_time", w.start.alias("window_start"),
                         w.end.alias("window_end"), "watermark")
    return out.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))


def messages_to_search_index(spark: SparkSession, tables_dir: str, dataset: str = "pubsub",
                             namespace: str = "default") -> DataFrame:
    """Search documents of log messages: payload and attributes as fields of
    their own, plus ``@timestamp`` (record time, else publish time) and data
    stream; the index name is built from dataset and namespace."""
    merged = msg.merge_attributes(_messages(spark, tables_dir), ["timestamp"])
    ok = merged.where(F.col("error_message").isNull())
    ts = F.coalesce(F.col("timestamp").try_cast("timestamp"), F.col("publish_time"))
    index = f"logs-{dataset}-{namespace}".lower()
    meta = F.struct(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("@timestamp"),
        F.struct(F.lit("logs").alias("type"), F.lit(dataset).alias("dataset"),
                 F.lit(namespace).alias("namespace")).alias("data_stream"),
        F.struct(F.lit(dataset).alias("dataset")).alias("event"),
    )
    return ok.select("message_id", F.lit(index).alias("index"), ts.alias("timestamp"),
                     msg.add_fields(F.col("document"), meta).alias("document"))


def broker_to_table(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = ("quotes",)) -> DataFrame:
    """Quote rows of records whose value is a JSON object."""
    parsed = brk.parse_quotes(_records(spark, tables_dir), list(topics))
    return parsed.where(F.col("ok")).select("partition", "offset", "ticker", "price", "quote_time")


def broker_dead_letters(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = ("quotes",)) -> DataFrame:
    """Dead-letter rows (key and value text) of unparsable broker records."""
    return brk.record_dead_letters(brk.parse_quotes(_records(spark, tables_dir), list(topics)))


def broker_to_windowed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write key-value archive records of broker records as JSON lines into the
    folder of their five-minute window; returns the records."""
    records = brk.archive_records(_records(spark, tables_dir))
    line = F.to_json(F.struct("message", F.struct(F.col("attr_key").alias("key")).alias("attributes"), "timestamp_ms"))
    write_lines(records, F.date_format("window_end", "yyyy/MM/dd/HH/mm"), line, out_dir or scratch_dir(spark, "windows"))
    return records


def broker_to_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker record values forwarded as messages (null values are not sent)."""
    r = brk.distinct_records(_records(spark, tables_dir)).where(F.col("value").isNotNull())
    return r.select("topic", "partition", "offset", F.col("value").alias("data"))


def bounded_delay_watermark(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 60,
                            now: str = "2026-09-09 00:00:00") -> DataFrame:
    """Event time and bounded-delay watermark per broker record."""
    return brk.bounded_delay_watermark(_records(spark, tables_dir), max_delay_seconds, now)


def _changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return env.to_changelog(read_table(spark, tables_dir, "stock_changes"))


def envelopes_to_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows (operation, key, full record, time) of change envelopes."""
    return _changelog(spark, tables_dir).drop("lsn")


def changelog_to_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock replicas after the whole changelog is merged (latest per key)."""
    return env.replica_from_changelog(_changelog(spark, tables_dir))


def snapshot_export_csv(spark: SparkSession, tables_dir: str, as_of_ms: int | None = 1788480000000,
                        now_ms: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the stock tables as they stood at ``as_of_ms`` (a past time; a future
    one is an error, ``None`` means all changes) as quoted CSV, a folder for
    each, with the types of the columns beside them; returns the rows."""
    if as_of_ms is not None and as_of_ms > (now_ms or time.time() * 1000):
        raise ValueError("snapshot time lies in the future")
    rows = env.replica_from_changelog(_changelog(spark, tables_dir), as_of_ms)
    out_dir = out_dir or scratch_dir(spark, "snapshot")
    write_quoted_csv(rows, f"{out_dir}/tables", f"{out_dir}/columns.json", folder="table_name")
    return rows
