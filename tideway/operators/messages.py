"""Message-stream operators: decode, parse, route, merge attributes and build
dead letters.  A message is ``message_id, publish_time, attributes
ARRAY<STRUCT<key,value>>, data BINARY``; every operator works on batch and
streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.json import json_text_map, utf8_replacing, utf8_text

_DOCUMENT = "map<string,variant>"
LOG_RECORD_DDL = (
    "timestamp STRING, severity STRING, service STRING, host STRING, message STRING, "
    "latency_ms DOUBLE, user STRUCT<id: BIGINT>"
)


def with_text(messages: DataFrame, data: str = "data") -> DataFrame:
    """Adds ``text`` (UTF-8 payload, NULL when invalid) and ``doc`` (its
    top-level JSON keys as text, NULL unless a JSON object)."""
    return messages.withColumn("text", utf8_text(data)).withColumn(
        "doc", json_text_map("text"))


def parse_failure(data: str = "data") -> Column:
    """Why a payload is not a JSON object, or NULL when it is one."""
    text = F.col("text")
    return (
        F.when(text.isNull(), F.lit("payload is not valid UTF-8"))
        .when(F.length(text) == 0, F.lit("payload is empty"))
        .when(F.col("doc").isNull() & F.try_parse_json(text).isNull(), F.lit("payload is not valid JSON"))
        .when(F.col("doc").isNull(), F.lit("payload is not a JSON object"))
    )


def parse_log_records(messages: DataFrame) -> DataFrame:
    """Messages whose payload is a UTF-8 JSON object, typed as log records.

    Absent or null keys give NULL; unparsable times give NULL; other keys
    are ignored.  Redelivered copies stay.
    """
    m = with_text(messages).where(F.col("doc").isNotNull())
    rec = F.from_json("text", LOG_RECORD_DDL)
    return m.select("message_id", rec.alias("r")).select(
        "message_id",
        F.col("r.timestamp").try_cast("timestamp").alias("event_time"),
        "r.severity", "r.service", "r.host", "r.message", "r.latency_ms",
        F.col("r.user.id").alias("user_id"),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Dead-letter rows for messages that are not UTF-8 JSON objects, with the
    original payload as bytes and as text (invalid bytes replaced)."""
    m = with_text(messages).withColumn("error_message", parse_failure())
    return m.where(F.col("error_message").isNotNull()).select(
        "message_id",
        utf8_replacing("data").alias("payload_string"),
        F.col("data").alias("payload_bytes"),
        "attributes",
        "error_message",
        F.col("publish_time").alias("ts"),
    )


def first_attribute(key: str) -> Column:
    hit = F.filter("attributes", lambda a: a["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(1))["value"]


def last_attribute(key: str) -> Column:
    hit = F.filter("attributes", lambda a: a["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(-1))["value"]


def filter_by_attribute(messages: DataFrame, key: str | None, pattern: str | None) -> DataFrame:
    """Keep messages whose attribute ``key`` (first occurrence) fully matches
    ``pattern``.  No key keeps all; a key without a pattern keeps messages
    lacking that attribute."""
    if not key:
        return messages
    has_key = F.exists("attributes", lambda a: a["key"] == F.lit(key))
    if not pattern:
        return messages.where(~has_key)
    return messages.where(has_key & first_attribute(key).rlike(f"\\A(?:{pattern})\\z"))


def distinct_attributes(attributes: Column) -> Column:
    """Attributes as a map; for a repeated key the last in list order wins."""
    last_only = F.filter(
        attributes,
        lambda a, i: ~F.exists(F.slice(attributes, i + 2, F.size(attributes) - i - 1),
                               lambda b: b["key"] == a["key"]),
    )
    return F.map_from_entries(last_only)


def add_fields(document: Column, fields: Column) -> Column:
    """JSON text of a document with the fields of a struct added; they replace equal names."""
    new = F.parse_json(F.to_json(fields)).cast(_DOCUMENT)
    kept = F.map_filter(F.parse_json(document).cast(_DOCUMENT), lambda k, v: ~F.array_contains(F.map_keys(new), k))
    return F.to_json(F.map_concat(kept, new))


def merge_attributes(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Documents of payload plus attributes (attributes win; the last of a
    repeated attribute key wins; an empty payload counts as ``{}``).

    Returns the input columns plus ``document`` (JSON text of the merged
    document; payload values keep their types), the requested ``fields`` read from it, and
    ``error_message`` for messages that are not UTF-8 JSON objects.
    """
    m = with_text(messages)
    doc = F.when(F.length("text") == 0, F.create_map().cast("map<string,string>")).otherwise(F.col("doc"))
    attrs = distinct_attributes(F.col("attributes"))
    payload = F.when(F.length("text") == 0, F.create_map().cast(_DOCUMENT)).when(
        F.col("doc").isNotNull(), F.try_parse_json("text").try_cast(_DOCUMENT))
    own = F.map_filter(payload, lambda k, v: ~F.array_contains(F.map_keys(attrs), k))
    merged = F.map_concat(own, F.transform_values(attrs, lambda k, v: v.cast("variant")))
    err = F.when(F.col("text").isNull(), F.lit("payload is not valid UTF-8")).when(
        F.col("doc").isNull(), F.lit("payload is not a JSON object"))
    out = m.withColumn("doc", doc).withColumn("merged", merged)
    return out.select(
        *messages.columns,
        F.to_json("merged").alias("document"),
        *[F.try_element_at(F.col("merged"), F.lit(f)).try_cast("string").alias(f) for f in fields],
        err.alias("error_message"),
    )


def log_events(messages: DataFrame) -> DataFrame:
    """Log-collector events: time, host, source, sourcetype, index and event.

    A JSON object with a ``_metadata`` object takes its time and routing
    fields from it and drops it from the event; a wrapped ``{data: {...}}``
    object takes its time from ``data.timestamp``; any other object from
    ``timestamp``.  Unparsable times are ignored.  Non-JSON text passes
    through as the event.  Invalid UTF-8 yields no event.
    """
    m = with_text(messages).where(F.col("text").isNotNull())
    meta = F.from_json(
        F.try_element_at(F.col("doc"), F.lit("_metadata")),
        "time STRING, host STRING, source STRING, sourcetype STRING, index STRING",
    )
    meta_obj = json_text_map(F.try_element_at(F.col("doc"), F.lit("_metadata")))
    wrapped = json_text_map(F.try_element_at(F.col("doc"), F.lit("data")))
    has_meta = meta_obj.isNotNull()
    time_text = (
        F.when(has_meta, meta["time"])
        .when(wrapped.isNotNull(), F.try_element_at(wrapped, F.lit("timestamp")))
        .when(F.col("doc").isNotNull(), F.try_element_at(F.col("doc"), F.lit("timestamp")))
    )
    without_meta = F.to_json(F.map_filter(F.expr("try_cast(try_parse_json(text) AS MAP<STRING, VARIANT>)"),
                                          lambda k, v: k != F.lit("_metadata")))
    event = F.when(has_meta, without_meta).otherwise(F.col("text"))
    return m.select(
        "message_id",
        F.unix_millis(time_text.try_cast("timestamp")).alias("time_ms"),
        F.when(has_meta, meta["host"]).alias("host"),
        F.when(has_meta, meta["source"]).alias("source"),
        F.when(has_meta, meta["sourcetype"]).alias("sourcetype"),
        F.when(has_meta, meta["index"]).alias("index"),
        event.alias("event"),
    )


def archive_records(messages: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Archive records ``(message, attributes, timestamp_ms)`` with the
    folder of their publish-time window (end time as ``yyyy/MM/dd/HH/mm``)."""
    w = F.window("publish_time", duration)
    return messages.select(
        "message_id",
        F.col("data").alias("message"),
        "attributes",
        F.unix_millis("publish_time").alias("timestamp_ms"),
        F.date_format(w.end, "yyyy/MM/dd/HH/mm").alias("directory"),
    )
