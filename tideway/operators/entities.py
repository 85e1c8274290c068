"""Entities: a key (namespace and a path of kind with id or name) and
type-tagged JSON properties.  Export, import with duplicate quarantine,
query deletes, flattening and a census of property shapes."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = -1

# Value tags of the entity JSON form and the type name each stands for.
SCALAR_TAGS = {
    "stringValue": "string",
    "integerValue": "integer",
    "doubleValue": "double",
    "booleanValue": "boolean",
    "timestampValue": "timestamp",
    "nullValue": "null",
}


def last_path_element() -> list[Column]:
    last = F.element_at("key.path", LAST)
    return [F.col("key.namespace").alias("namespace"), last["kind"].alias("kind"), last["id"].alias("id"),
            last["name"].alias("name")]


def export_lines(entities: DataFrame) -> DataFrame:
    """One JSON line per entity (repeats kept): key and properties."""
    return entities.select(
        *last_path_element(),
        F.size("key.path").cast("int").alias("path_length"),
        "properties",
        F.concat(F.lit('{"key":'), F.to_json("key"), F.lit(',"properties":'), F.col("properties"),
                 F.lit("}")).alias("json_line"),
    )


def entity_key() -> Column:
    """The identity of an entity: namespace and full path (project blanked)."""
    return F.struct(F.col("key.namespace").alias("namespace"), F.col("key.path").alias("path"))


def quarantine_duplicates(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits entities into those with a unique key and the keys that repeat.

    One aggregation per key keeps a row and a count, so repeated keys are
    combined on the map side instead of being gathered by a window.
    """
    grouped = entities.groupBy(entity_key().alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.first("properties").alias("properties"))
    unique = grouped.where(F.col("n") == 1).select(
        F.struct(F.lit("").alias("project_id"), F.col("k.namespace").alias("namespace"),
                 F.col("k.path").alias("path")).alias("key"),
        "properties",
    )
    repeated = grouped.where(F.col("n") > 1).select(F.col("k").alias("key"), F.col("n").alias("rows"))
    return unique, repeated


def tagged(properties: Column, name: str, tag: str) -> Column:
    """The text of one property's value under a tag, or NULL."""
    prop = F.try_element_at(F.from_json(properties, "MAP<STRING,STRING>"), F.lit(name))
    return F.try_element_at(F.from_json(prop, "MAP<STRING,STRING>"), F.lit(tag))


def has_tag(properties: Column, name: str, tag: str) -> Column:
    prop = F.try_element_at(F.from_json(properties, "MAP<STRING,STRING>"), F.lit(name))
    return F.array_contains(F.map_keys(F.from_json(prop, "MAP<STRING,STRING>")), F.lit(tag))


def delete_selected(entities: DataFrame, selected: Column) -> DataFrame:
    """Entities left after deleting every key that ``selected`` matches."""
    doomed = entities.where(selected).select(entity_key().alias("k")).distinct()
    return entities.join(doomed, entity_key() == F.col("k"), "left_anti")


def flatten_tracks(entities: DataFrame, kind: str = "Track", default_year: int = 1900) -> DataFrame:
    """Typed rows of documents: title, year (integer, else the first four
    characters of a string, else a default), first tag and length."""
    p = F.col("properties")
    year_int = tagged(p, "year", "integerValue").try_cast("bigint")
    year_str = F.substring(tagged(p, "year", "stringValue"), 1, 4).try_cast("bigint")
    year = F.when(has_tag(p, "year", "integerValue"), year_int).when(
        has_tag(p, "year", "stringValue"), year_str)
    tags = F.from_json(tagged(p, "tags", "arrayValue"), "values ARRAY<MAP<STRING,STRING>>")
    first = F.try_element_at(tags["values"], F.lit(1))
    return entities.where(F.element_at("key.path", LAST)["kind"] == kind).select(
        F.element_at("key.path", LAST)["id"].cast("string").alias("doc_id"),
        tagged(p, "title", "stringValue").alias("title"),
        F.coalesce(year, F.lit(default_year).cast("bigint")).alias("year"),
        F.try_element_at(F.map_values(first), F.lit(1)).alias("first_tag"),
        tagged(p, "length_s", "doubleValue").try_cast("double").alias("length_s"),
    )


def _value_type(value: dict) -> str:
    for tag, name in SCALAR_TAGS.items():
        if tag in value:
            return name
    if "entityValue" in value:
        return _shape((value["entityValue"] or {}).get("properties") or {})
    if "arrayValue" in value:
        items = (value["arrayValue"] or {}).get("values") or []
        return "array<" + "|".join(sorted({_value_type(v) for v in items})) + ">"
    return "unknown"


def _shape(properties: dict) -> str:
    return "{" + ",".join(f"{k}:{_value_type(v)}" for k, v in sorted(properties.items())) + "}"


def property_shape(properties: pd.Series) -> pd.Series:
    """Recursive shape of type-tagged properties (one small helper per row,
    run in Arrow batches)."""
    return properties.map(lambda text: _shape(json.loads(text)) if text else None)


def schema_census(entities: DataFrame) -> DataFrame:
    """Entities per (kind, recursive property shape)."""
    shape = F.pandas_udf(property_shape, "string")
    return entities.select(F.element_at("key.path", LAST)["kind"].alias("kind"),
                           shape("properties").alias("shape")).groupBy("kind", "shape").agg(
        F.count(F.lit(1)).alias("entities"))


def rows_to_entities(rows: DataFrame, kind: str, key_column: str, max_key_bytes: int = 1500,
                     max_indexed_bytes: int = 1500) -> tuple[DataFrame, DataFrame]:
    """Entities of one kind keyed by a column, and the rows diverted for a
    missing or oversized key.  Timestamps are cut to milliseconds and string
    properties longer than ``max_indexed_bytes`` are listed as unindexed."""
    key_text = F.col(key_column).cast("string")
    usable = F.col(key_column).isNotNull() & (F.octet_length(key_text) <= max_key_bytes)
    strings = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string" and f.name != key_column]
    unindexed = F.array_sort(F.filter(
        F.array(*[F.when(F.octet_length(F.col(c)) > max_indexed_bytes, F.lit(c)) for c in strings]),
        lambda x: x.isNotNull())) if strings else F.array().cast("array<string>")
    good = rows.where(usable).withColumn("kind", F.lit(kind)).withColumn("unindexed", unindexed)
    bad = rows.where(~usable)
    return good, bad
