"""Destination routing, replica schema evolution and typed coercion of changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.changes import decimal_9
from tideway.functions.json import json_text_map
from tideway.functions.text import format_template
from tideway.operators.changes import deleted_flag, normalize_changes


def route_to_tables(events: DataFrame, dataset_template: str, table_template: str) -> DataFrame:
    """Destination dataset and table per change, filled from its normalised fields."""
    norm = normalize_changes(events)
    fields = {c: F.col(c) for c, t in norm.dtypes if t == "string"}
    return norm.select(
        "uuid",
        format_template(dataset_template, fields).alias("dataset"),
        format_template(table_template, fields).alias("table_name"),
    )


def evolve_columns(events: DataFrame, target_columns: DataFrame, table_map: Mapping[str, str]) -> DataFrame:
    """Replica columns after new payload fields appear.

    Existing columns of every table that some object maps to are kept with
    their type; each payload key that matches no existing column (compared
    lower-cased) is added as ``STRING``.  Columns are never dropped or
    retyped.  Key discovery is a distinct over exploded keys, combined on the
    map side before the shuffle.
    """
    mapping = F.create_map(*[x for kv in table_map.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    table_of = F.coalesce(F.try_element_at(mapping, F.col("object")), F.lower(F.col("source_metadata.table")))
    keys = (
        events.select(table_of.alias("table_name"), F.map_keys(json_text_map("payload")).alias("k"))
        .where(F.col("k").isNotNull())
        .select("table_name", F.explode("k").alias("column_name"))
        .select("table_name", F.lower("column_name").alias("column_name"))
        .distinct()
    )
    tables = keys.select("table_name").distinct()
    existing = (
        target_columns.select(
            "table_name", F.lower("column_name").alias("column_name"), "data_type", F.lit(False).alias("is_new")
        )
        .join(tables, "table_name", "left_semi")
    )
    new = (
        keys.join(existing.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
        .select("table_name", "column_name", F.lit("STRING").alias("data_type"), F.lit(True).alias("is_new"))
    )
    return existing.unionByName(new)


ACCOUNT_CHANGE_TYPES = ("INSERT", "UPDATE-INSERT", "UPDATE-DELETE", "DELETE")


def _ci_value(vmap: Column, name: str) -> Column:
    """Variant value of a key matched case-insensitively (first match)."""
    hit = F.filter(F.map_entries(vmap), lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.try_element_at(hit, F.lit(1))["value"]


def coerce_account_changes(events: DataFrame, target_columns: DataFrame, table: str = "accounts",
                           object_name: str = "shop_accounts",
                           change_types: tuple[str, ...] = ACCOUNT_CHANGE_TYPES) -> DataFrame:
    """Convert each account change's JSON values to the target column types.

    Keys match the target columns case-insensitively.  A change that cannot
    be converted gets a non-empty ``error`` and NULL typed columns:
    non-object payloads (except deletes that still carry the key), a
    missing key, an unknown change type or a value that does not convert.
    The target's column list (catalog metadata, bounded by the table's
    width) is read on the driver; converted columns the target lacks are an
    error of the job, not of a row.
    """
    wanted = ["account_id", "balance", "updated_at", "is_active", "tier"]
    present = {
        r[0]
        for r in target_columns.where(F.col("table_name") == table)
        .select(F.lower("column_name"))
        .distinct()
        .collect()
    }
    absent = [c for c in wanted if c not in present]
    if absent:
        raise ValueError(f"target table {table} lacks columns {absent}")
    ev = events.where(F.col("object") == object_name).dropDuplicates(["uuid"])
    v = F.try_parse_json("payload")
    vmap = F.expr("try_cast(v AS MAP<STRING, VARIANT>)")
    parsed = ev.select(
        "uuid",
        F.col("source_metadata.change_type").alias("change_type"),
        deleted_flag().alias("deleted"),
        v.alias("v"),
    ).select("*", vmap.alias("m"))

    def kind(x: Column) -> Column:
        return F.schema_of_variant(x)

    def text(x: Column) -> Column:
        return F.try_variant_get(x, "$", "string")

    raw = {c: _ci_value(F.col("m"), c) for c in wanted}
    is_null = {c: raw[c].isNull() | (kind(raw[c]) == "VOID") for c in wanted}
    typed = {
        "account_id": F.when(F.col("m").isNotNull(), F.try_variant_get(raw["account_id"], "$", "bigint")),
        "balance": decimal_9(text(raw["balance"])),
        "updated_at": text(raw["updated_at"]).try_cast("timestamp"),
        "is_active": F.when(kind(raw["is_active"]) == "BOOLEAN", F.try_variant_get(raw["is_active"], "$", "boolean")),
        "tier": text(raw["tier"]),
    }
    err = (
        F.when(F.col("m").isNull() & ~(F.col("deleted") & typed["account_id"].isNotNull()),
               F.lit("payload is not a JSON object"))
        .when(is_null["account_id"] | typed["account_id"].isNull(), F.lit("account_id missing or not an integer"))
        .when(~F.col("change_type").isin(*change_types) | F.col("change_type").isNull(),
              F.concat(F.lit("unknown change type: "), F.coalesce(F.col("change_type"), F.lit("null"))))
    )
    for c in ("balance", "updated_at", "is_active", "tier"):
        err = err.when(~is_null[c] & typed[c].isNull(), F.lit(f"Invalid value for column {c}"))
    out = parsed.select("uuid", err.alias("error"), *[typed[c].alias(c) for c in wanted])
    return out.select(
        "uuid",
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in wanted],
        "error",
    ).select("uuid", "account_id", "balance", "updated_at", "is_active", "tier", "error")
