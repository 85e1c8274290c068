"""JSON helpers built on Spark's own JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_text_map(text: Column | str) -> Column:
    """Top-level keys of a JSON object as ``MAP<STRING,STRING>``.

    Nested objects and arrays come back as their JSON text, scalars as text.
    NULL when the text is not exactly one JSON object (arrays, scalars,
    truncated or empty input, single quotes, repeated keys, more text after it),
    which makes this the one test for "payload is an object".
    """
    # Text after an object would go unnoticed; within a list, an empty object behind it must come back as the second element.
    parsed = F.from_json(F.concat(F.lit("["), col_of(text), F.lit(",{}]")), "ARRAY<MAP<STRING,STRING>>", STRICT)

    def sound(found: Column) -> Column:
        keys = F.map_keys(F.get(found, F.lit(0)))
        return (F.size(found) == 2) & (F.size(F.array_distinct(keys)) == F.size(keys))

    return F.get(F.get(F.filter(F.array(parsed), sound), F.lit(0)), F.lit(0))


def is_json_object(text: Column | str) -> Column:
    """True for text that is one JSON object and nothing else."""
    return json_text_map(text).isNotNull()


def json_value(text_map: Column, key: str) -> Column:
    """Value of one top-level key as text; NULL when absent or JSON null."""
    return F.try_element_at(text_map, F.lit(key))


def utf8_text(data: Column | str) -> Column:
    """Binary payload as text when it is valid UTF-8, else NULL."""
    raw = col_of(data).cast("string")
    return F.when(F.call_function("is_valid_utf8", raw), raw)


def utf8_replacing(data: Column | str) -> Column:
    """Binary payload decoded as UTF-8 with invalid bytes replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", col_of(data).cast("string"))
