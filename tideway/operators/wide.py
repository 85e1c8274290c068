"""Wide-column rows (``row_key``, versioned ``cells``): export with every
version kept, reload as chunked mutations, and turn table rows into cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, TimestampType

MUTATION_CHUNK = 100_000


def sorted_cells(cells: Column) -> Column:
    """Cells ordered by family, qualifier (bytes), timestamp descending, value."""
    keyed = F.transform(cells, lambda c: F.struct(
        c["family"].alias("f"), c["qualifier"].alias("q"), (-c["timestamp"]).alias("t"), c["value"].alias("v")))
    return F.transform(F.sort_array(keyed), lambda k: F.struct(
        k["f"].alias("family"), k["q"].alias("qualifier"), (-k["t"]).alias("timestamp"), k["v"].alias("value")))


def export_rows(rows: DataFrame) -> DataFrame:
    """One row per key with all cell versions in a defined order."""
    cells = F.coalesce(F.col("cells"), F.array())
    return rows.select("row_key", F.size(cells).cast("int").alias("cell_count"), sorted_cells(cells).alias("cells"))


def to_mutations(rows: DataFrame, chunk: int = MUTATION_CHUNK) -> DataFrame:
    """One set-cell mutation per cell with its position and chunk number;
    rows without cells emit nothing."""
    exploded = rows.select("row_key", F.posexplode("cells").alias("position", "cell"))
    return exploded.select(
        "row_key",
        F.col("position").cast("int").alias("position"),
        F.floor(F.col("position") / chunk).cast("int").alias("chunk"),
        "cell.family", "cell.qualifier", "cell.timestamp", "cell.value",
    )


def plain_text(col: Column, dtype) -> Column:
    """Text form of a value for a cell: decimals plain without trailing
    zeros, booleans ``true``/``false``, timestamps ISO-8601 in UTC."""
    if isinstance(dtype, DecimalType):
        text = col.cast("string")
        return F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")).otherwise(text)
    if isinstance(dtype, TimestampType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return col.cast("string")


def table_to_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """Every non-key column becomes one cell of ``family`` holding its text
    form; a NULL column still yields a cell with a NULL value."""
    others = [f for f in df.schema.fields if f.name != key]
    texts = df.select(F.col(key).cast("string").alias("row_key"),
                      *[plain_text(F.col(f.name), f.dataType).alias(f.name) for f in others])
    cells = texts.unpivot(["row_key"], [f.name for f in others], "qualifier", "text")
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier",
                        F.encode("text", "UTF-8").alias("value"))


def row_key(columns: Sequence[Column], sep: str = "#") -> Column:
    """Composite row key: key columns as text joined by ``sep``; NULL is empty."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])


def typed_bytes(col: Column, dtype) -> Column:
    """Fixed-width big-endian bytes for integers, one byte for booleans,
    UTF-8 text for everything else (times as ISO text); NULL is empty."""
    if isinstance(dtype, IntegralType):
        value = F.unhex(F.lpad(F.hex(col.cast("bigint")), 16, "0"))
    elif isinstance(dtype, BooleanType):
        value = F.unhex(F.when(col, "01").otherwise("00"))
    else:
        value = F.encode(plain_text(col, dtype), "UTF-8")
    return F.coalesce(value, F.lit(b"").cast("binary"))


def rows_to_typed_cells(df: DataFrame, keys: Sequence[str], family: str) -> DataFrame:
    """Columnar rows as wide-column cells under a composite key, one cell per
    non-key column with typed bytes."""
    others = [f for f in df.schema.fields if f.name not in keys]
    wide = df.select(row_key([F.col(k) for k in keys]).alias("row_key"),
                     *[typed_bytes(F.col(f.name), f.dataType).alias(f.name) for f in others])
    cells = wide.unpivot(["row_key"], [f.name for f in others], "qualifier", "value")
    return cells.select(F.encode("row_key", "UTF-8").alias("row_key"), F.lit(family).alias("family"),
                        F.encode("qualifier", "UTF-8").alias("qualifier"), "value")
