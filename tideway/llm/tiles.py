"""Compare all rows of a group with each other without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_count(size: int) -> Column:
    """Number of tiles of about ``size`` rows that a group needs, as an aggregate named _tiles."""
    return F.ceil(F.count("*") / size).cast("int").alias("_tiles")


def spread_tiles(rows: DataFrame, key: str) -> DataFrame:
    """Add i, j and tile to rows that hold the number of tiles of their group in _tiles.

    Every row comes once for each tile of its group; the row's own tile is
    either i or j.
    """
    return (rows.withColumn("tile", F.pmod(F.xxhash64(key, F.lit(3)), "_tiles").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("i", F.least("tile", "_other")).withColumn("j", F.greatest("tile", "_other"))
            .drop("_other", "_tiles"))


def tile_pairs(rows: DataFrame, groups: list[str], key: str, size: int) -> DataFrame:
    """Cut each group into tiles, so that rows that share the groups, i and j are two tiles to compare."""
    return spread_tiles(rows.join(rows.groupBy(*groups).agg(tile_count(size)), groups), key)
