"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.session import checkpoint_root


#: Links that one task may hold; a session's number of partitions can be far too high for few links.
LINKS = 100_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id that links reach from each linked id: (id, component).

    Every round points all neighbours of an id to the smallest of them, first
    towards larger ids and then towards smaller ones, until nothing moves.
    The number of rounds grows with the logarithm of the longest chain.  Ids
    with many links are summed up before the shuffle and their joins can be
    split.  Each task of a shuffle leaves files, so a round starts with no more
    tasks than its links need.  Rows with a null end and links from an id to
    itself are ignored; repeated links do no harm.
    """
    checkpoint_root(links.sparkSession)
    cores = links.sparkSession.sparkContext.defaultParallelism
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint()
    seen = None
    while True:
        state = now.coalesce(cores).agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == seen or not state[0]:
            break
        seen, now = state, now.coalesce(max(cores, state[0] // LINKS))
        least = now.groupBy("u").agg(F.min("v").alias("m"))  # an id without a smaller neighbour is the smallest itself
        large = now.select(F.col("v").alias("u"), F.col("u").alias("x")).join(least, "u", "left").select(
            F.col("x").alias("u"), F.coalesce("m", "u").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        now = large.join(least, "u").select(F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"),
                                            F.col("m").alias("v")).distinct().checkpoint()
    roots = now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position that links reach from each position."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
