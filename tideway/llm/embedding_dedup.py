"""Near-duplicate vectors by int8 tile products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.components import connected_components, local_roots
from tideway.llm.tiles import tile_pairs
from tideway.session import checkpoint_root

#: Vectors in a tile, and pairs whose exact products are in memory at once.
TILE, PAIRS = 1024, 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each vector, the size of their step, and the length of what they miss."""
    step = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with a cosine of at least ``least``, in double precision.

    The product of the codes is off by no more than the lengths that the codes
    miss allow.  Only pairs that could reach the threshold within that bound
    are computed in full.
    """
    sizes = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, step_a, miss_a), (b, step_b, miss_b) = (quantise(x / n[:, None]) for x, n in zip((left, right), sizes))
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds whole sums of products
    rough = (a.astype(exact) @ b.astype(exact).T) * step_a[:, None] * step_b
    bound = miss_a[:, None] * (1 + miss_b) + miss_b * (1 + miss_a[:, None]) + 1e-6
    i, j = np.nonzero(rough + bound >= least)
    sure = [np.zeros(0, dtype=bool)]
    for at in range(0, len(i), PAIRS):
        x, y = i[at: at + PAIRS], j[at: at + PAIRS]
        sure.append(np.einsum("ij,ij->i", left[x], right[y]) / (sizes[0][x] * sizes[1][y]) >= least)
    sure = np.concatenate(sure)
    return i[sure], j[sure]


def _compare(least: float):
    def tile_pair(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("rep", kind="stable")
        vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
        ids, tile, copies = (part[c].to_numpy() for c in ("rep", "tile", "copies"))
        first, second = np.flatnonzero(tile == part["i"].iloc[0]), np.flatnonzero(tile == part["j"].iloc[0])
        same = part["i"].iloc[0] == part["j"].iloc[0]
        if not len(first) or not len(second):
            return pd.DataFrame({"rep": ids[:0], "links": copies[:0], "root": ids[:0]})
        i, j = close_pairs(vectors[first], vectors[second], least)
        i, j = first[i], second[j]
        if same:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = local_roots(len(ids), i, j)
        some = links > 0
        return pd.DataFrame({"rep": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    return tile_pair


def link_embeddings(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", tile: int = TILE) -> DataFrame:
    """Links between vectors of one label: (key, n_links, component_id, kept).

    Vectors link if their cosine is at least ``least``.  A null label, a null
    or zero vector and one with null or infinite parts or NaN link with
    nothing; neither do vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur.  The rest is compared
    tile by tile, all tiles of a label with each other; a task holds two tiles
    and returns one row per linked vector, never the pairs.  Keys must not be
    null.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col(vector)
    sound = (F.col(label).isNotNull() & value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    marked = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), value.alias("vector"),
                            F.coalesce(sound, F.lit(False)).alias("sound"))
    marked = marked.withColumn("d1", F.xxhash64("vector", "label")).withColumn("d2", F.xxhash64(F.lit(7), "vector", "label"))
    good = marked.filter("sound")
    reps = (good.groupBy("d1", "d2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"),
                                         F.first("label").alias("label"), F.first("vector").alias("vector"))
            .withColumn("width", F.size("vector")).checkpoint())
    placed = tile_pairs(reps.select("label", "width", "rep", "copies", "vector"), ["label", "width"], "rep", tile)
    id_type = dict(reps.dtypes)["rep"]
    # Dealt by tile, too: the join above may have left all rows of a label in one task.
    tile_keys = ["label", "width", "i", "j"]
    found = (placed.repartition(*tile_keys).groupBy(*tile_keys)
             .applyInPandas(_compare(least), f"rep {id_type}, links long, root {id_type}").checkpoint())
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "root").withColumnRenamed("id", "rep")
    known = reps.select("d1", "d2", "rep", "copies").join(links, "rep", "left").join(groups, "rep", "left")
    rows = marked.select("id", "sound", "d1", "d2").join(known.withColumn("sound", F.lit(True)), ["d1", "d2", "sound"], "left")
    component = F.coalesce("component", "rep", "id")
    return rows.select(
        F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
