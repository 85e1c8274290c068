"""Nearest neighbours through learned partitions: a neighbour graph is cut into parts of equal
size, and a small classifier says in which parts the neighbours of a vector are likely to be."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideway.session import checkpoint_root

#: Distinct vectors that the partitions are learnt from, and the size of a part among them.
SAMPLE, PART = 16384, 256
#: Vectors whose true neighbours tell how many parts to search, and the share of them to find there.
TRIALS, RECALL = 512, 0.96
#: Vectors that a task compares at once.
TILE = 4096


@dataclass
class Partitions:
    """Classifier with one hidden layer from a vector to the parts of the index."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    searched: int = 1  # parts that a query visits

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _with_one((x - self.centre) / self.scale)
        h = _with_one(np.maximum(x @ self.hidden, 0))
        y = h @ self.output
        y = np.exp(y - y.max(axis=1)[:, None])
        return x, h, y / y.sum(axis=1)[:, None]

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """All parts of each vector, the most probable first."""
        return np.argsort(-self._layers(x)[2], axis=1, kind="stable")


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def nearest(queries: np.ndarray, rows: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and exact distances of the ``count`` nearest rows of each query and of all that tie with the last.

    Products of matrices find what is near; their rounding is allowed for, and
    the rest is computed from the differences.
    """
    sizes = (rows * rows).sum(axis=1)
    for at in range(0, len(queries), 256):
        some = queries[at: at + 256]
        own = (some * some).sum(axis=1)
        rough = own[:, None] + sizes - 2 * some @ rows.T
        last = np.partition(rough, count - 1, axis=1)[:, count - 1] if len(rows) > count else np.full(len(some), np.inf)
        slack = 1e-12 * (own + sizes.max())
        for q, close in enumerate(rough <= (last + slack)[:, None]):
            found = np.flatnonzero(close)
            exact = np.sqrt(((rows[found] - some[q]) ** 2).sum(axis=1))
            yield found, exact


def neighbour_graph(x: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` nearest other rows of each row."""
    sizes, out = (x * x).sum(axis=1), np.zeros((len(x), count), dtype=np.int64)
    for at in range(0, len(x), 256):
        rough = sizes - 2 * x[at: at + 256] @ x.T
        rough[np.arange(len(rough)), np.arange(at, at + len(rough))] = np.inf
        out[at: at + 256] = np.argpartition(rough, count - 1, axis=1)[:, :count]
    return out


def cut_graph(graph: np.ndarray, parts: int, seed: np.random.Generator) -> np.ndarray:
    """Part of each node of a neighbour graph, all parts of equal size but for one node, with few edges between them.

    Each part is halved until there are enough: first along the slowest
    vibration of its graph, then by exchanging pairs of nodes that have more
    neighbours on the other side.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    width = 1
    while width < parts:
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = np.maximum(np.bincount(x, minlength=len(graph)) + np.bincount(y, minlength=len(graph)), 1)

        def spread(v: np.ndarray) -> np.ndarray:
            """Sum of each node's neighbours in its part."""
            return np.bincount(x, v[y], len(graph)) + np.bincount(y, v[x], len(graph))

        members, root = np.bincount(part, minlength=width), np.sqrt(degree)
        weight = np.bincount(part, degree, width)
        v = seed.standard_normal(len(graph))
        for _ in range(60):
            v = v - root * (np.bincount(part, v * root, width) / np.maximum(weight, 1))[part]
            v = v / np.maximum(np.sqrt(np.bincount(part, v * v, width)), 1e-300)[part]
            v = (v + spread(v / root) / root) / 2
        place = np.empty(len(graph), dtype=np.int64)
        order = np.lexsort((v / root, part))
        place[order] = np.arange(len(graph)) - np.repeat(np.cumsum(members) - members, members)
        side = (place >= (members[part] + 1) // 2).astype(np.int64)
        for _ in range(20):
            here = spread(side.astype(float))
            gain = np.where(side == 1, np.bincount(x, minlength=len(graph)) + np.bincount(y, minlength=len(graph)) - 2 * here, 2 * here - np.bincount(x, minlength=len(graph)) - np.bincount(y, minlength=len(graph)))
            gain = gain + seed.random(len(graph)) * 0.5
            order = np.lexsort((-gain, side, part))
            group = part[order] * 2 + side[order]
            first = np.searchsorted(group, np.arange(2 * width))
            rank = np.arange(len(graph)) - first[group]
            rows = [np.full((width, int(members.max()) + 1), -np.inf) for _ in range(2)]
            for s in range(2):
                mine = side[order] == s
                rows[s][part[order][mine], rank[mine]] = gain[order][mine]
            swaps = ((rows[0] + rows[1] > 1).sum(axis=1) + 1) // 2  # half of them, as neighbours would follow each other
            swaps[(rows[0][:, 0] + rows[1][:, 0]) <= 1] = 0
            if not swaps.any():
                break
            moved = order[rank < swaps[part[order]]]
            side[moved] = 1 - side[moved]
        part, width = part * 2 + side, width * 2
    return part


def learn_parts(x: np.ndarray, part: np.ndarray, parts: int, seed: np.random.Generator, hidden: int = 128, rounds: int = 30) -> Partitions:
    """Fit the classifier by gradient steps with momentum (Adam) on batches of 256 rows."""
    centre = x.mean(axis=0)
    model = Partitions(centre, float(np.sqrt(((x - centre) ** 2).mean())) or 1.0,
                       seed.standard_normal((x.shape[1] + 1, hidden)) / np.sqrt(x.shape[1] + 1), np.zeros((hidden + 1, parts)))
    weights = [model.hidden, model.output]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(rounds):
        order = seed.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at: at + 256]
            inputs, h, y = model._layers(x[rows])
            y[np.arange(len(rows)), part[rows]] -= 1
            back = (y @ model.output[:-1].T) * (h[:, :-1] > 0)
            step += 1
            for i, slope in enumerate((inputs.T @ back / len(rows), h.T @ y / len(rows))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope * slope - square[i])
                pace = 0.003 * (1 - turn / rounds) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                weights[i] -= pace * mean[i] / (np.sqrt(square[i]) + 1e-8)
    return model


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _visit(model: Partitions, count: int) -> Column:
    @F.pandas_udf("array<int>")
    def parts(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.ranked(_stack(vectors))[:, :count].astype(np.int32))) if len(vectors) else pd.Series([], dtype=object)

    return parts("vector")


def _search(queries: DataFrame, rows: DataFrame, count: int, tile: int) -> DataFrame:
    """The nearest rows of each query within the parts that both name: (query, rep, score).

    A task compares one tile of queries with one tile of rows of a part, so a
    part may hold any share of all rows.
    """
    def tiles(side: DataFrame) -> Column:
        """Number of tiles of a row's part; there are few parts, as they are learnt from a bounded sample."""
        sizes = {r["part"]: r["count"] for r in side.groupBy("part").count().collect()}
        return F.get(F.array(*[F.lit(-(-sizes.get(part, 0) // tile)) for part in range(max(sizes, default=0) + 1)]), F.col("part"))

    both = {"query": tiles(queries), "row": tiles(rows)}

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.withColumn(own, F.pmod(F.xxhash64("rep"), both[own]).cast("int"))
        others = F.filter(F.sequence(F.lit(0), F.coalesce(both[other], F.lit(0))), lambda i: i < both[other])
        return placed.withColumn(other, F.explode(others)).select(
            *[F.col(c).alias(c) for c in ("part", "query", "row", "rep", "vector")])  # own names for each side

    def compare(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query": [], "rep": [], "score": []}).astype({"query": "int64", "rep": "int64"})
        given = given.sort_values("rep")
        ids, out = given["rep"].to_numpy(), []
        for query, (found, score) in zip(asked["rep"], nearest(_stack(asked["vector"]), _stack(given["vector"]), count)):
            best = np.lexsort((ids[found], score))[:count]
            out.append(pd.DataFrame({"query": query, "rep": ids[found[best]], "score": score[best]}))
        return pd.concat(out)

    keys = ["part", "query", "row"]
    return (dealt(queries, "query", "row").groupBy(*keys).cogroup(dealt(rows, "row", "query").groupBy(*keys))
            .applyInPandas(compare, "query long, rep long, score double"))


def _best(found: DataFrame, count: int) -> DataFrame:
    """The nearest ``count`` of each query."""
    by = Window.partitionBy("query").orderBy("score", "rep")
    return found.withColumn("at", F.row_number().over(by)).filter(F.col("at") <= count).drop("at")


def fit_partitions(reps: DataFrame, count: int, sample: int = SAMPLE, part: int = PART, trials: int = TRIALS,
                   recall: float = RECALL, tile: int = TILE) -> Partitions:
    """Learn the parts from at most ``sample`` vectors (rep, vector), chosen by a hash.

    How many parts a query must visit depends on the data.  It is measured:
    up to ``trials`` of the sampled vectors are searched among all vectors, and
    the number is the smallest that holds the share ``recall`` of their true
    neighbours.
    """
    chosen = reps.orderBy(F.xxhash64("rep", F.lit(5)), "rep").limit(sample).toPandas()
    x, seed = _stack(chosen["vector"]), np.random.default_rng(7)
    parts = 1 << max(0, (len(x) // part).bit_length() - 1)
    graph = neighbour_graph(x, min(count, len(x) - 1)) if parts > 1 else np.zeros((len(x), 1), dtype=np.int64)
    model = learn_parts(x, cut_graph(graph, parts, seed), parts, seed)
    if parts == 1:
        return model
    tried = reps.sparkSession.createDataFrame(chosen[:trials]).withColumn("part", F.lit(0))
    true = _best(_search(tried, reps.withColumn("part", F.lit(0)), count + 1, tile), count + 1).filter("query != rep")
    homes = true.join(reps, "rep").select("query", _visit(model, 1)[0].alias("home")).toPandas()
    ranks = np.argsort(model.ranked(x[:trials]), axis=1)
    row = pd.Series(range(len(chosen)), index=chosen["rep"])
    needed = np.sort(ranks[row[homes["query"]].to_numpy(), homes["home"].to_numpy()])
    model.searched = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return model


def find_neighbours(vectors: DataFrame, queries: Column, count: int = 10, key: str = "vec_id", vector: str = "embedding",
                    tile: int = TILE, **fit: float) -> DataFrame:
    """The nearest other vectors of each row that ``queries`` selects: (query_id, rank, key, score).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller key.  Null and zero vectors and those with null or infinite parts
    or NaN take no part; all others must have one length.  Keys are whole
    numbers and not null; a repeated row is a candidate of its own, also for
    its twin only if their keys differ.

    Every vector is in the index, in its most probable part.  Equal vectors
    are searched once: of each group only the smallest keys can be among the
    nearest.  ``fit`` goes to :func:`fit_partitions`.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col(vector)
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), queries.alias("asked"), value.alias("vector")).filter(sound)
    # A zero has one sign from here on, so that equal vectors have equal digests.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x.cast("double") + F.lit(0.0)))
    rows = rows.withColumn("d1", F.xxhash64("vector")).withColumn("d2", F.xxhash64(F.lit(7), "vector"))
    reps = rows.groupBy("d1", "d2").agg(F.min("id").alias("rep"), F.max("asked").alias("asked"), F.first("vector").alias("vector")).checkpoint()
    if reps.isEmpty():
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    model = fit_partitions(reps.select("rep", "vector"), count, tile=tile, **fit)
    placed = reps.select("rep", "asked", "vector", _visit(model, model.searched).alias("parts")).checkpoint()
    asked = placed.filter("asked").select("rep", "vector", F.explode("parts").alias("part"))
    found = _best(_search(asked, placed.select("rep", "vector", F.col("parts")[0].alias("part")), count + 1, tile), count + 1)

    smallest = Window.partitionBy("d1", "d2").orderBy("id")
    copies = (rows.select("d1", "d2", "id").withColumn("at", F.row_number().over(smallest)).filter(F.col("at") <= count + 1)
              .groupBy("d1", "d2").agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids")))
    near = found.join(copies.select("rep", "ids"), "rep").groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "ids"))).alias("near"))
    near = near.select(F.col("query").alias("rep"), F.slice(F.array_sort(F.flatten(F.transform("near", lambda n: F.transform(
        n["ids"], lambda i: F.struct(n["score"].alias("score"), i.alias("id")))))), 1, count + 1).alias("near"))
    answers = reps.filter("asked").select("d1", "d2", "rep").join(near, "rep").drop("rep")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, count)
    return (rows.filter("asked").select("id", "d1", "d2").join(answers, ["d1", "d2"]).select("id", F.posexplode(others).alias("at", "near"))
            .select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("near.id").alias(key), "near.score"))
