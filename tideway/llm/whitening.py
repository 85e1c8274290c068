"""Whiten vectors of whole numbers along their leading components, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.session import checkpoint_root

#: A length below this share of the largest one is rounding.
TINY = 1e-12


@dataclass
class Whitening:
    """Leading components of a table of vectors."""

    rows: int
    sums: list[int]  # of each dimension
    components: np.ndarray  # one unit vector a row
    deviations: np.ndarray  # standard deviation along each
    explained: np.ndarray  # share of the variance along each
    identity_error: float = 0.0  # largest difference between the covariance of whitened rows and the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole numbers are taken off first, so that large means cost no digits."""
        whole = [s // self.rows for s in self.sums]
        return (x - np.array(whole)) - np.array([(s - w * self.rows) / self.rows for s, w in zip(self.sums, whole)])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / self.deviations

    def distances(self, x: np.ndarray) -> list[Decimal]:
        """Exact sum of (rows * x - sums) ** 2 over the dimensions of each row."""
        whole = [s // self.rows for s in self.sums]
        rest = [s - w * self.rows for s, w in zip(self.sums, whole)]
        near = x - np.array(whole)
        low, high = np.array([r & 0xFFFF for r in rest]), np.array([r >> 16 for r in rest])
        squares, lows, highs = (near * near).sum(axis=1), near @ low, near @ high
        last = sum(r * r for r in rest)
        return [Decimal(self.rows * (self.rows * s - 2 * (a + (b << 16))) + last)
                for s, a, b in zip(squares.tolist(), lows.tolist(), highs.tolist())]


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_blocks(blocks: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``product`` makes of each block of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch["block"]:
                total = total + product(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "x": pa.array(total)})

    parts = blocks.mapInArrow(run, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).toPandas()
    return parts.sort_values("i")["x"].to_numpy()


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        v = v - np.array(basis).T @ (np.array(basis) @ v)
    return v


def _fresh(basis: list[np.ndarray], width: int, seed: np.random.Generator) -> np.ndarray:
    """A random direction outside the basis."""
    v = _orthogonal(seed.standard_normal(width), basis)
    return v / np.linalg.norm(v)


def _bidiagonalise(blocks: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal right vectors V and the bidiagonal B with X V = U B for the centred rows X.

    Each step makes Xv and Xᵀu in one pass over the rows.  The left vectors u
    are as long as the table and are never stored: each is X times a short
    vector, from which tasks make it again.  Both sides are made orthogonal to
    all earlier vectors.
    """
    seed = np.random.default_rng(11)
    right, made, back = [], [], []  # v, the short vector p of u = Xp, and Xᵀu
    b, beta, largest = np.zeros((steps, steps)), 0.0, 0.0
    v = _fresh(right, width, seed)
    for j in range(steps):
        short = v - beta * made[-1] if made else v
        earlier = np.array(made).reshape(-1, width)

        def both(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            u = x @ short
            return np.concatenate([[u @ u], (x @ earlier.T).T @ u, x.T @ u])

        sums = _sum_blocks(blocks, width, both)
        off, product = sums[1: j + 1], sums[j + 1:]
        alpha = np.sqrt(max(0.0, sums[0] - off @ off))
        largest = max(largest, alpha, beta)
        right.append(v)
        if alpha > TINY * largest:
            made.append((short - off @ earlier) / alpha)
            back.append((product - off @ np.array(back).reshape(-1, width)) / alpha)
        else:
            alpha = 0.0
            made.append(np.zeros(width))
            back.append(np.zeros(width))
        b[j, j] = alpha
        rest = _orthogonal(back[-1] - alpha * v, right)
        beta = np.linalg.norm(rest)
        if j + 1 < steps:
            if beta > TINY * largest:
                v = _orthogonal(rest / beta, right)
                v = v / np.linalg.norm(v)
            else:  # What was found so far stands alone; go on elsewhere, so that equal components are all found.
                beta, v = 0.0, _fresh(right, width, seed)
            b[j, j + 1] = beta
    return np.array(right), b


def fit_whitening(vectors: DataFrame, vector: str = "vector", count: int = 8, steps: int | None = None) -> Whitening | None:
    """The ``count`` leading components of the rows; None without rows or entries.

    ``vector`` holds arrays of whole numbers without nulls; arrays of
    different lengths are an error.
    Each step is a pass over the rows.  As many steps as dimensions, the
    default, are exact for every table; fewer do if the leading components
    stand out from the rest.  Components without any variance are left out.
    """
    checkpoint_root(vectors.sparkSession)
    widths = [r[0] for r in vectors.select(F.size(vector)).distinct().limit(2).collect()]
    if len(widths) > 1:
        raise ValueError("the vectors differ in length")
    width = widths[0] if widths else 0
    if not width:
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ascontiguousarray(_matrix(batch[vector], width), dtype=np.int64)
            yield pa.record_batch({"block": pa.array([x.tobytes()], pa.binary()), "rows": pa.array([len(x)], pa.int64()), "sums": pa.array([x.sum(axis=0).tolist()])})

    blocks = vectors.select(F.col(vector).cast("array<bigint>")).mapInArrow(pack, "block binary, rows long, sums array<long>").filter("rows > 0").checkpoint()
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    fit = Whitening(blocks.agg(F.sum("rows")).first()[0], [int(s) for _, s in sorted(sums)], np.zeros((0, width)), np.zeros(0), np.zeros(0))
    centred = fit.centred
    trace = _sum_blocks(blocks, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0] / fit.rows
    if trace == 0:
        return fit
    right, b = _bidiagonalise(blocks, centred, width, min(steps or width, width))
    _, sizes, turned = np.linalg.svd(b)
    some = min(count, int((sizes > 1e-9 * sizes[0]).sum()))
    components = turned[:some] @ right
    components /= np.linalg.norm(components, axis=1)[:, None]
    deviations = sizes[:some] / np.sqrt(fit.rows)
    fit = Whitening(fit.rows, fit.sums, components, deviations, deviations ** 2 / trace)
    whiten = fit.whiten
    sums = _sum_blocks(blocks, width, lambda x: np.concatenate([(z := whiten(x)).sum(axis=0), (z.T @ z).ravel()])) / fit.rows
    covariance = sums[some:].reshape(some, some) - np.outer(sums[:some], sums[:some])
    fit.identity_error = float(np.abs(covariance - np.eye(some)).max())
    return fit


def whiten_rows(vectors: DataFrame, fit: Whitening, vector: str = "vector") -> DataFrame:
    """(row, deviation, whitened): each given row in ``row``, the exact sum of
    (rows * x - sums) ** 2 over its dimensions, and its place along each component."""
    rows = vectors.select(F.struct("*").alias("row"), F.col(vector).cast("array<bigint>").alias("x"))
    width = len(fit.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            yield pa.record_batch({"row": batch["row"], "deviation": pa.array(fit.distances(x), pa.decimal128(38, 0)),
                                   "whitened": pa.array(list(fit.whiten(x)), pa.list_(pa.float64()))})

    return rows.mapInArrow(run, StructType([rows.schema["row"], *StructType.fromDDL("deviation decimal(38,0), whitened array<double>").fields]))
