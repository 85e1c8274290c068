import numpy as np
import pytest

from tideway.llm import queries, whitening


def frame(spark, x):
    return spark.createDataFrame([(i, row) for i, row in enumerate(np.asarray(x).tolist())], "vector_id long, vector array<bigint>").repartition(3)


def plain_components(x, count):
    """Eigenvalues and eigenvectors of the covariance, largest first."""
    values, vectors = np.linalg.eigh(np.cov(np.asarray(x, dtype=float).T, bias=True))
    return values[::-1][:count], vectors[:, ::-1].T[:count]


@pytest.mark.parametrize("scale", [(1, 1, 1, 1, 1, 1), (5000, 300, 20, 3, 2, 1), (9, 9, 0, 0, 0, 0)])
def test_components_equal_the_eigenvectors(spark, scale):
    x = 10 ** 6 + np.round(np.random.default_rng(5).standard_normal((300, 6)) * 100 * np.array(scale)).astype(np.int64)
    fit = whitening.fit_whitening(frame(spark, x), count=4)
    values, vectors = plain_components(x, 4)
    some = sum(s > 0 for s in scale[:4])
    assert len(fit.components) == some
    np.testing.assert_allclose(fit.deviations ** 2, values[:some], rtol=1e-10)
    np.testing.assert_allclose(np.abs((fit.components * vectors[:some]).sum(axis=1)), 1, atol=1e-12)
    np.testing.assert_allclose(np.abs(fit.components), np.abs(vectors[:some]), atol=1e-8)
    assert fit.identity_error < 1e-9
    assert sum(fit.explained) <= 1 + 1e-12


def test_equal_components_are_all_found(spark):
    x = np.concatenate([np.eye(5, dtype=np.int64) * 7, -np.eye(5, dtype=np.int64) * 7])
    fit = whitening.fit_whitening(frame(spark, x), count=8)
    np.testing.assert_allclose(fit.deviations ** 2, [9.8] * 5)
    assert fit.identity_error < 1e-12


def test_distances_are_exact_beyond_64_bits():
    rows = 10 ** 10
    sums = [rows * 100_300 + 123_456_789, rows * 99_000 + 1]
    fit = whitening.Whitening(rows, sums, np.zeros((0, 2)), np.zeros(0), np.zeros(0))
    x = np.array([[101_000, 98_000], [100_300, 99_000]])
    assert list(map(int, fit.distances(x))) == [sum((rows * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]


def test_every_sound_row_is_whitened(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = rng.standard_normal((40, 4)).tolist()
    odd = [None, [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0]]
    rows = [(i, v) for i, v in enumerate(good + odd + [[0.0] * 4] + good[:1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    kept = {i: v for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = np.array([[int(np.floor(1024 * float(np.float32(c)))) + 100000 for c in v] for v in kept.values()])
    assert len(got) == 4 * len(kept) and set(got["n"]) == {len(kept)}
    exact = {i: sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in zip(kept, x)}
    assert dict(zip(got["vec_id"], got["deviation"])) == exact
    values, vectors = plain_components(x, 4)
    want = np.abs((x - x.mean(axis=0)) @ vectors.T / np.sqrt(values))
    for at, i in enumerate(kept):
        np.testing.assert_allclose(got[got.vec_id == i].sort_values("component")["whitened"].abs(), want[at], atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])], [(1, []), (2, [])]])
def test_tables_without_variance_give_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
