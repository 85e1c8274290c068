import numpy as np
import pytest
from pyspark.sql import functions as F

from tideway.llm import neighbours


def plain_neighbours(rows, asked, count):
    """query to its nearest (score, key), by comparing it with every other row."""
    rows = [(i, np.array(v, dtype=float)) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    return {i: sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in rows if j != i)[:count] for i, v in rows if asked(i)}


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.score, r.vec_id))
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for i in want:
        assert [j for _, j in got[i]] == [j for _, j in want[i]]
        np.testing.assert_allclose([s for s, _ in got[i]], [s for s, _ in want[i]], rtol=1e-14, atol=0)


def test_one_part_gives_exact_neighbours_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(200)]
    rows += [(200, None), (300, [0.0, 0.0, 0.0]), (400, [1.0, None, 0.0]), (500, [float("nan"), 1.0, 1.0]), (600, [float("inf"), 1.0, 1.0]),
             (700, [-0.0, 1.0, 0.0]), (701, [0.0, 1.0, 0.0])] + [(1000 + i, [9.0, 9.0, 9.0]) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("part", F.lit("x")).withColumn("rep", F.lit(1))
    got = found(neighbours.find_neighbours(frame.repartition(4), F.col("vec_id") % 20 == 0, tile=16))
    same(got, plain_neighbours(rows, lambda i: i % 20 == 0, 10))


@pytest.mark.parametrize("rows", [[], [(100, [1.0, 2.0])], [(100, [1.0, 2.0]), (3, [1.0, 5.0]), (200, [4.0, 2.0])]])
def test_few_rows(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = found(neighbours.find_neighbours(frame, F.col("vec_id") % 100 == 0))
    same(got, {i: near for i, near in plain_neighbours(rows, lambda i: i % 100 == 0, 10).items() if near})


def test_learned_parts_find_nine_in_ten_neighbours_in_few_parts(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16)) * 5
    rows = [(i, v) for i, v in enumerate((centres[rng.integers(0, 40, 4000)] + rng.standard_normal((4000, 16))).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    reps = frame.select(F.col("vec_id").alias("rep"), F.col("embedding").alias("vector"))
    model = neighbours.fit_partitions(reps, 10, sample=2000, part=100, trials=200)
    assert model.output.shape[1] == 16 and model.searched <= 5
    got = found(neighbours.find_neighbours(frame, F.col("vec_id") % 50 == 0, sample=2000, part=100, trials=200, tile=500))
    want = plain_neighbours(rows, lambda i: i % 50 == 0, 10)
    hits = sum(len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in want)
    assert hits >= 0.9 * 10 * len(want)


def test_cut_parts_are_equal_and_keep_neighbours_together():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.standard_normal((8, 5)) * 50, 64, axis=0) + rng.standard_normal((512, 5))
    graph = neighbours.neighbour_graph(x, 5)
    part = neighbours.cut_graph(graph, 8, rng)
    assert set(np.bincount(part)) == {64}
    assert (part[:, None] == part[graph]).mean() > 0.8
