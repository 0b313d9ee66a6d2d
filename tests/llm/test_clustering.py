import numpy as np
import pytest

from handlog.llm.clustering import Simplex, clusters, possible

from tests.llm.whole_vectors import SCHEMA, starts, whole


def expected(rows, k, rounds, width):
    """Every vector compared with every centroid, in Python's whole numbers."""
    kept = [(i, whole(v, 1024)) for i, v, _ in rows if v is not None and len(v) == width and whole(v, 1024)]
    centroids = [v for _, v in starts(kept, "3:", k)]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("spread", [0.0, 0.05, 1.0])
def test_matches_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=16)).astype(np.float32).tolist(), 0) for i in range(160)]
    found, centroids = clusters(spark.createDataFrame(rows, SCHEMA).repartition(3), k=8, rounds=4, width=16)
    table, means = expected(rows, 8, 4, 16)
    assert sorted(tuple(r) for r in found.collect()) == table
    assert centroids.tolist() == means


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0), (2, [0.5, 1.0], 0), (3, None, 0), (4, [], 0), (5, [1.0], 0)]
    rows += [(6, [1.0, None], 0), (7, [float("nan"), 1.0], 0), (8, [float("inf"), 1.0], 0), (9, [3e38, -3e38], None)]
    found, centroids = clusters(spark.createDataFrame(rows, SCHEMA), width=2)
    got = sorted(tuple(r) for r in found.collect())
    assert [r[0] for r in got] == [1, 2, 2, 9] and [r[2] for r in got] == [0, 0, 0, 0]
    none, centroids = clusters(spark.createDataFrame([], SCHEMA), width=2)
    assert none.count() == 0 and len(centroids) == 0
    nameless, _ = clusters(spark.createDataFrame([(None, [1.0, 2.0], 1)], SCHEMA), width=2)
    assert [tuple(r) for r in nameless.collect()] == [(None, 0, 0)]


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a", 7, 8)], "vec_id long, embedding array<double>, id string, cluster int, vector int")
    assert [tuple(r) for r in clusters(rows, width=2)[0].collect()] == [(1, 0, 0)]


def test_bounds_hold_the_nearest_and_rule_out_others():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, size=(12, 20))
    rows = centroids[rng.integers(0, 12, 400)] + rng.integers(-200, 200, size=(400, 20))
    simplex = Simplex(centroids[:6])
    maybe = possible(simplex.apexes(rows), simplex.apexes(centroids))
    distance = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert maybe[np.arange(400), distance.argmin(axis=1)].all()
    assert maybe.mean() < 0.5


def test_pivots_on_one_line_count_once():
    assert len(Simplex(np.array([[0, 0], [5, 5], [10, 10], [3, 3]])).pivots) == 2
    assert len(Simplex(np.array([[1, 1], [1, 1]])).pivots) == 1
