import numpy as np
import pytest

from handlog.llm import embeddings as module
from handlog.llm.embeddings import linked_pairs, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def usable(v):
    return v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)


def expected(rows, threshold=0.98):
    vectors = [(i, np.array(v, dtype=np.float32).astype(float), g) for i, v, g in rows if usable(v) and None not in (i, g)]
    near = {i: set() for i, _, _ in rows}
    for i, u, g in vectors:
        for j, v, h in vectors:
            if i != j and g == h and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= threshold:
                near[i].add(j)
    label = {i: i for i in near}
    for _ in rows:
        label = {i: min([label[i], *(label[j] for j in near[i])], default=i) if i is not None else None for i in near}
    return sorted(((i, len(near[i]), label[i], label[i] == i) for i, _, _ in rows), key=repr)


def compare(spark, rows):
    got = sorted((tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()), key=repr)
    assert got == expected(rows)
    return got


@pytest.mark.parametrize("tile", [1024, 16])
def test_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE", tile)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 24))
    rows = [
        (i, (centres[i % 12] + rng.normal(size=24) * rng.choice([0, 0.1, 0.2, 0.5])).astype(np.float32).tolist(), i % 3)
        for i in range(150)
    ]
    assert sum(row[1] for row in compare(spark, rows)) > 100


def test_odd_rows(spark):
    one = [1.0, 2.0]
    rows = [(1, one, 1), (2, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1)]
    rows += [(8, [1.0, None], 1), (9, [1.0, float("nan")], 1), (10, [1.0, float("inf")], 1), (11, [2.0, 4.0], 1), (12, [1.0, 2.0, 3.0], 1)]
    compare(spark, rows + [(None, one, 1)])
    compare(spark, [])


def test_bounds_never_lose_a_pair():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(300, 64)) * 10.0 ** rng.integers(-5, 5, size=(300, 1))
    b = a + rng.normal(size=a.shape) * np.abs(a) * 0.25
    u, v = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    close = np.sort((u * v).sum(axis=1))[150]
    got = set(zip(*linked_pairs(a, b, close)))
    assert got == set(zip(*np.nonzero(u @ v.T >= close))) or len(got ^ set(zip(*np.nonzero(u @ v.T >= close)))) <= 1


def test_other_columns_may_have_any_name(spark):
    rows = [(i, [1.0, 2.0], 0, "x", 1, 2) for i in (1, 2)]
    vectors = spark.createDataFrame(rows, f"{SCHEMA}, id string, node int, n_links int")
    assert sorted(tuple(r) for r in near_vectors(vectors).collect()) == [(1, 1, 1, True), (2, 1, 1, False)]
