import numpy as np
import pytest

from handlog.llm.codes import Neighbours, codes

from tests.llm.whole_vectors import SCHEMA, whole


def expected(rows, parts, entries, rounds):
    """Every part compared with every entry, in Python's whole numbers."""
    kept = sorted((i, label, whole(v, 4096)) for i, v, label in rows)
    size = len(kept[0][2]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, _, v in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, _, v in kept:
                members[near(cut(v, p), books[p])[1]].append(cut(v, p))
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, books[p])]
    table = []
    for i, label, v in kept:
        best = [near(cut(v, p), books[p]) for p in range(parts)]
        table.append((i, label, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best)))
    return table, books


@pytest.mark.parametrize("entries, digits", [(16, 3), (16, 0), (3, 3)])
def test_matches_brute_force(spark, entries, digits):
    """With components rounded to whole numbers, many parts tie."""
    rng = np.random.default_rng(3)
    rows = [(i, np.round(rng.normal(size=8), digits).tolist(), i % 3) for i in range(150)]
    found, books = codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries, rounds=3)
    table, entries_there = expected(rows, 4, entries, 3)
    assert sorted(tuple(r) for r in found.collect()) == table
    assert books.tolist() == entries_there


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0], None), (2, [0.5, 1.0], 0), (2, [0.5, 1.0], 0), (3, None, 0), (4, [], 0), (5, [1.0, 1.0, 1.0], 0)]
    rows += [(6, [1.0, None], 0), (7, [float("nan"), 1.0], 0), (8, [float("-inf"), 1.0], 0), (None, [3e38, -3e38], 1)]
    found, books = codes(spark.createDataFrame(rows, SCHEMA), parts=2)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == [(1, None, "0000", 0), (2, 0, "0000", 0), (2, 0, "0000", 0), (None, 1, "0303", 0)]
    none, books = codes(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        codes(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0)], SCHEMA), parts=2)


def test_search_skips_entries_and_takes_the_lower_of_equal_ones():
    books = np.array([[[0], [10], [10], [1000], [2000]]])
    search = Neighbours(books)
    assert search.nearest(np.array([[[5]], [[10]], [[1600]], [[1400]]]))[0].ravel().tolist() == [0, 1, 4, 3]


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 2.0], "a", 7, "b", 1)], "vec_id long, embedding array<double>, label string, id int, code string, error int"
    )
    assert [tuple(r) for r in codes(rows, parts=2)[0].collect()] == [(1, "a", "0000", 0)]
