import random
import re

import pytest

from handlog.llm import near_duplicates as module
from handlog.llm.near_duplicates import fewest_matches, near_duplicates


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    label = {i: i for i, _ in docs}
    links = [
        (a, b)
        for k, (a, x) in enumerate(sets)
        for b, y in sets[:k]
        if x and y and None not in (a, b) and 100 * len(x & y) >= 85 * len(x | y)
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted(((i, len(s), label[i], i == label[i]) for i, s in sets), key=repr)


def compare(spark, docs):
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    got = sorted((tuple(r) for r in got.collect()), key=repr)
    assert got == expected(docs)
    return got


def variants(seed, groups, n_words=150):
    rng = random.Random(seed)
    docs = []
    for copies in groups:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8])):
                text[rng.randrange(n_words)] = f"x{rng.randrange(10**6)}"
            docs.append(" ".join(text))
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_matches_brute_force(spark):
    assert len({row[2] for row in compare(spark, variants(1, [1] * 20 + [2] * 15 + [9, 20]))}) > 37


@pytest.mark.parametrize("small, block", [(32, 1024), (4, 16)])
def test_large_group_of_near_copies_keeps_every_link(spark, monkeypatch, small, block):
    monkeypatch.setattr(module, "SMALL_BUCKET", small)
    monkeypatch.setattr(module, "BLOCK", block)
    compare(spark, variants(2, [150, 3, 1]))


def test_a_template_just_below_the_threshold_sends_on_few_pairs(spark, monkeypatch):
    """Every two of the 300 pages share 80 to 84 % of their shingles; six of them are near copies of a seventh."""
    shared = [f"w{i}" for i in range(400)]
    pages = [" ".join(shared + [f"x{i}.{k}" for k in range(37 + i % 12)]) for i in range(300)]
    pages += [f"{pages[0]} {i}" for i in range(6)]
    emitted, rest = [], module._rest
    monkeypatch.setattr(module, "_rest", lambda *args: emitted.append(rest(*args)) or emitted[-1])
    found = compare(spark, list(enumerate(pages)))
    assert len({row[2] for row in found}) == 300 and emitted[0].count() <= len(pages)


def test_odd_rows(spark):
    text = "the quick brown fox jumps over it"
    compare(spark, [(1, None), (2, ""), (3, " \t\n"), (4, "two words"), (5, "Two\nWORDS"), (6, text), (6, text), (7, text + " é")])
    compare(spark, [(None, text), (9, text), (8, text), (None, None)])
    compare(spark, [])


def test_fewer_matches_are_needed_for_a_smaller_miss_chance():
    strict, loose = fewest_matches(85, 1e-9), fewest_matches(85, 1e-3)
    assert all(a < b for a, b in zip(strict, loose)) and strict == sorted(strict)


def test_very_long_texts_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, long, "a", 5, 6), (2, long + " end", "b", 5, 6), (3, "w1 w2", "c", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, node long, component_id long")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 199_996, 1, True), (2, 199_997, 1, False), (3, 1, 3, True)]
