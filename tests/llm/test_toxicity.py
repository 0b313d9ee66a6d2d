import itertools
import random

import pytest

from handlog.llm.toxicity import DRIFT, learn, maximal_segments, score_toxicity

# The insults are made up for the test.
INSULTS = ["blarg", "snorf", "quib"]


def brute_force_segments(scores):
    """Take the best segment, then search the rest on both sides of it."""
    if not scores:
        return []
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)))
    total, _, i, j = max(b for b in [best])
    if total <= 0:
        return []
    shift = lambda found, by: [(a + by, b + by, s) for a, b, s in found]
    return brute_force_segments(scores[:i]) + [(i, j - 1, total)] + shift(brute_force_segments(scores[j:]), j)


@pytest.mark.parametrize("seed", range(40))
def test_segments_match_brute_force(seed):
    rng = random.Random(seed)
    scores = [rng.choice([DRIFT] * 3 + [0.31, 0.57, 1.13]) for _ in range(25)]
    places = [i for i, s in enumerate(scores) if s > 0]
    got = maximal_segments(places, [scores[i] for i in places], DRIFT)
    assert [(a, b, pytest.approx(s)) for a, b, s in brute_force_segments(scores)] == got


def corpus(seed, n):
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([20, 100, 400]))]
        toxic = rng.random() < 0.2
        for _ in range(rng.randrange(2, 8) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((seed * 1000 + i, " ".join(words)))
        labels.append((seed * 1000 + i, int(toxic)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(1, 400)
    model = learn(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    docs, labels = corpus(2, 200)
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert len(got) == 200 and sum(got[i].predicted == toxic for i, toxic in labels) >= 196
    words = dict(docs)
    passages = [(i, p) for i, r in got.items() for p in r.passages]
    assert passages and all({words[i].split()[p.first], words[i].split()[p.last]} <= set(INSULTS) for i, p in passages)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (None, "blarg", 0), (3, "blarg " * 50, 0), (3, "fine", 0)], "doc_id long, text string, id long"
    )
    some = spark.createDataFrame([(3, 1), (3, None), (None, 1), (2, 0), (2, 0)], "doc_id long, toxic int")
    for labels in (some, some.limit(0)):
        got = score_toxicity(docs, learn(docs, labels)).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert score_toxicity(docs.limit(0), learn(docs, some)).count() == 0


def test_every_long_gap_ends_a_segment():
    assert [s[:2] for s in maximal_segments([0, 1, 100], [1.0, 1.0, 1.0], DRIFT)] == [(0, 1), (100, 100)]
    assert list(itertools.chain(maximal_segments([], [], DRIFT))) == []
