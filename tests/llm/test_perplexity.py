import random

import numpy as np
import pyarrow as pa
import pytest

from handlog.llm import perplexity
from handlog.llm.perplexity import _grams, counted, interpolated, quality

SCHEMA = "doc_id long, text string, lang string"


def text(rng, n=60):
    return " ".join("".join(rng.choices(["ba", "do", "ké", "lo"], k=3)) for _ in range(n))


def test_probabilities_of_a_context_sum_to_one(spark):
    words = " ".join([*random.Random(1).choices("ab", k=300), "c"])
    rows = spark.createDataFrame([(words,)], "text string").repartition(2)
    seen, _, unseen = interpolated(counted(rows)[0], 1, None)
    assert np.isclose(sum(r.p for r in seen.collect()) + unseen, 1, atol=1e-5)


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_known_words_in_unknown_order_read_worse(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    words = [f"word{k}" for k in range(40)]
    mixed = random.Random(2).sample(words, 40)
    docs = spark.createDataFrame([(i, " ".join(words), "aa") for i in range(9)] + [(9, " ".join(mixed), "aa")], SCHEMA)
    got = {r.doc_id: r.perplexity for r in quality(docs, docs.where("doc_id < 9").select("doc_id")).collect()}
    assert 1 <= got[0] < got[9] / 3 and np.isclose(got[0], got[8])
    assert np.isclose(got[9], direct(spark, docs.where("doc_id < 9 and pmod(xxhash64(doc_id), 5) > 0"), mixed))


def direct(spark, rows, words):
    """Perplexity word by word, from the model's probabilities and what contexts leave."""
    lower, tables = None, []
    for n, counts in enumerate(counted(rows), 1):
        lower, contexts, rest = interpolated(counts, n, lower)
        unseen = rest if n == 1 else unseen
        tables.append(({r.gram: r.p for r in lower.collect()}, {r.context: r.left for r in contexts.collect()}))
    grams, ends, _ = _grams(pa.RecordBatch.from_pydict({"text": [" ".join(words)]}))
    grams, logs = [g.view(np.int64).tolist() for g in grams], []
    for i in ends:
        p = unseen
        for n, (seen, left) in enumerate(tables):
            p = seen.get(grams[n][i], p * (left.get(grams[n - 1][i - 1], 1) if n else 1))
        logs.append(np.log(p))
    return np.exp(-np.mean(logs))


def test_junk_is_told_from_held_out_text(spark):
    rng = random.Random(8)
    good = [(i, text(rng), "aa") for i in range(900)]
    junk = [(1000 + i, "".join(rng.choices("#$%|xyzXYZ ", k=400)), "aa") for i in range(40)]
    docs = spark.createDataFrame(good + junk, SCHEMA).repartition(3)
    got = quality(docs, docs.where("doc_id < 800").select("doc_id")).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(got) == 940 and not any(i >= 1000 for i in kept) and sum(800 <= i < 900 for i in kept) >= 90


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "bado", None), (None, "bado", "aa"), (3, "bado", None)], SCHEMA)
    ids = spark.createDataFrame([(3,), (3,), (None,)], "doc_id long")
    for trusted in (ids, ids.limit(0)):
        got = {(r.doc_id, r.perplexity is None, r.kept) for r in quality(docs, trusted).collect()}
        assert got == {(1, True, False), (2, True, False), (3, False, True), (None, False, True)}
    assert quality(docs.limit(0), ids).count() == 0
