import math
import random
from collections import Counter

from handlog.llm.language import identify, learn

SYLLABLES = {"aa": ["ba", "do", "ké"], "bb": ["shi", "tra", "ßu"]}


def text(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(1, 60)))


def test_held_out_accuracy_and_scores(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    schema = "doc_id long, text string, lang string"
    model = learn(spark.createDataFrame(rows[:150], schema).repartition(3))
    truth = {i: lang for i, _, lang in rows}
    got = identify(spark.createDataFrame(rows[150:], schema).repartition(3), *model).collect()
    assert len(got) == 150 and all(0.5 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) >= 148


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, id long"
    rows = [(1, "bado", "aa", 5), (2, None, "aa", 5), (3, "shitra", "bb", 5), (None, "bado", None, 5), (3, "12 ?!", "bb", 5)]
    docs = spark.createDataFrame(rows, schema)
    got = sorted((repr(r.doc_id), r.lang_pred) for r in identify(docs, *learn(docs)).collect())
    assert got == [("1", "aa"), ("2", "und"), ("3", "bb"), ("3", "und"), ("None", "aa")]
    none = spark.createDataFrame([], schema)
    assert identify(none, *learn(docs)).count() == 0
    assert {(r.lang_pred, r.score) for r in identify(docs, *learn(none)).collect()} == {("und", 0.0)}


def test_long_text_counts_whole(spark):
    docs = spark.createDataFrame([(1, "bado " * 10, "aa"), (2, "shitra " * 10, "bb")], "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(1, "bado " * 1000 + "shitra " * 3000)], "doc_id long, text string")
    assert identify(mixed, *learn(docs)).first().lang_pred == "bb"


def slots(text):
    """Each run of one to three letters as one of 65,536 slots, in plain Python."""
    letters = [ord(c) for c in f" {text.lower()} "]
    for i in range(len(letters)):
        gram = 0
        for n, letter in enumerate(letters[i : i + 3]):
            gram = (gram * 0x01000193 ^ letter if n else letter) % 2**32
            yield gram * 0x9E3779B1 % 2**32 >> 16


def test_matches_brute_force(spark):
    """Probabilities from counts with half a gram added to each slot."""
    rng = random.Random(8)
    rows = [(i, text(rng, lang), lang) for i in range(60) for lang in [rng.choice(["aa", "aa", "bb"])]]
    seen = {lang: Counter(s for _, t, own in rows if own == lang for s in slots(t)) for lang in ("aa", "bb")}
    asked = [(i, " ".join(text(rng, lang)[:4] for lang in ("aa", "bb"))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(spark.createDataFrame(asked, "doc_id long, text string"), *learn(docs)).collect()
    for r, (_, t) in zip(sorted(found), asked):
        logs = {
            lang: math.log(sum(own == lang for *_, own in rows) / 60)
            + sum(math.log((n[s] + 0.5) / (n.total() + 2**15)) for s in slots(t))
            for lang, n in seen.items()
        }
        best = max(logs, key=logs.get)
        assert r.lang_pred == best
        assert math.isclose(r.score, 1 / sum(math.exp(x - logs[best]) for x in logs.values()), rel_tol=1e-3)
