import random
import re

from pyspark.sql import SparkSession

from handlog.llm.decontaminate import contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        if item is not None and own:
            m = min(13, len(own))
            for i in range(len(own) - m + 1):
                windows.setdefault(tuple(own[i : i + m]), set()).add(str(item))
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for m in range(1, 14):
            for i in range(len(own) - m + 1):
                if (items_here := windows.get(tuple(own[i : i + m]))) is not None:
                    hit |= set(range(i, i + m))
                    found |= items_here
        out.append((doc, len(own), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=repr)


def compare(spark: SparkSession, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in contamination(d, b).collect()), key=repr)
    assert got == expected(docs, items)
    return got


def test_matches_brute_force_on_planted_passages(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([30, 13, 14, 60, 12, 7, 3, 200])]
    docs = []
    for i in range(120):
        text = draw(rng.choice([0, 5, 40, 300]))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1].split()
            start, n = rng.randrange(len(passage)), rng.choice([5, 12, 13, 20, 60])
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[start : start + n]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper()))
    assert any(row[5] for row in compare(spark, docs, items))


def test_odd_rows(spark):
    same = " ".join(["again"] * 40)
    items = [(1, "One word-pair é"), (1, "One word-pair é"), (2, None), (3, "..."), (None, same), (4, same), (5, "again")]
    docs = [(1, None), (2, ""), (None, "x ONE, word pair É y"), (4, "one"), (4, "one"), (5, same), (5, "again"), (6, "-- !!")]
    compare(spark, docs, items)
    compare(spark, docs, [])
    compare(spark, [], items)


def test_other_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, row long, hash string")
    items = spark.createDataFrame([(1, "a b", 7)], "item_id long, text string, size long")
    assert contamination(docs, items).first().n_hit == 2
