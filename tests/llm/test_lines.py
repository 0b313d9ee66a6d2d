import random
from collections import Counter

from handlog.llm.lines import drop_boilerplate

SCHEMA = "doc_id long, text string, source string"


def expected(rows, ratio, least):
    pages, lines = Counter(), Counter()
    for _, text, host in rows:
        pages[host] += 1
        lines.update({(host, line.strip()) for line in (text or "").split("\n") if line.strip()})
    common = {k for k, n in lines.items() if n >= least and n >= ratio * pages[k[0]]}
    keep = lambda text, host: "\n".join(x for x in text.split("\n") if (host, x.strip()) not in common)
    return [(i, None if text is None else keep(text, host), host) for i, text, host in rows]


def compare(spark, rows, ratio=0.1, least=3):
    got = drop_boilerplate(spark.createDataFrame(rows, SCHEMA).repartition(3), ratio, least)
    assert got.columns == ["doc_id", "text", "source"]
    want = expected(rows, ratio, least)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    return want


def test_matches_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        host = rng.choice(["big"] * 5 + ["b", "c"])
        lines = [f"line {rng.randrange(3000)}" for _ in range(rng.randrange(12))]
        lines += [rng.choice([" menu", "menu ", "", "\t"])] + [f"{host} footer"] * (rng.random() < 0.3)
        rows.append((i, "\n".join(lines), host))
    assert compare(spark, rows) != rows
    assert compare(spark, rows, ratio=0.9) != compare(spark, rows, ratio=0.2)


def test_odd_rows(spark):
    same = "menu\n\nmenu\n"
    compare(spark, [(i, same, None) for i in range(4)] + [(9, None, None), (9, None, "a"), (None, "", "a"), (5, same, "a"), (5, same, "a")])
    compare(spark, [])


def test_other_columns_are_kept(spark):
    pages = spark.createDataFrame([(i, "x", "a", i, "y") for i in range(4)], SCHEMA + ", host long, lines string")
    assert {tuple(r) for r in drop_boilerplate(pages).collect()} == {(i, "", "a", i, "y") for i in range(4)}


def test_passage_on_a_few_per_cent_of_a_site_is_dropped(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    clean = {i: f"page {i}\nseen twice {i // 2}" for i in range(400)}
    rows = [(i, f"{text}\n{passage}" if i % 40 == 0 else text, "a") for i, text in clean.items()]
    got = drop_boilerplate(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: r.text for r in got} == clean
