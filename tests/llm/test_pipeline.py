import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words = lambda i, n=60: " ".join(f"w{i}x{k}" for k in range(n))
    texts = {i: f"menu\n{words(i)}" for i in range(8)}
    texts |= {8: texts[0], 9: "12 34 !?", 10: f"{words(10, 20)} {words('bench', 15)}"}
    rows = [(i, t, "en", "site", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words("bench", 15))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == set(range(8))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "lines", "near_duplicates", "decontamination", "packing"]


def test_language_stage(spark):
    texts = ["the cat and the dog", "der Hund und die Katze", "12 !?", "", None]
    rows = [(i, t, lang, "site", 1, 7) for lang in ("en", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score int")
    kept = corpus_pipeline.known_language(spark, docs.where("lang is not null"), "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}
    assert corpus_pipeline.known_language(spark, docs.where("lang is null"), "").count() == 5
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_decontamination_stage(spark, tmp_path):
    item = " ".join(f"b{k}" for k in range(20))
    spark.createDataFrame([("x", item), ("y", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [item, f"{item} " + "own " * 400, f"{item} " + "own " * 20, "own text", "", None]
    docs = spark.createDataFrame([(i, t, "en", "site", 1, 7) for i, t in enumerate(texts)], SCHEMA + ", n_hit int")
    kept = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}
    assert corpus_pipeline.uncontaminated(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_packing_stage(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "a b", "en", "site", 1, 7), (2, None, "en", "site", 1, 7)], SCHEMA + ", ids int")
    got = {r.doc_id: r.doc_tokens for r in corpus_pipeline.sequences(spark, docs, "").collect()}
    assert got[1] > got[2] == 1
    assert corpus_pipeline.sequences(spark, docs.limit(0), "").count() == 0


def test_copies_on_one_site_keep_their_text_until_one_is_chosen(spark):
    texts = ["one\ntwo"] * 5 + [f"menu\nown {i}" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.own_lines(spark, docs, "")
    assert got.columns == docs.columns
    want = ["one\ntwo"] * 5 + [f"own {i}" for i in range(5)]
    assert sorted((r.doc_id, r.text, r.n_chars) for r in got.collect()) == [(i, t, len(t)) for i, t in enumerate(want)]


def test_near_copies_from_four_fifths_on_go(spark):
    def pair(i, changed):
        words = [f"w{i}x{k}" for k in range(204)]
        return [" ".join(words), " ".join("new" + w if k in range(20, 20 + 20 * changed, 20) else w for k, w in enumerate(words))]

    # Of 200 shingles each, the first pair shares 180 (0.82 of the union), the second 175 (0.78).
    texts = pair(0, 4) + pair(1, 5)
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2, 3}
