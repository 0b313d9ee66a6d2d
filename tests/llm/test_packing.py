import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from handlog.llm.packing import OPEN, WORTH_A_CUT, pack


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.json").read_text()


def round_trip(spark, docs, tokenizer, length):
    """Put the documents together again from their pieces; check that the sequences have no gaps or overlaps."""
    plain = Tokenizer.from_str(tokenizer)
    got = pack(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), tokenizer, length).collect()
    sequences, found = {}, {}
    for r in got:
        assert r.length == len(r.ids) // 4 > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for i, text in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((p[1] for p in sorted(found[i])), []) == ids and {p[2] for p in found[i]} == {len(ids)}
    full = []
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length
        full.append(end)
    return sorted(full)


def test_round_trip_with_little_padding(spark, tokenizer):
    rng = random.Random(2)
    words = ["the", "Ünïcode", "a,b", "\n", "12345", "  ", "x\t", " y", "don't", "\x1c", ""]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 80, 900])))) for i in range(400)]
    full = round_trip(spark, docs, tokenizer, 256)
    assert len(full) > OPEN and all(n > 256 - WORTH_A_CUT for n in full[1:])


def test_odd_rows(spark, tokenizer):
    round_trip(spark, [(1, None), (2, ""), (3, " "), (4, "<|endoftext|"), (5, "word " * 5000)], tokenizer, 64)
    same = spark.createDataFrame([(None, "a", 1), (1, "a", 1), (1, "a", 1)], "doc_id long, text string, length long")
    assert [r.length for r in pack(same, tokenizer).collect()] == [2, 2, 2]
    assert pack(same.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_very_long_white_space(spark, tokenizer, space):
    """The tokenizer is tried with short runs, as it splits long ones in the same way."""
    runs = [f"a{space * n}b{space * n}" for n in (999, 1000, 1001)] + [space * 1500, f"{space * 1200} \n b"]
    round_trip(spark, list(enumerate(runs)), tokenizer, 64)
    long = [space * 2_000_000, f"a{space * 2_000_000}b"]
    rows = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    got = {r.doc_id: r.doc_tokens for r in pack(rows, tokenizer).collect()}
    assert 1 < got[0] < got[1]
