"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of word 3-grams. It is a
sharded table that grows with the trusted text, and documents meet it in a join.
For that, the log-probability of a text is written as a sum over its n-grams:

* a text starts from the probability of unseen words;
* every seen n-gram adds what it gains over backing off to the shorter one;
* every seen context adds what it leaves to lower orders.

So an n-gram has one weight, and n-grams that the model lacks have none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import as_bytes, pieces
from handlog.llm.hashing import WHITE_SPACE, TextBatch, window_hashes
from handlog.plans.staging import stored

ORDER = 3
#: The most frequent n-grams are weighed in every task, so that none of them makes one shard of the join hot.
FREQUENT = 100_000
_START, _END = np.uint64(1), np.uint64(2)


def quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.98,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """One row per document: its perplexity per word and whether it reads like trusted text.

    `trusted` lists the ids of trusted documents. Four fifths of them, by a hash
    of the id, teach the model; the others give the quantile of perplexity up to
    which a document of the same language is kept. Columns: the document's id,
    perplexity, highest and kept. There is no lower bound, as it would drop the
    documents that the model has learned.

    Words are runs of anything but ASCII white space; A-Z count as a-z. Texts
    without words, NULL included, have no perplexity and are not kept. Documents of a
    language without held-out trusted text, NULL included, have no bound and
    are kept. Ids that are NULL or listed twice don't matter. Other columns are
    ignored.
    """
    ids = trusted.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id")).distinct()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    # The trusted ids grow with the corpus, so they are merged, not broadcast, at any size.
    found = _perplexity(rows, *learn(rows.join(ids.where(~held_out).hint("merge"), "id")))
    texts = rows.select("id", "lang", F.xxhash64("text").alias("print"))
    scored = stored(texts.join(found, "print", "left").select("id", "lang", "perplexity"), "perplexity")
    high = F.percentile_approx("perplexity", quantile, 10_000)
    bounds = scored.join(ids.where(held_out), "id").groupBy(F.col("lang").alias("of")).agg(high.alias("highest"))
    inside = F.col("perplexity") <= F.coalesce("highest", "perplexity")
    return scored.join(bounds, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(doc_id), "perplexity", "highest", F.coalesce(inside, F.lit(False)).alias("kept")
    )


def learn(rows: DataFrame) -> tuple[DataFrame, float]:
    """key, weight, n: what each n-gram adds to a text's log-probability and how often it was seen; and the logarithm for an unseen word."""
    lower, parts, unseen = None, [], 0.0
    for n, counts in enumerate(counted(rows), 1):
        lower, contexts, rest = interpolated(counts, n, lower)
        parts.append(lower.select(F.col("gram").alias("key"), "weight", "n"))
        if n == 1:
            unseen = math.log(rest)
        else:
            parts.append(contexts.select(F.col("context").alias("key"), F.log("left").alias("weight"), F.col("total").alias("n")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return stored(model.groupBy("key").agg(F.sum("weight").alias("weight"), F.max("n").alias("n")), "n-gram-weights"), unseen


def counted(rows: DataFrame) -> list[DataFrame]:
    """For each order from 1 on, the n-grams with their counts, contexts and shorter n-grams."""
    names = [f"g{n}" for n in range(1, ORDER + 1)] + [f"c{n}" for n in range(1, ORDER)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, ends, _ = _grams(piece)
                columns = [g[ends] for g in grams] + [g[ends - 1] for g in grams[:-1]]
                _, at, n = np.unique(columns[ORDER - 1], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(n), *(pa.array(c[at].view(np.int64)) for c in columns)], names=["n", *names])

    found = rows.select("text").mapInArrow(count, "n long, " + ", ".join(f"{x} long" for x in names))
    top = f"g{ORDER}"
    rest = [F.max(x).alias(x) for x in names if x != top]
    grams = [stored(found.groupBy(top).agg(F.sum("n").alias("n"), *rest), "n-grams")]
    for n in range(ORDER - 1, 0, -1):
        # Lower orders count in how many different contexts an n-gram was seen.
        rest = [F.max(x).alias(x) for x in names if int(x[1]) < n]
        grams.insert(0, grams[0].groupBy(f"g{n}").agg(F.count(F.lit(1)).alias("n"), *rest))
    return grams


def interpolated(counts: DataFrame, n: int, lower: DataFrame | None) -> tuple[DataFrame, DataFrame, float]:
    """gram, p, weight, n: interpolated probabilities; context, left, total: what each context leaves to the lower order; and the probability of an unseen word."""
    context = F.col(f"c{n - 1}") if n > 1 else F.lit(0).cast("long")
    below = F.col(f"g{n - 1}") if n > 1 else F.lit(0).cast("long")
    rows = counts.select(F.col(f"g{n}").alias("gram"), context.alias("context"), below.alias("below"), "n")
    often = [F.sum((F.col("n") == k).cast("long")) for k in range(1, 5)]
    n1, n2, n3, n4, kinds = (float(x or 0) for x in rows.agg(*often, F.count(F.lit(1))).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    cuts = [min(max(k - (k + 1) * y * b / a, 0.01), k) if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("left"))
    rest = 1.0
    if lower is None:
        # All words share one context, so its two numbers are constants instead of a join.
        whole = contexts.first()
        total, left = (whole["total"], whole["left"]) if whole else (1, 1.0)
        rest = left / (kinds + 1)
        joined = rows.withColumns({"total": F.lit(total), "rest": F.lit(rest)})
    else:
        shorter = lower.select(F.col("gram").alias("below"), F.col("p").alias("q"))
        joined = rows.join(contexts, "context").join(shorter, "below").withColumn("rest", F.col("left") * F.col("q"))
    p = (F.col("n") - cut) / F.col("total") + F.col("rest")
    return stored(joined.select("gram", p.alias("p"), F.log(p / F.col("rest")).alias("weight"), "n"), "probabilities"), contexts, rest


def _perplexity(rows: DataFrame, model: DataFrame, unseen: float) -> DataFrame:
    """print, perplexity: for the hash of every text that has words."""
    often = model.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow().sort_by("key")
    shared = rows.sparkSession.sparkContext.broadcast((often.column("key").to_numpy(), often.column("weight").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights = shared.value
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                grams, ends, sizes = _grams(piece)
                prints = piece.column("print").to_numpy()
                owner = np.repeat(np.arange(len(sizes)), np.where(sizes > 0, sizes + 3, 0))
                # Every window that ends in a text's words or end, and those of the start marks as contexts.
                inside = [np.arange(len(owner))[owner == np.roll(owner, k)] if k else np.arange(len(owner)) for k in range(ORDER - 1)]
                at = [*inside, ends]
                # The second of the two start marks is the context of the first word; the first is none.
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                at[0] = np.setdiff1d(at[0], first, assume_unique=True)
                at[1] = np.setdiff1d(at[1], first, assume_unique=True)
                key = np.concatenate([g[i] for g, i in zip(grams, at)]).view(np.int64)
                text = np.concatenate([owner[i] for i in at])
                place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                known = keys[place] == key if len(keys) else np.zeros(len(key), dtype=bool)
                sums = np.bincount(text[known], weights=weights[place[known]], minlength=len(sizes))
                some = np.flatnonzero(sizes > 0)
                tokens = sizes + 1
                # Sums are means per word, so that copies of a text can be told by their number alone.
                order = np.lexsort((key[~known], text[~known]))
                key, text = key[~known][order], text[~known][order]
                new = np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
                n = np.diff(new, append=len(key)) / tokens[text[new]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([prints[some], prints[text[new]]])),
                        pa.array(np.concatenate([prints[some], key[new]])),
                        pa.array(np.concatenate([unseen + sums[some] / tokens[some], n])),
                        pa.array(np.arange(len(some) + len(new)) < len(some)),
                    ],
                    names=["print", "key", "n", "whole"],
                )

    found = rows.select("text", F.xxhash64("text").alias("print")).mapInArrow(run, "print long, key long, n double, whole boolean")
    part = F.when(F.col("whole"), F.col("n")).otherwise(F.col("n") * F.col("weight"))
    joined = found.join(model.select("key", "weight").hint("merge"), "key", "left").where("whole or weight is not null")
    return joined.groupBy("print").agg(F.exp(-F.sum(part) / F.sum(F.col("whole").cast("long"))).alias("perplexity"))


def _grams(piece: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The hashes of the n-grams that end at each place, by order; the places of words and ends of texts; the texts' word counts.

    Each text with words is preceded by two marks and followed by one.
    """
    texts = TextBatch(as_bytes(piece.column("text")), WHITE_SPACE)
    sizes = texts.counts()
    some = sizes[sizes > 0]
    start = np.cumsum(some + 3) - (some + 3)
    words = np.zeros(int((some + 3).sum()), dtype=np.uint64)
    marks = np.zeros(len(words), dtype=bool)
    marks[start] = marks[start + 1] = True
    words[marks] = _START
    ends = np.flatnonzero(~marks)
    last = start + some + 2
    marks[last] = True
    words[last] = _END
    words[~marks] = texts.words
    grams = [np.concatenate([np.zeros(min(n, len(words)), dtype=np.uint64), window_hashes(words, n + 1)]) for n in range(ORDER)]
    return grams, ends, sizes
