"""Toxic passages as maximum-scoring segments over word log-odds.

Each word's score is its log-odds between toxic and clean texts under an
informative Dirichlet prior; words without a significant excess in toxic texts
score slightly below zero. A linear scan finds every maximal segment of
positive score. Extreme-value statistics say how often clean text of the same
length would hold so good a segment, and turn a text's best one into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import as_bytes, pieces
from handlog.llm.hashing import NOT_ALPHANUMERIC, TextBatch

#: A word counts as toxic if its log-odds, less so many standard errors, exceed this.
SIGNIFICANT, EXCESS = 3.0, math.log(2)
#: Pseudo-words that the prior deals out by frequency, and those that every word has besides.
PRIOR, EACH = 1000.0, 0.5
#: The score of every word that is not toxic.
DRIFT = -0.2
#: Passages that clean text would show less often than this per document are reported.
EXPECTED = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the toxic words (by sorted hash), the extreme-value parameters and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    rate: float
    slope: float = 1.0
    shift: float = 0.0

    def surprise(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of the number of such segments expected in clean text of that length."""
        expected = self.decay * best - np.log(self.rate * np.maximum(n_words, 1))
        return np.where(best > 0, np.clip(expected, 0, 50), 0.0)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * surprise + self.shift)))


def learn(
    docs: DataFrame, labels: DataFrame, most: int = 50_000, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> ToxicityModel:
    """Fit the model on at most `most` labelled documents, taken in the order of a hash of their ids.

    Rows without an id or a label don't count; of a document labelled twice the
    higher label counts. Without toxic examples every text scores alike.
    """
    sample = (
        labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull())
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.max(toxic).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").drop("id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = TextBatch(as_bytes(piece.column("text")), NOT_ALPHANUMERIC)
                words, at = np.unique(texts.words, return_inverse=True)
                label = np.repeat(piece.column("toxic").to_numpy(), texts.counts())
                bad = np.bincount(at, weights=label, minlength=len(words)).astype(np.int64)
                every = np.bincount(at, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(every)], names=["word", "bad", "n"])

    counts = rows.mapInArrow(count, "word long, bad long, n long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    totals = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bad_total, total = (float(x) for x in totals)
    prior = F.col("n") * (PRIOR / max(total, 1.0)) + EACH
    odds = lambda n, of: F.log((n + prior) / (of + PRIOR - n - prior))
    good = F.col("n") - F.col("bad")
    error = F.sqrt(1 / (F.col("bad") + prior) + 1 / (good + prior))
    score = odds(F.col("bad"), bad_total) - odds(good, total - bad_total)
    found = counts.where("bad > 0").withColumn("score", score).where(F.col("score") > SIGNIFICANT * error + EXCESS).toArrow()
    order = np.argsort(found.column("word").to_numpy().view(np.uint64))
    scores = found.column("score").to_numpy()[order]
    clean = (found.column("n").to_numpy() - found.column("bad").to_numpy())[order]
    decay = _decay(scores, clean, total - bad_total)
    rate = (clean.sum() + 1) / (total - bad_total + 1)
    rate *= math.exp(decay * float(np.min(scores))) if len(scores) else 1.0
    model = ToxicityModel(found.column("word").to_numpy().view(np.uint64)[order], scores, decay, rate)
    return _calibrated(model, rows)


def _decay(scores: np.ndarray, clean: np.ndarray, total: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean text."""
    share = (clean + 0.5) / (total + 0.5 * len(clean) + 1)
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = float((share * np.exp(np.minimum(mid * scores, 700))).sum() + (1 - share.sum()) * math.exp(mid * DRIFT))
        low, high = (mid, high) if mean < 1 else (low, mid)
    return low


def _calibrated(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """The model with a logistic curve from surprise to label, fitted by Newton steps on the sample."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                best, n_words, _ = _scan(model, as_bytes(piece.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(model.surprise(best, n_words)), piece.column("toxic")], names=["x", "toxic"])

    seen = rows.mapInArrow(measure, "x double, toxic int").toArrow()
    x, y = seen.column("x").to_numpy(), seen.column("toxic").to_numpy().astype(float)
    features, weights = np.column_stack([x, np.ones(len(x))]), np.array([0.0, -1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 0.01 * weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), slope)
    return ToxicityModel(model.words, model.scores, model.decay, model.rate, max(float(weights[0]), 0.0), float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, score (0 to 1), predicted (1 from 0.5 on) and its toxic passages.

    A passage has the places of its first and last word, counted from 0, its
    summed score, and how many such passages clean text of that length would
    hold. NULL and empty texts have none and get the score of a clean text.
    Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                best, n_words, segments = _scan(model, as_bytes(piece.column("text")))
                score = model.probability(model.surprise(best, n_words))
                reported = [
                    [
                        {"first": first, "last": last, "score": s, "expected": expected}
                        for first, last, s in segments.get(i, [])
                        if (expected := model.rate * n_words[i] * math.exp(-model.decay * s)) < EXPECTED
                    ]
                    for i in range(len(best))
                ]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(reported, type=pa.list_(passage))],
                    names=["id", "score", "predicted", "passages"],
                )

    schema = f"id {kind}, score double, predicted int, passages array<struct<first long, last long, score double, expected double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)


def _scan(model: ToxicityModel, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, dict[int, list]]:
    """Each text's best segment score and word count, and the segments of the texts that have any."""
    batch = TextBatch(texts, NOT_ALPHANUMERIC)
    best, found = np.zeros(len(batch)), {}
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, batch.words), len(model.words) - 1)
        hits = np.flatnonzero(model.words[at] == batch.words)
        owner = np.searchsorted(batch.first, hits, side="right") - 1
        for i in np.unique(owner):
            own = hits[owner == i]
            found[int(i)] = maximal_segments((own - batch.first[i]).tolist(), model.scores[at[own]].tolist(), DRIFT)
            best[i] = max(s for _, _, s in found[int(i)])
    return best, batch.counts(), found


def maximal_segments(places: list[int], scores: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text: first and last word, and sum.

    Only words of positive score are given; every word between them scores
    `drift`. Each segment is maximal: no longer one around it scores more, and
    those that remain don't overlap. Segments wait on a stack with the running
    total before (`low`) and after (`high`) them; a new one merges with the
    nearest earlier one that starts lower, if it ends higher than that.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        total += drift * (place - before - 1)
        low, high, first = total, total + score, place
        below = len(stack) - 1
        while below >= 0:
            if stack[below][2] >= low:
                below = stack[below][4]
            elif stack[below][3] < high:
                first, low = stack[below][0], stack[below][2]
                del stack[below:]
                below = len(stack) - 1
            else:
                break
        stack.append((first, place, low, high, below))
        total, before = high, place
    return [(first, last, high - low) for first, last, low, high, _ in stack]
