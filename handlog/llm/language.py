"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import pieces

UNKNOWN = "und"
ORDERS = (1, 2, 3)
SLOT_BITS = 16
PIECE_BYTES = 1 << 18


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, and the log-probability of every n-gram slot in each of them.

    All rows with a language count, whole texts. The counts are summed by Spark;
    what comes back has a fixed number of slots for each language, whatever the
    size of the corpus. The last row of the matrix holds the languages' shares
    of the rows. Without labelled rows there are no languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                langs = np.array(piece.column("lang").to_pylist())
                names = np.unique(langs)
                for name in names:
                    own = totals.setdefault(str(name), np.zeros((1 << SLOT_BITS) + 1, dtype=np.int64))
                    own[-1] += np.count_nonzero(langs == name)
                for slots, owner in _slots(piece.column("text").to_pylist()):
                    for name in names:
                        totals[str(name)][:-1] += np.bincount(slots[(langs == name)[owner]], minlength=1 << SLOT_BITS)
        for name, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used), pa.array(own[used])], names=["lang", "slot", "n"]
            )

    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(names))
    totals = np.zeros(((1 << SLOT_BITS) + 1, len(languages)))
    for k, name in enumerate(languages):
        own = names == name
        totals[table.column("slot").to_numpy()[own], k] = table.column("n").to_numpy()[own]
    grams = totals[:-1] + 0.5
    return languages, np.log(np.vstack([grams / grams.sum(axis=0), totals[-1:] / totals[-1:].sum()])).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], log_odds: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, lang_pred and score, the probability of that language.

    The whole text is scored. A text that is NULL or has no letter, or any text
    if no language was learned, is `und` with score 0. Ties go to the first
    language by name. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    names = np.array([*languages, UNKNOWN], dtype=object)
    model = docs.sparkSession.sparkContext.broadcast(log_odds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                texts = piece.column("text").to_pylist()
                best, sure = _classify(texts, model.value)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(names[best], type=pa.string()), pa.array(sure)],
                    names=["id", "lang_pred", "score"],
                )

    return rows.mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)


def _classify(texts: list[str | None], model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The column of the likeliest language of each text, -1 for none, and its probability."""
    known = np.array([next(filter(str.isalpha, t or ""), None) is not None for t in texts], dtype=bool)
    if model.shape[1] == 0:
        return np.full(len(texts), -1), np.zeros(len(texts))
    logs = np.tile(model[-1].astype(np.float64), (len(texts), 1))
    for slots, owner in _slots(texts):
        for k in range(model.shape[1]):
            logs[:, k] += np.bincount(owner, weights=model[:-1, k][slots], minlength=len(texts))
    best = logs.argmax(axis=1)
    sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(known, best, -1), np.where(known, sure, 0.0)


def _slots(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: the hashed n-grams of all texts in lower case, and the text that each is from.

    One length at a time, so that a very long text takes little memory."""
    texts = [f" {(t or '').lower()} " for t in texts]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    gram = letters
    for n in range(1, max(ORDERS) + 1):
        if n > 1:
            gram = (gram[: len(letters) - n + 1] * np.uint32(0x01000193)) ^ letters[n - 1 :]
        if n in ORDERS:
            inside = owner[: len(gram)] == owner[n - 1 :]
            yield ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS))[inside], owner[: len(gram)][inside]
