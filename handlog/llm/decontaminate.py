"""Finding benchmark passages in documents by winnowed fingerprints.

Two texts that share a window of 13 words share a fingerprint: of every 9
consecutive 5-word grams both keep the one with the least hash. The kept
fingerprints of documents and benchmark items are joined, and each match is
extended word by word over the words beside it, which travel with the
fingerprint, so the documents are read once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handlog.llm.arrow import as_bytes, binary_rows, fixed_rows, map_texts
from handlog.llm.hashing import NOT_ALPHANUMERIC, TextBatch, mix, window_hashes
from handlog.plans.staging import stored

WINDOW, GRAM = 13, 5
#: Grams of which the least is kept; with it, every shared window shares a fingerprint.
SPREAD = WINDOW - GRAM + 1
#: Words that travel with a fingerprint: all that can lie in one window with it.
BEFORE, AROUND = SPREAD - 1, 2 * SPREAD - 1 + GRAM - 1
FILTER_BITS = 23

_MARKS = "row long, words long, hash long, at long, size int, around binary"


def contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row per document row: how many of its words lie in passages of the benchmark items.

    Words are runs of ASCII letters and digits and of all non-ASCII characters;
    A-Z count as a-z. A passage is any 13 consecutive words of an item, or the
    whole item if it is shorter. Columns: the document's id, n_words, n_hit
    (words inside any occurrence of a passage), n_items (items with occurring
    passages), items (their ids as sorted strings) and contaminated (n_hit is
    at least a twentieth of n_words, and not 0).

    NULL and empty texts have no words and are clean; items without words or
    without an id match nothing; rows that repeat an item id count as one item;
    repeated document rows each get their own row. Other columns are ignored.

    A filter of fixed size made from the items' fingerprints keeps most of the
    documents' fingerprints out of the join; it never drops a match.
    """
    item_rows = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")
    )
    bench = stored(_marks(item_rows, None, range(1, WINDOW)).where("hash is not null"), "item-fingerprints")
    lengths = [r[0] for r in bench.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    slots = bench.select(F.expr(f"hash & {(1 << FILTER_BITS) - 1}").alias("slot")).distinct().toArrow()
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[slots.column("slot").to_numpy()] = True

    doc_rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marks = stored(_marks(doc_rows, np.packbits(wanted), lengths), "document-fingerprints")
    spans = _spans(marks.where("hash is not null"), bench)
    found = _summary(spans)
    none = F.array().cast("array<string>")
    return (
        marks.where("hash is null")
        .join(found, "row", "left")
        .select(
            F.col("id").alias(doc_id),
            F.col("words").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", none).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def _marks(rows: DataFrame, wanted: np.ndarray | None, lengths) -> DataFrame:
    """A row with the word count of every text, and a row for each of its fingerprints.

    With `wanted`, only fingerprints that the packed filter knows are listed,
    and every run of as many words as a short item has; without it, the texts
    are items: those under 13 words get one fingerprint of the whole.
    """
    kind = dict(rows.dtypes)["id"]
    lengths = list(lengths)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(as_bytes(batch.column("text")), NOT_ALPHANUMERIC)
        known = None if wanted is None else np.unpackbits(wanted).view(bool)
        counts, owner = texts.counts(), np.repeat(np.arange(len(texts)), texts.counts())
        place = np.arange(len(owner)) - texts.first[owner]
        left = counts[owner] - place
        found = [_winnowed(texts.words, left, known)]
        found += [_runs(texts.words, left, counts[owner], m, known) for m in lengths]
        hashes = np.concatenate([h for h, _, _ in found])
        at = np.concatenate([p for _, p, _ in found])
        size = np.concatenate([np.full(len(h), m, dtype=np.int32) for h, _, m in found])
        around = _around(texts.words, at[: len(found[0][0])], place, left, known is None)
        of = np.concatenate([np.arange(len(texts)), owner[at]])
        blank = np.arange(len(of)) < len(texts)
        pad = lambda x: np.concatenate([np.zeros(len(texts), dtype=x.dtype), x])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(of)),
                batch.column("row").take(pa.array(of)),
                pa.array(counts[of]),
                pa.array(pad(hashes).view(np.int64), mask=blank),
                pa.array(pad(place[at]), mask=blank),
                pa.array(pad(size), mask=blank),
                pa.concat_arrays(
                    [pa.nulls(len(texts), pa.binary()), around, pa.nulls(len(at) - len(around), pa.binary())]
                ),
            ],
            names=["id", "row", "words", "hash", "at", "size", "around"],
        )

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    return map_texts(numbered, "text", run, f"id {kind}, {_MARKS}")


def _winnowed(words: np.ndarray, left: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and places of the grams that are least among some 9 consecutive ones.

    Windows that run over a text's end only add fingerprints.
    """
    grams = window_hashes(words, GRAM)
    if len(grams) == 0:
        return grams, np.empty(0, dtype=np.int64), WINDOW
    least = _sliding(np.minimum, np.concatenate([np.full(BEFORE, ~np.uint64(0)), grams, np.full(BEFORE, ~np.uint64(0))]))
    kept = (_sliding(np.maximum, least) == grams) & (left[: len(grams)] >= GRAM)
    if known is not None:
        kept &= known[grams & np.uint64((1 << FILTER_BITS) - 1)]
    at = np.flatnonzero(kept)
    return grams[at], at, WINDOW


def _sliding(pick: np.ufunc, x: np.ndarray) -> np.ndarray:
    """The least or greatest of every SPREAD consecutive values."""
    width = 1
    while 2 * width <= SPREAD:
        x, width = pick(x[:-width], x[width:]), 2 * width
    return pick(x[: len(x) - (SPREAD - width)], x[SPREAD - width :]) if width < SPREAD else x


def _runs(
    words: np.ndarray, left: np.ndarray, counts: np.ndarray, m: int, known: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and places of all runs of m words, or of the whole texts that have m words."""
    runs = mix(window_hashes(words, m) + np.uint64(m))
    kept = left[: len(runs)] >= m
    kept &= counts[: len(runs)] == m if known is None else known[runs & np.uint64((1 << FILTER_BITS) - 1)]
    at = np.flatnonzero(kept)
    return runs[at], at, m


def _around(words: np.ndarray, at: np.ndarray, place: np.ndarray, left: np.ndarray, item: bool) -> pa.Array:
    """The words around each gram; places outside the text never equal those of the other side."""
    offsets = np.arange(-BEFORE, AROUND - BEFORE)
    inside = (offsets >= -place[at][:, None]) & (offsets < left[at][:, None])
    near = words[np.clip(at[:, None] + offsets, 0, max(len(words) - 1, 0))] if len(at) else np.empty((0, AROUND), np.uint64)
    return binary_rows(np.where(inside, near, np.uint64(item)))


def _spans(marks: DataFrame, bench: DataFrame) -> DataFrame:
    """row, item, start, end: runs of words that a document and an item share."""
    theirs = bench.select(F.col("id").alias("item"), "hash", "size", F.col("around").alias("theirs")).distinct()
    both = marks.select("row", "hash", "size", "at", "around").join(theirs, ["hash", "size"])
    short = both.where(F.col("size") < WINDOW).select("row", "item", F.col("at").alias("start"), F.expr("at + size").alias("end"))

    def extend(batches):
        for batch in batches:
            same = fixed_rows(batch.column("around"), np.uint64, AROUND) == fixed_rows(
                batch.column("theirs"), np.uint64, AROUND
            )
            back = np.cumprod(same[:, BEFORE - 1 :: -1], axis=1).sum(axis=1)
            ahead = np.cumprod(same[:, BEFORE:], axis=1).sum(axis=1)
            at = batch.column("at").to_numpy()
            long = np.flatnonzero((back + ahead >= WINDOW) & (ahead >= GRAM))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(long)),
                    batch.column("item").take(pa.array(long)),
                    pa.array((at - back)[long]),
                    pa.array((at + ahead)[long]),
                ],
                names=["row", "item", "start", "end"],
            )

    long = both.where(F.col("size") == WINDOW).select("row", "item", "at", "around", "theirs")
    return long.mapInArrow(extend, "row long, item string, start long, end long").unionByName(short)


def _summary(spans: DataFrame) -> DataFrame:
    """row, n_hit, items: words covered by the spans of each document, counted once."""
    covered = Window.partitionBy("row").orderBy("start", "end", "item").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(covered), F.lit(0))))
    return (
        spans.distinct()
        .withColumn("new", new)
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    )
