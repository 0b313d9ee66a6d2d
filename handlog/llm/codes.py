"""Compressing vectors to short codes, with Orchard's search for the nearest codebook entry.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its own codebook. Every entry keeps the others in order of their
distance to it. The search walks along the list of the best entry so far and jumps
to the list of a better one as soon as it meets it; what lies beyond twice the
current distance can't be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.vectors import is_whole, matrix, new_centres, scaled
from handlog.plans.staging import stored


class Neighbours:
    """Codebooks (part, entry, components) with each entry's list of the others, nearest first."""

    def __init__(self, books: np.ndarray):
        self.books = books
        self.between = ((books[:, :, None, :] - books[:, None, :, :]) ** 2).sum(axis=3)
        self.lists = np.argsort(self.between, axis=2, kind="stable")

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For parts (row, part, components), the nearest entry, the lower number at a tie, and the squared distance.

        All searches of a batch take their steps together; those that are done drop out.
        """
        n, positions, _ = parts.shape
        entries = self.books.shape[1]
        flat = parts.reshape(n * positions, -1)
        book = np.tile(np.arange(positions), n)
        best = np.zeros(len(flat), dtype=np.int64)
        least = ((flat - self.books[book, best]) ** 2).sum(axis=1)
        seen = np.zeros((len(flat), entries), dtype=bool)
        seen[:, 0] = True
        step = np.zeros(len(flat), dtype=np.int64)
        going = np.arange(len(flat))
        while len(going):
            other = self.lists[book[going], best[going], step[going]]
            # Half the distance between entries, as four times the smaller one might not fit into 64 bits.
            near = np.sqrt(self.between[book[going], best[going], other]) / 2 <= np.sqrt(least[going]) * (1 + 1e-9)
            going, other = going[near], other[near]
            step[going] += 1
            new = ~seen[going, other]
            at, other = going[new], other[new]
            seen[at, other] = True
            distance = ((flat[at] - self.books[book[at], other]) ** 2).sum(axis=1)
            better = (distance < least[at]) | ((distance == least[at]) & (other < best[at]))
            moved = at[better]
            best[moved], least[moved], step[moved] = other[better], distance[better], 0
            going = going[step[going] < entries]
        return best.reshape(n, positions), least.reshape(n, positions)


def codes(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's id, label, code and squared error; and the codebooks (part, entry, components).

    Each component x counts as floor(scale * x). A code has two hexadecimal digits
    per part, so there are at most 256 entries. Codebooks start as the parts of the vectors with the smallest ids;
    every round assigns all parts, then moves each entry to the floor of its parts'
    mean, and entries without parts stay. At the end parts are assigned again. All
    of it is exact, so results don't depend on partitions.

    Vectors that are NULL, empty, or with a NULL or non-finite number are left
    out, as are those of another length than the one with the smallest id, which
    must be a multiple of `parts`. Repeated rows count as often as they occur. Vectors
    without an id come last when codebooks start. Fewer vectors than entries make
    shorter codebooks, and none give an empty result. Very large components are cut,
    so that distances fit into 64 bits. Other columns are ignored.
    """
    usable = vectors.where(is_whole(F.col(embedding)) & (F.size(embedding) > 0)).select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector")
    )
    smallest = [F.col("id").asc_nulls_last(), F.col("vector")]
    one = usable.orderBy(*smallest).first()
    width = len(one["vector"]) if one else parts
    if width % parts:
        raise ValueError(f"vectors of {width} numbers can't be cut into {parts} equal parts")
    rows = usable.where(F.size("vector") == width).withColumn("vector", scaled(F.col("vector"), scale, width))
    kinds = dict(rows.dtypes)
    first = np.array([r["vector"] for r in rows.orderBy(*smallest).limit(entries).collect()], dtype=np.int64)
    books = first.reshape(-1, parts, width // parts).transpose(1, 0, 2)
    schema = f"id {kinds['id']}, label {kinds['label']}, code string, error long"
    if not one:
        none = [F.lit("").alias("code"), F.lit(0).cast("long").alias("error")]
        return rows.select(F.col("id").alias(vec_id), F.col("label").alias(label), *none).limit(0), books
    whole = stored(rows, "whole-vectors")
    cut = lambda batch: matrix(batch, "vector", width).reshape(-1, parts, width // parts)
    for _ in range(rounds):
        search = Neighbours(books)

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            members = cut(batch)
            own = search.nearest(members)[0] + np.arange(parts) * search.books.shape[1]
            return members.reshape(-1, width // parts), own.ravel()

        before, books = books, new_centres(whole, books.reshape(-1, width // parts), assign).reshape(books.shape)
        if np.array_equal(before, books):
            break
    search = Neighbours(books)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, least = search.nearest(cut(batch))
            text = [bytes(row).hex() for row in own.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(text, type=pa.string()), pa.array(least.sum(axis=1))],
                names=["id", "label", "code", "error"],
            )

    found = stored(whole.mapInArrow(finish, schema), "codes")
    return found.withColumnsRenamed({"id": vec_id, "label": label}), books
