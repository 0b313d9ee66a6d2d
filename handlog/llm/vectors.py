"""Vectors as whole numbers, for results that don't depend on rounding or on the order of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def largest(width: int) -> int:
    """The size up to which numbers may go, so that squared distances of `width` of them fit into 64 bits."""
    return min(math.isqrt((1 << 62) // max(width, 1)) // 2, (1 << 31) - 1)


def scaled(vector: Column, scale: int, width: int) -> Column:
    """floor(scale * x) of each component, within the largest size for this width."""
    most = float(largest(width))
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int")
    )


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A list column whose values all hold `width` numbers, as a matrix of 64-bit numbers."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def new_centres(
    rows: DataFrame, centres: np.ndarray, assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Each centre replaced by the floor of its members' exact mean; centres without members stay.

    `assign` gives, for a batch, each member's vector and the number of its centre.
    A task sends one row per centre, with its members' number and sums, and Spark adds them up.
    """
    k, width = centres.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            members, own = assign(batch)
            order = np.argsort(own, kind="stable")
            count = np.bincount(own, minlength=k)
            some = np.flatnonzero(count)
            if len(some):
                total[some] += np.add.reduceat(members[order], (np.cumsum(count) - count)[some], axis=0)
            n += count
        some = np.flatnonzero(n)
        flat = pa.array(np.column_stack([n[some], total[some]]).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * (width + 1)), flat)
        yield pa.RecordBatch.from_arrays([pa.array(some), lists], names=["centre", "sums"])

    parts = rows.mapInArrow(sums, "centre long, sums array<long>").select("centre", F.posexplode("sums").alias("place", "part"))
    # Decimals, as sums over very many rows may not fit into 64 bits.
    added = parts.groupBy("centre", "place").agg(F.sum(F.col("part").cast("decimal(19,0)")).alias("sum"))
    whole = {(centre, place): int(total) for centre, place, total in added.collect()}
    out = centres.copy()
    for (centre, place), total in whole.items():
        if place:
            out[centre, place - 1] = total // whole[centre, 0]
    return out
