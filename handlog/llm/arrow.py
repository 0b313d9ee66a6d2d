"""Working through large texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about `most` bytes; one row is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(
    df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """`function` on every piece of the rows; it sees the columns of `df` and returns those of `schema`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                yield function(piece)

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The texts as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def fixed_rows(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """A binary column whose values all hold `width` numbers, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), width)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], type=pa.binary())
