"""Near-duplicate vectors by quantised tile products with rigorous error bounds.

The vectors of a label are dealt into tiles, and every two tiles meet in one
task. There the vectors are rounded to 8-bit codes, whose products are exact
integers; with the length of each vector's rounding error they bound the true
cosine from above. Only pairs whose bound reaches the threshold are computed
again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.components import components
from handlog.plans.staging import stored

TILE = 1024


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector row: how many others it is linked with, and its group.

    Vectors are linked when their labels are equal and their cosine is at least
    `threshold`. Columns: the vector's id, n_links, component_id (the smallest
    id reachable over links, its own included) and kept (true for the vector
    that has that id).

    Nothing is linked with a vector that is NULL, empty or zero or that holds a
    NULL or non-finite number, with one whose label or id is NULL, or between
    vectors of different length. Rows that repeat an id count as one vector in
    the counts. Equal vectors are compared once, however many they are. Other
    columns are ignored.
    """
    kind = dict(vectors.dtypes)[vec_id]
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    groups = stored(
        rows.where(usable).distinct().groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    met = stored(_compared(groups, threshold, kind), "vector-links")
    labels = components(met.select(F.col("node").alias("a"), F.col("near").alias("b")))
    linked = met.groupBy("node").agg(F.sum("n").alias("n"))
    found = (
        groups.join(linked, "node", "left")
        .join(labels, "node", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "node").alias("component"))
    )
    usable_rows = rows.withColumn("key", F.when(usable, F.col("vector")))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return usable_rows.join(found.withColumnRenamed("vector", "key"), ["label", "key"], "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n", F.lit(0)).alias("n_links"),
        own.alias("component_id"),
        own.eqNullSafe(F.col("id")).alias("kept"),
    )


def _compared(groups: DataFrame, threshold: float, kind: str) -> DataFrame:
    """node, near, n: for each vector of two tiles, the vectors linked with it and one that ties it to its group."""
    tiles = F.ceil(F.col("size") / TILE).cast("long")
    sizes = groups.groupBy("label", F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("size"))
    dealt = (
        groups.withColumn("width", F.size("vector"))
        .join(sizes, ["label", "width"])
        .withColumn("own", F.pmod(F.xxhash64("vector"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .select("label", "width", "x", "y", "own", "node", "copies", F.col("vector").cast("array<double>").alias("vector"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, copies, node = (table.column(c).to_numpy() for c in ("own", "copies", "node"))
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        full = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(own), -1)
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        a, b = linked_pairs(full[left], full[right], threshold)
        a, b = left[a], right[b]
        if x == y:
            a, b = a[a < b], b[a < b]
        n = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
        some = np.flatnonzero(n)
        near = _smallest_tied(node, a, b)
        pick = lambda of: table.column("node").combine_chunks().take(pa.array(of))
        return pa.table({"node": pick(some), "near": pick(near[some]), "n": pa.array(n[some].astype(np.int64))})

    return dealt.groupBy("label", "width", "x", "y").applyInArrow(compare, f"node {kind}, near {kind}, n long")


def _smallest_tied(node: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place, the place of the smallest node that the pairs tie it to."""
    order = np.argsort(node, kind="stable")
    rank = np.empty(len(node), dtype=np.int64)
    rank[order] = np.arange(len(node))
    while True:
        before = rank.copy()
        least = np.minimum(rank[a], rank[b])
        np.minimum.at(rank, a, least)
        np.minimum.at(rank, b, least)
        if np.array_equal(rank, before):
            return order[rank]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of rows whose cosine is at least the threshold.

    A unit vector u is s * q + e with 8-bit codes q and a rounding error e of
    known length. So u . v is at most s * t * (q . r) + |s q| |f| + |e| |t r| + |e| |f|.
    Code products stay below 2^24 for up to 1,040 dimensions and are then exact
    in single precision; the last term covers rounding beyond that.
    """
    (u, q, s, e), (v, r, t, f) = _quantised(left), _quantised(right)
    most = (q @ r.T) * s[:, None] * t[None, :]
    most += (1 + e)[:, None] * f[None, :] + e[:, None] * (1 + f)[None, :] + e[:, None] * f[None, :] + 1e-4
    a, b = np.nonzero(most >= threshold)
    sure = np.empty(len(a), dtype=bool)
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        sure[part] = np.einsum("ij,ij->i", u[a[part]], v[b[part]]) >= threshold
    return a[sure], b[sure]


def _quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit codes (as floats, for fast products), the codes' steps and the errors' lengths."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    error = np.sqrt(((unit - codes * step[:, None]) ** 2).sum(axis=1))
    return unit, codes.astype(np.float32), step.astype(np.float32), error.astype(np.float32)
