"""Clustering vectors around centroids in whole numbers, with n-simplex projection.

The distances of a vector to a few pivots fix its place: with the pivots as the
base of a simplex, the vector is its apex. Of two apexes, the distance between
their places is at most the true distance, and it is at least that once one of
them is mirrored at the base. Pivots never move, so every vector's apex is
computed once and stored. In each round it rules out the centroids whose lower
bound lies above the least upper bound, and only the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import binary_rows, fixed_rows
from handlog.llm.vectors import is_whole, matrix, new_centres, scaled
from handlog.plans.staging import stored


class Simplex:
    """Pivots as the base of a simplex, in coordinates of their own.

    Pivots that lie too close to the span of earlier ones are left out: they
    tell little and would make the coordinates inexact.
    """

    def __init__(self, candidates: np.ndarray):
        points = candidates.astype(np.float64)
        span = np.sqrt(((points - points[:1]) ** 2).sum(axis=1)).max()
        self.pivots, self.corners = points[:1], np.zeros((1, 0))
        for point in points[1:]:
            apex = self.apexes(point[None, :])[0]
            if apex[-1] > 0.2 * span:
                self.pivots = np.vstack([self.pivots, point])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """The coordinates of each row, from its distances to the pivots; the last one is the height over the base."""
        squares = np.stack([((rows - p) ** 2).sum(axis=1, dtype=np.float64) for p in self.pivots], axis=1)
        base = len(self.pivots) - 1
        inside = np.zeros((len(rows), base))
        for i in range(base):
            corner = self.corners[i + 1]
            known = inside[:, :i] @ corner[:i]
            inside[:, i] = ((squares[:, 0] - squares[:, i + 1] + corner @ corner) / 2 - known) / corner[i]
        height = np.sqrt(np.maximum(squares[:, 0] - (inside**2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each apex, which of the centroids' apexes may be the nearest."""
    flat = ((apexes[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(axis=2)
    heights, others = apexes[:, None, -1], centroids[None, :, -1]
    low, high = np.sqrt(flat + (heights - others) ** 2), np.sqrt(flat + (heights + others) ** 2)
    # The slack covers the rounding of distances and coordinates.
    slack = 1e-5 * (1 + np.abs(apexes).max(axis=1, initial=0) + np.abs(centroids).max(initial=0))
    return low <= high.min(axis=1, keepdims=True) + slack[:, None]


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the smaller number at a tie, and the exact squared distance."""
    maybe = possible(apexes, simplex.apexes(centroids))
    own, least = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(maybe[:, k])
        distance = ((rows[at] - centroid) ** 2).sum(axis=1)
        closer = distance < least[at]
        own[at[closer]], least[at[closer]] = k, distance[closer]
    return own, least


def clusters(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: int = 1024,
    seed: str = "3",
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's id, cluster and squared distance to its centroid; and the centroids.

    Each component x counts as floor(scale * x). The first centroids are the
    vectors whose `<seed>:<id>` has the smallest SHA-256. Every round assigns all
    vectors, then moves each centroid to the floor of its vectors' mean; at the end
    they are assigned once more. All of it is exact, so results don't depend on
    partitions.

    Vectors that are NULL, of another width, or with a NULL or non-finite number
    are left out. Repeated rows count as often as they occur. A vector without an
    id is assigned but starts no centroid. With fewer than k vectors there are as many
    clusters as those, and none give an empty result. Very large components are
    cut to about 2^27, so that distances fit into 64 bits. Other columns are ignored.
    """
    usable = vectors.where(is_whole(F.col(embedding)) & (F.size(embedding) == width))
    rows = usable.select(F.col(vec_id).alias("id"), scaled(F.col(embedding), scale, width).alias("vector"))
    kind = dict(rows.dtypes)["id"]
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.where("id is not null").orderBy(order, "vector").limit(k).collect()
    if not first:
        first = rows.orderBy("vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.select(F.col("id").alias(vec_id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = binary_rows(simplex.apexes(matrix(batch, "vector", width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, apexes], names=["id", "vector", "apex"])

    placed = stored(rows.mapInArrow(project, f"id {kind}, vector array<int>, apex binary"), "apexes")

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        members = matrix(batch, "vector", width)
        apexes = fixed_rows(batch.column("apex"), np.float64, len(simplex.pivots))
        return members, nearest(members, apexes, centroids, simplex)[0]

    for _ in range(rounds):
        before, centroids = centroids, new_centres(placed, centroids, assign)
        if np.array_equal(before, centroids):
            break

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = fixed_rows(batch.column("apex"), np.float64, len(simplex.pivots))
            own, least = nearest(matrix(batch, "vector", width), apexes, centroids, simplex)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(own.astype(np.int32)), pa.array(least)], names=["id", "cluster", "distance"]
            )

    found = stored(placed.mapInArrow(finish, f"id {kind}, cluster int, distance long"), "clusters")
    return found.withColumnRenamed("id", vec_id), centroids
