"""Clusters of embeddings around integer centroids, found with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import cut_lineage

#: Integers per unit of a component, so that sums are exact in any order.
STEPS = 64
#: Squared distances of vectors within this size fit into 64 bits.
LARGEST = 2**21
ROWS_AT_ONCE = 2048


class SortedCentroids:
    """Per dimension, the centroids in the order of their values."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.take_along_axis(centroids.T, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the closest centroid of every vector; ties go to the smaller number.

        Every dimension's list is walked outward from the vector's own value,
        one centroid a step.  A centroid gets its exact distance when a list
        first shows it.  One that no list has shown is at least as far away as
        the last steps of all lists together, so a vector is done once that
        sum exceeds its best distance; at equality an unseen tie may remain.
        """
        rows, (size, k) = len(vectors), self.values.shape
        best, number = np.full(rows, np.iinfo(np.int64).max), np.full(rows, k)
        seen = np.zeros((rows, k), dtype=bool)
        above = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in range(size)], axis=1)
        below, dims, going = above - 1, np.arange(size), np.arange(rows)
        for _ in range(k):
            x, up, down = vectors[going], above[going], below[going]
            rise = np.where(up < k, self.values[dims, np.minimum(up, k - 1)] - x, np.iinfo(np.int64).max)
            fall = np.where(down >= 0, x - self.values[dims, np.maximum(down, 0)], np.iinfo(np.int64).max)
            upward = rise < fall
            shown = self.order[dims, np.where(upward, up, down)]
            above[going], below[going] = up + upward, down - ~upward
            new = np.zeros((len(going), k), dtype=bool)
            np.put_along_axis(new, shown, True, axis=1)
            new &= ~seen[going]
            seen[going] |= new
            for c in np.flatnonzero(new.any(axis=0)):
                at = going[new[:, c]]
                distance = ((vectors[at] - self.centroids[c]) ** 2).sum(axis=1)
                closer = (distance < best[at]) | ((distance == best[at]) & (c < number[at]))
                best[at[closer]], number[at[closer]] = distance[closer], c
            frontier = (np.minimum(rise, fall) ** 2).sum(axis=1)
            going = going[frontier <= best[going]]
            if not len(going):
                break
        return number, best


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add cluster and distance, the number and squared distance of each vector's closest centroid."""
    lists = SortedCentroids(centroids)

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for i in range(0, len(whole), ROWS_AT_ONCE):
                frame = whole.iloc[i : i + ROWS_AT_ONCE]
                cluster, distance = lists.nearest(np.stack(frame["point"]).astype(np.int64))
                yield frame.assign(cluster=cluster, distance=distance)

    return vectors.mapInPandas(of, "vec_id long, point array<long>, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """Cluster embeddings around ``k`` centroids with whole-number components.

    A component x becomes floor(64 * x).  The start centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``.  Every round assigns all
    vectors to their closest centroid and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.  Sums are over whole
    numbers, so the result does not depend on how rows are spread over tasks.

    Returns vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia, inertia (its sums over the cluster and over all; NULL if
    beyond 64 bits) and centroid_sha256.  Left out are vectors that are NULL, have
    another number of components than ``size``, or hold a NULL, a non-finite
    one or one beyond 2,097,152 in size.  Repeated rows count as often as they
    occur; those with a NULL vec_id come last among the start centroids.  With
    fewer than ``k`` vectors there are fewer centroids.
    """
    point = F.col("embedding").cast("array<double>")
    usable = F.forall(point, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    points = vectors.where((F.size("embedding") == size) & usable).select("vec_id", F.transform(point, lambda x: F.floor(x * STEPS)).alias("point"))
    points = cut_lineage(points)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([r.point for r in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        sums = [F.sum(F.get("point", F.lit(d))).alias(f"c{d}") for d in range(size)]
        for row in assign(points, centroids).groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), *sums).collect():
            centroids[row.cluster] = [row[f"c{d}"] // row.rows for d in range(size)]
    return _with_totals(cut_lineage(assign(points, centroids)), centroids)


def _with_totals(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the sums of distances and the centroid's digest; there is one row of totals for each centroid."""
    totals = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.try_sum("distance")).first()[0]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    digest = F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster"))
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), digest.alias("centroid_sha256")
    )
