"""Clusters of vectors around centroids, in exact integer arithmetic.

Every component ``x`` becomes the integer ``floor(256 * x)``, so distances,
ties and means are exact and a rerun gives the same clusters on any cluster.

The nearest of ``k`` centroids is found by a knock-out. The plane half-way
between two centroids has an integer normal and an integer threshold, both
computed once per round; the sign of one product tells on which side of it a
vector lies. After ``k - 1`` such tests one centroid is left, and only its
distance is computed. On the plane itself the smaller number wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import reliable

STEPS = 256
#: Beyond this a squared distance between vectors of up to 2,048 components may not fit 64 bits.
LARGEST = 1 << 25
#: Vectors compared at once, so that their normals stay in the processor's cache.
BLOCK = 2048

#: Columns of the result beside the id.
RESULT = {
    "cluster": "int",
    "distance": "long",
    "cluster_inertia": "long",
    "inertia": "long",
    "centroid": "array<long>",
}


class Bisectors:
    """The planes between all pairs of ``centroids`` (integers, one row each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        squares = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, per row."""
        best, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), BLOCK):
            part, winner = rows[at : at + BLOCK], best[at : at + BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", part, self.normals[winner, rival])
                winner[side > self.thresholds[winner, rival]] = rival
            distance[at : at + BLOCK] = ((part - self.centroids[winner]) ** 2).sum(axis=1)
        return best, distance


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    planes, (k, dimensions) = Bisectors(centroids), centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = _matrix(batch.column("point"), dimensions)
            best, _ = planes.nearest(rows)
            for c in np.unique(best):
                own = rows[best == c]
                total[c] += own.sum(axis=0)
                members[c] += len(own)
        own = np.flatnonzero(members)
        values = [pa.array(own), pa.array(members[own]), pa.array(total[own].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(values, ["cluster", "members", "total"])

    parts = points.select("point").mapInArrow(sums, "cluster long, members long, total array<long>")
    # One row per component of a centroid, whatever the number of vectors.
    rows = (
        parts.select("cluster", "members", F.posexplode("total").alias("place", "value"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.sum("members").alias("members"))
        .collect()
    )
    moved = centroids.copy()
    for r in rows:
        moved[r["cluster"], r["place"]] = int(r["value"]) // r["members"]
    return moved


def _usable(vector: Column, dimensions: int) -> Column:
    def good(x: Column) -> Column:
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return (F.size(vector) == dimensions) & F.forall(vector, good)


def cluster(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    seed: int = 2,
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    The centroids start at the vectors whose ids draw the smallest seeded
    SHA-256 hashes and move to their vectors' means ``rounds`` times. Returns
    ``vec_id``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors)
    and the final ``centroid``.

    Vectors that are null, have another number of components, or hold null,
    NaN or infinite ones take no part and are absent from the result. Vectors
    with a component beyond +-131,072 come back with a null cluster, since
    their distances need not fit 64 bits. Repeated rows are
    vectors of their own; with fewer vectors than ``clusters`` each starts
    one. An empty table gives an empty table.
    """
    given = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("point"))
    numbers = F.transform("point", lambda x: F.floor(x.cast("double") * STEPS))
    small = F.forall("point", lambda x: F.abs(x.cast("double")) <= LARGEST / STEPS)
    fitting = F.when(small, numbers).cast("array<int>")
    kept = reliable(given.where(_usable(F.col("point"), dimensions)).select("vec_id", fitting.alias("point")))
    points = kept.where("point is not null")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = points.orderBy(draw, "point").limit(clusters).select("point").collect()
    too_large = kept.where("point is null").select("vec_id", *(F.lit(None).cast(t).alias(n) for n, t in RESULT.items()))
    if not starts:
        return too_large
    centroids = np.array([r["point"] for r in starts], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    planes = Bisectors(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = planes.nearest(_matrix(batch.column("point"), dimensions))
            values = [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(values, ["vec_id", "cluster", "distance"])

    assigned = reliable(points.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    # One row per cluster; try_sum gives null where a sum does not fit 64 bits.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    fits = None not in inertia.values() and sum(inertia.values()) < 1 << 63
    total = sum(inertia.values()) if fits else None
    rows = [(c, inertia[c], total, centroids[c].tolist()) for c in sorted(inertia)]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    summary = vectors.sparkSession.createDataFrame(rows, schema)
    result = assigned.join(F.broadcast(summary), "cluster").select("vec_id", *RESULT)
    return result.unionByName(too_large)
