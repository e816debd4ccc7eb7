"""Centroid clustering of integer vectors with Ptolemaic lower bounds.

For any four points, Ptolemy's inequality says d(x,c) d(p,q) >= |d(x,p) d(c,q)
- d(x,q) d(c,p)|. The distances of all vectors from a few fixed pivots are
stored once; each round then needs only those of its centroids to rule most
candidates out, and evaluates the others exactly.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensor_risk.llm import nearest as N
from sensor_risk.llm.storage import stored

PIVOTS = 4


def ptolemaic_bounds(cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of squared distances, from the vectors' distances to the pivots; rounded down."""
    own = np.sqrt(N.squares(centroids, pivots).astype(float))
    between = np.sqrt(N.squares(pivots, pivots).astype(float))
    bounds = np.zeros((len(cached), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, two = cached[:, [p]] * own[:, q], cached[:, [q]] * own[:, p]
        np.maximum(bounds, (np.abs(one - two) - N.SLACK * (one + two)) / between[p, q], out=bounds)
    return bounds ** 2 * (1 - N.SLACK)


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every (vec_id, embedding) vector.

    Vectors that are null, have other than ``size`` components, or hold a
    null, NaN or infinity are left out. Components become floor(scale * x).
    The first centroids are the vectors whose ids have the smallest hashes;
    fewer vectors give fewer clusters. Equal distances go to the smaller
    cluster number, and a cluster without vectors keeps its centroid.
    """
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    whole = N.whole_vectors(vectors.where(F.size("embedding") == size), scale, F.col("vec_id"))
    start = whole.orderBy(first.asc_nulls_last(), "whole").limit(count).collect()
    if not start:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r["whole"] for r in start], np.int64)
    pivots = N.spread_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = np.sqrt(N.squares(N.checked(N.matrix(batch["whole"])), pivots).astype(float))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["whole"], pa.array(away.tolist(), pa.list_(pa.float64()))],
                                             ["vec_id", "whole", "away"])

    rows = stored(whole.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        measure, "vec_id long, whole array<long>, away array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple:
        whole = N.matrix(batch["whole"])
        return whole, *N.nearest(whole, centroids, ptolemaic_bounds(N.matrix(batch["away"], float), centroids, pivots))

    def totals(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (assigned(batch, centroids) for batch in batches if len(batch))
            return N.total_rows(N.sums(number, whole, len(centroids)) for whole, number, _ in parts)

        return rows.select("whole", "away").mapInArrow(add, N.TOTALS)

    for _ in range(rounds):
        centroids = N.moved(centroids, totals(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, number, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    found = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))])
    places = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in row]) for row in centroids])
    return found.select("vec_id", "cluster", "distance", per_cluster[F.col("cluster")].alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), places[F.col("cluster")].alias("centroid"))
