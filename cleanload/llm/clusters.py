"""Clustering vectors around centroids, exactly.

Vectors are rounded to integers, so every run, on any number of tasks, gives the
same clusters.  The Walsh-Hadamard transform keeps distances up to a fixed factor and
gathers what smooth vectors have in few coefficients.  So the search for the nearest
centroid adds up squared differences of coefficients from coarse to fine, and drops
a centroid as soon as it is farther away than another one is in all.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_root

DIMENSIONS = 64
SCALE = 1024
LARGEST = 1 << 24  # distances between greater components would not fit 64 bits
LEVELS = [4, 16, DIMENSIONS]  # coefficients compared before each elimination
ROWS = 8192


def sequency_matrix(n: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of size ``n``, a power of two, rows with fewer
    changes of sign first."""
    h = np.ones((1, 1), np.int64)
    while len(h) < n:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h) != 0).sum(axis=1))]


WALSH = sequency_matrix(DIMENSIONS)


def nearest(coefficients: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest of ``centroids`` (all as coefficients), the first of
    several, and its squared distance times ``DIMENSIONS``."""
    n, k = len(coefficients), len(centroids)
    far, alive = np.zeros((n, k), np.int64), np.ones((n, k), bool)
    begin = 0
    for end in LEVELS:
        for c in range(k):
            row = np.flatnonzero(alive[:, c])
            apart = coefficients[row, begin:end] - centroids[c, begin:end]
            far[row, c] += np.einsum("ij,ij->i", apart, apart)
        begin = end
        if end < DIMENSIONS:
            # The full distance of the best so far is one that the nearest can't exceed.
            guess = np.where(alive, far, np.iinfo(np.int64).max).argmin(axis=1)
            apart = coefficients[:, end:] - centroids[guess, end:]
            bound = far[np.arange(n), guess] + np.einsum("ij,ij->i", apart, apart)
            alive &= far <= bound[:, None]
    best = np.where(alive, far, np.iinfo(np.int64).max).argmin(axis=1)
    return best, far[np.arange(n), best]


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of coefficients that were stored as 32-bit integers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(-1, DIMENSIONS)


def transformed(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, coefficients)`` of every usable vector.

    Usable are vectors of ``DIMENSIONS`` components, none of them NULL, infinite or
    not a number.  Components times ``SCALE`` are rounded down.
    """
    def transform(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
                whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
                data = (whole @ WALSH.T).astype("<i4")
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([row.tobytes() for row in data], pa.binary())],
                                                 ["key", "coefficients"])

    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where((F.size(v) == DIMENSIONS) & finite).select(F.col(key).alias("key"), v.alias("vector"))
    return rows.mapInArrow(transform, f"key {vectors.schema[key].dataType.simpleString()}, coefficients binary")


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` rows whose keys have the smallest hashes, fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(order, "coefficients").limit(k).select("coefficients").collect()
    return np.array([np.frombuffer(r.coefficients, "<i4") for r in first], np.int64).reshape(-1, DIMENSIONS)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of the rows nearest to it, rounded down.  Each
    task sends one sum for each cluster."""
    def sums(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                data = matrix(batch.column("coefficients").slice(at, ROWS))
                cluster, _ = nearest(data, centroids)
                for c in range(len(centroids)):
                    total[c] += data[cluster == c].sum(axis=0)
                count += np.bincount(cluster, minlength=len(centroids))
        c, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(c.ravel()), pa.array(place.ravel()), pa.array(count.repeat(DIMENSIONS)),
                                          pa.array(total.ravel())], ["cluster", "place", "n", "total"])

    found = (rows.select("coefficients").mapInArrow(sums, "cluster long, place long, n long, total long")
             .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    n, total = [0] * len(centroids), np.zeros(centroids.shape, object)  # Python integers don't overflow
    for r in found.collect():
        n[r.cluster], total[r.cluster, r.place] = r.n, int(r.total)
    out = centroids.copy()
    for c, count in enumerate(n):
        if count:
            components = [int(x) // DIMENSIONS // count for x in total[c] @ WALSH.astype(object)]
            out[c] = WALSH @ np.array(components, np.int64)
    return out


class Clusters(NamedTuple):
    """``rows`` are ``(key, cluster, distance)``; ``centroids`` have integer components."""
    rows: DataFrame
    centroids: np.ndarray


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int, key: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Assigns every usable vector to the nearest of ``k`` centroids, the smaller
    number on a tie, after moving the centroids ``rounds`` times.

    Distances are squared, between vectors times ``SCALE``.  Unusable vectors (see
    ``transformed``) have no row; repeated rows each have one.  A centroid that no
    vector is nearest to stays where it is.  Fewer vectors than ``k`` make fewer
    clusters.  Components beyond 16,384 count as 16,384.
    """
    checkpoint_root(vectors.sparkSession)
    rows = transformed(vectors, key, vector).checkpoint()
    centroids = first_centroids(rows, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(rows, centroids)
        if (before == centroids).all():
            break  # further rounds change nothing

    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                number, far = nearest(matrix(part.column("coefficients")), centroids)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(number.astype(np.int32)),
                                                  pa.array(far // DIMENSIONS)], ["key", "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    out = rows.mapInArrow(assign, f"key {kind}, cluster int, distance long").withColumnRenamed("key", key)
    return Clusters(out, centroids @ WALSH // DIMENSIONS)


def per_cluster(values: list) -> Column:
    """The value of the row's cluster."""
    return F.array(*map(F.lit, values))[F.col("cluster")]


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in eight clusters, with how far each cluster and the whole
    spread, and a digest of each cluster's centroid."""
    rows, centroids = cluster(spark.read.parquet(f"{root}/embeddings.parquet"), k=8, rounds=10, seed=3)
    rows = rows.checkpoint()
    spread = {r.cluster: r.far for r in rows.groupBy("cluster").agg(F.sum("distance").alias("far")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return rows.select("vec_id", "cluster", "distance",
                       per_cluster([spread.get(c, 0) for c in range(len(digests))]).cast("long").alias("cluster_inertia"),
                       F.lit(sum(spread.values())).cast("long").alias("inertia"), per_cluster(digests).cast("string").alias("centroid_sha256"))
