"""Exact k-means on integer vectors, with a progressive search for the nearest centroid.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps
distances up to a constant factor and stays in whole numbers. Its first
coefficients hold the coarse shape. Their squared differences add up to a lower
bound of the distance, so most centroids drop out after a few coefficients. All
coefficients are added up for the centroids that are left, and the result is
the exact nearest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import load_table

SIZE = 64
CLUSTERS, ROUNDS, SEED = 40, 5, 2
SCALE = 256
STEPS = (0, 4, 8, 16, 32, 64)
LARGEST = 1 << 24
ROWS = 8192


def walsh_matrix(size: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows by their number of sign changes (coarse to fine)."""
    matrix = np.ones((1, 1), dtype=np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


WALSH = walsh_matrix(SIZE)


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column with 64 finite components, and floor(256 * x) of these.

    Rows that are null, have another length, or hold a null or non-finite component are left out.
    """
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == SIZE)
    flat = column.take(pa.array(rows)).flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, SIZE)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * SCALE)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"vector components over {LARGEST // SCALE} in size are too large for 64-bit distances")
    return rows[finite], scaled.astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones, the smallest number."""
    points, centres = vectors @ WALSH.T, centroids @ WALSH.T

    def part(rows: np.ndarray, numbers: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((points[rows, first:last] - centres[numbers, first:last]) ** 2).sum(axis=-1)

    rows = np.arange(len(points))
    bound = ((points[:, None, : STEPS[1]] - centres[None, :, : STEPS[1]]) ** 2).sum(axis=-1)
    likely = bound.argmin(axis=1)
    most = part(rows, likely, 0, SIZE)
    row, number = np.nonzero(bound <= most[:, None])
    total = bound[row, number]
    for first, last in zip(STEPS[1:-1], STEPS[2:]):
        total = total + part(row, number, first, last)
        alive = total <= most[row]
        row, number, total = row[alive], number[alive], total[alive]
    order = np.lexsort((number, total, row))
    best = order[np.searchsorted(row[order], rows)]
    return number[best], total[best] // SIZE


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The kept vectors with the smallest hashes of seed and ``vec_id``, in that order."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column(1))
            columns = [batch.column(0).take(pa.array(rows)), pa.array(list(values), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "vector"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    kept = vectors.select(digest.alias("digest"), "embedding").mapInArrow(keep, "digest string, vector array<bigint>")
    chosen = kept.orderBy(F.col("digest").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in chosen], dtype=np.int64).reshape(-1, SIZE)


def updated_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's floored mean over the vectors nearest to it; one without vectors stays.

    A task sends one row of sums per cluster, however many vectors it reads.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), SIZE), dtype=np.int64)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            values = whole_vectors(batch.column(0))[1]
            for some in np.array_split(values, len(values) // ROWS + 1):
                number = nearest(some, centroids)[0]
                np.add.at(sums, number, some)
                counts += np.bincount(number, minlength=len(centroids))
        filled = np.flatnonzero(counts)
        columns = [pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    parts = vectors.select("embedding").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(SIZE)]
    updated = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).collect():
        updated[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(SIZE)]
    return updated


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` updates of the centroids.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared, between
    whole numbers), ``cluster_inertia`` and ``inertia`` (distances summed over
    its cluster and over all) and ``centroid_sha256``. Vectors that aren't 64
    finite numbers are left out; a component beyond 65,536 raises an error. Fewer
    vectors than ``clusters`` make fewer clusters, and an empty table gives no
    rows. Repeated rows count each time. Other columns are ignored.
    """
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = updated_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column(1))
            found = [nearest(some, centroids) for some in np.array_split(values, len(values) // ROWS + 1) if len(some)]
            number, distance = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            columns = [batch.column(0).take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = vectors.select("vec_id", "embedding").mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint")
    assigned = materialize(assigned, "assigned-vectors")
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [
        (number, inertia, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for number, inertia in sums.items()
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return assigned.join(F.broadcast(vectors.sparkSession.createDataFrame(described, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return cluster_vectors(load_table(spark, data_dir, "embeddings"))
