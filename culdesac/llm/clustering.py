"""Clusters of integer vectors around centroids, found through their Walsh-Hadamard transforms.

The transform multiplies all squared distances by the length of the vectors, so the first
coefficients of a vector and a centroid already tell a distance that the full one can't fall below.
Coefficients are taken from coarse (few sign changes) to fine, and centroids that are certainly farther
than one whose distance is known in full are dropped on the way.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import stored
from culdesac.llm.vectors import matrix, whole_vectors

#: Coefficients looked at before centroids are dropped for the first, second, ... time.
LEVELS = (8, 16, 32)


@cache
def walsh(size: int) -> np.ndarray:
    """The Hadamard matrix of ``size``, a power of two, its columns ordered by their number of sign changes."""
    signs = np.ones((1, 1))
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[:, np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0), kind="stable")]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones the first."""
    size = x.shape[1]
    # Doubles are exact for the usual small components, whole numbers for all that ``whole_vectors`` lets pass.
    exact = np.float64 if max(np.abs(x).max(initial=0), np.abs(centroids).max()) < 1 << 19 else np.int64
    signs = walsh(size).astype(exact)
    a, b = x.astype(exact) @ signs, centroids.astype(exact) @ signs
    ends = [e for e in LEVELS if e < size] + [size]
    first = ends[0]
    sums = np.zeros((len(a), len(b)), exact)
    for i in range(first):
        sums += np.square(a[:, i, None] - b[None, :, i])
    known = np.square(a - b[sums.argmin(axis=1)]).sum(axis=1)
    row, at = np.nonzero(sums <= known[:, None])
    sums = sums[row, at]
    for start, end in zip(ends, ends[1:], strict=False):
        sums += np.square(a[row, start:end] - b[at, start:end]).sum(axis=1)
        still = sums <= known[row]
        row, at, sums = row[still], at[still], sums[still]
    order = np.lexsort((at, sums, row))
    best = order[np.r_[True, np.diff(row[order]) > 0]] if len(order) else order
    return at[best], (sums[best] // size).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; those without any stay."""
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = matrix(batch["x"], size)
            cluster, _ = nearest(x, centroids)
            n += np.bincount(cluster, minlength=len(n))
            members = np.arange(len(n))[:, None] == cluster
            total += (members.astype(np.float64) @ x).astype(np.int64)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.select("x").mapInArrow(sums, "cluster int, n long, total array<long>")
    each = parts.select("cluster", "n", F.posexplode("total").alias("at", "total"))
    moved = centroids.copy()
    for cluster, at, n, total in each.groupBy("cluster", "at").agg(F.sum("n"), F.sum("total")).collect():
        moved[cluster, at] = total // n
    return moved


def cluster_vectors(table: DataFrame, vector: str, clusters: int, rounds: int, seed: int, size: int = 64) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for each vector of ``size`` components.

    Components count as ``floor(256 * component)``.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Each round assigns every vector to its nearest centroid and moves the centroids to
    the means, rounded down; then vectors are assigned once more.  ``distance`` is squared; the inertias sum it over the cluster
    and over all vectors.  Rows without a vector of that size, or with a null, non-finite or huge component, are left
    out.  Repeated rows count as often as they occur, rows without an id come last as first centroids, and fewer vectors than
    ``clusters`` give fewer clusters.  Only centroids, ``clusters`` at most, pass through the driver.
    """
    vectors = stored(whole_vectors(table, vector, ["vec_id"], size), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(matrix(batch["x"], size), centroids)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = stored(vectors.mapInArrow(rows, schema), "nearest-centroids")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    described = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
