"""Exact centroid clustering of embeddings, with distances filtered by a
rotation.

Vectors are put on an integer grid and turned once, so that their principal
directions come first. Of each turned vector only the leading coordinates and
the length of the rest are kept. The distance between leading coordinates plus
the difference of the rests, all squared, never exceeds the full distance.
Most centroids are ruled out by that bound; the others are compared in whole
numbers. The result is thus exact, whatever the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import settled
from fieldwork.llm.grid import as_long, column_sums, complete, matrix, on_grid, square_sums, squares_fit, summed

STEPS = 1024
LEADING = 16


@dataclass
class Rotation:
    """Principal directions (columns, leading ones only) around ``centre``."""

    axes: np.ndarray
    centre: np.ndarray

    def turned(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row and the length of the rest."""
        away = x.astype(float) - self.centre
        near = away @ self.axes
        return near, np.sqrt(np.maximum((away**2).sum(1) - (near**2).sum(1), 0))


def fit_rotation(grid: DataFrame, width: int, leading: int = LEADING) -> Rotation:
    """From the covariance of all vectors in column ``x``."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"), width).astype(float)
        return np.r_[len(x), x.sum(0), (x.T @ x).ravel()]

    found = summed(grid, products)
    centre = found[1:width + 1] / found[0]
    _, axes = np.linalg.eigh(found[width + 1:].reshape(width, width) / found[0] - np.outer(centre, centre))
    return Rotation(np.ascontiguousarray(axes[:, ::-1][:, :leading]), centre)


def distances(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to one centroid."""
    return square_sums(x - centroid)


def assign(x: np.ndarray, near: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each row (the first of equally near ones), its exact
    squared distance, and how many distances were computed in full."""
    near_c, rest_c = rotation.turned(centroids)
    size, size_c = (near**2).sum(1) + rest**2, (near_c**2).sum(1) + rest_c**2
    bound = size[:, None] + size_c - 2 * (near @ near_c.T + np.outer(rest, rest_c))
    # More than rounding can have added.
    bound -= 1e-9 * (size[:, None] + size_c) + 1
    first = bound.argmin(1)
    best = square_sums(x - centroids[first])
    if not squares_fit(x) or not squares_fit(centroids * 2):
        best = best.astype(object)
    cluster, done = first.copy(), len(x)
    for k, centroid in enumerate(centroids):
        open_ = np.flatnonzero((first != k) & (bound[:, k] <= best.astype(float)))
        done += len(open_)
        found = distances(x[open_], centroid)
        better = (found < best[open_]) | ((found == best[open_]) & (k < cluster[open_]))
        cluster[open_[better]], best[open_[better]] = k, found[better]
    return cluster, best, done


def cluster_vectors(vectors: DataFrame, start: Column, clusters: int, rounds: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", width: int = 64, steps: int = STEPS) -> DataFrame:
    """One row per vector: the id, ``cluster``, its squared ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid``, an array of whole numbers.

    The vectors with the smallest ``start`` values are the first centroids
    (nulls last, equal values by the vector). In each of ``rounds`` rounds
    every vector joins its nearest centroid, of equally near ones the first,
    and each centroid that has vectors moves to their mean, rounded down. Then
    the vectors join once more.

    Entries are multiplied by ``steps`` and rounded down. Vectors that are
    null, hold a null or non-finite entry or have another length than
    ``width`` are left out; repeated rows and null ids count like others. With
    fewer vectors than ``clusters``, each one starts a cluster. Distances and
    sums beyond 64 bits are null.
    """
    kept = vectors.filter(complete(F.col(vector_col)) & (F.size(vector_col) == width)).select(
        F.col(id_col).alias("id"), on_grid(F.col(vector_col), steps).alias("x"), start.alias("start"))
    firsts = kept.select("x", "start").orderBy(F.asc_nulls_last("start"), "x").limit(clusters).collect()
    schema = (f"id {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long, "
              "cluster_inertia long, inertia long, centroid array<long>")
    if not firsts:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    centroids, rotation = np.array([r["x"] for r in firsts], np.int64), fit_rotation(kept.select("x"), width)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            near, rest = rotation.turned(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * near.shape[1], pa.int32()), pa.array(near.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("x"), lists, pa.array(rest)], names=["id", "x", "near", "rest"])

    turned = settled(kept.select("id", "x").mapInArrow(turn, f"{schema.split(',')[0]}, x array<long>, near array<double>, rest double"), "turned-vectors")
    depth = rotation.axes.shape[1]

    def joined(batch: pa.RecordBatch, centroids: np.ndarray):
        x, near = matrix(batch.column("x"), width), matrix(batch.column("near"), depth)
        return x, *assign(x, near, batch.column("rest").to_numpy(), centroids, rotation)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x, cluster, _ = joined(batch, centroids)
            return np.concatenate([np.r_[len(own := x[cluster == k]), column_sums(own)] for k in range(len(centroids))])

        found = summed(turned, part, exact=True).reshape(len(centroids), width + 1)
        return np.array([[v // row[0] for v in row[1:]] if row[0] else old for row, old in zip(found, centroids)], np.int64)

    for _ in range(rounds):
        centroids = moved(centroids)

    def inertias(batch: pa.RecordBatch) -> np.ndarray:
        _, cluster, best = joined(batch, centroids)
        return np.array([int(best[cluster == k].sum()) for k in range(len(centroids))], object)

    inertia = summed(turned, inertias, exact=True)
    per_cluster, total = as_long(inertia), as_long(np.array([inertia.sum()], object))

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.array(centroids.tolist(), pa.list_(pa.int64()))
        for batch in batches:
            _, cluster, best = joined(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster, pa.int32()), as_long(best), per_cluster.take(pa.array(cluster)),
                 total.take(pa.array(np.zeros(len(cluster), int))), own.take(pa.array(cluster))],
                names=["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return turned.mapInArrow(result, schema).withColumnRenamed("id", id_col)
