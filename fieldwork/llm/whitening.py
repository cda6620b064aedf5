"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors X, one row each, stay distributed. Alternating products
Xv and X'u build an orthonormal basis on either side, in which X is a small
bidiagonal matrix; its singular values and vectors give the standard
deviations and principal components. Every new basis vector is made orthogonal
to all earlier ones. A left vector has an entry per row of X, so it is never
gathered: it is kept as the combination of X's columns that makes it.

Vectors are first put on an integer grid. That makes their mean exact, and
repeated vectors, which count once, recognisable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import settled
from fieldwork.llm.grid import as_long, column_sums, complete, matrix, on_grid, square_sums, summed

STEPS = 64
COMPONENTS = 16
# Relative size of a residual below which a component is settled, and of a new
# direction below which it is rounding alone.
SETTLED = 1e-13
NOTHING = 1e-11
SEED = 5


@dataclass
class Whitening:
    """Result of a fit; ``axes`` has one column per component.

    ``count`` vectors with exact entry sums ``sums`` were fitted. ``spread``
    holds the variance along each axis, ``total`` that of all entries, and
    ``identity_error`` by how much the covariance of the whitened vectors
    differs from the identity at most.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    total: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.spread / self.total

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.sums, self.count)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.spread))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of each row to the mean, times ``count`` squared."""
        most = max(int(np.abs(x).max(initial=0)), 1) * self.count + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < 2**62 else object
        return as_long(square_sums(x.astype(kind) * self.count - self.sums.astype(kind)))


def centred(x: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Rows minus the mean: first its whole part, exactly, then the rest."""
    whole = np.array([s // count for s in sums], np.int64)
    rest = np.array([s % count / count for s in sums], float)
    return (x - whole).astype(float) - rest


def _blocks(grid: DataFrame, width: int) -> DataFrame:
    """Each distinct vector once, many packed into one binary value."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([matrix(batch.column(0), width).tobytes()], pa.binary())], names=["block"])

    return settled(grid.select("x").distinct().mapInArrow(pack, "block binary"), "distinct-vectors")


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its parts along the columns of ``basis``; the second turn
    removes what rounding left of them."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _unit(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    v = _orthogonal(v, basis)
    return v / np.linalg.norm(v)


def bidiagonalise(multiply, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and values of X, largest first.

    ``multiply(c, others, back)`` forms u = Xc and returns the products of u
    with X times each column of ``others``, the squared length of u and, if
    ``back`` is set, X'u. Ends once the ``wanted`` leading ones are settled to
    double precision, or after ``width`` steps, when all are.
    """
    rng = np.random.default_rng(SEED)
    right, left = np.zeros((width, 0)), np.zeros((width, 0))
    small = np.zeros((width, width))
    v, scale, restarted = _unit(rng.standard_normal(width), right), 0.0, False
    for step in range(width):
        right = np.c_[right, v]
        along, length, _ = multiply(v, left, False)
        c = v - left @ along
        a = np.sqrt(max(length - along @ along, 0.0))
        scale = max(scale, np.sqrt(length))
        b, back = 0.0, np.zeros(width)
        if a > NOTHING * scale:
            # The product back also tells how far u is from orthogonal, which is then put right.
            along, length, back = multiply(c / a, left, True)
            further = c / a - left @ along
            norm = np.sqrt(length - along @ along)
            back = (back - right @ (small[:step, :step + 1].T @ along)) / norm
            left, a = np.c_[left, further / norm], a * norm
            rest = _orthogonal(back, right)
            b = np.linalg.norm(rest)
        else:
            a, left = 0.0, np.c_[left, np.zeros(width)]
        small[step, step] = a
        if step + 1 == width:
            break
        if b > NOTHING * scale:
            v, small[step, step + 1] = _unit(rest / b, right), b
            p, s, _ = np.linalg.svd(small[:step + 1, :step + 1])
            if step >= wanted and not restarted and (b * np.abs(p[step, :wanted]) <= SETTLED * s[0]).all():
                break
        else:
            # The space reached so far is closed; the rest is searched from a new start.
            restarted, v = True, _unit(rng.standard_normal(width), right)
    size = right.shape[1]
    _, values, turn = np.linalg.svd(small[:size, :size])
    return (right @ turn.T)[:, :wanted], values[:wanted]


def fit_whitening(grid: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on column ``x``, integer vectors of length ``width``, each distinct
    one once. Components along which nothing varies are left out. None if
    there are no vectors."""
    blocks = _blocks(grid, width).persist()
    unpack = lambda batch: np.concatenate([np.frombuffer(b.as_buffer(), np.int64) for b in batch.column(0)]).reshape(-1, width)
    found = summed(blocks, lambda batch: np.r_[len(x := unpack(batch)), column_sums(x)], exact=True)
    if not len(found):
        blocks.unpersist()
        return None
    count, sums = found[0], found[1:]

    def multiply(c: np.ndarray, others: np.ndarray, back: bool):
        def part(batch: pa.RecordBatch) -> np.ndarray:
            y = centred(unpack(batch), sums, count)
            u = y @ c
            return np.r_[(y @ others).T @ u, u @ u, y.T @ u if back else np.zeros(0)]

        out = summed(blocks, part)
        k = others.shape[1]
        return out[:k], out[k], out[k + 1:]

    total = summed(blocks, lambda batch: np.array([(centred(unpack(batch), sums, count)**2).sum()]))[0] / count
    axes, values = bidiagonalise(multiply, width, min(components, width)) if total else (np.zeros((width, 0)), np.zeros(0))
    varies = values > 1e-9 * values.max(initial=0)
    fitted = Whitening(count, sums, axes[:, varies], values[varies]**2 / count, total, 0.0)
    if varies.any():
        def products(batch: pa.RecordBatch) -> np.ndarray:
            z = fitted.whitened(unpack(batch))
            return (z.T @ z).ravel()

        size = int(varies.sum())
        fitted.identity_error = float(np.abs(summed(blocks, products).reshape(size, size) / count - np.eye(size)).max())
    blocks.unpersist()
    return fitted


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           steps: int = STEPS) -> tuple[DataFrame, Whitening | None]:
    """Whitened vectors, one row each (the id, ``deviation`` and the array
    ``whitened``), and the fit.

    Entries are first multiplied by ``steps`` and rounded down. Rows whose
    vector is null or holds a null or non-finite entry are left out, and so are
    those of another length than most (of equally frequent lengths the greatest counts). Repeated rows and null ids all
    stay. ``deviation`` is the squared distance to the mean times the squared
    number of distinct vectors, null beyond 64 bits. Without vectors or without any variance, the table has no rows.
    """
    kept = vectors.filter(complete(F.col(vector_col))).select(F.col(id_col).alias("id"), on_grid(F.col(vector_col), steps).alias("x"))
    widths = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    kept = kept.filter(F.size("x") == width)
    fitted = fit_whitening(kept, width, components) if width else None
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    if fitted is None or not fitted.axes.shape[1]:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col), fitted

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            z = fitted.whitened(x)
            ends = pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), fitted.deviations(x), pa.ListArray.from_arrays(ends, pa.array(z.ravel()))],
                                             names=["id", "deviation", "whitened"])

    return kept.mapInArrow(project, schema).withColumnRenamed("id", id_col), fitted
