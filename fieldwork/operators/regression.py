"""Linear regression from sums that can be kept and added up.

The sums of a set of rows are all that a least-squares fit needs. Those of new
rows are added to the saved ones, so a model of everything so far never reads
old rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Rows, products of all pairs of terms, products with the target, and the
    target's squares, summed."""

    rows: int
    terms: np.ndarray
    target: np.ndarray
    squares: float

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.rows + other.rows, self.terms + other.terms, self.target + other.target, self.squares + other.squares)

    def fit(self, ridge: float = 1e-9) -> np.ndarray:
        """Least-squares coefficients; ``ridge``, relative to the terms' size,
        decides between terms that the rows cannot tell apart."""
        scale = np.sqrt(np.maximum(np.diag(self.terms), 1e-300))
        scaled = self.terms / np.outer(scale, scale)
        return np.linalg.solve(scaled + ridge * np.eye(len(scale)), self.target / scale) / scale

    def rmse(self, coefficients: np.ndarray) -> float:
        """Error of the coefficients on the rows that the sums cover."""
        left = self.squares - 2 * coefficients @ self.target + coefficients @ self.terms @ coefficients
        return float(np.sqrt(max(left, 0.0) / max(self.rows, 1)))


def sum_moments(rows: DataFrame, terms: list[Column], target: str) -> Moments:
    """Sums over all rows with a target; a NULL term counts as 0."""
    width = len(terms) + 1
    known = rows.where(F.col(target).isNotNull()).select(
        F.array(*[F.coalesce(t.cast("double"), F.lit(0.0)) for t in terms], F.col(target).cast("double")).alias("x"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total, count = total + x.T @ x, count + len(x)
        yield pa.RecordBatch.from_arrays([pa.array([[*total.ravel().tolist(), float(count)]], pa.list_(pa.float64()))], names=["part"])

    sums = {r["at"]: r["value"] for r in known.mapInArrow(products, "part array<double>").select(
        F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()}
    found = np.array([sums.get(i, 0.0) for i in range(width * width + 1)])
    both = found[:-1].reshape(width, width)
    return Moments(int(found[-1]), both[:-1, :-1], both[:-1, -1], float(both[-1, -1]))
