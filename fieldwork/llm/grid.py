"""Vectors on an integer grid, so that sums over them are exact in any order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No grid value lies farther from zero, so that differences of two fit into 64 bits.
FARTHEST = 1 << 61


def complete(vector: Column) -> Column:
    """Whether a vector is present and every entry is a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """Each entry times ``steps``, rounded down. Values beyond ``FARTHEST`` on
    either side become that bound."""
    low, high = F.lit(-float(FARTHEST)), F.lit(float(FARTHEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(low, F.least(high, x.cast("double") * F.lit(float(steps))))))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column, all of length ``width``, as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def column_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of the columns, as Python integers."""
    far = len(x) and int(np.abs(x).max()) * len(x) >= 2**63
    return (x.astype(object) if far else x).sum(0).astype(object)


def squares_fit(x: np.ndarray) -> bool:
    """Whether 64 bits hold the sum of squares of every row, going by the largest entry."""
    return not x.size or int(np.abs(x).max())**2 * x.shape[1] < 2**63


def square_sums(x: np.ndarray) -> np.ndarray:
    """Exact sum of squares of each row, as Python integers where 64 bits may not do."""
    return (x * x).sum(1) if x.dtype != object and squares_fit(x) else (x.astype(object)**2).sum(1)


def as_long(values: np.ndarray) -> pa.Array:
    """Null where 64 bits do not hold a value."""
    return pa.array(values if values.dtype != object else [int(v) if v < 2**63 else None for v in values], pa.int64())


def summed(blocks: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], exact: bool = False) -> np.ndarray:
    """Sum over all batches of the equally long arrays that ``part`` gives.

    Every task adds up its own batches; Spark adds what the tasks found.
    ``exact`` sums are sums of Python integers. Without any rows the result is
    empty.
    """
    kind, arrow = ("decimal(38,0)", pa.decimal128(38, 0)) if exact else ("double", pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch)
                total = found if total is None else total + found
        if total is not None:
            values = [Decimal(int(v)) for v in total] if exact else total.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(arrow))], names=["part"])

    rows = (blocks.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).collect())
    values = [r["value"] for r in sorted(rows, key=lambda r: r["at"])]
    return np.array([int(v) for v in values], object) if exact else np.array(values, float)
