"""Whole-column Python steps over Arrow arrays of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_BYTES = 4 << 20


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_arrays(column: pa.Array, most: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into parts of about ``most`` bytes; one row at least,
    whatever its length."""
    start = held = 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if row > start and held + size > most:
            yield column.slice(start, row - start)
            start, held = row, 0
        held += size
    yield column.slice(start)


def map_column(df: DataFrame, source: str, compute: Callable[[pa.Array], pa.Array], name: str, kind: str) -> DataFrame:
    """Add column ``name``, computed part by part from column ``source``.

    Only that column travels to Python. One already called ``name`` is replaced.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([compute(part) for part in small_arrays(column)])

    # A filter on the result must not be moved below it, which would compute it twice.
    made = F.arrow_udf(run, kind).asNondeterministic()
    return df.withColumn(name, made(F.col(source)))
