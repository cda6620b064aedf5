"""Column-level feature helpers: tag flags, score thresholds and binned means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def multi_hot(text: str | Column, tags: Sequence[str], prefix: str = "has_") -> list[Column]:
    """One 0/1 column per tag: whether the text contains it (NULL text gives
    NULL flags)."""
    c = F.col(text) if isinstance(text, str) else text
    return [c.contains(t).cast("int").alias(f"{prefix}{t}") for t in tags]


def threshold_tags(scores: Sequence[str], cutoff: float = 0.5, label: str = "flagged",
                   tags: str = "tags") -> list[Column]:
    """From score columns: ``label`` true when any score reaches ``cutoff``
    and ``tags`` the names of the columns that do, in the given order."""
    hits = [F.when(F.col(s) >= cutoff, F.lit(s)) for s in scores]
    names = F.array_compact(F.array(*hits))
    return [(F.size(names) > 0).alias(label), names.alias(tags)]


def binned_means(df: DataFrame, col: str, edges: Sequence[float], value: str,
                 bin_name: str = "bin") -> DataFrame:
    """Mean of ``value`` per right-closed bin (edges[i], edges[i+1]] of
    ``col``, with the row count; rows outside every bin are left out. Bins
    are labelled '(lo, hi]'."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col(col) > lo) & (F.col(col) <= hi)
        label = F.lit(f"({lo:g}, {hi:g}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    binned = df.select(expr.alias(bin_name), F.col(value)).where(F.col(bin_name).isNotNull())
    return binned.groupBy(bin_name).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                        F.avg(value).alias(f"mean_{value}"))
