"""Sampling and splitting that repeat exactly on rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.hashing import stable_hash


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (all when fewer): those with the smallest seeded
    hash of ``key``, ties by the key. A top-n, so each task keeps only n
    rows before they meet."""
    h = stable_hash(*key, seed=seed)
    return df.withColumn("__h", h).orderBy("__h", *key).limit(n).drop("__h")


def ordered_split(df: DataFrame, order: str, cutoffs: Sequence, labels: Sequence[str]) -> DataFrame:
    """Label rows by half-open ranges of ``order``: labels[0] below
    cutoffs[0], labels[i] in [cutoffs[i-1], cutoffs[i]), the last label from
    the last cutoff on. NULL order gives a NULL split."""
    if len(labels) != len(cutoffs) + 1:
        raise ValueError("need one more label than cutoffs")
    c = F.col(order)
    expr: Column = F.when(c < F.lit(cutoffs[0]), F.lit(labels[0]))
    for cut, label in zip(cutoffs[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(cut), F.lit(label))
    expr = expr.when(c.isNotNull(), F.lit(labels[-1]))
    return df.withColumn("split", expr)


def leading_fraction_cutoff(df: DataFrame, order: str, fraction: float) -> object:
    """The value of ``order`` below which about ``fraction`` of the rows lie
    (an approximate quantile, one pass), for ``ordered_split``."""
    return df.approxQuantile(order, [fraction], 1e-4)[0]
