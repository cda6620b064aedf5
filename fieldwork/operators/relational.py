"""Relational building blocks that are more than one Spark call: shares of
a total, conditional rates, contingency tables with margins, top-k per
group and keyed enrichment joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, col: str, out: str = "share_pct") -> DataFrame:
    """Each row's value as a percentage of the column total (a scalar
    subquery, so no join and no single-partition window)."""
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(out, F.lit(100.0) * F.col(col) / total)


def conditional_rate(df: DataFrame, keys: Sequence[str], condition: Column, out: str = "rate") -> DataFrame:
    """Share of each group's rows meeting ``condition``, with the group size."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 (F.count_if(condition) / F.count(F.lit(1))).alias(out))


def crosstab(df: DataFrame, row: str, col: str, total_label: str = "__total__") -> DataFrame:
    """Counts by (row, col) with row, column and grand totals (``cube``)."""
    cube = df.cube(row, col).agg(F.count(F.lit(1)).alias("count"),
                                 F.grouping(row).alias("__gr"), F.grouping(col).alias("__gc"))
    return cube.select(
        F.when(F.col("__gr") == 1, F.lit(total_label)).otherwise(F.col(row).cast("string")).alias(row),
        F.when(F.col("__gc") == 1, F.lit(total_label)).otherwise(F.col(col).cast("string")).alias(col),
        F.col("count").cast("bigint"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by ``order`` (Spark limits each group's
    window before the shuffle when it can)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def flag_overlaps(df: DataFrame, keys: Sequence[str], start: str, end: str, tie: str,
                  out: str = "overlaps") -> DataFrame:
    """Flag each closed interval [start, end] that overlaps another interval
    of the same key (a shared endpoint counts), without pairing intervals.

    In (start, end, tie) order an interval meets an earlier one exactly when
    the largest end before it reaches its start, and a later one exactly when
    the next interval starts before its end. The running maximum is folded
    per (key, start range) and carried across ranges, and the next start
    comes from the range-split ``next_value``, so a key with a third of all
    intervals is still spread over many tasks. Intervals with a NULL bound
    are never flagged and meet no other.
    """
    from fieldwork.operators.ordering import _join_on, next_value, value_buckets

    valid = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    invalid = df.where(F.col(start).isNull() | F.col(end).isNull()).withColumn(out, F.lit(False))
    work = valid.withColumn("__s", F.col(start).cast("double"))
    work, b = value_buckets(work, "__s", None)
    inside = Window.partitionBy(*keys, b).orderBy(start, end, tie).rowsBetween(Window.unboundedPreceding, -1)
    work = work.withColumn("__local", F.max(end).over(inside))
    tops = work.groupBy(*keys, b).agg(F.max(end).alias("__top"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("__carry", F.max("__top").over(before)).drop("__top")
    work = _join_on(work, tops, list(keys), b)
    work = next_value(work.drop(b), list(keys), [start, end, tie], start, out="__next", time_col="__s")
    prev_end = F.greatest("__local", "__carry")
    flag = F.coalesce(prev_end >= F.col(start), F.lit(False)) | F.coalesce(F.col("__next") <= F.col(end), F.lit(False))
    flagged = work.withColumn(out, flag).drop("__s", "__local", "__carry", "__next")
    return flagged.unionByName(invalid)
