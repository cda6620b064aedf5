"""Cleaning operators: missing values, sentinels, validity rules, capping
and skew treatment. Each computes its statistics in one aggregate and
applies them as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators.ordering import exact_quantiles


def drop_missing(df: DataFrame, how: str = "any", thresh: int | None = None,
                 subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any or all values missing, or fewer than ``thresh`` present."""
    return df.na.drop(how=how, thresh=thresh, subset=list(subset) if subset else None)


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NaN or infinite."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        cond = cond & ~(F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(cond)


def drop_sparse_columns(df: DataFrame, max_share: float) -> DataFrame:
    """Drop the columns whose share of NULLs is above ``max_share`` (one aggregate)."""
    shares = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns]).first()
    return df.drop(*[c for c in df.columns if shares[c] is not None and shares[c] > max_share])


def fill_constant(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs of the columns whose type matches ``value``."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def impute(df: DataFrame, fit_on: DataFrame, cols: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill NULLs with the mean or exact median of ``fit_on`` (train rows)."""
    if strategy == "mean":
        stats = fit_on.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    else:
        long = fit_on.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])))
        stats = {r.c: r.value for r in exact_quantiles(long, "x", [0.5], by=["c"]).collect()}
    return df.select(*[
        F.coalesce(F.col(c), F.lit(stats.get(c)).cast(df.schema[c].dataType)).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def flag_sentinel(df: DataFrame, col: str, value, flag: str) -> DataFrame:
    """Add a 0/1 flag for the sentinel value and turn it into NULL."""
    hit = F.col(col).eqNullSafe(F.lit(value))
    return df.withColumn(flag, hit.cast("int")).withColumn(col, F.when(~hit, F.col(col)))


def keep_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every named rule, and the rejects with the first rule broken."""
    reason = None
    for name, ok in rules.items():
        broken = ~F.coalesce(ok, F.lit(False))
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    tagged = df.withColumn("__reason", reason)
    return (tagged.where(F.col("__reason").isNull()).drop("__reason"),
            tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason"))


def _percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict:
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])))
    out: dict = {}
    for r in exact_quantiles(long, "x", probs, by=["c"]).collect():
        out[(r.c, r.p)] = r.value
    return out


def winsorize(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Floor and cap each column at its exact ``lo`` and ``hi`` percentiles
    (NULL stays NULL)."""
    q = _percentiles(df, cols, [lo, hi])
    exprs = []
    for c in df.columns:
        if c in cols and (c, lo) in q:
            x = F.col(c).cast("double")
            exprs.append(F.when(x < q[(c, lo)], q[(c, lo)]).when(x > q[(c, hi)], q[(c, hi)])
                         .otherwise(x).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def treat_skew(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Skew above 1: cap at the percentiles, then log(x + 1); skew below -1:
    cap, then exp(x); otherwise unchanged. Skewness of all columns in one
    aggregate."""
    skews = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in cols]).first().asDict()
    capped = winsorize(df, [c for c in cols if skews[c] is not None and abs(skews[c]) > 1], lo, hi)
    out = []
    for c in df.columns:
        s = skews.get(c) if c in cols else None
        if s is not None and s > 1:
            out.append(F.log1p(F.col(c)).alias(c))
        elif s is not None and s < -1:
            out.append(F.exp(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return capped.select(*out)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType))
            and f.name not in exclude]
