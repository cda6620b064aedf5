"""Column profiles, missing-value reports, correlations and slice rates.

Each report is computed in as few passes as possible: one aggregate for all
per-column counts, an unpivot for distinct values, and the range-based exact
quantiles of :mod:`fieldwork.operators.ordering` for quartiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators.ordering import exact_quantiles, quantile_columns

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def select_by_type(df: DataFrame, include: Sequence[type] = NUMERIC,
                   exclude: Sequence[type] = ()) -> DataFrame:
    """Keep the columns whose type is one of ``include`` and none of ``exclude``."""
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, tuple(include)) and not isinstance(f.dataType, tuple(exclude))]
    return df.select(*keep)


def _missing(field: T.StructField, nan_as_missing: bool = True) -> Column:
    c = F.col(field.name)
    if nan_as_missing and isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(field: T.StructField) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def missing_report(df: DataFrame, any_row_name: str = "__any__",
                   nan_as_missing: bool = True) -> DataFrame:
    """Missing count and share per column (NULL, and NaN for floating columns
    unless ``nan_as_missing`` is off), plus one row counting the rows with any
    gap. One pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(f, nan_as_missing)).alias(f"m{i}") for i, f in enumerate(fields)]
    any_gap = None
    for f in fields:
        gap = _missing(f, nan_as_missing)
        any_gap = gap if any_gap is None else any_gap | gap
    aggs.append(F.count_if(any_gap).alias("m_any"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
             for i, f in enumerate(fields)]
    pairs.append(F.struct(F.lit(any_row_name).alias("column_name"), F.col("m_any").alias("n_missing")))
    long = wide.select("__rows", F.inline(F.array(*pairs)))
    return long.select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("__rows")).alias("missing_pct"),
    )


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, counts, missing share, distinct values,
    range as text, mean, sample deviation and exact quartiles."""
    fields = df.schema.fields
    numeric = [f for f in fields if is_numeric(f.dataType)]
    ranged = [f for f in fields if not isinstance(f.dataType, T.BooleanType)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f)).alias(f"miss{i}"))
    for i, f in enumerate(fields):
        if f in ranged:
            aggs.append(F.min(_present(f)).cast("string").alias(f"min{i}"))
            aggs.append(F.max(_present(f)).cast("string").alias(f"max{i}"))
        if f in numeric:
            aggs.append(F.avg(_present(f).cast("double")).alias(f"mean{i}"))
            aggs.append(F.stddev_samp(_present(f).cast("double")).alias(f"sd{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"miss{i}").cast("bigint").alias("n_missing"),
            (F.col(f"min{i}") if f in ranged else F.lit(None).cast("string")).alias("min_value"),
            (F.col(f"max{i}") if f in ranged else F.lit(None).cast("string")).alias("max_value"),
            (F.col(f"mean{i}") if f in numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"sd{i}") if f in numeric else F.lit(None).cast("double")).alias("stddev"),
        ))
    base = wide.select(F.col("__rows").cast("bigint").alias("n_rows"), F.inline(F.array(*rows)))

    # distinct non-missing values per column from one unpivot to text
    texts = [F.struct(F.lit(f.name).alias("c"), _present(f).cast("string").alias("v")) for f in fields]
    distinct = (df.select(F.inline(F.array(*texts))).where(F.col("v").isNotNull())
                  .distinct().groupBy("c").agg(F.count(F.lit(1)).alias("n_distinct")))

    quart = None
    if numeric:
        nums = [F.struct(F.lit(f.name).alias("column_name"),
                         _present(f).cast("double").alias("x")) for f in numeric]
        long = df.select(F.inline(F.array(*nums)))
        q = exact_quantiles(long, "x", [0.25, 0.5, 0.75], by=["column_name"])
        quart = quantile_columns(q, ["column_name"], {0.25: "q1", 0.5: "median", 0.75: "q3"})

    out = base.join(distinct.withColumnRenamed("c", "column_name"), "column_name", "left")
    if quart is not None:
        out = out.join(quart, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(n) for n in ("q1", "median", "q3")])
    return out.select(
        "column_name", "data_type", "n_rows", "n_missing",
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value", "max_value", "mean", "stddev", "q1", "median", "q3")


def pearson(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are present; NULL when either
    is constant there."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    spread = F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(F.when(x.isNotNull(), y))
    return F.try_divide(F.covar_pop(x, y), spread)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and sample covariance for every ordered pair of
    ``cols`` (the diagonal is 1.0 and the sample variance), in one aggregate."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(pearson(a, b).alias(f"r_{i}_{j}"))
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            corr = F.lit(1.0) if i == j else F.col(f"r_{lo}_{hi}")
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), corr.alias("corr"),
                                 F.col(f"c_{lo}_{hi}").alias("covariance")))
    return wide.select(F.inline(F.array(*rows)))


def slice_rates(df: DataFrame, features: Sequence[str], condition: Column) -> DataFrame:
    """Share of rows meeting ``condition`` in each value of each feature
    (NULL its own value), against the overall share."""
    slices = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    flagged = df.select(condition.cast("int").alias("__hit"), F.inline(F.array(*slices)))
    grouped = flagged.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("births"), F.avg("__hit").alias("low_rate"))
    overall = df.select(F.avg(condition.cast("int"))).scalar()
    return grouped.select(
        "feature", "value", F.col("births").cast("bigint").alias("births"), "low_rate",
        overall.alias("overall_rate"),
        F.when(overall != 0, F.col("low_rate") / overall).alias("lift"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table of one column."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
