"""How far the distributions of two samples lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators.ordering import running_totals


def _values(columns: Sequence[str], side: Column, kind: str) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("feature"), side.alias("first"), F.col(c).cast(kind).alias("value")) for c in columns])


def _counts(long: DataFrame) -> DataFrame:
    return long.groupBy("feature", "value").agg(
        F.count(F.when(F.col("first"), 1)).alias("a"), F.count(F.when(~F.col("first"), 1)).alias("b"))


def _sides(counts: DataFrame, numeric: bool) -> DataFrame:
    """Rows, values and mean of either side per feature; ``value`` NULL is a gap."""
    held = lambda n: F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(n))), F.lit(0))
    total = lambda n: F.sum(F.col("value") * F.col(n)) if numeric else F.lit(None).cast("double")
    return counts.groupBy("feature").agg(
        F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), held("a").alias("n_a"), held("b").alias("n_b"),
        F.try_divide(total("a"), held("a")).alias("mean_a"), F.try_divide(total("b"), held("b")).alias("mean_b"))


def compare_samples(df: DataFrame, first: Column, columns: Sequence[str]) -> DataFrame:
    """One row per column: feature, kind, n_a, n_b, missing_a_pct,
    missing_b_pct, mean_a, mean_b and distance; side a is where ``first`` holds.

    The distance of numbers is the largest difference between the shares of
    values up to any number, that of text half the summed differences of the
    values' shares. Equal values are counted first, then added up in value
    ranges, so no task holds a whole column. NaN counts as missing. A distance
    is NULL if a side has no value.
    """
    text = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    numbers = [c for c in columns if c not in text]
    parts = []
    if numbers:
        long = df.select(F.inline(_values(numbers, first, "double"))).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
        counts = _counts(long)
        sides = _sides(counts, True)
        running = running_totals(counts.where("value is not null"), "value", {"a": "up_to_a", "b": "up_to_b"}, by=["feature"])
        gap = F.abs(F.try_divide("up_to_a", "n_a") - F.try_divide("up_to_b", "n_b"))
        distance = running.join(sides.select("feature", "n_a", "n_b"), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
        parts.append(sides.join(distance, "feature", "left").withColumn("kind", F.lit("numeric")))
    if text:
        counts = _counts(df.select(F.inline(_values(text, first, "string"))))
        sides = _sides(counts, False)
        gap = F.abs(F.try_divide("a", "n_a") - F.try_divide("b", "n_b"))
        distance = (counts.where("value is not null").join(sides.select("feature", "n_a", "n_b"), "feature")
                    .groupBy("feature").agg((F.sum(gap) / 2).alias("distance")))
        parts.append(sides.join(distance, "feature", "left").withColumn("kind", F.lit("text")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    missing = lambda n, rows: F.try_divide(100.0 * (F.col(rows) - F.col(n)), F.col(rows))
    return both.select("feature", "kind", "n_a", "n_b", missing("n_a", "rows_a").alias("missing_a_pct"),
                       missing("n_b", "rows_b").alias("missing_b_pct"), "mean_a", "mean_b", "distance")
