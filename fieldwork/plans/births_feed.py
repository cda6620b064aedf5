"""Monitoring of the raw birth feed: values that stand for 'unknown' or can't be true."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.tables import read_table

# Values that the registries write for 'unknown'.
SENTINELS = {"weight_pounds": 99.99, "gestation_weeks": 99}


def _impossible(column: str) -> Column:
    c = F.col(column)
    if column == "weight_pounds":
        return (c <= 0) | F.isnan(c) | (c == float("inf"))
    if column in ("gestation_weeks", "mother_age"):
        return c <= 0
    if column in ("plurality", "source_month"):
        return ~c.between(1, 5 if column == "plurality" else 12)
    return F.lit(False)


def sentinel_report(births: DataFrame) -> DataFrame:
    """One row per column with its NULLs, sentinels and impossible values, all
    counted in one pass over the stored rows, copies included."""
    def counts(c: str) -> Column:
        sentinel = F.col(c) == SENTINELS[c] if c in SENTINELS else F.lit(False)
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("n_rows"), F.count_if(F.col(c).isNull()).alias("n_null"),
                        F.count_if(sentinel).alias("n_sentinel"), F.count_if(_impossible(c)).alias("n_out_of_range"))

    found = births.agg(F.array(*[counts(c) for c in births.columns]).alias("c")).select(F.inline("c"))
    return found.withColumn("bad_pct", F.try_divide(100.0 * (F.col("n_sentinel") + F.col("n_out_of_range")), F.col("n_rows")))


def births_sentinel_report(spark: SparkSession, root: str) -> DataFrame:
    """Unknown and impossible values per column of the stored births."""
    return sentinel_report(read_table(spark, root, "births"))
