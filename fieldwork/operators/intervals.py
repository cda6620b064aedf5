"""Overlaps between intervals of the same key, counted without pairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordering import running_totals


def count_overlaps(df: DataFrame, key: str, start: str, end: str, out: str = "overlaps") -> DataFrame:
    """Add how many other rows of the same ``key`` share a point with a row's
    closed interval from ``start`` to ``end`` (whole numbers, start <= end).

    Of all intervals of the key, those that begin at ``end`` or before meet the
    row's own, except those that ended before ``start``. Both numbers are
    running counts over the key's points in time. The points are cut into
    ranges, so a key with a large share of all rows is spread over many tasks,
    and the work does not grow with the number of overlaps. NULL keys count as
    one key.
    """
    points = df.select(key, F.inline(F.array(
        F.struct(F.col(start).alias("__at"), F.lit(1).alias("__starts"), F.lit(0).alias("__ends")),
        F.struct(F.col(end).alias("__at"), F.lit(0).alias("__starts"), F.lit(1).alias("__ends")))))
    counts = points.groupBy(key, "__at").agg(F.sum("__starts").alias("__starts"), F.sum("__ends").alias("__ends"))
    running = running_totals(counts, "__at", {"__starts": "__begun", "__ends": "__over"}, by=[key])
    at_end = running.select(F.col(key).alias("__k"), F.col("__at").alias("__t"), "__begun")
    at_start = running.select(F.col(key).alias("__k"), F.col("__at").alias("__t"), (F.col("__over") - F.col("__ends")).alias("__gone"))
    met = df.join(at_end, df[key].eqNullSafe(at_end["__k"]) & (df[end] == at_end["__t"])).drop("__k", "__t")
    met = met.join(at_start, met[key].eqNullSafe(at_start["__k"]) & (met[start] == at_start["__t"])).drop("__k", "__t")
    return met.withColumn(out, (F.col("__begun") - F.col("__gone") - 1).cast("bigint")).drop("__begun", "__gone")
