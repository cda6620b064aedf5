"""Applying fitted models: two-stage scoring and the majority baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cascade_score(df: DataFrame, first, second, passes: Column, out: str = "prediction") -> DataFrame:
    """Score every row with ``first``; rows for which ``passes`` (a condition
    on the first model's output) is false are scored again by ``second``.
    Both models are fitted Spark ML transformers writing ``out``; the result
    keeps the input columns, ``out`` and ``stage`` (1 or 2)."""
    cols = df.columns
    one = first.transform(df)
    kept = one.where(passes).select(*cols, out).withColumn("stage", F.lit(1))
    rest = one.where(~passes).select(*cols)
    two = second.transform(rest).select(*cols, out).withColumn("stage", F.lit(2))
    return kept.unionByName(two)


def majority_baseline(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Accuracy on ``test`` of always predicting the commonest ``label`` of
    ``train`` (ties to the smallest label): one row (majority, accuracy)."""
    counts = train.where(F.col(label).isNotNull()).groupBy(label).count()
    top = counts.orderBy(F.desc("count"), label).first()
    majority = None if top is None else top[label]
    hit = (F.col(label) == F.lit(majority)).cast("double") if majority is not None else F.lit(None).cast("double")
    return test.agg(F.lit(majority).alias("majority"), F.avg(hit).alias("accuracy"))
