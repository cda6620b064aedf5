"""Learned interactions of the birth-weight model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldwork.plans.birth_models import birth_weight_model_comparison, counted_examples, fit_interaction_model


def test_both_models_beat_the_mean(spark, data_dir):
    rmse = {r["model"]: r["rmse"] for r in birth_weight_model_comparison(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rmse) == {"train mean", "hashed crosses", "learned interactions"}
    assert rmse["learned interactions"] < 0.95 * rmse["train mean"]
    assert rmse["learned interactions"] < 1.05 * rmse["hashed crosses"]


def test_equal_examples_are_fitted_as_one_row_that_counts_as_often(spark):
    # Made-up births: the plurality decides the weight, and one weight in ten of each group is far off.
    rows = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 'True', 'False') as is_male", "27 + int(id % 40 = 0) as mother_age",
        "if(id % 8 < 6, 'Single(1)', 'Twins(2)') as plurality", "38 as gestation_weeks",
        "if(id % 8 < 6, 7.5D, 5.0D) + if(int(id / 8) % 10 = 0, 2.0D, 0.0D) as weight_pounds")
    counted = counted_examples(rows)
    assert counted.count() == rows.drop("weight_pounds").distinct().count() == 5
    assert counted.agg(F.sum("share")).first()[0] == pytest.approx(5)
    means = rows.groupBy("plurality").agg(F.avg("weight_pounds").alias("mean"))
    scored = fit_interaction_model(rows).transform(rows).groupBy("plurality").agg(F.avg("prediction").alias("found")).join(means, "plurality")
    assert all(r["found"] == pytest.approx(r["mean"], abs=0.03) for r in scored.collect())
