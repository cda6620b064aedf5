"""How jobs hold up as their tables grow: what they must not hold per row or value."""

from __future__ import annotations

import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fieldwork.plans import births, credit
from fieldwork.sources.tables import spread


def _births(spark, folder, ids):
    rows = [(i, 2001, "TX", 20 + i % 3) for i in ids]
    spark.createDataFrame(rows, "record_id long, source_year int, state string, mother_age int").write.parquet(f"{folder}/births.parquet")
    return str(folder)


def test_distinct_counts_make_no_sketch_per_value(spark, tmp_path):
    found = births.births_distinct_counts(spark, _births(spark, tmp_path, [1, 1, 2, 3, 4]))
    assert {r.column_name: (r.exact, r.approx) for r in found.collect()} == {
        "state": (1, 1), "mother_age": (3, 3), "record_id": (4, 4)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_value = re.findall(r"keys=\[column_name#\d+, v#\d+\], functions=\[(.*)\]", plan)
    assert by_value and not any("approx_count_distinct" in functions for functions in by_value)


def test_rows_of_one_file_are_spread_over_tasks(spark, scratch):
    spark.range(100).coalesce(1).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    tasks = lambda df: df.select(F.spark_partition_id()).distinct().count()
    assert (tasks(spread(rows, "id", least=30)), tasks(spread(rows, "id"))) == (3, 1)
    assert spread(rows, "id", least=30).count() == 100


def test_trials_fitted_side_by_side_score_as_they_do_alone(spark):
    rows = [(float(i % 3 == 0), Vectors.dense([i % 3 + i % 7, i % 5]), i % 2) for i in range(60)]
    data = spark.createDataFrame(rows, ["label", "features", "fold"])
    trials = [{"regParam": 0.01, "maxIter": 5}, {"regParam": 0.5, "maxIter": 20}]
    together = credit._cross_validated(LogisticRegression(), trials, data, folds=2)
    for trial, found in zip(trials, together):
        assert found == pytest.approx(credit._cross_validated(LogisticRegression(), [trial], data, folds=2)[0])
