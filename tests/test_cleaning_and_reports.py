"""Cleaning operators and reports against brute force on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fieldwork.operators.cleaning import impute, keep_valid, treat_skew, winsorize
from fieldwork.operators.relational import crosstab
from fieldwork.plans.headlines import classification_report


def test_winsorize_and_impute(spark):
    vals = [float(v) for v in range(1, 101)] + [1000.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double")
    out = winsorize(df, ["x"]).toPandas().sort_values("id")
    arr = np.array([v for v in vals if v is not None])
    lo, hi = np.percentile(arr, 1), np.percentile(arr, 99)
    want = [None if v is None else min(max(v, lo), hi) for v in vals]
    got = out.x.tolist()
    assert all((w is None and (g is None or np.isnan(g))) or np.isclose(g, w) for g, w in zip(got, want))
    filled = impute(df, df, ["x"], "median").toPandas()
    assert filled.x.isna().sum() == 0 and filled.x.iloc[-1] == np.median(arr)


def test_treat_skew_logs_right_skewed(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 2, 2, 3, 50, 100]], "x double")
    out = treat_skew(df, ["x"]).toPandas().x
    assert out.max() < np.log1p(100.0) + 1e-9


def test_keep_valid_reports_first_rule(spark):
    df = spark.createDataFrame([(1, 5.0, 1), (2, 1.0, 1), (3, 1.0, 0), (4, None, 2)], "id int, fare double, n int")
    good, bad = keep_valid(df, {"fare_below_minimum": F.col("fare") >= 2.5, "no_passengers": F.col("n") > 0})
    assert [r.id for r in good.collect()] == [1]
    assert {r.id: r.reason for r in bad.collect()} == {2: "fare_below_minimum", 3: "fare_below_minimum",
                                                      4: "fare_below_minimum"}


def test_crosstab_margins(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "x")], "r string, c string")
    got = {(r.r, r.c): r["count"] for r in crosstab(df, "r", "c").collect()}
    assert got[("__total__", "__total__")] == 4 and got[("a", "__total__")] == 2 and got[("__total__", "x")] == 3


def test_classification_report_matches_counts(spark):
    rows = [(1, 1)] * 8 + [(1, 0)] * 2 + [(0, 0)] * 6 + [(0, 1)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["class"]: r for r in classification_report(df).collect()}
    assert np.isclose(rep["1"].precision, 8 / 12) and np.isclose(rep["1"].recall, 8 / 10)
    assert np.isclose(rep["0"].precision, 6 / 8) and np.isclose(rep["accuracy"].precision, 14 / 20)
    assert rep["weighted"].support == 20
