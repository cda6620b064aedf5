"""The default model's length, explanations and fairness, feature drift, and
refitting from saved sums."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from fieldwork.plans import credit
from fieldwork.streaming import refit


@pytest.fixture(scope="module")
def boosted(spark):
    """Made-up rows whose label depends on two of three entries, and a model."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        x = [rng.random() for _ in range(3)]
        rows.append((i, x, float(x[0] + x[1] * x[1] + rng.gauss(0, 0.3) > 0.9)))
    data = spark.createDataFrame(rows, "id long, x array<double>, label double").withColumn("features", array_to_vector("x")).persist()
    return data, GBTClassifier(maxIter=6, maxDepth=2, seed=1).fit(data)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_drift_equals_its_definition_on_stored_applications(spark, data_dir, extract):
    raw = pd.read_parquet(f"{data_dir}/{extract}/credit_applications.parquet")
    raw.loc[raw.days_employed == 365243, "days_employed"] = np.nan
    train, score = raw[raw.target.notna()], raw[raw.target.isna()]
    got = credit.credit_feature_drift(spark, f"{data_dir}/{extract}").toPandas().set_index("feature")
    assert set(got.index) == set(raw.columns) - {"sk_id_curr", "target"}
    for name, row in got.iterrows():
        a, b = train[name].dropna(), score[name].dropna()
        assert (row.n_train, row.n_score) == (len(a), len(b))
        assert row.missing_train_pct == pytest.approx(100 * (1 - len(a) / len(train)))
        if row.kind == "text":
            want = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
        else:
            both = np.union1d(a, b)
            want = np.abs(np.searchsorted(np.sort(a), both, "right") / len(a) - np.searchsorted(np.sort(b), both, "right") / len(b)).max()
            assert row.mean_score == pytest.approx(b.mean())
        assert row.distance == pytest.approx(want)


def test_fairness_counts_every_judged_application(spark, data_dir):
    got = credit.credit_model_fairness(spark, f"{data_dir}/sf0.01").toPandas()
    raw = pd.read_parquet(f"{data_dir}/sf0.01/credit_applications.parquet")
    train = raw[raw.target.notna()]
    gender = got[got.attribute == "code_gender"].set_index("value")
    assert gender.applicants.to_dict() == train.code_gender.value_counts().to_dict()
    assert np.allclose(gender.default_rate, train.groupby("code_gender").target.mean()[gender.index])
    bands = credit.credit_default_rate_by_age(spark, f"{data_dir}/sf0.01").toPandas().set_index("band")
    ages = got[got.attribute == "age_band"].set_index("value")
    assert ages.applicants.to_dict() == bands.applicants.to_dict()
    assert (gender[gender.applicants > 300].auc > 0.5).all()


def test_a_model_of_saved_sums_equals_one_of_all_files(spark, scratch):
    rng = random.Random(9)
    log = None
    rows = [[(rng.uniform(4, 9), rng.choice(["True", "False", "Unknown"]), rng.randint(15, 45),
              rng.choice(["Single(1)", "Twins(2)", None]), rng.choice([None, *range(28, 43)]), "k") for _ in range(120)] for _ in range(3)]
    paths = (f"{scratch}/landing", f"{scratch}/models", f"{scratch}/log", f"{scratch}/checkpoint")
    for i, part in enumerate(rows):  # made-up examples arrive in three files, the stream restarts between them
        spark.createDataFrame(part, refit.EXAMPLE_CSV_SCHEMA).coalesce(1).write.mode("append").csv(paths[0])
        log = sorted(refit.refit_on_arrival(spark, *paths).collect())
        assert [(r["new_rows"], r["train_rows"]) for r in log] == [(120, 120 * (k + 1)) for k in range(i + 1)]
    for i, entry in enumerate(log):
        seen = spark.createDataFrame([r for part in rows[:i + 1] for r in part], refit.EXAMPLE_CSV_SCHEMA)
        x = np.array([[float(v or 0) for v in r] for r in seen.select(*refit.weight_terms().values()).collect()])
        y = np.array([r[0] for part in rows[:i + 1] for r in part])
        best = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        got = refit.predict_weight(seen, spark.read.parquet(entry["model_path"])).toPandas().prediction
        assert np.allclose(got, best, atol=1e-3)
        assert entry["train_rmse"] == pytest.approx(np.sqrt(((best - y)**2).mean()), abs=1e-4)
