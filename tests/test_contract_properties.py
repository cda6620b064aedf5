"""Properties of jobs whose output is partly open (splits, samples, shards)
or has no reference SQL, checked against brute force on the small extract."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldwork.plans import births, credit, sessions, traffic


def _raw(small, name):
    return pd.read_parquet(os.path.join(small, f"{name}.parquet"))


def test_training_set_keys_splits_and_counts(spark, small):
    ex = births.births_training_set(spark, small).toPandas()
    raw = _raw(small, "births")
    kept = raw[(raw.source_year > 2000) & (raw.weight_pounds > 0) & (raw.mother_age > 0)
               & (raw.plurality > 0) & (raw.gestation_weeks > 0) & (raw.source_month > 0)]
    assert len(ex) == 2 * len(kept)
    row = ex.iloc[0]
    text = ",".join([repr(float(row.weight_pounds)), row.is_male, str(row.mother_age), row.plurality,
                     str(row.gestation_weeks)])
    assert row.key == hashlib.sha224(text.encode()).hexdigest()
    assert set(ex.split) <= {"train", "eval"}
    assert (ex[ex.is_male == "Unknown"].plurality.isin(["Single(1)", "Multiple(2+)"])).all()


def test_split_is_decided_by_month(spark, small):
    ex = births._examples(spark, small).join(
        births.read_table(spark, small, "births").select("weight_pounds", "source_year", "source_month"),
        "weight_pounds").select("source_year", "source_month", "split").distinct().toPandas()
    assert (ex.groupby(["source_year", "source_month"]).split.nunique() == 1).all()


def test_stratified_sample_counts(spark, small):
    sample = births.births_stratified_sample(spark, small, fraction=0.1, seed=5).toPandas()
    clean = births._clean(spark, small, "plurality").toPandas()
    sizes = clean.groupby(clean.plurality.fillna(-1)).size()
    got = sample.groupby(sample.plurality.fillna(-1)).size()
    for cls, n in sizes.items():
        assert got.get(cls, 0) == int(np.floor(0.1 * n + 0.5)), cls
    assert sample.record_id.is_unique and set(sample.record_id) <= set(clean.record_id)
    again = births.births_stratified_sample(spark, small, fraction=0.1, seed=5).toPandas()
    assert set(again.record_id) == set(sample.record_id)


def test_training_shards_cover_every_example_once(spark, small):
    shards = births.births_training_shards(spark, small, size=64, seed=3).toPandas()
    n = len(shards)
    assert n == (births._examples(spark, small).where(F.col("split") == "train").count())
    sizes = shards.groupby("shard").size().sort_index()
    assert list(sizes.index) == list(range(len(sizes)))
    assert (sizes.iloc[:-1] == 64).all() and 0 < sizes.iloc[-1] <= 64
    assert not shards.duplicated(["shard", "position"]).any()


def test_clean_load_is_idempotent(spark, small):
    first = births.births_clean_load(spark, small).count()
    again = births.births_clean_load(spark, small).toPandas()
    assert len(again) == first and again.record_id.is_unique


def test_balanced_training_counts(spark, small):
    train = _raw(small, "credit_applications").dropna(subset=["target"])
    counts = train.target.value_counts()
    under = credit.credit_balanced_training(spark, small, mode="under").toPandas()
    assert (under.target.value_counts() == counts.min()).all() and under.sk_id_curr.is_unique
    over = credit.credit_balanced_training(spark, small, mode="over").toPandas()
    assert (over.target.value_counts() == counts.max()).all()
    assert set(train.sk_id_curr) == set(over.sk_id_curr)


def test_ext_source_auc_matches_pairwise_count(spark, small):
    out = credit.credit_ext_source_evaluation(spark, small).toPandas()
    t = _raw(small, "credit_applications").dropna(subset=["target", "ext_source_2"])
    s = 1 - t.ext_source_2.to_numpy()
    pos, neg = s[t.target == 1], s[t.target == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert np.isclose(out.auc.iloc[0], pairs / (len(pos) * len(neg)))
    top = out.sort_values("score").iloc[0]
    assert np.isclose(top.tpr, 1.0) and np.isclose(top.fpr, 1.0)


def test_prepare_features_scale_and_impute(spark, small):
    feats = credit.credit_prepare_features(spark, small).toPandas()
    apps = _raw(small, "credit_applications")
    train = apps.dropna(subset=["target"])
    med = train.amt_annuity.median()
    x = apps.amt_annuity.fillna(med)
    lo, hi = train.amt_annuity.min(), train.amt_annuity.max()
    want = dict(zip(apps.sk_id_curr, (x - lo) / (hi - lo)))
    for sk, f in zip(feats.sk_id_curr, feats.features):
        assert np.isclose(f["amt_annuity"], want[sk])


def test_next_item_examples_match_pandas(spark, small):
    got = sessions.next_item_examples_from(sessions._views(spark, small)).toPandas()
    views = sessions._views(spark, small).toPandas().dropna(subset=["content_id"])
    views = views.sort_values(["visitor_id", "view_time", "visit_id", "hit_number"])
    views["next_content_id"] = views.groupby("visitor_id").content_id.shift(-1)
    want = views.dropna(subset=["next_content_id"])
    merged = got.merge(want, on=["visit_id", "hit_number"], suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged)
    assert (merged.next_content_id == merged.next_content_id_w).all()


def test_recommendations_match_brute_force(spark, small):
    got = sessions.recommend_articles(spark, small).toPandas()
    prof = sessions.visitor_profiles(spark, small).toPandas()
    arts = _raw(small, "articles")
    ratings = _raw(small, "article_ratings")
    rated = set(zip(ratings.visitor_id, ratings.item_id))
    weights = {(v, t): w for v, t, w in zip(prof.visitor_id, prof.tag, prof.weight)}
    for visitor in prof.visitor_id.unique()[:20]:
        scores = []
        for item, tags in zip(arts.item_id, arts.tags):
            if (visitor, item) in rated:
                continue
            s = sum(weights.get((visitor, t), 0.0) for t in set(tags))
            if s > 0:
                scores.append((-s, item))
        want = [i for _, i in sorted(scores)[:10]]
        have = got[got.visitor_id == visitor].sort_values("rank").item_id.tolist()
        assert have == want, visitor


def test_interpolation_matches_pandas(spark, scratch):
    cols = {"page": ["p1", "p2"], "d20250901": [None, 5], "d20250902": [2, None], "d20250903": [None, None],
            "d20250904": [8, 11], "d20250905": [None, None]}
    # made-up wide traffic rows for the test
    pdf = pd.DataFrame(cols)
    path = os.path.join(scratch, "page_traffic.parquet")
    spark.createDataFrame(pdf, "page string, d20250901 long, d20250902 long, d20250903 long, "
                               "d20250904 long, d20250905 long").write.parquet(path)
    got = traffic.traffic_interpolate_gaps(spark, scratch).toPandas().sort_values(["page", "day"])
    assert got[got.page == "p1"].views.tolist()[1:] == [2.0, 5.0, 8.0, 8.0]
    assert np.isnan(got[got.page == "p1"].views.tolist()[0])
    assert got[got.page == "p2"].views.tolist() == [5.0, 7.0, 9.0, 11.0, 11.0]
