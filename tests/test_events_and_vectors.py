"""Event-log values, daily forecasts, vector operators and long-table series
operators checked against plain pandas and NumPy computations."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import rewards, series, vectors
from fieldwork.plans import events


def _events(root):
    ev = pd.read_parquet(os.path.join(root, "events.parquet")).drop_duplicates()
    return ev


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_event_action_values_match_pandas(spark, data_dir, extract):
    root = os.path.join(data_dir, extract)
    got = events.event_action_values(spark, root).toPandas()
    ev = _events(root).dropna(subset=["user_id", "ts", "event_type", "value"])
    ev = ev.sort_values(["user_id", "event_type", "ts", "event_id", "value", "props"])
    want = {}
    for (user, kind), g in ev.groupby(["user_id", "event_type"]):
        q = 0.0
        for r in g.value:
            q += 0.1 * (r - q)
        want[(user, kind)] = (len(g), g.value.mean(), q)
    assert len(got) == len(want)
    for row in got.itertuples():
        n, mean, q = want[(row.user_id, row.event_type)]
        assert row.n == n and abs(row.mean_reward - mean) < 1e-9 and abs(row.recency_value - q) < 1e-9
    best = ev.groupby(["user_id", "event_type"]).value.mean().reset_index()
    best = best.sort_values(["user_id", "value", "event_type"], ascending=[True, False, True])
    greedy = set(best.groupby("user_id").head(1).itertuples(index=False, name=None))
    have = {(r.user_id, r.event_type) for r in got.itertuples() if r.greedy}
    assert have == {(u, k) for u, k, _ in greedy}


def test_recency_values_split_over_ranges(spark):
    # made-up reward log: one hot action holding most rows, cut into many ranges
    rows = [(1, "a", i, float(i % 7)) for i in range(300)] + [(1, "b", i, 2.0) for i in range(5)]
    df = spark.createDataFrame(rows, "user bigint, action string, t bigint, r double")
    got = {r.action: r.recency_value for r in
           rewards.recency_weighted_values(df, ["user"], "action", ["t"], "r", 0.2, buckets=16).collect()}
    for action in ("a", "b"):
        q = 0.0
        for _, _, _, r in sorted(x for x in rows if x[1] == action):
            q += 0.2 * (r - q)
        assert abs(got[action] - q) < 1e-9


def test_event_daily_forecasts_match_pandas(spark, small):
    got = events.event_daily_forecasts(spark, small).toPandas()
    ev = _events(small).dropna(subset=["event_type", "ts"])
    ev["day"] = ev.ts.dt.date
    days = pd.date_range(ev.day.min(), ev.day.max()).date
    for kind, g in ev.groupby("event_type"):
        counts = g.groupby("day").size().reindex(days, fill_value=0).astype(float)
        x = counts.to_numpy()
        mine = got[got.event_type == kind].sort_values("day")
        assert mine.day.tolist() == list(days)
        assert np.allclose(mine.events, x)
        naive = np.r_[np.nan, x[:-1]]
        assert np.allclose(mine.naive, naive, equal_nan=True)
        ma = np.array([x[i - 7:i].mean() if i >= 7 else np.nan for i in range(len(x))])
        assert np.allclose(mine.moving_mean, ma, equal_nan=True)
        diff = np.array([x[i] - x[i - 7] if i >= 7 else np.nan for i in range(len(x))])
        seas = np.array([x[i - 7] + diff[i - 7:i].mean() if i >= 14 else np.nan for i in range(len(x))])
        assert np.allclose(mine.seasonal, seas, equal_nan=True)


def test_series_operators_with_gaps(spark):
    # made-up daily series with a missing day and a NULL value
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), float(i * i)) for i in range(12) if i != 5]
    rows[2] = ("s", rows[2][1], None)
    df = spark.createDataFrame(rows, "k string, day date, v double")
    naive = {r.day: r.forecast for r in series.naive_forecast(df, ["k"], "day", "v", 2).collect()}
    assert naive[start + dt.timedelta(days=3)] == 1.0
    assert naive[start + dt.timedelta(days=4)] is None
    assert naive[start + dt.timedelta(days=7)] is None
    ma = {r.day: r.forecast for r in series.moving_average_forecast(df, ["k"], "day", "v", 2).collect()}
    assert ma[start + dt.timedelta(days=5 + 3)] == (36.0 + 49.0) / 2
    assert ma[start + dt.timedelta(days=6)] is None
    weekly = series.resample(df, ["k"], "day", "v", 7, origin="2024-01-01").orderBy("bin_start").collect()
    assert [r.n_days for r in weekly] == [5, 5]
    assert weekly[0].v == pytest.approx((0 + 1 + 9 + 16 + 36) / 5)
    steps = spark.createDataFrame([("s", i) for i in range(10)], "k string, step int")
    ends = spark.createDataFrame([("s", 2), ("s", 3), ("s", 8)], "k string, end int")
    labels = series.label_after_events(steps, ends, ["k"], "step", "end", 2).orderBy("step")
    assert [r.label for r in labels.collect()] == [0, 0, 0, 1, 1, 1, 0, 0, 0, 1]


def test_vector_operators_match_numpy(spark, small):
    emb = pd.read_parquet(os.path.join(small, "embeddings.parquet")).dropna(subset=["embedding"])
    a, b = np.array(emb.embedding.iloc[0], float), np.array(emb.embedding.iloc[1], float)
    g = np.array(emb.embedding.iloc[2], float) - np.array(emb.embedding.iloc[3], float)
    df = spark.createDataFrame([(a.tolist(), b.tolist(), g.tolist())], "a array<double>, b array<double>, g array<double>")
    e1, e2 = vectors.equalize("a", "b", F.col("g"))
    row = df.select(vectors.cosine_similarity("a", "b").alias("cos"), vectors.l2_distance("a", "b").alias("d"),
                    vectors.neutralize("a", F.col("g")).alias("n"), e1.alias("e1"), e2.alias("e2")).first()
    assert row.cos == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    assert row.d == pytest.approx(np.linalg.norm(a - b))
    assert np.allclose(row.n, a - (a @ g) / (g @ g) * g)
    assert abs(np.array(row.n) @ g) < 1e-9
    mu = (a + b) / 2
    mu_b = (mu @ g) / (g @ g) * g
    mu_o = mu - mu_b
    for e, got in ((a, row.e1), (b, row.e2)):
        e_b = (e @ g) / (g @ g) * g
        want = np.sqrt(abs(1 - mu_o @ mu_o)) * (e_b - mu_b) / np.linalg.norm(e - mu) + mu_o
        assert np.allclose(got, want)
    zero = df.select(vectors.cosine_similarity("a", F.array_repeat(F.lit(0.0), len(a))).alias("c")).first()
    assert zero.c is None


def test_triplet_margin_and_identity_check(spark, small):
    emb = pd.read_parquet(os.path.join(small, "embeddings.parquet")).dropna(subset=["embedding", "label"])
    vecs = spark.read.parquet(os.path.join(small, "embeddings.parquet"))
    ids = emb.vec_id.tolist()
    triples = [(ids[i], ids[i + 1], ids[i + 2]) for i in range(0, 30, 3)] + [(ids[0], ids[1], -1)]
    tdf = spark.createDataFrame(triples, "anchor bigint, positive bigint, negative bigint")
    got = vectors.triplet_margin(tdf, vecs, "vec_id", "embedding", 0.2).first()
    by_id = {i: np.array(v, float) for i, v in zip(emb.vec_id, emb.embedding)}
    want = sum(max(np.sum((by_id[x] - by_id[y]) ** 2) - np.sum((by_id[x] - by_id[z]) ** 2) + 0.2, 0)
               for x, y, z in triples[:-1])
    assert got.triplets == len(triples) - 1 and got.loss == pytest.approx(want)

    checked = events.embedding_identity_check(spark, small).toPandas()
    centers = {lab: np.mean(np.stack([np.array(v, float) for v in g.embedding]), axis=0)
               for lab, g in emb.groupby("label")}
    centers = {k: v / np.linalg.norm(v) for k, v in centers.items()}
    assert len(checked) == len(emb)
    for row in checked.itertuples():
        d = np.linalg.norm(by_id[row.vec_id] - centers[row.label])
        assert row.distance == pytest.approx(d) and row.accepted == (d < 0.7)


def test_event_state_values_match_numpy(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = events.event_state_values(spark, root).toPandas().set_index("event_type")
    ev = _events(root).dropna(subset=["user_id", "ts", "event_type"])
    ev = ev.sort_values(["user_id", "ts", "event_id", "value", "props"])
    moves = {}
    for _, g in ev.groupby("user_id"):
        kinds, vals = g.event_type.tolist(), g.value.tolist()
        for i, s in enumerate(kinds):
            nxt, r = (kinds[i + 1], vals[i + 1]) if i + 1 < len(kinds) else (None, 0.0)
            r = 0.0 if r is None or np.isnan(r) else r
            moves.setdefault(s, {}).setdefault(nxt, []).append(r)
    table = {s: {n: (len(rs) / sum(len(x) for x in d.values()), np.mean(rs)) for n, rs in d.items()}
             for s, d in moves.items()}
    v = {s: 0.0 for s in table}
    best = {s: 0.0 for s in table}
    for _ in range(events.SWEEPS):
        v = {s: sum(p * (r + events.DISCOUNT * (v[n] if n else 0.0)) for n, (p, r) in d.items())
             for s, d in table.items()}
        best = {s: max(r + events.DISCOUNT * (best[n] if n else 0.0) for n, (_, r) in d.items())
                for s, d in table.items()}
    assert set(got.index) == set(table)
    for s in table:
        assert got.loc[s, "value"] == pytest.approx(v[s], rel=1e-9)
        assert got.loc[s, "best_value"] == pytest.approx(best[s], rel=1e-9)
        q = {n: r + events.DISCOUNT * (best[n] if n else 0.0) for n, (_, r) in table[s].items()}
        top = max(q.values())
        assert q[got.loc[s, "best_next"]] == pytest.approx(top, rel=1e-9)


def test_difference_smoothing_and_running_mean(spark):
    # made-up daily series over 40 days for two keys
    start = dt.date(2024, 1, 1)
    rows = [(k, start + dt.timedelta(days=i), float((i * 7 + len(k)) % 11) + i * 0.5)
            for k in ("a", "bb") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    pdf = pd.DataFrame(rows, columns=["k", "day", "v"])
    for key, g in pdf.groupby("k"):
        x = g.sort_values("day").v.to_numpy()
        d2 = {r.day: r.diff for r in series.difference(df.where(F.col("k") == key), ["k"], "day", "v", 7, 2).collect()}
        want = x[14:] - 2 * x[7:-7] + x[:-14]
        got = [d2[start + dt.timedelta(days=i)] for i in range(14, 40)]
        assert np.allclose(got, want)
        fc = {r.day: r.forecast for r in series.smoothed_seasonal_forecast(
            df.where(F.col("k") == key), ["k"], "day", "v", 14, 3, 4).collect()}
        for t in range(40):
            lo = t - 14 - 2
            ok = lo >= 0 and t - 3 - 14 >= 0
            if not ok:
                assert fc[start + dt.timedelta(days=t)] is None
                continue
            smooth = x[lo:lo + 4].mean()
            trend = np.mean([x[s] - x[s - 14] for s in range(t - 3, t)])
            assert fc[start + dt.timedelta(days=t)] == pytest.approx(smooth + trend)
    seq = spark.createDataFrame([("a", i, None if i == 3 else float(i)) for i in range(50)],
                                "k string, t bigint, v double")
    got = {r.t: (r.cum_sum, r.cum_mean) for r in series.running_mean(seq, ["k"], "t", "v").collect()}
    vals = [None if i == 3 else float(i) for i in range(50)]
    for i in range(50):
        seen = [v for v in vals[:i + 1] if v is not None]
        assert got[i][0] == pytest.approx(sum(seen)) and got[i][1] == pytest.approx(sum(seen) / len(seen))


def test_embedding_outliers_match_numpy(spark, small):
    got = events.embedding_outliers(spark, small).toPandas().set_index("vec_id")
    emb = pd.read_parquet(os.path.join(small, "embeddings.parquet")).dropna(subset=["embedding"])
    x = np.stack([np.array(v, float) for v in emb.embedding])
    c = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(c, full_matrices=False)
    p = vt[:events.OUTLIER_COMPONENTS]
    err = np.linalg.norm(c - (c @ p.T) @ p, axis=1)
    cut = np.percentile(err, 95)
    assert len(got) == len(emb)
    for vid, e in zip(emb.vec_id, err):
        assert got.loc[vid, "error"] == pytest.approx(e, rel=1e-6, abs=1e-9)
    assert got.threshold.iloc[0] == pytest.approx(cut, rel=1e-6)
    assert got.outlier.sum() == int((err > cut).sum())


def test_nearest_match_matches_numpy(spark, small):
    emb = pd.read_parquet(os.path.join(small, "embeddings.parquet")).dropna(subset=["embedding"])
    gallery = spark.read.parquet(os.path.join(small, "embeddings.parquet"))
    vecs = {i: np.array(v, float) for i, v in zip(emb.vec_id, emb.embedding)}
    rng = np.random.default_rng(4)
    ids = list(vecs)
    # made-up queries: noisy copies of stored vectors and a few random ones
    qs = [(k, (vecs[ids[k]] + rng.normal(0, 0.05, 64)).tolist()) for k in range(20)]
    qs += [(100 + k, rng.normal(0, 1, 64).tolist()) for k in range(5)]
    qdf = spark.createDataFrame(qs, "qid int, v array<double>")
    got = {r.qid: (r.match, r.distance) for r in
           vectors.nearest_match(qdf, "qid", "v", gallery, "vec_id", "embedding", 0.7, block_rows=7).collect()}
    for qid, v in qs:
        d = {k: np.linalg.norm(np.array(v) - x) for k, x in vecs.items()}
        best = min(d, key=lambda k: (d[k], k))
        assert got[qid][1] == pytest.approx(d[best], rel=1e-9)
        assert got[qid][0] == (best if d[best] <= 0.7 else None)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_embedding_identification_matches_numpy(spark, data_dir, extract):
    root = os.path.join(data_dir, extract)
    got = events.embedding_identification(spark, root).toPandas().set_index("vec_id")
    emb = pd.read_parquet(os.path.join(root, "embeddings.parquet")).dropna(subset=["embedding", "label"])
    centres = {lab: np.mean(np.stack([np.array(v, float) for v in g.embedding]), axis=0)
               for lab, g in emb.groupby("label")}
    centres = {k: v / np.linalg.norm(v) for k, v in centres.items()}
    assert len(got) == len(emb)
    for vid, lab, v in zip(emb.vec_id, emb.label, emb.embedding):
        d = {k: np.linalg.norm(np.array(v, float) - c) for k, c in centres.items()}
        best = min(d, key=lambda k: (d[k], k))
        row = got.loc[vid]
        assert row.distance == pytest.approx(d[best], rel=1e-9)
        want = best if d[best] <= 0.7 else None
        assert (None if pd.isna(row.identified) else int(row.identified)) == want
        assert bool(row.agrees) == (want == lab)
