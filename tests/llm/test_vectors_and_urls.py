"""Nearest vectors and URL verdicts on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm import neighbours, urls


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 16)).astype(np.float32)
    x[50:90] = x[7]  # copies of one vector
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(3, x[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    found = total = 0
    for q in range(0, 400, 20):
        score = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        mine = [r for r in got if r["query_id"] == q]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r["score"] == score[r["vec_id"]] for r in mine)
        found, total = found + len({r["vec_id"] for r in mine} & set(best)), total + 5
    assert found / total >= 0.9


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") == 0, 5).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(0, 1, 1, 0.0)]


def test_one_very_long_vector_hides_no_others(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FEW", 20)
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(30, 120)), 20, axis=0) + 0.5 * rng.normal(size=(600, 120))
    x = (x * rng.uniform(0.8, 1.2, (600, 1))).astype(np.float32)
    x[300] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    found = 0
    for q in range(0, 600, 20):
        score = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        mine = {r["rank"]: r["vec_id"] for r in got if r["query_id"] == q}
        assert sorted(mine) == list(range(1, 11))
        found += len(set(mine.values()) & set([i for i in np.argsort(-score) if i != q][:10]))
    assert found >= 0.9 * 300


def test_rules_decide_and_models_judge_the_rest(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "casino.org", "/play/"), urls.Rule("block", "bets.com", "/")]
    rows = [(i, f"http://news{i}.library.org/reading/{i}") for i in range(60)] + [(100 + i, f"https://x{i}.bets.com/casino/win{i}") for i in range(60)]
    more = [(200, "HTTP://A.Casino.ORG/play/now?x=/"), (201, "http://library.net/reading/7"), (202, "http://y.net/casino/win3"),
            (203, None), (204, "no scheme"), (205, "http://h.org"), (206, "http://xorg/play")]
    got = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows + more, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows + more)
    assert (got[200]["host"], got[200]["path"], got[200]["rule"], got[200]["verdict"]) == ("a.casino.org", "/play/now", "casino.org/play/", "block")
    assert got[201]["rule"] is None and got[201]["verdict"] == "allow" and got[202]["verdict"] == "block"
    assert got[203]["host"] == got[204]["host"] == "" and got[205]["rule"] is None and got[206]["rule"] is None
