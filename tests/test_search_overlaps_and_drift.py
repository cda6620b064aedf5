"""Bounded item search, overlap counts, sample distances and model judging,
against brute force on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.drift import compare_samples
from fieldwork.operators.intervals import count_overlaps
from fieldwork.operators.tag_search import best_items, items_that_count


def best_by_hand(weights, tags, rated, k):
    """All scores of all pairs, the plain way."""
    seen, out = set(rated), []
    for user in {u for u, _, _ in weights}:
        own = {t: w for u, t, w in weights if u == user}
        sums = {i: sum(own.get(t, 0.0) for t in ts) for i, ts in tags.items() if (user, i) not in seen and own.keys() & ts}
        out += [(user, i, s, r) for r, (s, i) in enumerate(sorted(((s, i) for i, s in sums.items()), key=lambda p: (-p[0], p[1]))[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("whole,first", [(2000, 8), (2000, 1), (5, 2), (1, 1)])
def test_bounded_search_equals_scoring_all_pairs(spark, whole, first):
    rng = random.Random(whole + first)
    letters = "abcdefghijkl"
    # Made-up items: most carry the tag "a", many score alike.
    tags = {i: {"a"} | set(rng.sample(letters, rng.randint(0, 3))) if i % 3 else set(rng.sample(letters, rng.randint(1, 4))) for i in range(150)}
    weights = [(f"u{u}", t, rng.randint(1, 8) / 2) for u in range(12) for t in rng.sample(letters, rng.randint(1, 12))]
    rated = [(f"u{u}", i) for u in range(12) for i in rng.sample(range(150), 3 * u)]
    found = best_items(spark.createDataFrame(weights, "user_id string, tag string, weight double"),
                       spark.createDataFrame([(i, t) for i, ts in tags.items() for t in ts], "item_id long, tag string"),
                       spark.createDataFrame(rated, "user_id string, item_id long"), k=5, whole=whole, first=first)
    got = sorted((r["user_id"], r["item_id"], r["weight"], r["rank"]) for r in found.collect())
    assert got == best_by_hand(weights, tags, rated, 5)


def test_overlaps_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", None]), s := rng.randint(0, 500), s + rng.choice([0, 0, 3, 40, 400])) for i in range(400)]
    rows += [(900, "alone", 1, 2), (901, "touching", 1, 5), (902, "touching", 5, 5)]
    found = count_overlaps(spark.createDataFrame(rows, "id long, key string, s long, e long"), "key", "s", "e")
    want = {i: sum(k == k2 and s <= e2 and s2 <= e for j, k2, s2, e2 in rows if j != i) for i, k, s, e in rows}
    assert {r["id"]: r["overlaps"] for r in found.collect()} == want


def test_sample_distances_equal_their_definition(spark):
    rng = random.Random(3)
    nan = float("nan")
    rows = [(rng.random() < 0.6, rng.choice([None, nan, 1.0, 2.0, 2.0, rng.random()]), rng.randint(0, 9), rng.choice(["x", "y", "X", None]), None) for _ in range(300)]
    found = compare_samples(spark.createDataFrame(rows, "a boolean, v double, n int, t string, gone double"), F.col("a"), ["v", "n", "t", "gone"])
    got = {r["feature"]: r for r in found.collect()}
    sides = lambda c: [[r[c] for r in rows if r[0] is side and r[c] is not None and r[c] == r[c]] for side in (True, False)]
    for name, c in (("v", 1), ("n", 2)):
        a, b = sides(c)
        gap = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
        assert got[name]["distance"] == pytest.approx(gap) and got[name]["mean_a"] == pytest.approx(sum(a) / len(a))
        assert (got[name]["n_a"], got[name]["n_b"]) == (len(a), len(b))
    a, b = sides(3)
    assert got["t"]["distance"] == pytest.approx(sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2)
    assert got["gone"]["distance"] is None and got["gone"]["missing_a_pct"] == 100.0


def test_items_of_equal_tags_are_scored_only_as_far_as_they_can_count(spark):
    # Made-up catalogue: 3,000 items of one tag, of which a user has rated the first four.
    items = spark.range(3000).selectExpr("id as item_id", "if(id % 1000 = 999, 'rare', 'common') as tag")
    rated = spark.createDataFrame([("u", i) for i in range(4)], "user_id string, item_id long")
    kept = items_that_count(items, rated, k=5)
    assert sorted(r.item_id for r in kept.collect()) == [*range(9), 999, 1999, 2999]
    found = best_items(spark.createDataFrame([("u", "common", 2.0), ("u", "rare", 1.0)], "user_id string, tag string, weight double"), items, rated, k=5)
    assert sorted((r["rank"], r.item_id, r.weight) for r in found.collect()) == [(i + 1, i + 4, 2.0) for i in range(5)]


def test_pairs_of_blocks_are_formed_without_copying_the_blocks(spark):
    weights = spark.range(20).selectExpr("concat('u', id) as user_id", "'common' as tag", "1D as weight")
    items = spark.range(20).selectExpr("id as item_id", "'common' as tag")
    found = best_items(weights, items, spark.createDataFrame([], "user_id string, item_id long"), k=2, whole=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join Cross" in plan
    assert found.count() == 40
