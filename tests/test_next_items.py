"""Ranking of the next article from transition counts."""

from fieldwork.plans.sessions import rank_next_items

SCHEMA = "content_id string, category string, author string, next_content_id string"


def ranked(spark, train, views, **options):
    found = rank_next_items(spark.createDataFrame(train, SCHEMA), spark.createDataFrame(views, SCHEMA), **options)
    return {r.content_id: r.ranked for r in found.collect()}


def test_frequent_transitions_win_and_rare_ones_do_not(spark):
    train = [("a", "x", "p", "rare")] * 30 + [("b", "y", "q", "top")] * 60 + [("b", "y", "q", "second")] * 40
    train += [("c", None, None, "odd")]
    views = [("a", "x", "p", None), ("c", None, None, None), ("new", None, None, None)]
    trusting = ranked(spark, train, views, k=2, prior=5)
    assert trusting == {"a": ["rare", "top"], "c": ["top", "second"], "new": ["top", "second"]}
    assert ranked(spark, train, views, k=2, prior=100_000)["a"] == ["top", "second"]


def test_equal_scores_go_by_item_id(spark):
    train = [("a", "x", "p", item) for item in ("n3", "n1", "n2")]
    assert ranked(spark, train, [("a", "x", "p", None)], k=2) == {"a": ["n1", "n2"]}
