"""Tag-cosine neighbours checked against a brute force over all pairs."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from fieldwork.plans import sessions


def _brute_force(arts: pd.DataFrame, k: int = 5) -> list[tuple]:
    sets = {}
    for item, tags in zip(arts.item_id, arts.tags):
        distinct = {t for t in (tags if tags is not None else []) if t is not None}
        if distinct:
            sets[int(item)] = distinct
    rows = []
    for a, sa in sets.items():
        scored = []
        for b, sb in sets.items():
            if a != b and sa & sb:
                scored.append((-len(sa & sb) / math.sqrt(len(sa) * len(sb)), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            rows.append((a, b, rank, -neg))
    return sorted(rows)


def _check(got: pd.DataFrame, want: list[tuple]) -> None:
    have = sorted((int(a), int(b), int(r), float(s)) for a, b, r, s in
                  zip(got.item_id, got.similar_item_id, got["rank"], got.similarity))
    assert [h[:3] for h in have] == [w[:3] for w in want]
    assert all(abs(h[3] - w[3]) < 1e-12 for h, w in zip(have, want))


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_similar_articles_match_brute_force(spark, data_dir, extract):
    root = os.path.join(data_dir, extract)
    got = sessions.similar_articles(spark, root).toPandas()
    _check(got, _brute_force(pd.read_parquet(os.path.join(root, "articles.parquet"))))


def test_similar_articles_hot_tag_and_long_tag_lists(spark, scratch):
    # made-up catalogue: one tag on most articles, repeated and NULL tags,
    # empty and missing tag lists, and two articles with more tags than the
    # subset keys cover
    rows = []
    for i in range(60):
        tags = ["hot"] + [f"t{j}" for j in range(i % 4)]
        if i % 7 == 0:
            tags += ["hot", None]
        rows.append((i, tags))
    rows.append((100, [f"t{j}" for j in range(sessions.MAX_SUBSET_TAGS + 3)]))
    rows.append((101, ["hot"] + [f"u{j}" for j in range(sessions.MAX_SUBSET_TAGS + 1)]))
    rows.append((102, []))
    rows.append((103, None))
    rows.append((104, [None]))
    arts = pd.DataFrame(rows, columns=["item_id", "tags"])
    full = arts.assign(title="t", body="b", category="c")
    spark.createDataFrame(full, "item_id bigint, tags array<string>, title string, body string, category string") \
        .write.parquet(os.path.join(scratch, "articles.parquet"))
    got = sessions.similar_articles(spark, scratch).toPandas()
    _check(got, _brute_force(arts))
