"""Small feature, sampling and scoring helpers on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from fieldwork.operators import features, sampling, scoring


def test_multi_hot_and_threshold_tags(spark):
    # made-up notes and scores
    df = spark.createDataFrame([("red wine, cheese", 0.7, 0.2), ("", 0.1, 0.5), (None, None, 0.9)],
                               "note string, toxic double, spam double")
    rows = df.select(*features.multi_hot("note", ["wine", "cheese"]),
                     *features.threshold_tags(["toxic", "spam"], 0.5)).collect()
    assert (rows[0].has_wine, rows[0].has_cheese, rows[0].flagged, rows[0].tags) == (1, 1, True, ["toxic"])
    assert (rows[1].has_wine, rows[1].flagged, rows[1].tags) == (0, True, ["spam"])
    assert rows[2].has_wine is None and rows[2].tags == ["spam"]


def test_binned_means_right_closed(spark):
    df = spark.createDataFrame([(20.0, 1.0), (25.0, 0.0), (25.5, 1.0), (30.0, 1.0), (10.0, 5.0), (None, 1.0)],
                               "age double, y double")
    got = {r.bin: (r.n, r.mean_y) for r in features.binned_means(df, "age", [15, 25, 30], "y").collect()}
    assert got == {"(15, 25]": (2, 0.5), "(25, 30]": (2, 1.0)}


def test_sample_n_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sampling.sample_n(df, 37, ["k"], seed=3).collect())
    b = sorted(r.k for r in sampling.sample_n(df.repartition(7), 37, ["k"], seed=3).collect())
    assert len(a) == 37 and a == b
    assert len(sampling.sample_n(df, 5000, ["k"]).collect()) == 1000


def test_ordered_split_by_dates(spark):
    days = [(dt.date(2024, 1, d),) for d in (1, 10, 20, 31)] + [(None,)]
    df = spark.createDataFrame(days, "day date")
    got = [r.split for r in sampling.ordered_split(
        df, "day", [dt.date(2024, 1, 10), dt.date(2024, 1, 25)], ["train", "valid", "test"]).collect()]
    assert got == ["train", "valid", "valid", "test", None]


def test_cascade_and_majority(spark):
    # made-up two-feature labelled rows
    rows = [(float(i % 5), float(i % 3), 1.0 if i % 5 > 2 else 0.0) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    asm = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    first = Pipeline(stages=[asm, LogisticRegression(maxIter=5)]).fit(df)
    second = Pipeline(stages=[asm, LogisticRegression(maxIter=20, regParam=0.01)]).fit(df)
    out = scoring.cascade_score(df, first, second, F.col("prediction") == 1.0)
    assert out.count() == 60
    assert set(out.columns) == {"a", "b", "label", "prediction", "stage"}
    assert out.where((F.col("stage") == 1) & (F.col("prediction") != 1.0)).count() == 0
    base = scoring.majority_baseline(df, df, "label").first()
    assert base.majority == 0.0 and base.accuracy == pytest.approx(36 / 60)


def test_flag_overlaps_matches_all_pairs(spark):
    # made-up intervals: one key holds most of them, touching ends and NULLs
    import random

    from fieldwork.operators.relational import flag_overlaps

    rnd = random.Random(5)
    rows = []
    for i in range(300):
        key = "hot" if i % 5 else f"k{i % 3}"
        s = rnd.randint(0, 2000)
        rows.append((key, i, s, s + rnd.randint(0, 6)))
    rows += [("hot", 1000, 50, None), ("k1", 1001, None, 3), ("k2", 1002, 7, 7), ("k2", 1003, 7, 9)]
    df = spark.createDataFrame(rows, "k string, id bigint, s bigint, e bigint")
    got = {r.id: r.overlaps for r in flag_overlaps(df, ["k"], "s", "e", "id").collect()}
    want = {}
    for k, i, s, e in rows:
        if s is None or e is None:
            want[i] = False
            continue
        want[i] = any(k2 == k and j != i and s2 is not None and e2 is not None and s <= e2 and s2 <= e
                      for k2, j, s2, e2 in rows)
    assert got == want


def test_read_labelled_files(spark, scratch):
    # made-up class folders with one empty file
    import os

    from fieldwork.sources.files import read_labelled_files

    for label, names in {"cats": ["a.bin", "b.bin"], "dogs": ["c.bin", "empty.bin"]}.items():
        os.makedirs(os.path.join(scratch, "files", label))
        for name in names:
            with open(os.path.join(scratch, "files", label, name), "wb") as fh:
                fh.write(b"" if name == "empty.bin" else name.encode())
    got = {(os.path.basename(r.path), r.label, bytes(r.content)) for r in
           read_labelled_files(spark, os.path.join(scratch, "files"), "*.bin").collect()}
    assert got == {("a.bin", "cats", b"a.bin"), ("b.bin", "cats", b"b.bin"), ("c.bin", "dogs", b"c.bin")}
    manifest = spark.createDataFrame([("a.bin", "x"), ("c.bin", "y")], "file_name string, label string")
    got = {(os.path.basename(r.path), r.label) for r in
           read_labelled_files(spark, os.path.join(scratch, "files"), manifest=manifest, with_content=False).collect()}
    assert got == {("a.bin", "x"), ("c.bin", "y")}


@pytest.mark.parametrize("gap,fanout", [(5, 3), (75, 64), (0, 2)])
def test_debounce_matches_sequential_scan(spark, gap, fanout):
    # made-up trigger scores: one long hot series, short ones, and a series with no peak
    import random

    from fieldwork.operators.series import debounce

    rnd = random.Random(gap)
    rows = []
    for key, n, p in (("hot", 3000, 0.3), ("a", 40, 0.5), ("b", 200, 0.05), ("c", 30, 0.0)):
        for i in range(n):
            if key == "b" and 50 <= i < 120:
                continue
            rows.append((key, i, rnd.random() if rnd.random() < p else 0.0))
    df = spark.createDataFrame(rows, "k string, t bigint, s double")
    got = {(r.k, r.t) for r in debounce(df, ["k"], "t", "s", 0.5, gap, fanout).collect()}
    want = set()
    for key in ("hot", "a", "b", "c"):
        last = -1
        for _, i, s in sorted(r for r in rows if r[0] == key):
            if s > 0.5 and i - last > gap:
                want.add((key, i))
                last = i
    assert got == want
