"""Detector-output helpers against a plain greedy suppression."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import detection


def _iou(a, b):
    ih = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
    iw = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    inter = ih * iw
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def test_filter_detections_scores_classes_and_corners(spark):
    # made-up detector cells
    rows = [(1, 0.9, [0.1, 0.8, 0.1], 0.5, 0.5, 0.2, 0.4), (2, 0.5, [0.3, 0.3, 0.4], 0.2, 0.2, 0.1, 0.1),
            (3, 1.0, [0.6, 0.6, 0.0], 0.1, 0.9, 0.2, 0.2)]
    df = spark.createDataFrame(rows, "id int, conf double, probs array<double>, cx double, cy double, w double, h double")
    got = {r.id: r for r in detection.filter_detections(df, "conf", "probs", "cx", "cy", "w", "h", 0.6,
                                                         image_height=720.0, image_width=1280.0).collect()}
    assert set(got) == {1, 3}
    assert got[1].class_id == 1 and got[1].score == pytest.approx(0.72)
    assert (got[1].y1, got[1].x1, got[1].y2, got[1].x2) == pytest.approx((216.0, 512.0, 504.0, 768.0))
    assert got[3].class_id == 0


def test_iou_touching_and_nested(spark):
    df = spark.createDataFrame([((0.0, 0.0, 1.0, 1.0), (1.0, 0.0, 2.0, 1.0)), ((0.0, 0.0, 2.0, 2.0), (0.0, 0.0, 1.0, 1.0))],
                               "a struct<y1:double,x1:double,y2:double,x2:double>, "
                               "b struct<y1:double,x1:double,y2:double,x2:double>")
    got = [r.v for r in df.select(detection.iou(F.col("a"), F.col("b")).alias("v")).collect()]
    assert got == [0.0, 0.25]


def test_suppress_overlaps_matches_greedy(spark):
    # made-up boxes on three images
    rnd = random.Random(11)
    rows = []
    for img in range(3):
        for i in range(40):
            y, x = rnd.uniform(0, 10), rnd.uniform(0, 10)
            rows.append((img, img * 100 + i, round(rnd.uniform(0, 1), 2), y, x, y + rnd.uniform(0.5, 3), x + rnd.uniform(0.5, 3)))
    df = spark.createDataFrame(rows, "img int, id int, score double, y1 double, x1 double, y2 double, x2 double")
    got = {(r.img, r.id) for r in detection.suppress_overlaps(df, "img", "id", "score", 0.3, 6).collect()}
    want = set()
    for img in range(3):
        boxes = sorted((r for r in rows if r[0] == img), key=lambda r: (-r[2], r[1]))
        kept = []
        for r in boxes:
            if len(kept) < 6 and all(_iou(k[3:], r[3:]) <= 0.3 for k in kept):
                kept.append(r)
        want |= {(img, r[1]) for r in kept}
    assert got == want
