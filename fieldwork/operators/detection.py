"""Object-detector output as tables: one row per candidate box.

Boxes are (y1, x1, y2, x2) corners. Scoring and filtering are row-wise; the
overlap test is a column expression on two boxes; suppression works on one
image's boxes at a time, whose number is bounded by the detector's anchor
grid (one detector pass per image), so no pair of rows is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX = ["y1", "x1", "y2", "x2"]


def filter_detections(df: DataFrame, confidence: str, class_probs: str, center_x: str, center_y: str,
                      width: str, height: str, threshold: float = 0.6, image_height: float = 1.0,
                      image_width: float = 1.0) -> DataFrame:
    """Keep boxes whose score (box confidence x best class probability)
    reaches ``threshold``; add ``score``, ``class_id`` (0-based, first best
    class) and corners scaled to the image size."""
    best = F.array_max(class_probs)
    score = F.col(confidence) * best
    half_w, half_h = F.col(width) / 2, F.col(height) / 2
    return (df.withColumn("score", score)
              .withColumn("class_id", (F.array_position(class_probs, best) - 1).cast("int"))
              .where(F.col("score") >= threshold)
              .withColumn("y1", (F.col(center_y) - half_h) * image_height)
              .withColumn("x1", (F.col(center_x) - half_w) * image_width)
              .withColumn("y2", (F.col(center_y) + half_h) * image_height)
              .withColumn("x2", (F.col(center_x) + half_w) * image_width))


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of two corner boxes (structs with y1, x1, y2,
    x2); boxes that only touch give 0."""
    ih = F.greatest(F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]), F.lit(0.0))
    iw = F.greatest(F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]), F.lit(0.0))
    inter = ih * iw
    area_a = (a["y2"] - a["y1"]) * (a["x2"] - a["x1"])
    area_b = (b["y2"] - b["y1"]) * (b["x2"] - b["x1"])
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def suppress_overlaps(df: DataFrame, image: str, box_id: str, score: str = "score",
                      iou_threshold: float = 0.5, max_boxes: int | None = None) -> DataFrame:
    """Greedy non-max suppression across all classes: per image, take boxes
    by falling score (ties by id) and keep one unless it overlaps a kept box
    by more than ``iou_threshold``; stop at ``max_boxes`` if given. Returns the kept
    rows' (image, box_id, score, corners)."""
    box = F.struct((-F.col(score)).alias("k"), F.col(box_id).alias("id"), F.col(score).alias("score"),
                   *[F.col(c).cast("double").alias(c) for c in BOX])
    per_image = df.groupBy(image).agg(F.array_sort(F.collect_list(box)).alias("boxes"))
    empty = F.array().cast(per_image.schema["boxes"].dataType)

    def step(kept: Column, b: Column) -> Column:
        clear = F.forall(kept, lambda k: iou(k, b) <= iou_threshold)
        room = F.lit(True) if max_boxes is None else F.size(kept) < max_boxes
        return F.when(room & clear, F.concat(kept, F.array(b))).otherwise(kept)

    kept = per_image.select(image, F.explode(F.aggregate("boxes", empty, step)).alias("b"))
    return kept.select(image, F.col("b.id").alias(box_id), F.col("b.score").alias(score),
                       *[F.col(f"b.{c}").alias(c) for c in BOX])
