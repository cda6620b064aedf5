"""Image tables: decode with Spark's image source, then resize, rescale,
flatten and augment each image in Arrow batches (``mapInPandas``), one image
at a time with NumPy. Images are independent, so the work is split by
Spark's file splits and never grouped."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIXELS_SCHEMA = "origin string, copy int, height int, width int, channels int, pixels array<float>"


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decoded images below ``path`` (Spark's image source; undecodable files
    dropped) as (origin, height, width, channels, data) with BGR bytes."""
    img = spark.read.format("image").option("dropInvalid", "true").option("recursiveFileLookup", "true").load(path)
    return img.select(F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                      F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                      F.col("image.data").alias("data"))


def _as_rgb(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    arr = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c).astype(np.float64)
    if c >= 3:
        arr = arr[:, :, [2, 1, 0] + list(range(3, c))]
    return arr


def resize_bilinear(arr: np.ndarray, size: int) -> np.ndarray:
    """Bilinear resize to size x size with half-pixel centres."""
    h, w = arr.shape[:2]

    def grid(n_in: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pos = (np.arange(size) + 0.5) * n_in / size - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    y0, y1, fy = grid(h)
    x0, x1, fx = grid(w)
    top = arr[y0][:, x0] * (1 - fx)[None, :, None] + arr[y0][:, x1] * fx[None, :, None]
    bottom = arr[y1][:, x0] * (1 - fx)[None, :, None] + arr[y1][:, x1] * fx[None, :, None]
    return top * (1 - fy)[:, None, None] + bottom * fy[:, None, None]


def prepare_images(images: DataFrame, size: int, scale: float = 1.0 / 255.0) -> DataFrame:
    """Each image as RGB, resized to size x size (bilinear), multiplied by
    ``scale`` and flattened row by row: (origin, copy 0, height, width,
    channels, pixels)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for origin, h, w, c, data in zip(b.origin, b.height, b.width, b.channels, b.data):
                px = resize_bilinear(_as_rgb(data, h, w, c), size) * scale
                out.append((origin, 0, size, size, int(c), px.astype(np.float32).ravel()))
            yield pd.DataFrame(out, columns=["origin", "copy", "height", "width", "channels", "pixels"])

    return images.mapInPandas(run, PIXELS_SCHEMA)


def augment_images(prepared: DataFrame, copies: int, seed: int = 0, max_shift: int = 2,
                   brightness: float = 0.1) -> DataFrame:
    """``copies`` augmented versions of each prepared image, numbered 1..copies,
    each with a random horizontal flip, a shift of up to ``max_shift`` pixels
    (zero filled) and a brightness change of up to ``brightness``. The random
    draws are seeded by (seed, origin, copy), so reruns give the same images
    whatever the partitioning."""
    expanded = prepared.where(F.col("copy") == 0).select(
        "origin", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"), "height", "width", "channels",
        "pixels").withColumn("__seed", F.xxhash64(F.lit(seed), "origin", "copy"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for origin, copy, h, w, c, px, s in zip(b["origin"], b["copy"], b.height, b.width, b.channels, b.pixels,
                                                   b["__seed"]):
                rng = np.random.default_rng(int(s) & 0xFFFFFFFF)
                img = np.asarray(px, dtype=np.float64).reshape(h, w, c)
                if rng.random() < 0.5:
                    img = img[:, ::-1]
                dy, dx = rng.integers(-max_shift, max_shift + 1, size=2)
                shifted = np.zeros_like(img)
                ys, yd = (slice(0, h - dy), slice(dy, h)) if dy >= 0 else (slice(-dy, h), slice(0, h + dy))
                xs, xd = (slice(0, w - dx), slice(dx, w)) if dx >= 0 else (slice(-dx, w), slice(0, w + dx))
                shifted[yd, xd] = img[ys, xs]
                shifted = shifted * (1.0 + rng.uniform(-brightness, brightness))
                out.append((origin, int(copy), int(h), int(w), int(c), shifted.astype(np.float32).ravel()))
            yield pd.DataFrame(out, columns=["origin", "copy", "height", "width", "channels", "pixels"])

    return expanded.mapInPandas(run, PIXELS_SCHEMA)
