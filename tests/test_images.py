"""Image decoding, resizing and augmentation on small made-up PNG files."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np

from fieldwork.operators import images


def _png(path, rgb):
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
                 + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_prepare_and_augment(spark, scratch):
    # made-up pictures: random colours of two sizes
    rng = np.random.default_rng(3)
    folder = os.path.join(scratch, "pics")
    os.makedirs(folder)
    arrays = {}
    for i, (h, w) in enumerate([(6, 9), (10, 4), (5, 5)]):
        arr = rng.integers(0, 256, size=(h, w, 3))
        arrays[f"p{i}.png"] = arr
        _png(os.path.join(folder, f"p{i}.png"), arr)
    imgs = images.read_images(spark, folder)
    prepared = images.prepare_images(imgs, 4).collect()
    assert len(prepared) == 3
    for r in prepared:
        want = images.resize_bilinear(arrays[os.path.basename(r.origin)].astype(float), 4) / 255.0
        assert np.allclose(np.array(r.pixels).reshape(4, 4, 3), want, atol=1e-6)
    df = images.prepare_images(imgs, 4)
    a = sorted((r.origin, r.copy, tuple(r.pixels)) for r in images.augment_images(df, 3, seed=9).collect())
    b = sorted((r.origin, r.copy, tuple(r.pixels)) for r in images.augment_images(df.repartition(2), 3, seed=9).collect())
    assert a == b and len(a) == 9 and {c for _, c, _ in a} == {1, 2, 3}
    assert all(len(p) == 48 for _, _, p in a)


def test_resize_keeps_constant_and_identity():
    img = np.full((7, 3, 3), 42.0)
    assert np.allclose(images.resize_bilinear(img, 5), 42.0)
    arr = np.arange(48, dtype=float).reshape(4, 4, 3)
    assert np.allclose(images.resize_bilinear(arr, 4), arr)
