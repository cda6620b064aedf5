"""Whitened and clustered vectors and packed documents, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import bpe, clustering, grid, packing, whitening
from fieldwork.llm.queries import PACKING_RANK_FILE

WIDTH = 6
SCHEMA = "vec_id long, embedding array<double>, x string, id string"


def as_rows(vectors: list) -> list[tuple]:
    return [(i, v, "clash", None) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors() -> list:
    """Made-up vectors with repeats and rows that must be left out."""
    rng = np.random.default_rng(3)
    usual = (rng.standard_normal((300, WIDTH)) * [3, 2, 1, 1, 0.5, 0.1] + 1).tolist()
    return [*usual, *usual[:40], *[usual[0]] * 50, None, [None] * WIDTH, [float("nan")] * WIDTH,
            [float("inf")] + [0.0] * (WIDTH - 1), [1.0, 2.0], []]


def test_whitening_equals_an_eigendecomposition(spark, vectors):
    rows, fitted = whitening.whiten(spark.createDataFrame(as_rows(vectors), SCHEMA), components=4)
    x = np.floor(64 * np.array(vectors[:390])).astype(int)
    unique = np.unique(x, axis=0)
    n, sums = len(unique), unique.sum(0)
    values, axes = np.linalg.eigh(np.cov(unique.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert (fitted.count, fitted.sums.tolist()) == (n, sums.tolist())
    assert np.allclose(fitted.explained, values / np.trace(np.cov(unique.T, bias=True)), rtol=1e-10)
    assert fitted.identity_error < 1e-9
    got = sorted(rows.collect())
    assert [r["vec_id"] for r in got] == list(range(390))
    assert [r["deviation"] for r in got] == ((n * x - sums)**2).sum(1).tolist()
    want = (x - sums / n) @ axes / np.sqrt(values)
    found = np.array([r["whitened"] for r in got])
    assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-8)


def test_whitening_finds_repeated_variances_and_leaves_out_constant_entries(spark):
    corners = [[float(a), float(b), float(c), 7.0] for a in (0, 1) for b in (0, 1) for c in (0, 2)]
    rows, fitted = whitening.whiten(spark.createDataFrame(as_rows(corners), SCHEMA))
    assert np.allclose(fitted.spread, [64**2, 32**2, 32**2])
    assert fitted.identity_error < 1e-9 and rows.count() == 8


@pytest.mark.parametrize("rows", [[], [None, None], [[1.0, 2.0]] * 5, [[]]])
def test_whitening_without_any_variance_has_no_rows(spark, rows):
    found, _ = whitening.whiten(spark.createDataFrame(as_rows(rows), SCHEMA))
    assert found.columns == ["vec_id", "deviation", "whitened"] and found.count() == 0


def lloyd(x: list[list[int]], centroids: list[list[int]], rounds: int):
    """Plain whole-number clustering: centroids, and cluster and distance of each row."""
    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = defaultdict(list)
        for v in x:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(own[k]) for col in zip(*own[k])] if own[k] else c for k, c in enumerate(centroids)]
    return centroids, [nearest(v) for v in x]


def clustered(spark, rows, clusters=5, rounds=4):
    start = F.sha2(F.col("vec_id").cast("string"), 256)
    return clustering.cluster_vectors(spark.createDataFrame(as_rows(rows), SCHEMA), start, clusters, rounds, width=WIDTH)


def test_clusters_equal_plain_whole_number_clustering(spark, vectors):
    far = [[1e6, -1e6] + [0.0] * (WIDTH - 2)] * 2
    rows = [*vectors[:390], *far, *vectors[390:]]
    x = [[int(np.floor(1024 * a)) for a in v] for v in rows[:392]]
    order = sorted(range(392), key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())
    centroids, near = lloyd(x, [x[i] for i in order[:5]], 4)
    got = sorted(clustered(spark, rows).collect())
    assert [(r["vec_id"], r["distance"], r["cluster"]) for r in got] == [(i, *n) for i, n in enumerate(near)]
    inertia = [sum(d for d, k in near if k == c) for c in range(5)]
    assert {(r["cluster"], r["cluster_inertia"], r["inertia"], tuple(r["centroid"])) for r in got} == {
        (k, inertia[k], sum(inertia), tuple(centroids[k])) for _, k in near}


def test_equally_near_centroids_and_few_vectors(spark):
    same = clustered(spark, [[1.0] * WIDTH] * 7).collect()
    assert {(r["cluster"], r["distance"], r["inertia"]) for r in same} == {(0, 0, 0)} and len(same) == 7
    assert clustered(spark, [[0.0] * WIDTH, [1.0] * WIDTH]).select("cluster").distinct().count() == 2
    assert clustered(spark, [None, [1.0]]).count() == clustered(spark, []).count() == 0


def test_most_centroids_are_ruled_out_without_their_full_distance():
    rng = np.random.default_rng(1)
    middles = rng.integers(-5000, 5000, (20, 64))
    x = (middles[rng.integers(0, 20, 2000)] + rng.integers(-300, 300, (2000, 64))).astype(np.int64)
    _, axes = np.linalg.eigh(np.cov(x.T))
    rotation = clustering.Rotation(axes[:, ::-1][:, :16], x.mean(0))
    cluster, best, done = clustering.assign(x, *rotation.turned(x), middles, rotation)
    full = ((x[:, None] - middles)**2).sum(2)
    assert (cluster == full.argmin(1)).all() and (best == full.min(1)).all()
    assert done < 2 * len(x)


def test_exact_sums_beyond_64_bits():
    x = np.array([[grid.FARTHEST, 1], [3, 4]])
    assert grid.as_long(grid.square_sums(x)).to_pylist() == [None, 25]
    assert grid.column_sums(np.array([[grid.FARTHEST]] * 8)).tolist() == [grid.FARTHEST * 8]


@pytest.fixture(scope="module")
def packed(spark):
    """Made-up texts of every length, odd ones among them, and their pieces."""
    rng = random.Random(8)
    texts = [None, "", " ", "one two", "one two", "é" * 90, "!" * 200, "a\n\n b   c\t", "it's 12345 o'clock <|endoftext|> 漢字"]
    texts += [" ".join(rng.choice(("alpha", "Beta", "17", "gamma,", "Δέλτα")) for _ in range(rng.randint(1, 120))) for _ in range(400)]
    rows = [(i // 2 if i < 4 else None if i < 6 else i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, ids string")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_RANK_FILE))
    return rows, packing.pack_documents(docs, ranks, length=128).collect()


def test_pieces_hold_every_document_once(packed):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = sorted((r[0] is None, r[0] or 0, [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in packed[0])
    rows, got = sorted(packed[1], key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["piece"])), []
    unique = [r for r in rows if r["doc_id"] is not None and r["doc_id"] > 5]
    for r in rows:
        assert r["length"] == len(r["token_ids"]) // 4 and (r["length"] == 128 or r["piece"] == 0)
    whole = defaultdict(list)
    for r in unique:
        assert r["start"] == len(whole[r["doc_id"]])
        whole[r["doc_id"]] += np.frombuffer(r["token_ids"], "<u4").tolist()
    got = [(False, k, v) for k, v in sorted(whole.items())]
    assert got == [w for w in want if not w[0] and w[1] > 5]
    assert len([r for r in rows if r["doc_id"] is None]) == 2 and len([r for r in rows if r["doc_id"] in (0, 1)]) == 4


def test_sequences_are_gapless_and_nearly_as_few_as_possible(packed):
    by = defaultdict(list)
    for r in packed[1]:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in by.values():
        parts.sort()
        assert [o for o, _ in parts] == np.r_[0, np.cumsum([n for _, n in parts])[:-1]].tolist()
        assert sum(n for _, n in parts) <= 128
    assert len(by) <= sum(r["length"] for r in packed[1]) / 128 * 1.02 + 1


def test_a_piece_goes_where_the_sum_of_squares_becomes_smallest():
    # Two open sequences have 40 free and one has 50: using a 40 leaves the counts most even.
    sequence, offset, made = packing.place(np.array([60, 60, 50, 20]), 100)
    assert made == 3 and sequence.tolist() == [0, 1, 2, 1] and offset.tolist() == [0, 0, 0, 60]
    assert packing.place(np.array([], np.int64), 100)[2] == 0


def test_no_documents_give_no_pieces(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_RANK_FILE))
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
