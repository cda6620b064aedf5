"""Documents that contain benchmark items, exactly or nearly.

A window as long as an item slides over every document. Windows and items get
SimHash fingerprints of their weighted five-word shingles. Fingerprints are cut
into blocks; two that differ in at most ``RADIUS`` bits differ in at most one
bit in some block, so looking up each block and its one-bit neighbours finds
all of them. Every find is verified by the exact weighted Jaccard similarity.

A window that shares no shingle with any item has similarity zero, so only
windows around shared shingles are fingerprinted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.batches import map_column
from fieldwork.llm.textbytes import lowered, shingles_of, slices, text_buffer, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 2 * BLOCKS - 1
ITEMS_AT_ONCE = 20_000

_BITS = np.arange(64, dtype=np.uint64)
_NEAR = np.r_[0, 1 << np.arange(8)]


@dataclass
class Items:
    """Benchmark items: shingles with weights, fingerprints, block index."""

    ids: list
    shingles: list[np.ndarray]
    counts: list[np.ndarray]
    known: np.ndarray
    sizes_with: list[np.ndarray]
    weight: np.ndarray
    prints: np.ndarray
    sizes: np.ndarray
    index: list[list[np.ndarray]]


def _signs(codes: np.ndarray) -> np.ndarray:
    return ((codes[:, None] >> _BITS) & np.uint64(1)).astype(np.float32) * 2 - 1


def _print_of(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def item_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of the items and the item it is in, in the order of the items."""
    data, offsets = text_buffer(lowered(pa.array(texts, pa.large_string())))
    return shingles_of(words(data, offsets), len(texts), SHINGLE_WORDS)


def items_with(parts: list[list[str | None]]) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle of all items, sorted, and how many items hold it."""
    known, held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for texts in parts:
        codes, row = item_shingles(texts)
        order = np.lexsort((row, codes))
        codes, row = codes[order], row[order]
        once = codes[np.r_[True, (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])][:len(codes)]]
        both, owner = np.unique(np.r_[known, once], return_inverse=True)
        held = np.bincount(owner, np.r_[held, np.ones(len(once), np.int64)], len(both)).astype(np.int64)
        known = both
    return known, held


def prepare_items(ids: list, texts: list[str | None], everywhere: tuple[np.ndarray, np.ndarray]) -> Items | None:
    """Shingles, weights and fingerprints of the items that hold words.

    A shingle weighs less the more items share it, going by ``everywhere``, the
    counts over all items; one that no item has weighs as much as one that a
    single item has.
    """
    codes, row = item_shingles(texts)
    used = np.unique(row)
    if not len(used):
        return None
    sets = [np.unique(codes[row == r], return_counts=True) for r in used]
    known, held = np.unique(np.concatenate([s for s, _ in sets]), return_counts=True)
    weight = (1 / np.sqrt(everywhere[1][np.searchsorted(everywhere[0], known)])).astype(np.float32)
    sizes = np.array([c.sum() for _, c in sets])
    owners = np.repeat(sizes, [len(s) for s, _ in sets])[np.argsort(np.concatenate([s for s, _ in sets]), kind="stable")]
    sizes_with = np.split(owners, np.cumsum(held)[:-1])
    sums = np.stack([(_signs(s) * (c * weight[np.searchsorted(known, s)])[:, None]).sum(0) for s, c in sets])
    prints = _print_of(sums)
    index = [[np.flatnonzero(((prints >> np.uint64(8 * b)) & np.uint64(255)) == v) for v in range(256)] for b in range(BLOCKS)]
    return Items([ids[r] for r in used], [s for s, _ in sets], [c for _, c in sets], known, sizes_with, weight, prints, sizes, index)


def _similarity(items: Items, item: int, window: np.ndarray) -> float:
    """Weighted Jaccard similarity of an item and a window of shingles."""
    codes, counts = np.unique(window, return_counts=True)
    at = np.minimum(np.searchsorted(items.known, codes), len(items.known) - 1)
    weight = np.where(items.known[at] == codes, items.weight[at], 1.0)
    mine, n = items.shingles[item], items.counts[item]
    _, i, j = np.intersect1d(codes, mine, assume_unique=True, return_indices=True)
    shared = (np.minimum(counts[i], n[j]) * weight[i]).sum()
    total = (counts * weight).sum() + (n * items.weight[np.searchsorted(items.known, mine)]).sum() - shared
    return float(shared / total)


def find_in(codes: np.ndarray, hits: np.ndarray, items: Items, least: float) -> dict[int, float]:
    """Items that a text's shingles contain, with their best similarity.

    ``hits`` are the places of shingles that some item has.
    """
    best: dict[int, float] = {}
    shared = np.unique(np.searchsorted(items.known, codes[hits]))
    for size in np.unique(np.concatenate([items.sizes_with[i] for i in shared])):
        here = min(size, len(codes))
        cover = np.zeros(len(codes) - here + 2, np.int64)
        np.add.at(cover, np.maximum(hits - here + 1, 0), 1)
        np.add.at(cover, np.minimum(hits + 1, len(codes) - here + 1), -1)
        # Shingles that no item has weigh most, so at least this share must be known.
        starts = np.flatnonzero(np.cumsum(cover[:-1]) >= max(1, least * here - 1e-9))
        for a in range(0, len(starts), 4096):
            part = starts[a:a + 4096]
            lo, hi = part[0], part[-1] + here
            at = np.minimum(np.searchsorted(items.known, codes[lo:hi]), len(items.known) - 1)
            weight = np.where(items.known[at] == codes[lo:hi], items.weight[at], 1.0)
            total = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(codes[lo:hi]) * weight[:, None], axis=0, dtype=np.float64)])
            prints = _print_of(total[part - lo + here] - total[part - lo])
            for start, mark in zip(part.tolist(), prints.tolist()):
                near = {int(i) for b in range(BLOCKS) for flip in _NEAR for i in items.index[b][(mark >> (8 * b) & 255) ^ int(flip)]}
                for i in near:
                    if items.sizes[i] == size and best.get(i, 0) < 1 and (int(items.prints[i]) ^ mark).bit_count() <= RADIUS:
                        alike = _similarity(items, i, codes[start:start + here])
                        if alike >= least:
                            best[i] = max(alike, best.get(i, 0.0))
    return best


def find_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", found_col: str = "benchmark_items",
               item_id: str = "item_id", item_text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Add the benchmark items that each whole text contains, as an array of
    (item_id, similarity), smallest id first.

    An item of one to four words is found only in texts of just these words, as
    such phrases are common in clean texts. Nulls and texts without words match
    nothing. Items are compared in parts of bounded size; how they are dealt does
    not matter. An input column named ``found_col`` is replaced.
    """
    rows = benchmark.select(item_id, item_text).dropna().distinct().toLocalIterator()
    parts = list(batched(rows, ITEMS_AT_ONCE))
    everywhere = items_with([[r[1] for r in part] for part in parts])
    prepared = [prepare_items([r[0] for r in part], [r[1] for r in part], everywhere) for part in parts]
    shared = [docs.sparkSession.sparkContext.broadcast(p) for p in prepared if p is not None]

    def texts_with(column: pa.Array, items: Items) -> dict[int, dict[int, float]]:
        data, offsets = text_buffer(lowered(column))
        mask = np.zeros(1 << 20, bool)
        mask[items.known >> np.uint64(44)] = True
        out = {}
        for a, b in slices(offsets):
            codes, row = shingles_of(words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), b - a, SHINGLE_WORDS)
            hits = np.flatnonzero(mask[codes >> np.uint64(44)])
            hits = hits[np.isin(codes[hits], items.known)]
            for r in np.unique(row[hits]):
                lo, hi = np.searchsorted(row, r), np.searchsorted(row, r, side="right")
                found = find_in(codes[lo:hi], hits[(hits >= lo) & (hits < hi)] - lo, items, least)
                if found:
                    out[a + int(r)] = {items.ids[i]: s for i, s in found.items()}
        return out

    def find(column: pa.Array) -> pa.Array:
        found: list[dict] = [{} for _ in range(len(column))]
        for items in shared:
            for row, matched in texts_with(column, items.value).items():
                found[row] |= matched
        return pa.array([[{"item_id": i, "similarity": s} for i, s in sorted(f.items())] for f in found],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))

    return map_column(docs, text_col, find, found_col, "array<struct<item_id:long,similarity:double>>")
