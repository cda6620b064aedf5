"""Byte strings that an earlier document already holds, by suffix order.

For every position the longest previous factor is the longest string starting
there that also starts in an earlier document. It is found at the previous or
next smaller document in suffix order. A byte goes when such a factor of at
least ``length`` bytes covers it.

To share the order among tasks, each window of ``length`` bytes is filed under
the smallest hash of the short strings inside it, so equal windows meet. Short
strings that only one document holds are dropped first; only the text around
the others travels, and each task sorts its suffixes to depth ``length``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.exchange import LEAST_ID, ask, bucket_edges, deal, in_key_order, pack, unpack
from fieldwork.llm.textbytes import mix, slices, span_codes, text_buffer

LENGTH = 50
ANCHOR = 16
# A short string held by more documents than this files its windows one by one.
COMMON_DOCS = 20_000
SORTED_AT_ONCE = 400_000
# Leading bytes of an anchor that tell whether others hold it; a mix-up only sends a few windows in vain.
KEY_BYTES = 6

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, first byte highest,
    so that numbers order like the bytes."""
    x = data.astype(np.uint64)
    for shift in (1, 2, 4):
        low = x[shift:]
        x = x[:-shift] << np.uint64(8 * shift)
        x |= low
    return x


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The numbers of ``words8`` at some positions only, without making all."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(np.uint64)


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor: anchor hash, first
    window, number of windows and text index."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return np.zeros(0, np.uint64), none, none, none
    eight = words8(data)
    low = mix(eight[:-8] * _A ^ mix(eight[8:] + _B))
    span, reach = length - ANCHOR + 1, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[:reach - span], low[span - reach:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    whole = np.arange(len(low)) + length <= offsets[row + 1]
    fresh = whole & np.r_[True, (low[1:] != low[:-1]) | (row[1:] != row[:-1])]
    first = np.flatnonzero(fresh)
    count = np.add.reduceat(whole, first) if len(first) else none
    # Smallest hashes crowd near zero; mixed again they spread evenly over the buckets.
    return mix(low[first] + _A), first, count, row[first]


def earlier_match(docs: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Whether suffix order holds a smaller document before or after each
    suffix, with at least the wanted length in common all the way.

    ``equal`` says that a suffix shares that length with the one before it.
    Running minima over each stretch of equal suffixes give the previous and
    the next smaller document.
    """
    stretch = np.cumsum(~equal)
    _, rank = np.unique(docs, return_inverse=True)
    span = len(docs) + 1
    before = np.minimum.accumulate(rank - stretch * span)
    after = np.minimum.accumulate((rank + stretch * span)[::-1])[::-1]
    return (before + stretch * span < rank) | (after - stretch * span < rank)


def suffix_order(data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``start`` to depth ``length``, and whether each
    shares that depth with the one before it. Suffixes that already differ
    from both neighbours are left where they are as the depth grows."""
    steps = [*range(0, length - 8, 8), length - 8]
    value = words_at(data, start)
    order = np.argsort(value, kind="stable")
    value = value[order]
    equal = np.r_[False, value[1:] == value[:-1]]
    for at in steps[1:]:
        tied = np.flatnonzero(equal | np.r_[equal[1:], False])
        if not len(tied):
            break
        group = np.cumsum(~equal)[tied]
        value = words_at(data, start[order[tied]] + at)
        inner = np.lexsort((value, group))
        order[tied] = order[tied][inner]
        value = value[inner]
        equal[tied] = np.r_[False, (value[1:] == value[:-1]) & (group[1:] == group[:-1])]
    return order, equal


def remove_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, the kept bytes, and the removed
    byte ranges as pairs of start and end.

    A byte goes when a string of ``length`` bytes that covers it also starts in
    a document with a smaller id. Rows with the same id count as one document
    and never match each other. Null and empty texts keep nothing and lose
    nothing; a null id counts as the smallest.
    """
    dealt = deal(docs, id_col, text_col)
    dealt_into = dealt.blocks

    def anchors(table: pa.Table):
        """All window runs of a block, positions counted within the block."""
        data, offsets = text_buffer(table["text"])
        parts = []
        for a, b in slices(offsets):
            key, first, count, row = anchored_windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
            parts.append((key, first + offsets[a], count, row + a))
        key, first, count, row = (np.concatenate(x) for x in zip(*parts)) if parts else anchored_windows(data, offsets, length)
        return data, offsets, key, first, count, row

    def keys_of(table: pa.Table):
        _, _, key, _, _, row = anchors(table)
        ids = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1][row]
        order = np.lexsort((ids, key))
        key, ids = key[order], ids[order]
        once = np.r_[True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])][:len(key)]
        return np.unique(key[once], return_counts=True)

    def held_by(n: np.ndarray, first: np.ndarray, key: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(n, first)[key]
        return (total > 1).astype(np.uint8) + (total > COMMON_DOCS)

    def file_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, code, first, count, row = anchors(table)
        held = in_key_order(answers)[np.unique(code, return_inverse=True)[1]] if len(code) else np.zeros(0, np.uint8)
        alone = held == 2
        n = np.where(alone, count, 1)[held > 0]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        single, code, first, count, row = (np.repeat(x[held > 0], n) for x in (alone, code, first, count, row))
        first, count = first + step, np.where(single, 1, count)
        end = first + count + length - 1
        content = np.zeros(len(first), np.uint64)
        for a, b in slices(offsets):
            here = (row >= a) & (row < b) if len(offsets) > 2 else slice(None)
            content[here] = span_codes(data[offsets[a]:offsets[b]], first[here] - offsets[a], end[here] - offsets[a])
        code = np.where(single, content, code)
        ids, rows = table["doc_id"].to_numpy(), table["row_id"].to_numpy()
        order = np.lexsort((ids[row], content, code))
        at = bucket_edges(code[order], dealt_into)
        out = []
        for b in np.flatnonzero(np.diff(at)):
            mine = order[at[b]:at[b + 1]]
            fresh = np.r_[True, content[mine][1:] != content[mine][:-1]]
            one = mine[fresh]
            size = end[one] - first[one]
            where = np.repeat(first[one] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            out.append((b, key[0].as_py(), pack(data[where]), pack(count[one].astype(np.int32)), pack(ids[row[one]]),
                        pack(np.diff(np.r_[np.flatnonzero(fresh), len(mine)]).astype(np.int32)), pack(rows[row[mine]]),
                        pack((first[mine] - offsets[row[mine]]).astype(np.int64)), pack(ids[row[mine]] > np.repeat(ids[row[one]], np.diff(np.r_[np.flatnonzero(fresh), len(mine)])))))
        names = ["bucket", "block", "data", "windows", "owner", "places", "rows", "starts", "later"]
        kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 7
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=names)

    def match(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        count = np.concatenate(unpack(table["windows"], np.int32))
        owner = np.concatenate(unpack(table["owner"], np.int64))
        data = np.concatenate([*unpack(table["data"], np.uint8), np.zeros(8, np.uint8)])
        # Strings lie end to end, and each is length - 1 bytes longer than its number of windows.
        string = np.repeat(np.arange(len(count), dtype=np.int32), count)
        start = np.arange(len(string), dtype=np.int32) + string * np.int32(length - 1)
        hit = np.zeros(len(string), bool)
        # Ranges of the suffix order, cut between different first words, are sorted one by one.
        edges = np.sort(words_at(data, start[::1009]))[SORTED_AT_ONCE // 1009::SORTED_AT_ONCE // 1009]
        part = np.concatenate([np.searchsorted(edges, words_at(data, start[a:a + SORTED_AT_ONCE]), side="right").astype(np.int32)
                               for a in range(0, len(start), SORTED_AT_ONCE)])
        for i in range(len(edges) + 1):
            mine = np.flatnonzero(part == i)
            if len(mine):
                order, equal = suffix_order(data, start[mine], length)
                hit[mine[order]] = earlier_match(owner[string[mine[order]]], equal)
        # Runs of matched windows within each string become byte ranges.
        opens = hit & np.r_[True, ~hit[:-1] | (string[1:] != string[:-1])]
        closes = hit & np.r_[~hit[1:] | (string[1:] != string[:-1]), True]
        before = np.cumsum(count) - count
        owner_of = string[opens]
        lo, hi = np.flatnonzero(opens) - before[owner_of], np.flatnonzero(closes) - before[owner_of] + length
        out, strings = [], 0
        for block, n, places, rows, starts, later in zip(
                table["block"], unpack(table["windows"], np.int32), unpack(table["places"], np.int32),
                unpack(table["rows"], np.int64), unpack(table["starts"], np.int64), unpack(table["later"], bool)):
            a, b = np.searchsorted(owner_of, (strings, strings + len(n)))
            place = np.cumsum(places) - places
            which = np.repeat(np.arange(len(n)), places)
            # A place in a later document than the string's first is matched whole; others share the first one's ranges.
            ranges = np.searchsorted(owner_of[a:b] - strings, np.arange(len(n) + 1))
            same = np.flatnonzero(~later)
            times = np.diff(ranges)[which[same]]
            pick = np.repeat(ranges[which[same]] - (np.cumsum(times) - times), times) + np.arange(times.sum()) + a
            r = np.r_[rows[later], np.repeat(rows[same], times)]
            s = np.r_[starts[later], np.repeat(starts[same], times) + lo[pick]]
            e = np.r_[starts[later] + n[which[later]] + length - 1, np.repeat(starts[same], times) + hi[pick]]
            strings += len(n)
            if len(r):
                out.append((block.as_py(), pack(r), pack(s), pack(e)))
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate([pa.int32()] + [pa.binary()] * 3)],
                        names=["block", "rows", "starts", "ends"])

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        none = [np.zeros(0, np.int64)]
        rows, starts, ends = (np.concatenate(unpack(found[c], np.int64) or none) for c in ("rows", "starts", "ends"))
        order = np.lexsort((starts, rows))
        rows, starts, ends = rows[order], starts[order], ends[order]
        data, offsets = text_buffer(table["text"])
        ids, kept, spans = table["doc_id"].to_numpy(), [], []
        for i, row in enumerate(table["row_id"].to_numpy()):
            text = data[offsets[i]:offsets[i + 1]]
            a, b = np.searchsorted(rows, row), np.searchsorted(rows, row, side="right")
            if a < b:
                reach = np.maximum.accumulate(ends[a:b])
                fresh = np.r_[True, starts[a:b][1:] > reach[:-1]]
                lo, hi = starts[a:b][fresh], reach[np.r_[np.flatnonzero(fresh)[1:] - 1, b - a - 1]]
                gone = np.zeros(len(text) + 1, np.int8)
                gone[lo] += 1
                gone[hi] -= 1
                spans.append([{"start": int(s), "end": int(e)} for s, e in zip(lo, hi)])
                text = text[np.cumsum(gone[:-1]) == 0]
            else:
                spans.append([])
            kept.append(text.tobytes())
        return pa.table({"doc_id": pa.array(ids, mask=ids == LEAST_ID), "n_bytes": np.diff(offsets),
                         "kept": pa.array(kept, pa.binary()),
                         "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    blocks = dealt.by_block()
    filed = blocks.cogroup(ask(dealt, keys_of, held_by, KEY_BYTES).groupBy("block")).applyInArrow(
        file_windows, "bucket int, block int, data binary, windows binary, owner binary, places binary, rows binary, starts binary, later binary")
    found = filed.groupBy("bucket").applyInArrow(match, "block int, rows binary, starts binary, ends binary")
    return blocks.cogroup(found.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
