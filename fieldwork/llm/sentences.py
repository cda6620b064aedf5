"""Passages repeated across documents, found as runs of consecutive sentences.

Every run of one to three consecutive sentences is hashed if it has enough
words: the fewer sentences, the more words, so that long sentences count alone
and common short phrases do not. The first document to hold a run keeps it; in
every other place the run's sentences are removed. A document is judged on its
input text, whatever else is removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.exchange import LEAST_ID, ask, deal, in_key_order
from fieldwork.llm.textbytes import _STEP, lowered, mix, slices, text_buffer, words

# Words that a run of one, two and three sentences needs.
RUN_WORDS = (25, 15, 10)

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Runs:
    """Sentence ranges and, per run of sentences, its hash, first sentence and length."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray
    first: np.ndarray
    count: np.ndarray


def sentence_runs(data: np.ndarray, offsets: np.ndarray, least_words: Sequence[int]) -> Runs:
    """Sentences end at ``.``, ``!``, ``?``, a line end or the end of the text;
    letter case, spacing and punctuation do not matter."""
    found = words(data, offsets)
    none = np.zeros(0, np.int64)
    if not len(found.code):
        return Runs(none, none, none, np.zeros(0, np.uint64), none, none)
    stops = np.r_[0, np.cumsum(_ENDS[data])]
    fresh = np.r_[True, (np.diff(stops[found.start]) > 0) | (np.diff(found.row) > 0)]
    first = np.flatnonzero(fresh)
    place = np.arange(len(fresh)) - first[np.cumsum(fresh) - 1]
    powers = np.full(place.max() + 1, _STEP, np.uint64)
    powers[0] = 1
    codes = mix(np.add.reduceat(found.code * np.cumprod(powers)[place], first))
    row, size = found.row[first], np.diff(np.r_[first, len(fresh)])
    # A sentence reaches to the next one's first word, or to the end of its text.
    start = found.start[first]
    start[np.r_[True, row[1:] != row[:-1]]] = offsets[row[np.r_[True, row[1:] != row[:-1]]]]
    end = np.r_[start[1:], offsets[-1]]
    end = np.minimum(end, offsets[row + 1])
    total, held, code, at = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.int64), [], []
    for i, least in enumerate(least_words[:len(codes)]):
        n = len(codes) - i
        total, held = total[:n] * _STEP + codes[i:], held[:n] + size[i:]
        at.append(np.flatnonzero((row[:n] == row[i:]) & (held >= least)))
        code.append(mix(total[at[-1]]))
    count = np.repeat(np.arange(1, len(at) + 1), [len(a) for a in at])
    code, at = np.concatenate(code), np.concatenate(at)
    order = np.argsort(at, kind="stable")
    return Runs(start, end, row, code[order], at[order], count[order])


def _runs_of(table: pa.Table, least_words: Sequence[int]):
    """Runs of a block's texts in document order, and where each text lies."""
    table = table.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
    data, offsets = text_buffer(lowered(table["text"]))
    parts = []
    for a, b in slices(offsets):
        found = sentence_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], least_words)
        parts.append((a, found))
    return table, parts


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             least_words: Sequence[int] = RUN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_sentences, n_removed and the kept text.

    A sentence goes when it lies in a run that occurs earlier: in a document
    with a smaller id, or before in the same one. ``least_words`` has the words
    that a run of one sentence needs, of two, and so on. What is kept stays as given. Null
    and empty texts return an empty text; a null id counts as the smallest.
    """
    dealt = deal(docs, id_col, text_col)

    def keys_of(table: pa.Table):
        table, parts = _runs_of(table, least_words)
        ids = table["doc_id"].to_numpy()
        codes = np.concatenate([p.code for _, p in parts] or [np.zeros(0, np.uint64)])
        owner = np.concatenate([ids[a + p.row[p.first]] for a, p in parts] or [np.zeros(0, np.int64)])
        keys, first = np.unique(codes, return_index=True)
        return keys, owner[first]

    def later(owner: np.ndarray, first: np.ndarray, key: np.ndarray) -> np.ndarray:
        return owner > np.minimum.reduceat(owner, first)[key]

    def clean(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        table, parts = _runs_of(table, least_words)
        codes = np.concatenate([p.code for _, p in parts] or [np.zeros(0, np.uint64)])
        keys, first, which = np.unique(codes, return_index=True, return_inverse=True)
        gone = np.ones(len(codes), bool)
        gone[first] = in_key_order(answers).astype(bool)
        original, where = text_buffer(table["text"])
        kept, total, removed, done = [], [], [], 0
        for a, found in parts:
            bad = gone[done:done + len(found.code)]
            done += len(found.code)
            hit = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(hit, found.first[bad], 1)
            np.add.at(hit, found.first[bad] + found.count[bad], -1)
            hit = np.cumsum(hit)[:-1] > 0
            last = int(found.row.max()) if len(found.row) else -1
            edges = np.searchsorted(found.row, np.arange(last + 2))
            stop = next((x for x, _ in parts if x > a), table.num_rows)
            for row in range(a, stop):
                lo, hi = (edges[row - a], edges[row - a + 1]) if row - a <= last else (0, 0)
                whole, base = original[where[row]:where[row + 1]], where[row] - where[a]
                total.append(int(hi - lo))
                removed.append(int(hit[lo:hi].sum()))
                if removed[-1]:
                    spans = [whole[s - base:e - base] for s, e, h in zip(found.start[lo:hi], found.end[lo:hi], hit[lo:hi]) if not h]
                    whole = np.concatenate(spans) if spans else whole[:0]
                kept.append(whole.tobytes().decode("utf-8", "replace"))
        ids = table["doc_id"].to_numpy()
        return pa.table({"doc_id": pa.array(ids, mask=ids == LEAST_ID), "n_sentences": pa.array(total, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    answers = ask(dealt, keys_of, later)
    return dealt.by_block().cogroup(answers.groupBy("block")).applyInArrow(
        clean, "doc_id long, n_sentences long, n_removed long, text string")
