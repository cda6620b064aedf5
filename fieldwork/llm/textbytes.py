"""Whole Arrow text columns as NumPy arrays: bytes, words and word runs.

A string column of an Arrow batch already holds all its texts in one buffer,
so words are found and hashed for thousands of documents at once, without a
Python object per document or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))

# Letters, digits and every byte of a multi-byte character count as word bytes.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


@dataclass
class Words:
    """Words of a run of texts: byte range, text index and hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range ``data[start:end]``."""
    powers = np.full(len(data) + 1, _STEP, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers[:-1], out=total[1:])
    inverse = np.full(len(data) + 1, _STEP_INVERSE, np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((total[end] - total[start]) * inverse[start])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words (runs of letters, digits and non-ASCII bytes) of each text."""
    inside = _WORD_BYTE[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[first] = inside[first]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, row, span_codes(data, start, end))


def runs_of(codes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` consecutive codes within one row, and
    the index of the run's first code."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _STEP + codes[i:i + n]
    at = np.flatnonzero(row[:n] == row[length - 1:])
    return mix(total[at]), at


def shingles_of(found: Words, texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words and the index of its text, by text.

    All words of a shorter text are one shingle, unlike any longer run.
    """
    code, at = runs_of(found.code, found.row, length)
    row = found.row[at]
    held = np.bincount(found.row, minlength=texts)
    short = np.flatnonzero((held > 0) & (held < length))
    if not len(short):
        return code, row
    first = np.searchsorted(found.row, short)
    whole = np.zeros(len(short), np.uint64)
    for i in range(length - 1):
        more = held[short] > i
        whole[more] = whole[more] * _STEP + found.code[first[more] + i]
    place = np.searchsorted(row, short)
    return np.insert(code, place, mix(whole)), np.insert(row, place, short)


def _lower_in_place(text: str) -> str:
    """Lower case but for the few characters that would then take more or fewer bytes."""
    return "".join(low if len((low := c.lower()).encode()) == len(c.encode()) else c for c in text)


def lowered(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts in lower case, every character at the same bytes as before."""
    whole = column.cast(pa.large_string())
    whole = whole.combine_chunks() if isinstance(whole, pa.ChunkedArray) else whole
    low = pc.utf8_lower(whole)
    moved = pc.fill_null(pc.not_equal(pc.binary_length(low), pc.binary_length(whole)), False)
    if not pc.any(moved).as_py():
        return low
    return pc.replace_with_mask(low, moved, pa.array([_lower_in_place(t) for t in whole.filter(moved).to_pylist()], pa.large_string()))
