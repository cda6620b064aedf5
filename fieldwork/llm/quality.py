"""Document quality by votes of the nearest labelled documents.

Each text becomes counts of its words, hashed, of shape trigrams (letters and
digits folded to their kind, punctuation kept), of words that repeat the word
before, and of words seen earlier in the text. TF-IDF weighting and a singular value
decomposition turn the counts into latent vectors. The labelled vectors, a
bounded sample, are broadcast; every document is compared with all of them in
blocks of exact cosine products, and the nearest vote with their similarity as
weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwork.llm.batches import map_column
from fieldwork.llm.textbytes import lowered, slices, text_buffer, words

SHAPE_TERMS = 1024
WORD_TERMS = 1024
TERMS = SHAPE_TERMS + 3 + WORD_TERMS
SAMPLE_DOCS = 6000
DIMENSIONS = 48
NEIGHBOURS = 25

# Kinds of byte: lower case, upper case, digit, non-ASCII, space, line end, and one for each punctuation mark.
_KIND = np.zeros(256, np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _KIND[_byte] = (3 if _byte >= 128 else 0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit()
                    else 5 if _char in "\r\n" else 4 if _char.isspace() or _byte < 32 else 6 + _byte % 34)
_KINDS = 40
_TERM_OF = np.random.default_rng(5).integers(0, SHAPE_TERMS, _KINDS**3)


def term_counts(column: pa.Array) -> np.ndarray:
    """One row of term counts per text, null and empty texts all zero."""
    data, offsets = text_buffer(column)
    low, low_offsets = text_buffer(lowered(column))
    out = np.zeros((len(column), TERMS), np.float32)
    for a, b in slices(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        if len(part) >= 3:
            kind = _KIND[part]
            term = _TERM_OF[(kind[:-2] * _KINDS + kind[1:-1]) * _KINDS + kind[2:]]
            row = np.repeat(np.arange(b - a), np.diff(at))
            whole = row[:-2] == row[2:]
            cells = np.bincount(row[:-2][whole] * SHAPE_TERMS + term[whole], minlength=(b - a) * SHAPE_TERMS)
            out[a:b, :SHAPE_TERMS] = cells.reshape(b - a, SHAPE_TERMS)
        found = words(low[low_offsets[a]:low_offsets[b]], low_offsets[a:b + 1] - low_offsets[a])
        if len(found.code):
            again = np.r_[False, (found.code[1:] == found.code[:-1]) & (found.row[1:] == found.row[:-1])]
            order = np.lexsort((found.code, found.row))
            code, row = found.code[order], found.row[order]
            seen = np.r_[False, (code[1:] == code[:-1]) & (row[1:] == row[:-1])]
            out[a:b, SHAPE_TERMS] = np.bincount(found.row, minlength=b - a)
            out[a:b, SHAPE_TERMS + 1] = np.bincount(found.row[again], minlength=b - a)
            out[a:b, SHAPE_TERMS + 2] = np.bincount(row[seen], minlength=b - a)
            cells = np.bincount(found.row * WORD_TERMS + (found.code % np.uint64(WORD_TERMS)).astype(np.int64), minlength=(b - a) * WORD_TERMS)
            out[a:b, SHAPE_TERMS + 3:] = cells.reshape(b - a, WORD_TERMS)
    return out


@dataclass
class QualityModel:
    """Term weights, the projection to latent vectors, and labelled vectors."""

    weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weight) @ self.projection)

    def scores(self, counts: np.ndarray, block: int = 256) -> np.ndarray:
        out = np.full(len(counts), float(self.labels.mean()) if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        for a in range(0, len(counts) if k else 0, block):
            near = self.latent(counts[a:a + block]) @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            votes = np.clip(np.take_along_axis(near, top, 1), 0, None).astype(float) ** 8
            total = votes.sum(1)
            known = total > 0
            out[a:a + block][known] = ((votes * self.labels[top]).sum(1)[known] / total[known])
        return np.clip(out, 0.0, 1.0)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    total = np.maximum(counts[:, :SHAPE_TERMS].sum(1, keepdims=True), 1)
    return np.sqrt(counts / total) * weight


def _fit(counts: list[bytes], dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term weights, projection and latent vectors of packed term counts."""
    def blocks() -> Iterator[np.ndarray]:
        for a in range(0, len(counts), 256):
            yield np.stack([np.frombuffer(zlib.decompress(row), np.float32) for row in counts[a:a + 256]])

    held = sum((np.count_nonzero(block, axis=0) for block in blocks()), np.zeros(TERMS, int))
    weight = (np.log((1 + len(counts)) / (1 + held)) + 1).astype(np.float32)
    products = np.zeros((TERMS, TERMS), np.float32)
    for block in blocks():
        x = _weighted(block, weight)
        products += x.T @ x
    _, vectors = np.linalg.eigh(products)
    projection = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions]).astype(np.float32)
    return weight, projection, np.concatenate([_unit(_weighted(block, weight) @ projection) for block in blocks()])


def fit_quality(sample: DataFrame, dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> QualityModel:
    """Fit on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    One task fits the model, so the driver holds only the finished model, never
    the sample's term counts. An empty sample gives a model that scores every
    text 0.5.
    """
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(row.tobytes(), 1) for row in term_counts(column)], pa.binary())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema).sort_by("_id")
        if len(rows):
            parts = [*_fit(rows["counts"].to_pylist(), dimensions), rows["label"].to_numpy().astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], names=names)

    names = ["weight", "projection", "vectors", "labels"]
    counted = map_column(sample.select("_id", "label", "text"), "text", packed, "counts", "binary").select("_id", "label", "counts")
    schema = to_arrow_schema(counted.schema)
    found = counted.repartition(1).mapInArrow(fit, ", ".join(f"{name} binary" for name in names)).collect()
    if not found:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    weight, projection, vectors = (np.frombuffer(found[0][name], np.float32) for name in names[:3])
    return QualityModel(weight, projection.reshape(TERMS, -1), vectors.reshape(-1, projection.size // TERMS),
                        np.frombuffer(found[0]["labels"], np.float64), neighbours)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add each whole text's score from 0 (poor) to 1 (good).

    Null and empty texts, and texts with no similar labelled one, get the
    sample's share of good documents. An input column named ``score_col`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(term_counts(column)), pa.float64())

    return map_column(docs, text_col, score, score_col, "double")
