"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as one binary value per text: unsigned 32-bit integers, least
significant byte first. ``ids_of`` turns such a value into an array column.

A null text encodes like an empty one: no ids. A null id value decodes to no
bytes. Columns other than the text pass through; an input column named like
the output column is replaced.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import map_column

# Contractions, letters, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 1 << 16
LONG_RUN = 1 << 12
# White space as the split pattern knows it; Python's \s also holds four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_SAFE = re.compile(rf"(?<!{_SPACE})(?={_SPACE})")
_LONG_SPACE = re.compile(rf"{_SPACE}{{{LONG_RUN},}}")


def read_ranks(path: str) -> bytes:
    """The rank file as stored: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str):
    """The tokenizer of a rank file, built once per Python worker."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a long text into pieces; True marks a piece that is one match.

    Cuts fall where white space follows another character: the split pattern
    always starts a match there. A very long run of white space is one match,
    but for its last character when text follows; it is split off, since the
    pattern's look-ahead overflows the library's stack on such runs.
    """
    start = 0
    for run in _LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((p, False) for p in _at_spaces(text[start:run.start()], size))
        yield text[run.start():end], True
        start = end
    yield from ((p, False) for p in _at_spaces(text[start:], size))


def _at_spaces(text: str, size: int) -> Iterator[str]:
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None or cut.start() == len(text):
            break
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def encoded(column: pa.Array, ranks: bytes, pattern: str) -> list[bytes]:
    """Packed ids of each text."""
    bpe, whole = encoding(ranks, pattern), encoding(ranks, r"(?s).+")
    out = []
    for text in column:
        parts = [(whole if single else bpe).encode_to_numpy(piece, disallowed_special=())
                 for piece, single in pieces(text.as_py() or "")]
        out.append(b"".join(p.astype("<u4").tobytes() for p in parts))
    return out


def decoded(packed: Iterable[bytes | None], ranks: bytes, pattern: str) -> list[bytes]:
    """The bytes that packed ids stand for."""
    bpe = encoding(ranks, pattern)
    return [bpe.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in packed]


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the packed token ids of every whole text; no special tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return map_column(docs, text_col, lambda column: pa.array(encoded(column, shared.value, pattern), pa.binary()), ids_col, "binary")


def decode_ids(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the raw bytes that the packed token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return map_column(docs, ids_col, lambda column: pa.array(decoded(column.to_pylist(), shared.value, pattern), pa.binary()),
                      bytes_col, "binary")


def encode_and_decode(docs: DataFrame, ranks: bytes, text_col: str = "text", tokens_col: str = "tokens",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add a struct of a text's ``token_ids`` and the bytes ``decoded`` from
    them, by one Python worker where two steps would keep two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def both(column: pa.Array) -> pa.Array:
        ids = encoded(column, shared.value, pattern)
        parts = [pa.array(ids, pa.binary()), pa.array(decoded(ids, shared.value, pattern), pa.binary())]
        return pa.StructArray.from_arrays(parts, names=["token_ids", "decoded"])

    return map_column(docs, text_col, both, tokens_col, "struct<token_ids:binary,decoded:binary>")


def ids_of(ids_col: str = "token_ids") -> Column:
    """The packed ids as an array of integers."""
    text = F.hex(F.col(ids_col))
    count = (F.length(text) / 8).cast("int")
    one = lambda i: F.concat(*[F.substring(text, i * F.lit(8) + at, F.lit(2)) for at in (7, 5, 3, 1)])
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.conv(one(i), 16, 10).cast("int"))
                  ).otherwise(F.array().cast("array<int>"))
