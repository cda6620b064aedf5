"""Questions about keys that may occur in any document, asked block by block.

Documents are dealt into blocks of a few megabytes. A block asks about each of
its distinct 64-bit keys once, packed into one row per bucket of keys; the
bucket sees the keys of all blocks, sorts them together and sends every block
an array of answers. A key that a third of all documents hold thus costs a
bucket one entry per block, and no row exists per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BLOCKS_PER_PARTITION = 3
LEAST_ID = -(2**63)


@dataclass
class Dealt:
    """Documents dealt into ``blocks``, with columns block, row_id, doc_id and
    text. Their keys are dealt into as many buckets."""

    rows: DataFrame
    count: int
    blocks: int

    def by_block(self) -> GroupedData:
        return self.rows.groupBy("block")


def row_key(id_col: str, text_col: str) -> Column:
    """Equal for rows that share id and text; a null id counts as the smallest,
    a null text as empty."""
    return F.xxhash64(F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_ID)), F.coalesce(F.col(text_col), F.lit("")))


def deal(docs: DataFrame, id_col: str, text_col: str) -> Dealt:
    """Deal documents into blocks by their id.

    ``row_id`` tells apart rows that share an id but not a text. A null id
    counts as the smallest, a null text as empty. How many blocks there
    are goes by the bytes of all texts, so a session with many partitions
    does not make many small packets; only beyond ``BLOCKS_PER_PARTITION``
    blocks a partition do blocks grow instead.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = docs.agg(F.count("*").alias("count"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    wanted = max(-(-(held["bytes"] or 0) // BLOCK_BYTES), 1)
    blocks = min(wanted, n * BLOCKS_PER_PARTITION)
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_ID))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int").alias("block"),
        row_key(id_col, text_col).alias("row_id"), doc_id.alias("doc_id"), text.alias("text")).repartition(n, "block")
    return Dealt(rows, held["count"], blocks)


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of hash values begins in sorted keys."""
    edges = [(i << 64) // buckets for i in range(buckets)]
    return np.r_[np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]


def pack(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def unpack(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in column]


def _leading(keys: np.ndarray, count: int) -> bytes:
    return pack(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :count])


def _whole(leading: np.ndarray, count: int) -> np.ndarray:
    keys = np.zeros((len(leading) // count, 8), np.uint8)
    keys[:, :count] = leading.reshape(-1, count)
    return keys.view(">u8").ravel().astype(np.uint64)


def ask(dealt: Dealt, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], key_bytes: int = 8) -> DataFrame:
    """Answers per (block, bucket).

    ``keys_of`` gives a block's distinct keys, sorted, with one long value
    each. ``answer`` gets, over all blocks of a bucket, the values ordered by
    key, the first position of every distinct key and the key number of each
    value; it returns one byte per value. With fewer ``key_bytes`` only the
    leading bytes of the keys travel: enough for statistics that a rare mix-up
    of two keys does not hurt.
    """
    buckets = dealt.blocks

    def questions(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, values = keys_of(table)
        at = bucket_edges(keys, buckets)
        used = np.flatnonzero(np.diff(at))
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "block": pa.array([key[0].as_py()] * len(used), pa.int32()),
            "keys": pa.array([_leading(keys[at[b]:at[b + 1]], key_bytes) for b in used], pa.binary()),
            "vals": pa.array([pack(values[at[b]:at[b + 1]]) for b in used], pa.binary())})

    def answers(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, values = [_whole(k, key_bytes) for k in unpack(table["keys"], np.uint8)], unpack(table["vals"], np.int64)
        ends = np.cumsum([len(k) for k in keys])
        keys, values = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(keys, kind="stable")
        fresh = np.r_[True, keys[order][1:] != keys[order][:-1]]
        out = np.empty(len(keys), np.uint8)
        out[order] = answer(values[order], np.flatnonzero(fresh), np.cumsum(fresh) - 1)
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "answers": pa.array([pack(part) for part in np.split(out, ends[:-1])], pa.binary())})

    return (dealt.by_block().applyInArrow(questions, "bucket int, block int, keys binary, vals binary")
            .groupBy("bucket").applyInArrow(answers, "block int, bucket int, answers binary"))


def in_key_order(answers: pa.Table) -> np.ndarray:
    """The answers to a block's sorted keys, put together again."""
    if not answers.num_rows:
        return np.zeros(0, np.uint8)
    return np.concatenate(unpack(answers.sort_by("bucket")["answers"], np.uint8))
