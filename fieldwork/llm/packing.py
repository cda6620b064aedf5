"""Documents packed into training sequences by the sum-of-squares rule.

A document's piece goes where it leaves the open sequences' free spaces most
varied: the counts of open sequences per free space, squared and summed, come
out smallest. A new sequence begins only when no open one has room. Longer
pieces are placed first.

Only lengths are packed, in groups of many thousand, so no task holds texts or
ids of more than a batch. Each group leaves about one sequence unfilled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.bpe import encode_texts
from fieldwork.llm.components import settled

LENGTH = 2048
GROUP = 50_000


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and how many sequences there are.

    Pieces have 1 to ``length`` tokens. Of equally good free spaces the
    smallest is taken.
    """
    counts, open_ = np.zeros(length + 1, np.int64), [[] for _ in range(length + 1)]
    sequence, offset, made = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # How the sum of squares changes if a free space from ``size`` up is used.
        held = counts[size:length]
        change = 2 * (counts[:length - size] - held) + 2
        if len(change):
            # A sequence without free space is no longer open.
            change[0] = 1 - 2 * held[0]
        used = np.flatnonzero(held)
        if len(used):
            space = size + int(used[change[used].argmin()])
            counts[space] -= 1
            sequence[i] = open_[space].pop()
        else:
            space, sequence[i] = length, made
            made += 1
        offset[i], left = length - space, space - size
        if left:
            counts[left] += 1
            open_[left].append(int(sequence[i]))
    return sequence, offset, made


def pack_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start``, ``length``,
    packed ``token_ids``, ``sequence_id`` and ``offset``.

    Each text is encoded by ``ranks`` and followed by ``end_id``. Documents
    longer than ``length`` tokens are cut into pieces of that length, of which
    the first may be shorter. Pieces of a sequence lie end to end from offset
    0. A null text counts as empty and gives the end token alone; repeated rows
    and null ids are documents of their own.
    """
    end = F.lit(bytearray(int(end_id).to_bytes(4, "little")))
    encoded = encode_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ranks).select(
        F.monotonically_increasing_id().alias("row"), "id", F.concat("token_ids", end).alias("ids"))
    encoded = settled(encoded, "packing-ids", compression="zstd")
    groups = -(-encoded.count() // GROUP)
    # The first piece holds what is over when the others are full.
    lengths = encoded.select("row", F.expr("length(ids) / 4").cast("long").alias("n"))

    def assign(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy()
        first = (n - 1) % length + 1
        sequence, offset, made = place(first, length)
        full = (n - first) // length
        base = key[0].as_py() << 40
        return pa.table({"row": table["row"], "n": table["n"], "first": first, "sequence": sequence + base, "offset": offset,
                         "others": made + np.cumsum(full) - full + base})

    placed = lengths.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(groups, 1)))).groupBy("group").applyInArrow(
        assign, "row long, n long, first long, sequence long, offset long, others long")
    size = F.lit(length).cast("long")

    def piece(i):
        start = F.when(i == 0, F.lit(0)).otherwise(F.col("first") + (i - 1) * size).cast("long")
        held = F.when(i == 0, F.col("first")).otherwise(size)
        return F.struct(
            i.cast("int").alias("piece"), start.alias("start"), held.alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (held * 4).cast("int")).alias("token_ids"),
            F.when(i == 0, F.col("sequence")).otherwise(F.col("others") + i - 1).alias("sequence_id"),
            F.when(i == 0, F.col("offset")).otherwise(F.lit(0)).cast("long").alias("offset"))

    last = (F.col("n") - F.col("first")) / size
    return encoded.join(placed, "row").select(
        F.col("id").alias(id_col), F.inline(F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")), piece)))
