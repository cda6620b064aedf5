"""Repeatable hashes for splits, samples, buckets and row keys.

``stable_hash`` is defined on text so that any engine can repeat it: the first
15 hex digits of the MD5 of the seed and the key fields joined by ``|`` with
``\\N`` for NULL, read as a non-negative bigint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"
MASK63 = 0x7FFFFFFFFFFFFFFF


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_MARK))


def stable_hash(*cols: Column | str, seed: int | str = 0) -> Column:
    """Non-negative 60-bit hash of the seed and the key fields."""
    joined = F.concat_ws("|", F.lit(str(seed)), *[_text(c) for c in cols])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def hash_bucket(n: int, *cols: Column | str, seed: int | str = 0) -> Column:
    """Bucket 0..n-1 of the key fields (hashing trick)."""
    return F.pmod(stable_hash(*cols, seed=seed), F.lit(n)).cast("int")


def hash_split(*cols: Column | str, buckets: int, ranges: dict[str, tuple[int, int]],
               seed: int | str = 0) -> Column:
    """Split label from the key's bucket: ``ranges`` maps a label to a
    half-open bucket range ``[lo, hi)``. Equal keys land on one side."""
    b = hash_bucket(buckets, *cols, seed=seed)
    expr = None
    for label, (lo, hi) in ranges.items():
        cond = (b >= lo) & (b < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def order_hash(*cols: Column | str, seed: int = 0) -> Column:
    """Fast non-negative 63-bit hash for shuffling rows into a seeded order."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(MASK63))


def row_key(*cols: Column | str) -> Column:
    """Lower-case hex SHA-224 of the comma-joined text of the fields."""
    return F.sha2(F.concat_ws(",", *[_text(c) for c in cols]), 224)
