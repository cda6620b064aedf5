"""How many packets documents make on their way between blocks and buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fieldwork.llm.exchange import ask, deal


def packets(spark, docs, partitions: str) -> int:
    """Rows that two-way questions about three keys of each text come back in."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        dealt = deal(docs, "doc_id", "text")

        def keys_of(table: pa.Table):
            ids = table["doc_id"].to_numpy().astype(np.uint64)
            keys = np.unique((ids[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(3, dtype=np.uint64) * np.uint64(1 << 62)).ravel())
            return keys, np.ones(len(keys), np.int64)

        return ask(dealt, keys_of, lambda values, first, key: np.ones(len(key), np.uint8)).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_packets_follow_the_bytes_and_not_the_partitions(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('made up text ', 700) AS text")
    few, many = packets(spark, docs, "8"), packets(spark, docs, "64")
    assert 1 <= few == many <= 25
