"""Windows of messages that arrive in several parts, with restarts between them."""

from __future__ import annotations

import datetime as dt
import os

from fieldwork.streaming.births import run_window_counts
from fieldwork.streaming.windows import MESSAGE, whole_windows


def test_a_window_split_over_restarts_is_released_once_and_whole(spark, scratch):
    start = dt.datetime(2024, 5, 1, 12)
    seconds = [[0, 3, 3, 8], [8, 12, 19, 21], [25, 39], [70]]  # made-up arrivals, one list per file
    released, number = [], 0

    def keep(batch, batch_id):
        rows = batch.collect()
        if rows:
            released.append(rows)

    for part in seconds:
        rows = [(number + i, start + dt.timedelta(seconds=s), "json", f'{{"n": {s}}}' if s != 3 else None) for i, s in enumerate(part)]
        number += len(part)
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(MESSAGE).parquet(f"{scratch}/in")
        query = (whole_windows(stream, seconds=20, shards=1).writeStream.foreachBatch(keep)
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    groups = [sorted((r["message_id"], r["published_at"], r["payload"]) for r in rows) for rows in released]
    assert [[m for m, _, _ in g] for g in groups] == [[0, 1, 2, 3, 4, 5, 6], [7, 8, 9]]
    assert groups[0][0][1] == start and groups[0][1][2] is None and groups[1][2][2] == '{"n": 39}'
    assert {r["window_start"] % 20 for rows in released for r in rows} == {0}


def test_state_has_a_partition_for_each_running_task_only(spark, scratch):
    # Made-up messages without required fields; only the layout of the state matters.
    rows = [(1, dt.datetime(2024, 5, 1, 12), "json", '{"source_timestamp": "2024-05-01T12:00:00Z"}')]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        run_window_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(f"{scratch}/checkpoint/state/0") if p.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism
