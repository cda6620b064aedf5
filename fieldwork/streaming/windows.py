"""Messages held back until their window is complete.

A window of messages may arrive over several micro-batches. Each window and
shard of it is a group of a streaming aggregation, whose state survives restarts
with the stream's checkpoint. The watermark on the arrival time releases a
window's messages together once later ones have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "message_id long, published_at timestamp, format string, payload string"


def whole_windows(messages: DataFrame, seconds: int = 20, shards: int = 8) -> DataFrame:
    """The stream's messages, each window of ``seconds`` and shard released at once.

    Columns message_id, published_at, format, payload, window_start (seconds
    since 1970) and shard. Messages must arrive in the order of
    ``published_at``, give or take a second. The last window is released when a
    later message arrives.
    """
    message = F.struct("message_id", F.unix_micros("published_at").alias("micros"), "format", "payload")
    groups = messages.withWatermark("published_at", "1 second").groupBy(
        F.window("published_at", f"{seconds} seconds").alias("window"),
        F.pmod(F.xxhash64("message_id"), F.lit(shards)).cast("int").alias("shard")).agg(F.collect_list(message).alias("held"))
    released = groups.select(F.unix_seconds("window.start").alias("window_start"), "shard", F.inline("held"))
    return released.select("message_id", F.timestamp_micros("micros").alias("published_at"), "format", "payload", "window_start", "shard")
