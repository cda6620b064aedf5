"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import scratch_dir


def settled(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it: computed once, and safe
    from lost executors."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Columns node and component: the smallest node that is linked to it.

    ``links`` has the long columns a and b. Every node joins its smallest
    neighbour, then the graph of those neighbours is treated the same way; each
    step at least halves the nodes that still have links.
    """
    links, steps = links.filter("a != b").select("a", "b"), []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
                        .select("node", F.least("node", "up").alias("up")), "least-neighbours")
        steps.append(least)
        links = settled(links.join(least.select(F.col("node").alias("a"), F.col("up").alias("up_a")), "a")
                        .join(least.select(F.col("node").alias("b"), F.col("up").alias("up_b")), "b")
                        .select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).filter("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined = steps[0].select("node", F.col("up").alias("component"))
    for least in steps[1:]:
        joined = (joined.join(least.withColumnRenamed("node", "component"), "component", "left")
                  .select("node", F.coalesce("up", "component").alias("component")))
    return joined
