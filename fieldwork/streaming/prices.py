"""Alerts on record low prices, from shop pages that arrive as a stream.

Every micro-batch compares its pages with the lowest price that earlier batches
saw for each product. One table, partitioned by batch, holds each product's
first price and all its record lows after that: it is both the memory of the
stream and the list of alerts. A batch that runs again reads the batches before
it and replaces its own partition, so restarts neither lose nor repeat alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.plans.prices import product_name
from fieldwork.plans.retail import offers_from_pages
from fieldwork.sources.files import overwrite_partitions, path_exists
from fieldwork.sources.tables import SCHEMAS

LOWS = ("page_id long, product string, retailer string, fetched_at timestamp, url string, price double, "
        "previous_low double, batch_id long")


def page_prices(pages: DataFrame) -> DataFrame:
    """The lowest price of each product on each page (ties: the first card)."""
    offers = offers_from_pages(pages).withColumn("product", product_name("name")).where("product is not null and price is not null")
    lowest = F.min(F.struct("price", "card_no", "url"))
    return offers.groupBy("page_id", "product", "retailer", "fetched_at").agg(lowest.alias("l")).select(
        "page_id", "product", "retailer", "fetched_at", "l.url", "l.price")


def record_lows(prices: DataFrame, known: DataFrame) -> DataFrame:
    """Prices below all earlier ones of their product, in the order of
    fetched_at and page_id, and the first price of a product not yet ``known``
    (product, low)."""
    earlier = Window.partitionBy("product").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    low = F.least(F.min("price").over(earlier), "low")
    return (prices.join(known, "product", "left").withColumn("previous_low", low).drop("low")
            .where("previous_low is null or price < previous_low"))


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LOWS).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], LOWS)


def run_low_price_alerts(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Process every page file present now, oldest first, and return all alerts
    so far. Files must arrive in the order of ``fetched_at``. Running it again
    continues from the checkpoint."""

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = _stored(session, table).where(F.col("batch_id") < batch_id).groupBy("product").agg(F.min("price").alias("low"))
        lows = record_lows(page_prices(batch), known).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(lows, table, ["batch_id"])

    pages = (spark.readStream.schema(SCHEMAS["retail_pages"]).option("maxFilesPerTrigger", 1)
             .option("latestFirst", "false").parquet(source))
    query = pages.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return _stored(spark, table).where("previous_low is not null").drop("batch_id")
