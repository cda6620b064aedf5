"""Shop page jobs: offers extracted from stored search-result pages, their
price history and summary, product links, URL sources and fuzzy matching of
product names across retailers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.fuzzy import fuzzy_match
from fieldwork.operators.web import (clean_price, extract_cards, extract_links, label_left_of,
                                     link_path, url_host)
from fieldwork.session import output_dir
from fieldwork.sources.files import overwrite_partitions
from fieldwork.sources.tables import read_table

REFERENCE_RETAILER = "shop-alpha"
PRODUCT_PREFIX = "/produto/"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_pages")


def offers_from_pages(pages: DataFrame) -> DataFrame:
    """One row per product card: name, price as a number, absolute link,
    fetch date and retailer. A card without a price keeps a NULL price."""
    cards = extract_cards(pages)
    meta = pages.select("page_id", "retailer", "fetched_at")
    return cards.join(meta, "page_id").select(
        "page_id", "card_no", "name", clean_price("price_text").alias("price"), "url",
        F.to_date("fetched_at").alias("offer_date"), "retailer", "fetched_at")


def retail_offers(spark: SparkSession, root: str) -> DataFrame:
    """Product offers of every stored page."""
    return offers_from_pages(_pages(spark, root)).drop("fetched_at")


def history_rows(offers: DataFrame) -> DataFrame:
    """Priced offers, one row per (day, retailer, name, link) at its lowest price."""
    priced = offers.where(F.col("price").isNotNull())
    return priced.groupBy("offer_date", "retailer", "name", "url").agg(F.min("price").alias("price"))


def append_price_history(offers: DataFrame, history: str) -> None:
    """Add the days and retailers in ``offers`` to the history at ``history``,
    replacing those (day, retailer) partitions if they were loaded before."""
    overwrite_partitions(history_rows(offers), history, ["offer_date", "retailer"])


def retail_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Load every day's offers into the partitioned price history and return it."""
    path = output_dir(spark, "retail_price_history")
    append_price_history(offers_from_pages(_pages(spark, root)), path)
    return spark.read.schema(
        "name string, url string, price double, offer_date date, retailer string").parquet(path) \
        .select("offer_date", "retailer", "name", "url", "price")


def retail_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, highest, mean and latest price per product and retailer."""
    offers = offers_from_pages(_pages(spark, root)).where(F.col("price").isNotNull())
    product = F.lower(F.trim(F.col("name")))
    latest = F.max_by("price", F.struct(F.col("fetched_at"), -F.col("price")))
    return offers.groupBy(product.alias("product"), "retailer").agg(
        F.count(F.lit(1)).cast("bigint").alias("offers"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"), latest.alias("latest_price"))


def retail_links(spark: SparkSession, root: str, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Distinct product links of each page, absolute, whose path starts with ``prefix``."""
    pages = _pages(spark, root)
    links = extract_links(pages).where(F.startswith(link_path("link"), F.lit(prefix)))
    return (links.join(pages.select("page_id", "retailer"), "page_id")
                 .select("page_id", "retailer", "link").distinct())


def retail_url_sources(spark: SparkSession, root: str) -> DataFrame:
    """Host of each page URL and the label left of the 'example' suffix,
    checked against the retailer column."""
    pages = _pages(spark, root)
    host = url_host("url")
    source = label_left_of(host, "example")
    return pages.select("page_id", host.alias("host"), source.alias("source"),
                        source.eqNullSafe(F.col("retailer")).alias("matches_retailer"))


def retail_product_matching(spark: SparkSession, root: str, max_edits: int = 2,
                            reference: str = REFERENCE_RETAILER) -> DataFrame:
    """Each other retailer's product names matched to the closest name of the
    reference retailer within ``max_edits`` edits (ties alphabetical)."""
    offers = offers_from_pages(_pages(spark, root)).where(F.col("name").isNotNull())
    names = offers.select("retailer", F.lower(F.trim("name")).alias("name")).distinct()
    refs = names.where(F.col("retailer") == reference).select(F.col("name").alias("ref"))
    queries = names.where(F.col("retailer") != reference)
    best = fuzzy_match(queries, "name", refs, "ref", max_edits)
    return queries.join(best, ["name"], "left").select(
        "retailer", "name", F.col("match").alias("matched_name"), F.col("distance").cast("int"))


# ------------------------------------------------------------ reference SQL
# DuckDB statement over the raw table that states what a job returns.

PAGE_URL_SOURCES = r"""
WITH h AS (SELECT page_id, retailer,
                  lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)) AS host
           FROM retail_pages)
SELECT page_id, host, nullif(regexp_extract(host, '([^.]+)\.example(\.|$)', 1), '') AS source,
       coalesce(nullif(regexp_extract(host, '([^.]+)\.example(\.|$)', 1), '') = retailer, false)
         AS matches_retailer
FROM h
"""
