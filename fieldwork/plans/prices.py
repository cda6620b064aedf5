"""Shop prices over time and against each other: changes from day to day, the
cheapest retailer per product, and alerts when a product gets cheaper than ever.

Products are compared by name, whatever its case and outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.plans.retail import retail_price_history
from fieldwork.session import output_dir


def product_name(name: str | Column) -> Column:
    """The name to compare products by; NULL for a blank one."""
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def daily_prices(history: DataFrame) -> DataFrame:
    """Each retailer's lowest price per product and day."""
    named = history.withColumn("product", product_name("name")).where("product is not null and price is not null")
    return named.groupBy("product", "retailer", "offer_date").agg(F.min("price").alias("price"))


def price_changes(history: DataFrame) -> DataFrame:
    """Every day's price with the one before it at the same retailer, however
    long ago that was; the first day has nothing to compare with."""
    days = Window.partitionBy("product", "retailer").orderBy("offer_date")
    change = F.col("price") - F.col("previous_price")
    return (daily_prices(history)
            .withColumn("previous_date", F.lag("offer_date").over(days))
            .withColumn("previous_price", F.lag("price").over(days))
            .withColumn("change", change)
            .withColumn("change_pct", F.try_divide(100 * change, F.col("previous_price"))))


def retail_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day price changes from the stored price history."""
    return price_changes(retail_price_history(spark, root))


def in_reais(amount: Column) -> Column:
    """An amount as Brazilian currency, such as R$ 1.299,90."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def compare_retailers(history: DataFrame) -> DataFrame:
    """Per day and product: who is cheapest (ties: alphabetically first) and how
    far apart the retailers are."""
    cheapest = F.min(F.struct("price", "retailer"))
    found = daily_prices(history).groupBy("offer_date", "product").agg(
        F.count("*").alias("n_retailers"), cheapest.alias("best"), F.max("price").alias("highest_price"))
    best = F.col("best.price")
    return found.select(
        "offer_date", "product", "n_retailers", F.col("best.retailer").alias("best_retailer"), best.alias("best_price"), "highest_price",
        F.try_divide(100 * (F.col("highest_price") - best), best).alias("spread_pct"), in_reais(best).alias("best_price_text"))


def export_by_day(rows: DataFrame, day: str, path: str) -> str:
    """One CSV file with a header per day, for spreadsheets: quotes within a
    value are doubled."""
    (rows.repartition(day).write.mode("overwrite").partitionBy(day)
     .option("header", "true").option("escape", '"').csv(path))
    return path


def retail_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Retailers compared day by day, also exported as CSV files."""
    compared = compare_retailers(retail_price_history(spark, root))
    export_by_day(compared, "offer_date", output_dir(spark, "retail_price_comparison"))
    return compared


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the price history that state what the jobs return.

DAILY_PRICES = """
SELECT lower(trim(name)) AS product, retailer, offer_date, min(price) AS price
FROM history WHERE trim(name) <> '' GROUP BY ALL
"""

PRICE_CHANGES = f"""
WITH p AS ({DAILY_PRICES}),
b AS (SELECT *, lag(offer_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
      FROM p WINDOW w AS (PARTITION BY product, retailer ORDER BY offer_date))
SELECT *, price - previous_price AS change, 100 * (price - previous_price) / nullif(previous_price, 0) AS change_pct FROM b
"""

RETAILERS_COMPARED = f"""
WITH p AS ({DAILY_PRICES})
SELECT offer_date, product, count(*) AS n_retailers, arg_min(retailer, (price, retailer)) AS best_retailer,
       min(price) AS best_price, max(price) AS highest_price, 100 * (max(price) - min(price)) / nullif(min(price), 0) AS spread_pct,
       'R$ ' || translate(format('{{:,.2f}}', min(price)), ',.', '.,') AS best_price_text
FROM p GROUP BY offer_date, product
"""
