"""Page traffic by language, access and agent, and a forecast per page by
whichever simple method did best on held-out days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans.traffic import HOLD_OUT, HORIZON, TRAFFIC_LONG, series
from fieldwork.sources.tables import read_table


def page_segment(page: str) -> list[Column]:
    """Language, access and agent from names such as
    ``Title_en.wiki.example_desktop_spider``; all NULL for other names."""
    parts = F.split(page, "_", -1)
    host, access, agent = (F.try_element_at(parts, F.lit(-i)) for i in (3, 2, 1))
    known = (F.size(parts) > 3) & host.contains(".")
    return [F.when(known, F.substring_index(host, ".", 1)).alias("language"), F.when(known, access).alias("access"), F.when(known, agent).alias("agent")]


def views_by_segment(raw: DataFrame) -> DataFrame:
    """Pages with a count and their views, per segment and day."""
    rows, first, _ = series(raw)
    long = rows.select(*page_segment("page"), F.posexplode("x").alias("i", "v"))
    totals = long.groupBy("language", "access", "agent", "i").agg(F.count("v").alias("pages"), F.coalesce(F.sum("v"), F.lit(0)).alias("views"))
    return totals.select("language", "access", "agent", F.date_add(F.lit(first), F.col("i")).alias("day"), "pages", "views")


def traffic_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Daily views by language, access type and agent."""
    return views_by_segment(read_table(spark, root, "page_traffic"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


# What each method expects on day t (from 0) of a series z that is known up to the day before.
METHODS = {
    "naive": lambda z, t: F.get(z, t - 1),
    "moving_average": lambda z, t: _mean(F.slice(z, t - 6, 7)),
    "seasonal": lambda z, t: F.get(z, t - 7) + (F.get(z, t - 7) - F.get(z, t - 35)) / 4,
}


def selected_forecast(raw: DataFrame, hold_out: int = HOLD_OUT, horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` days of every page by the method with the smallest
    mean absolute error over its last ``hold_out`` days.

    Errors within 1e-9 of the smallest count as equal; the first method of
    ``METHODS`` then wins. Forecasts feed those of later days. The table must hold
    at least 35 days before the held-out ones. All work stays within a page's row.
    """
    rows, first, n = series(raw)
    z = F.transform("x", lambda v: F.coalesce(v, F.lit(0)).cast("double"))
    held_out = F.sequence(F.lit(n - hold_out), F.lit(n - 1))

    def error(rule) -> Column:
        return _mean(F.transform(held_out, lambda t: F.abs(rule(F.col("z"), t) - F.get(F.col("z"), t))))

    judged = rows.select("page", z.alias("z")).select("page", "z", *[error(rule).alias(m) for m, rule in METHODS.items()]).withColumn("least", F.least(*METHODS))
    chosen = F.coalesce(*[F.when(F.col(m) <= F.col("least") + 1e-9, F.lit(m)) for m in METHODS])
    judged = judged.withColumn("method", chosen)

    def forecasts(rule) -> Column:
        steps = F.sequence(F.lit(n), F.lit(n + horizon - 1))
        return F.slice(F.aggregate(steps, F.col("z"), lambda known, t: F.concat(known, F.array(rule(known, t)))), n + 1, horizon)

    ahead = F.coalesce(*[F.when(F.col("method") == m, forecasts(rule)) for m, rule in METHODS.items()])
    mae = F.coalesce(*[F.when(F.col("method") == m, F.col(m)) for m in METHODS])
    return judged.select("page", "method", mae.alias("mae"), F.posexplode(ahead).alias("i", "forecast")).select(
        "page", (F.col("i") + 1).alias("step"), F.date_add(F.lit(first), F.col("i") + n).alias("day"), "method", "mae", "forecast")


def traffic_selected_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Two weeks ahead for every page, each by its own best simple method."""
    return selected_forecast(read_table(spark, root, "page_traffic"))


# ------------------------------------------------------------ reference SQL
# DuckDB statement over the raw table that states what the job returns.

VIEWS_BY_SEGMENT = f"""
WITH l AS (SELECT *, regexp_matches(page, '(?s)_[^_.]*\\.[^_]*_[^_]*_[^_]*$') AS known, string_split(page, '_') AS p FROM ({TRAFFIC_LONG}))
SELECT CASE WHEN known THEN split_part(p[-3], '.', 1) END AS language, CASE WHEN known THEN p[-2] END AS access,
       CASE WHEN known THEN p[-1] END AS agent, day, count(*) FILTER (WHERE NOT missing) AS pages, CAST(sum(views) AS BIGINT) AS views
FROM l GROUP BY ALL
"""
