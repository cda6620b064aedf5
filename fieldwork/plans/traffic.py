"""Daily page-traffic jobs: long form, weekly means, baseline forecasts,
autocorrelation, sliding-window examples, an autoregressive forecast, spike
capping and gap interpolation.

The raw table holds one row per page and one column per day, so each page's
whole series already sits in one row. Every job turns that row into an array
and computes with higher-order array functions inside the row: no shuffle,
no join, and the work per page is bounded by the number of days. Rows are
exploded to (page, day) only at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.series import debounce
from fieldwork.sources.tables import read_table

HOLD_OUT = 30
WINDOW = 28
MAX_LAG = 14
AR_ORDER = 5
HORIZON = 14


def day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, date) of every ``dYYYYMMDD`` column, in date order."""
    out = []
    for name in df.columns:
        if len(name) == 9 and name[0] == "d" and name[1:].isdigit():
            out.append((name, dt.datetime.strptime(name[1:], "%Y%m%d").date()))
    return sorted(out, key=lambda x: x[1])


def series(raw: DataFrame) -> tuple[DataFrame, dt.date, int]:
    """(page, x) with x the array of daily views (NULL for no count), the
    first day and the number of days. Days are assumed consecutive."""
    cols = day_columns(raw)
    first = cols[0][1]
    return (raw.select("page", F.array(*[F.col(c).cast("bigint") for c, _ in cols]).alias("x")),
            first, len(cols))


def _series(spark: SparkSession, root: str):
    return series(read_table(spark, root, "page_traffic"))


def _zeros(x: str | Column = "x") -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.transform(c, lambda v: F.coalesce(v, F.lit(0)).cast("double"))


def _day(first: dt.date, index: Column) -> Column:
    return F.date_add(F.lit(first), index.cast("int"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def traffic_to_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per page and day; gaps become 0 and are flagged."""
    s, first, _ = _series(spark, root)
    return s.select("page", F.posexplode("x").alias("i", "v")).select(
        "page", _day(first, F.col("i")).alias("day"),
        F.coalesce("v", F.lit(0)).cast("bigint").alias("views"), F.col("v").isNull().alias("missing"))


def traffic_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Mean views over the observed days of each 7-day block from the first day."""
    s, first, n = _series(spark, root)
    weeks = F.sequence(F.lit(0), F.lit((n - 1) // 7))

    def block(w):
        return F.filter(F.slice("x", w * 7 + 1, 7), lambda v: v.isNotNull())

    stats = F.transform(weeks, lambda w: F.struct(
        w.alias("w"), F.size(block(w)).alias("n"),
        F.aggregate(block(w), F.lit(0.0), lambda acc, v: acc + v).alias("s")))
    return s.select("page", F.inline(stats)).select(
        "page", _day(first, F.col("w") * 7).alias("week_start"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_views"),
        F.col("n").cast("int").alias("days_present"))


def traffic_baseline_forecasts(spark: SparkSession, root: str, hold_out: int = HOLD_OUT) -> DataFrame:
    """MAE, MSE and RMSE of naive, 7-day moving-average and seasonal
    forecasts over the last ``hold_out`` days, per page and over all pages."""
    s, _, n = _series(spark, root)
    x = _zeros()

    def at(i):
        return F.element_at(F.col("z"), i + 1)

    days = F.sequence(F.lit(n - hold_out), F.lit(n - 1))
    errors = F.transform(days, lambda t: F.struct(
        at(t).alias("y"),
        at(t - 1).alias("naive"),
        (_sum(F.slice(F.col("z"), t - 6, 7)) / 7).alias("moving_average"),
        (at(t - 7) + (at(t - 7) - at(t - 35)) / 4).alias("seasonal")))
    rows = s.select("page", x.alias("z")).select("page", F.inline(errors))
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("f"))
                        for m in ("naive", "moving_average", "seasonal")])
    long = rows.select("page", "y", F.inline(methods))
    err = F.col("f") - F.col("y")
    aggs = [F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")]
    per_page = long.groupBy("page", "method").agg(*aggs)
    overall = long.groupBy("method").agg(*aggs).select(F.lit("__all__").alias("page"), "method", "mae", "mse")
    return per_page.unionByName(overall).withColumn("rmse", F.sqrt("mse"))


def traffic_autocorrelation(spark: SparkSession, root: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Pearson correlation of each page's views (gaps as 0) with their lag k."""
    s, _, n = _series(spark, root)

    lags = [k for k in range(1, max_lag + 1) if k < n]

    def head(k):
        return F.slice(F.col("z"), k + 1, n - k)

    def tail(k):
        return F.slice(F.col("z"), 1, n - k)

    # means first, as plain columns, so each centred sum is one pass over the row
    means = [(_sum(head(k)) / (n - k)).alias(f"ma{k}") for k in lags] + \
            [(_sum(tail(k)) / (n - k)).alias(f"mb{k}") for k in lags]
    staged = s.select("page", _zeros().alias("z")).select("page", "z", *means)

    def corr(k):
        ma, mb = F.col(f"ma{k}"), F.col(f"mb{k}")
        cov = _sum(F.zip_with(head(k), tail(k), lambda p, q: (p - ma) * (q - mb)))
        va = _sum(F.transform(head(k), lambda p: (p - ma) * (p - ma)))
        vb = _sum(F.transform(tail(k), lambda q: (q - mb) * (q - mb)))
        return F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))

    rows = F.array(*[F.struct(F.lit(k).alias("lag"), corr(k).alias("autocorr")) for k in lags])
    return staged.select("page", F.inline(rows)).select("page", F.col("lag").cast("int"), "autocorr")


def traffic_window_examples(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Sliding windows of ``size`` days (gaps as 0) and the following day as label."""
    s, first, n = _series(spark, root)
    z = F.transform("x", lambda v: F.coalesce(v, F.lit(0)).cast("bigint"))
    starts = F.sequence(F.lit(0), F.lit(n - size - 1)) if n > size else F.array().cast("array<int>")
    return s.select("page", z.alias("z")).select("page", "z", F.explode(starts).alias("s")).select(
        "page", _day(first, F.col("s")).alias("window_start"),
        F.slice("z", F.col("s") + 1, size).alias("inputs"),
        F.element_at("z", F.col("s") + size + 1).alias("label"))


def traffic_clean_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Views capped at each page's exact 1st and 99th percentiles, then
    log1p for right-skewed pages or exp for left-skewed ones."""
    s, first, _ = _series(spark, root)
    obs = F.transform(F.array_sort(F.filter("x", lambda v: v.isNotNull())), lambda v: v.cast("double"))

    def pct(p):
        pos = (F.size("o") - 1) * p
        lo, hi = F.floor(pos), F.ceil(pos)
        vlo, vhi = F.element_at("o", (lo + 1).cast("int")), F.element_at("o", (hi + 1).cast("int"))
        return vlo + (pos - lo) * (vhi - vlo)

    n = F.size("o").cast("double")
    mean = F.col("mean")
    m2 = _sum(F.transform("o", lambda v: F.pow(v - mean, 2))) / n
    m3 = _sum(F.transform("o", lambda v: F.pow(v - mean, 3))) / n
    g1 = m3 / F.pow(m2, 1.5)
    skew = F.when((n > 2) & (m2 > 0), F.sqrt(n * (n - 1)) / (n - 2) * g1)
    observed = s.select("page", "x", obs.alias("o")).where(F.size("o") > 0)
    stats = observed.select("page", "x", "o", (_sum(F.col("o")) / F.size("o")).alias("mean")).select(
        "page", "x", pct(0.01).alias("p1"), pct(0.99).alias("p99"), skew.alias("skew"))
    long = stats.select("page", "p1", "p99", "skew", F.posexplode("x").alias("i", "views")) \
        .where(F.col("views").isNotNull())
    capped = F.least(F.greatest(F.col("views").cast("double"), F.col("p1")), F.col("p99"))
    value = (F.when(F.col("skew") > 1, F.log1p(capped)).when(F.col("skew") < -1, F.exp(capped))
              .otherwise(capped))
    return long.select("page", _day(first, F.col("i")).alias("day"), F.col("views").cast("bigint"),
                       capped.alias("capped"), value.alias("value"))


def traffic_interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing days filled linearly between the neighbouring observed days;
    leading gaps stay NULL, trailing gaps repeat the last observation."""
    s, first, n = _series(spark, root)
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    def at(j):
        return F.element_at(F.col("x"), j + 1)

    def prev(i):
        return F.array_max(F.filter(F.sequence(F.lit(0), i), lambda j: at(j).isNotNull()))

    def nxt(i):
        return F.array_min(F.filter(F.sequence(i, F.lit(n - 1)), lambda j: at(j).isNotNull()))

    filled = F.transform(idx, lambda i: F.struct(i.alias("i"), prev(i).alias("p"), nxt(i).alias("q")))
    rows = s.select("page", "x", F.inline(filled))
    xp = F.element_at("x", F.col("p") + 1).cast("double")
    xq = F.element_at("x", F.col("q") + 1).cast("double")
    value = (F.when(F.col("p") == F.col("i"), xp)
              .when(F.col("p").isNull(), F.lit(None))
              .when(F.col("q").isNull(), xp)
              .otherwise(xp + (xq - xp) * (F.col("i") - F.col("p")) / (F.col("q") - F.col("p"))))
    return rows.select("page", _day(first, F.col("i")).alias("day"), value.cast("double").alias("views"))


def autoregressive_forecast(pages: DataFrame, first: dt.date, n_days: int, order: int = AR_ORDER,
                            horizon: int = HORIZON) -> DataFrame:
    """Per page: least squares of d[t] = c + a1 d[t-1] + ... + a_p d[t-p] on
    first differences (minimum-norm when singular), then ``horizon`` steps
    ahead feeding predictions back in. One small solve per page row inside
    ``mapInPandas``; the rows never leave their partition."""
    last_day = first + dt.timedelta(days=n_days - 1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out_page, out_step, out_day, out_val = [], [], [], []
            for page, z in zip(pdf["page"], pdf["z"]):
                x = np.asarray(z, dtype=float)
                d = np.diff(x)
                rows = len(d) - order
                if rows > 0:
                    design = np.column_stack([np.ones(rows)] + [d[order - k - 1:len(d) - k - 1]
                                                                for k in range(order)])
                    coef = np.linalg.lstsq(design, d[order:], rcond=None)[0]
                else:
                    coef = np.zeros(order + 1)
                hist = list(d[-order:]) if len(d) >= order else [0.0] * (order - len(d)) + list(d)
                level = x[-1] if len(x) else 0.0
                for step in range(1, horizon + 1):
                    lags = hist[::-1][:order]
                    pred = coef[0] + float(np.dot(coef[1:], lags))
                    level = level + pred
                    hist.append(pred)
                    out_page.append(page)
                    out_step.append(step)
                    out_day.append(last_day + dt.timedelta(days=step))
                    out_val.append(level)
            yield pd.DataFrame({"page": out_page, "step": out_step, "day": out_day, "forecast": out_val})

    return pages.mapInPandas(fit, "page string, step int, day date, forecast double")


def traffic_autoregressive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """14-day forecasts from a linear AR(5) model on first differences per page."""
    s, first, n = _series(spark, root)
    z = F.transform("x", lambda v: F.coalesce(v, F.lit(0)).cast("double"))
    return autoregressive_forecast(s.select("page", z.alias("z")), first, n)


def spike_alerts(raw: DataFrame, factor: int = 5, quiet: int = 7) -> DataFrame:
    """Days on which a page's views exceed ``factor`` times the mean of the
    seven days before, at most one alert in any ``quiet`` days and the day after.

    Days without a count neither alert nor enter a mean. Views are compared as
    whole numbers. Columns page, day, views and usual_views.
    """
    rows, first, _ = series(raw)
    before = lambda i: F.filter(F.slice("x", F.greatest(i - 6, F.lit(1)), F.least(i, F.lit(7))), lambda v: v.isNotNull())
    days = rows.select("page", F.inline(F.transform("x", lambda v, i: F.struct(
        i.alias("i"), v.alias("views"), before(i).alias("before")))))
    total = F.aggregate("before", F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    spikes = days.select("page", "i", "views", F.size("before").alias("n"), total.alias("total")).where(
        (F.col("n") > 0) & (F.col("views") * F.col("n") > F.lit(factor) * F.col("total")))
    alerts = debounce(spikes.withColumn("score", F.lit(1.0)), ["page"], "i", "score", 0.5, quiet)
    return spikes.join(alerts, ["page", "i"]).select(
        "page", _day(first, F.col("i")).alias("day"), "views", (F.col("total") / F.col("n")).alias("usual_views"))


def traffic_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each sudden jump of a page's daily views."""
    return spike_alerts(read_table(spark, root, "page_traffic"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw table that state what some jobs return.

TRAFFIC_LONG = """
WITH u AS (SELECT * FROM page_traffic UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (page)))))
SELECT page, CAST(strptime(substr(col, 2), '%Y%m%d') AS DATE) AS day,
       CAST(coalesce(v, 0) AS BIGINT) AS views, v IS NULL AS missing
FROM u
"""

TRAFFIC_WEEKLY_MEANS = f"""
WITH l AS ({TRAFFIC_LONG}), f AS (SELECT min(day) AS d0 FROM l)
SELECT page, CAST(d0 + CAST(floor(datediff('day', d0, day) / 7) * 7 AS INTEGER) AS DATE) AS week_start,
       avg(CASE WHEN NOT missing THEN views END) AS mean_views,
       CAST(count(*) FILTER (WHERE NOT missing) AS INTEGER) AS days_present
FROM l CROSS JOIN f GROUP BY page, week_start
"""

AUTOCORRELATION = f"""
WITH x AS (SELECT page, day, CAST(views AS DOUBLE) AS x FROM ({TRAFFIC_LONG})),
lags AS (SELECT CAST(unnest(range(1, 15)) AS INTEGER) AS k),
c AS (SELECT a.page, lags.k AS lag, corr(a.x, b.x) AS r
      FROM x a CROSS JOIN lags JOIN x b ON b.page = a.page AND b.day = a.day - lags.k
      GROUP BY a.page, lags.k)
SELECT page, lag, CASE WHEN isnan(r) THEN NULL ELSE r END AS autocorr FROM c
"""

INTERPOLATED_GAPS = f"""
WITH o AS (SELECT page, day, CASE WHEN NOT missing THEN CAST(views AS DOUBLE) END AS v FROM ({TRAFFIC_LONG})),
w AS (SELECT page, day, v,
             last_value(CASE WHEN v IS NOT NULL THEN day END IGNORE NULLS) OVER before AS d0,
             last_value(v IGNORE NULLS) OVER before AS v0,
             first_value(CASE WHEN v IS NOT NULL THEN day END IGNORE NULLS) OVER after AS d1,
             first_value(v IGNORE NULLS) OVER after AS v1
      FROM o
      WINDOW before AS (PARTITION BY page ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             after AS (PARTITION BY page ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT page, day,
       CASE WHEN v IS NOT NULL THEN v WHEN d0 IS NULL THEN NULL WHEN d1 IS NULL THEN v0
            ELSE v0 + (v1 - v0) * datediff('day', d0, day) / datediff('day', d0, d1) END AS views
FROM w
"""

WINDOW_EXAMPLES = f"""
WITH l AS ({TRAFFIC_LONG}),
w AS (SELECT page, day AS window_start,
             list(views) OVER (PARTITION BY page ORDER BY day ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING) AS inputs,
             lead(views, 28) OVER (PARTITION BY page ORDER BY day) AS label
      FROM l)
SELECT page, window_start, inputs, label FROM w WHERE label IS NOT NULL
"""

CAPPED_SPIKES = f"""
WITH l AS (SELECT page, day, views, CAST(views AS DOUBLE) AS x FROM ({TRAFFIC_LONG}) WHERE NOT missing),
s AS (SELECT page, quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.99) AS p99, skewness(x) AS skew
      FROM l GROUP BY page),
c AS (SELECT l.page, l.day, l.views, least(greatest(l.x, s.p1), s.p99) AS capped, s.skew
      FROM l JOIN s ON l.page = s.page)
SELECT page, day, views, capped,
       CASE WHEN skew > 1 THEN ln(capped + 1) WHEN skew < -1 THEN exp(capped) ELSE capped END AS value
FROM c
"""
