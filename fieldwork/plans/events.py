"""Jobs over the product event log and the stored embedding table.

The event log (event_id, ts, user_id, event_type, value) is read as a log of
rewards: each event type is an action a user took and ``value`` its reward.
From it come per-user action values (mean and recency-weighted reward and the
greedy action) and daily forecast baselines of event counts per type. The
embedding table (vec_id, embedding, label) is checked as an identity gallery:
each vector claims its label and is accepted when it lies close enough to that
label's mean direction.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators import rewards, series, vectors
from fieldwork.session import checkpoint_dir
from fieldwork.sources.tables import read_table

RECENCY_STEP = 0.1          # alpha of the constant-step estimate
SEASON = 7                  # days in the weekly season
TREND_DAYS = 7              # days averaged for the moving mean and seasonal trend
MATCH_DISTANCE = 0.7        # largest L2 distance accepted as the same identity


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Events with exact copies collapsed; distinct events sharing an id are
    both kept, since an id is not promised to be unique."""
    return read_table(spark, root, "events").distinct()


def event_action_values(spark: SparkSession, root: str, alpha: float = RECENCY_STEP) -> DataFrame:
    """Per user and event type: number of rewarded events, mean reward,
    constant-step reward estimate in time order (ties by event id, value,
    then props) and whether it is the user's greedy type (highest mean, ties
    to the smaller type). Exact copies count once; events lacking user, type,
    time or value are left out."""
    ev = _events(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    means = rewards.action_values(ev, ["user_id"], "event_type", "value")
    recent = rewards.recency_weighted_values(ev, ["user_id"], "event_type", ["ts", "event_id", "value", "props"],
                                             "value", alpha)
    return means.join(recent, ["user_id", "event_type"]).select(
        "user_id", "event_type", "n", "mean_reward", "recency_value", "greedy")


def daily_counts(ev: DataFrame) -> DataFrame:
    """(event_type, day, events) on a full calendar: every type gets every day
    from the first to the last event day, with 0 where it has no events."""
    typed = ev.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull()).select(
        "event_type", F.to_date("ts").alias("day"))
    counts = typed.groupBy("event_type", "day").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    lo, hi = typed.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return counts.select("event_type", "day", F.col("events").cast("double"))
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    calendar = typed.select("event_type").distinct().select("event_type", days.alias("day"))
    return calendar.join(counts, ["event_type", "day"], "left").select(
        "event_type", "day", F.coalesce("events", F.lit(0)).cast("double").alias("events"))


def event_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Daily event count per type with three baseline forecasts: the previous
    day (naive), the mean of the previous 7 days, and last week's count plus
    the mean week-over-week change of the previous 7 days (seasonal)."""
    daily = daily_counts(_events(spark, root))
    keys = ["event_type"]
    naive = series.naive_forecast(daily, keys, "day", "events").withColumnRenamed("forecast", "naive")
    moving = series.moving_average(daily, keys, "day", "events", TREND_DAYS, "moving_mean")
    seasonal = series.seasonal_forecast(daily, keys, "day", "events", SEASON, TREND_DAYS) \
        .select(*keys, "day", F.col("forecast").alias("seasonal"))
    return (naive.join(moving, [*keys, "day"], "left").join(seasonal, [*keys, "day"], "left")
                 .select("event_type", "day", "events", "naive", "moving_mean", "seasonal"))


def label_centres(emb: DataFrame) -> DataFrame:
    """(label, center): the normalised mean vector of each label's
    embeddings, the gallery of known identities."""
    v = emb.select("label", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("vv"))
    means = v.groupBy("label").agg(Summarizer.mean(F.col("vv")).alias("m")).select(
        "label", vector_to_array("m").alias("m"))
    return means.select("label", vectors.scale("m", F.lit(1.0) / vectors.norm("m")).alias("center"))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").where(
        F.col("embedding").isNotNull() & F.col("label").isNotNull())


def embedding_identity_check(spark: SparkSession, root: str, threshold: float = MATCH_DISTANCE) -> DataFrame:
    """Each stored vector claims the identity of its label. The gallery holds
    one unit vector per label (the normalised mean of its vectors); a claim is
    accepted when its vector lies within ``threshold`` (L2) of it. Rows
    without a vector or label are left out."""
    emb = _stored(spark, root)
    claims = emb.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    gallery = label_centres(emb).withColumnRenamed("label", "g_label")
    checked = vectors.verify_match(claims, "label", "v", gallery, "g_label", "center", threshold)
    return checked.select("vec_id", "label", "distance", "accepted")


def embedding_identification(spark: SparkSession, root: str, threshold: float = MATCH_DISTANCE) -> DataFrame:
    """Identify each stored vector without its claim: the label whose centre
    is nearest (L2, ties to the smaller label), or none when even that is
    farther than ``threshold``; with whether it agrees with the stored label."""
    emb = _stored(spark, root)
    found = vectors.nearest_match(emb, "vec_id", "embedding", label_centres(emb), "label", "center", threshold)
    return emb.select("vec_id", "label").join(found, "vec_id").select(
        "vec_id", "label", F.col("match").alias("identified"), "distance",
        F.coalesce(F.col("match") == F.col("label"), F.lit(False)).alias("agrees"))

DISCOUNT = 0.9              # gamma of the state values
SWEEPS = 50                 # synchronous sweeps of the value updates


def event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Transition table of the event types: each user's events in time order
    (ties by event id, value, props) form one episode; a step moves to the
    type of the user's next event and earns that event's value."""
    ev = _events(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                                    & F.col("event_type").isNotNull())
    ev = ev.withColumn("ts_us", F.unix_micros(F.col("ts").cast("timestamp")))
    return rewards.transitions(ev, ["user_id"], ["ts_us", "event_id", "value", "props"], "event_type", "value")


def event_state_values(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: its discounted value under the users' logged behaviour
    and its optimal value and best next type when the next event could be
    chosen among the observed moves (NULL best_next: ending is best). The
    transition table is written to the checkpoint folder once, so the sweeps
    do not re-read the events."""
    checkpoint_dir(spark)
    table = event_transitions(spark, root).checkpoint(eager=True)
    return rewards.value_sweeps(table, DISCOUNT, SWEEPS).select(
        F.col("state").alias("event_type"), "value", "best_value", "best_next")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what some jobs return.

ACTION_VALUES = """
WITH e AS (SELECT DISTINCT * FROM events),
v AS (SELECT * FROM e WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
      AND value IS NOT NULL),
r AS (SELECT user_id, event_type, value,
             row_number() OVER (PARTITION BY user_id, event_type
                                ORDER BY ts DESC, event_id DESC, value DESC, props DESC NULLS LAST) - 1 AS later
      FROM v),
a AS (SELECT user_id, event_type, count(*) AS n, avg(value) AS mean_reward,
             sum(0.1 * pow(0.9, later) * value) AS recency_value
      FROM r GROUP BY user_id, event_type)
SELECT user_id, event_type, n, mean_reward, recency_value,
       row_number() OVER (PARTITION BY user_id ORDER BY mean_reward DESC, event_type) = 1 AS greedy
FROM a
"""

DAILY_EVENT_FORECASTS = """
WITH e AS (SELECT DISTINCT * FROM events),
t AS (SELECT event_type, CAST(ts AS DATE) AS day FROM e WHERE event_type IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT event_type, day, count(*) AS n FROM t GROUP BY event_type, day),
kinds AS (SELECT DISTINCT event_type FROM t),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
x AS (SELECT k.event_type, d.day, CAST(coalesce(c.n, 0) AS DOUBLE) AS events
      FROM kinds k CROSS JOIN days d LEFT JOIN c ON c.event_type = k.event_type AND c.day = d.day),
w AS (SELECT *, lag(events, 1) OVER o AS naive,
             CASE WHEN count(*) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
                  THEN avg(events) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS moving_mean,
             lag(events, 7) OVER o AS past,
             events - lag(events, 7) OVER o AS diff
      FROM x WINDOW o AS (PARTITION BY event_type ORDER BY day))
SELECT event_type, day, events, naive, moving_mean,
       CASE WHEN count(diff) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN past + avg(diff) OVER (o ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS seasonal
FROM w WINDOW o AS (PARTITION BY event_type ORDER BY day)
"""

IDENTITY_CHECK = """
WITH e AS (SELECT vec_id, label, embedding FROM embeddings WHERE embedding IS NOT NULL AND label IS NOT NULL),
u AS (SELECT vec_id, label, unnest(range(1, len(embedding) + 1)) AS i,
             CAST(unnest(embedding) AS DOUBLE) AS v FROM e),
m AS (SELECT label, i, avg(v) AS m FROM u GROUP BY label, i),
n AS (SELECT label, sqrt(sum(m * m)) AS nrm FROM m GROUP BY label),
c AS (SELECT m.label, m.i, m.m / n.nrm AS c FROM m JOIN n ON m.label = n.label),
d AS (SELECT u.vec_id, u.label, sqrt(sum((u.v - c.c) * (u.v - c.c))) AS distance
      FROM u JOIN c ON u.label = c.label AND u.i = c.i GROUP BY u.vec_id, u.label)
SELECT vec_id, label, distance, distance < 0.7 AS accepted FROM d
"""


OUTLIER_COMPONENTS = 8      # principal components kept for reconstruction
OUTLIER_PERCENTILE = 0.95   # error percentile above which a vector is flagged


def embedding_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stored embeddings whose distance from their reconstruction by the top
    8 principal components is above the 95th percentile of all such
    distances. Rows without a vector are left out."""
    emb = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())
    flagged = vectors.reconstruction_outliers(emb, "embedding", OUTLIER_COMPONENTS, OUTLIER_PERCENTILE)
    return flagged.select("vec_id", "label", "error", "threshold", "outlier")


def weekly_trend(events: DataFrame) -> DataFrame:
    """Events per type and week (from Monday, UTC) on a full calendar, with the
    mean of their values, the change from the week before and the running mean.

    Every stored row with a time counts. A NULL type is a type of its own. The
    windows run over one row per type and week.
    """
    week = F.to_date(F.date_trunc("week", "ts"))
    value = F.nanvl("value", F.lit(None).cast("double"))
    counts = events.where("ts is not null").groupBy("event_type", week.alias("week_start")).agg(
        F.count("*").alias("events"), F.avg(value).alias("mean_value"))
    ends = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
    calendar = F.explode(F.sequence(F.lit(ends["first"]).cast("date"), F.lit(ends["last"]).cast("date"), F.expr("interval 7 days")))
    slots = counts.select(F.col("event_type").alias("type")).distinct().select("type", calendar.alias("week"))
    filled = slots.join(counts, slots["type"].eqNullSafe(counts["event_type"]) & (slots["week"] == counts["week_start"]), "left").select(
        F.col("type").alias("event_type"), F.col("week").alias("week_start"), F.coalesce("events", F.lit(0)).alias("events"), "mean_value")
    by_week = Window.partitionBy("event_type").orderBy("week_start")
    return filled.select("*", (F.col("events") - F.lag("events").over(by_week)).alias("change"),
                         F.avg("events").over(by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_mean"))


def event_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly event counts per type with their change and running mean."""
    return weekly_trend(read_table(spark, root, "events"))


WEEKLY_TREND = """
WITH e AS (SELECT event_type, CAST(date_trunc('week', ts) AS DATE) AS w, value FROM events WHERE ts IS NOT NULL),
weeks AS (SELECT DISTINCT CAST(a.first + 7 * i AS DATE) AS w
          FROM (SELECT min(w) AS first, max(w) AS last FROM e) a, (SELECT CAST(range AS INTEGER) AS i FROM range(2000)) r WHERE a.first + 7 * i <= a.last),
types AS (SELECT DISTINCT event_type FROM e),
c AS (SELECT event_type, w, count(*) AS n, avg(CASE WHEN NOT isnan(value) THEN value END) AS m FROM e GROUP BY event_type, w),
f AS (SELECT t.event_type, k.w AS week_start, coalesce(c.n, 0) AS events, c.m AS mean_value
      FROM types t CROSS JOIN weeks k LEFT JOIN c ON c.event_type IS NOT DISTINCT FROM t.event_type AND c.w = k.w)
SELECT event_type, week_start, events, mean_value,
       events - lag(events) OVER (PARTITION BY event_type ORDER BY week_start) AS change,
       avg(events) OVER (PARTITION BY event_type ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS running_mean
FROM f
"""
