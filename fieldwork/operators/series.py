"""Forecast baselines and labels over long time-series tables
(keys..., day, value), one row per series and day on a regular daily grid.

Every step is an equi-join or aggregate keyed by (series, day), never a
window over a whole series, so a series holding a third of all rows is
spread over as many tasks as any other: a value reaches the days that use
it by shifting its day (lag) or by fanning it out to a fixed number of later
days (moving means), and rows meet on the (series, day) key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shifted(df: DataFrame, keys: Sequence[str], day: str, value: str, by: int, out: str) -> DataFrame:
    """Each value moved ``by`` days later, as column ``out``."""
    return df.where(F.col(value).isNotNull()).select(
        *keys, F.date_add(day, by).alias(day), F.col(value).alias(out))


def naive_forecast(df: DataFrame, keys: Sequence[str], day: str, value: str, lag: int = 1) -> DataFrame:
    """Forecast of each day = the value ``lag`` days earlier (NULL when that
    day is missing or NULL)."""
    return df.join(_shifted(df, keys, day, value, lag, "forecast"), [*keys, day], "left")


def moving_average(df: DataFrame, keys: Sequence[str], day: str, value: str, n: int,
                   out: str = "forecast") -> DataFrame:
    """(keys, day, out): mean of the ``n`` previous days' values, for days
    whose whole window is present and non-NULL. Each value fans out to the
    ``n`` days after it, then meets the others on (series, day)."""
    fanned = df.where(F.col(value).isNotNull()).select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("__k"), F.col(day).alias("__d"), value)
    sums = fanned.groupBy(*keys, F.date_add("__d", F.col("__k")).alias(day)).agg(
        F.avg(value).alias(out), F.count(F.lit(1)).alias("__n"))
    return sums.where(F.col("__n") == n).drop("__n")


def moving_average_forecast(df: DataFrame, keys: Sequence[str], day: str, value: str, n: int) -> DataFrame:
    """Forecast of each day = mean of the ``n`` days before it."""
    return df.join(moving_average(df, keys, day, value, n), [*keys, day], "left")


def seasonal_forecast(df: DataFrame, keys: Sequence[str], day: str, value: str, period: int,
                      n: int) -> DataFrame:
    """Forecast of day t = x[t - period] + mean over the ``n`` days s before t
    of the seasonal difference x[s] - x[s - period]."""
    past = _shifted(df, keys, day, value, period, "__past")
    diffs = df.join(past, [*keys, day]).select(
        *keys, day, (F.col(value) - F.col("__past")).alias("__diff"))
    trend = moving_average(diffs, keys, day, "__diff", n, "__trend")
    fc = past.join(trend, [*keys, day]).select(*keys, day, (F.col("__past") + F.col("__trend")).alias("forecast"))
    return df.join(fc, [*keys, day], "left")


def resample(df: DataFrame, keys: Sequence[str], day: str, value: str, days: int,
             origin: str = "1970-01-05") -> DataFrame:
    """Means over consecutive ``days``-day bins starting at ``origin`` (a
    Monday by default, so 7 gives calendar weeks). NULL values are skipped;
    bins with none give NULL. Returns (keys, bin_start, value, n_days)."""
    offset = F.floor(F.datediff(day, F.lit(origin).cast("date")) / days) * days
    start = F.date_add(F.lit(origin).cast("date"), offset.cast("int"))
    return df.groupBy(*keys, start.alias("bin_start")).agg(
        F.avg(value).alias(value), F.count(value).cast("bigint").alias("n_days"))


def label_after_events(steps: DataFrame, events: DataFrame, keys: Sequence[str], step: str,
                       event_end: str, n: int, out: str = "label") -> DataFrame:
    """Mark with 1 the ``n`` steps after each event ends (clipped to the steps
    present), else 0. Overlapping marks count once."""
    marked = events.select(*keys, F.explode(F.sequence(F.col(event_end) + 1, F.col(event_end) + n)).alias(step)) \
        .distinct().withColumn("__m", F.lit(1))
    return steps.join(marked, [*keys, step], "left").withColumn(
        out, F.coalesce("__m", F.lit(0)).cast("int")).drop("__m")


def difference(df: DataFrame, keys: Sequence[str], day: str, value: str, lag: int = 1,
               times: int = 1, out: str = "diff") -> DataFrame:
    """(keys, day, out): x[t] - x[t - lag], applied ``times`` times (first,
    seasonal or repeated differences); NULL where a needed day is missing."""
    cur = df.select(*keys, day, F.col(value).cast("double").alias(out))
    for _ in range(times):
        past = _shifted(cur, keys, day, out, lag, "__past")
        cur = cur.join(past, [*keys, day], "left").select(*keys, day, (F.col(out) - F.col("__past")).alias(out))
    return cur


def smoothed_seasonal_forecast(df: DataFrame, keys: Sequence[str], day: str, value: str, period: int,
                               n: int, m: int) -> DataFrame:
    """Seasonal forecast whose past value is smoothed: the mean of the ``m``
    days centred on t - period (t - period - m//2 through
    t - period + m - m//2 - 1) plus the mean of the ``n`` previous seasonal
    differences."""
    ma = moving_average(df, keys, day, value, m, "__smooth")
    smooth = ma.select(*keys, F.date_add(day, period - (m - m // 2)).alias(day), "__smooth")
    past = _shifted(df, keys, day, value, period, "__past")
    diffs = df.join(past, [*keys, day]).select(*keys, day, (F.col(value) - F.col("__past")).alias("__diff"))
    trend = moving_average(diffs, keys, day, "__diff", n, "__trend")
    fc = smooth.join(trend, [*keys, day]).select(*keys, day, (F.col("__smooth") + F.col("__trend")).alias("forecast"))
    return df.join(fc, [*keys, day], "left")


def running_mean(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Cumulative sum and mean of ``value`` per series in ``order`` (unique
    per series, numeric), the row itself included. Uses the range-split
    running totals, so a long series is not summed in one task. NULL values
    add nothing and are not counted."""
    from fieldwork.operators.ordering import running_totals

    work = df.withColumn("__x", F.coalesce(F.col(value).cast("double"), F.lit(0.0))) \
             .withColumn("__c", F.col(value).isNotNull().cast("long"))
    out = running_totals(work, order, {"__x": "cum_sum", "__c": "__cum_n"}, by=keys)
    return out.withColumn("cum_mean", F.when(F.col("__cum_n") > 0, F.col("cum_sum") / F.col("__cum_n"))) \
              .drop("__x", "__c", "__cum_n")


def debounce(df: DataFrame, keys: Sequence[str], step: str, score: str, threshold: float, gap: int,
             fanout: int = 64) -> DataFrame:
    """Firing steps of a per-series trigger: a step fires when its score is
    above ``threshold`` and it lies more than ``gap`` steps after the last
    firing (or after step -1 at the start). Steps are 0-based integers.
    Returns (keys..., step) of the firings.

    The rule is sequential, but it is computed without ordering a series in
    one task. Steps are cut into blocks of gap + 1, each holding at most one
    firing. A block maps the offset of the previous block's firing (or
    none) to the offset of its own through a table of gap + 2 entries, and
    tables compose by lookup. Blocks are grouped ``fanout`` at a time into
    parents whose table is the composition of their children's (a missing
    block resets the state to none), level by level until one unit covers a
    series; the entering state is then passed back down the levels, each
    parent handing its children theirs in block order.
    """
    from fieldwork.operators.ordering import _null_safe_join

    width = gap + 1
    none = width
    cand = df.where(F.col(score) > threshold).select(
        *keys, F.floor(F.col(step) / width).cast("long").alias("lo"),
        F.pmod(F.col(step), F.lit(width)).cast("int").alias("off"))
    blocks = cand.groupBy(*keys, "lo").agg(F.collect_set("off").alias("offs"))
    table = F.transform(F.sequence(F.lit(0), F.lit(none)), lambda s: F.coalesce(
        F.array_min(F.filter("offs", lambda o: o >= F.when(s == none, 0).otherwise(s))), F.lit(none)))
    units = blocks.select(*keys, "lo", F.col("lo").alias("hi"), table.alias("g"))
    top_block = cand.agg(F.max("lo")).first()[0]
    if top_block is None:
        return df.select(*keys, F.col(step)).where(F.lit(False))

    def apply(g, s):
        return F.element_at(g, s + 1)

    def merge(acc, c):
        joined = c["lo"] == acc["hi"] + 1
        g = F.when(joined, F.transform(acc["g"], lambda x: apply(c["g"], x))).otherwise(
            F.array_repeat(apply(c["g"], F.lit(none)), none + 1))
        return F.struct(acc["lo"].alias("lo"), c["hi"].alias("hi"), g.alias("g"))

    levels = []
    span = 1
    while span <= top_block:
        span *= fanout
        kids = units.groupBy(*keys, F.floor(F.col("lo") / span).alias("__p")).agg(
            F.array_sort(F.collect_list(F.struct("lo", "hi", "g"))).alias("kids"))
        folded = F.aggregate(F.slice("kids", 2, fanout), F.col("kids")[0], merge)
        parents = kids.select(*keys, "kids", folded.alias("u")).select(
            *keys, "kids", F.col("u.lo").alias("lo"), F.col("u.hi").alias("hi"), F.col("u.g").alias("g"))
        levels.append(parents)
        units = parents.select(*keys, "lo", "hi", "g")

    entering = units.select(*keys, "lo", F.when(F.col("lo") == 0, F.lit(width - 1)).otherwise(F.lit(none)).alias("e"))
    for parents in reversed(levels):
        with_e = _null_safe_join(parents, entering, [*keys, "lo"])
        start = F.struct((F.col("lo") - 1).alias("hi"), F.col("e").cast("int").alias("s"),
                         F.array().cast("array<struct<lo:bigint,e:int>>").alias("out"))

        def hand_down(acc, c):
            e = F.when(c["lo"] == acc["hi"] + 1, acc["s"]).otherwise(F.lit(none)).cast("int")
            return F.struct(c["hi"].alias("hi"), apply(c["g"], e).cast("int").alias("s"),
                            F.concat(acc["out"], F.array(F.struct(c["lo"].cast("bigint").alias("lo"),
                                                                  e.alias("e")))).alias("out"))

        entering = with_e.select(*keys, F.inline(F.aggregate("kids", start, hand_down)["out"]))
    fired = _null_safe_join(blocks.select(*keys, "lo", table.alias("g")), entering, [*keys, "lo"]) \
        .select(*keys, "lo", apply(F.col("g"), F.col("e")).alias("off"))
    return fired.where(F.col("off") < none).select(*keys, (F.col("lo") * width + F.col("off")).alias(step))
