"""Global order without a single-partition window.

Positions, running totals and exact order statistics all need an order over
the whole table (or a whole group). A plain ``Window.orderBy`` puts every row
in one task. These helpers cut the order into ranges (hash ranges when the
order is a uniform hash, approximate-quantile ranges for values), work inside
each range with an ordinary partitioned window, and add the totals of the
earlier ranges from a small table whose size is the number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def range_count(df: DataFrame) -> int:
    """Number of ranges to cut a global order into: the session's shuffle
    parallelism, which a cluster sizes to its data."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def _join_on(left: DataFrame, right: DataFrame, group: Sequence[str], bucket: str) -> DataFrame:
    return _null_safe_join(left, right, list(group) + [bucket])


def hash_positions(df: DataFrame, order: Column, by: Sequence[str] = (),
                   tie_breakers: Sequence[Column | str] = (), out: str = "position",
                   buckets: int | None = None) -> DataFrame:
    """0-based position of each row within its group (``by``) when rows are
    ordered by ``order``, a uniform non-negative 63-bit hash.

    The top bits of the hash pick one of ``buckets`` ranges; each range is
    ranked with a window partitioned by (group, range), and the sizes of the
    earlier ranges are added from a table of one row per (group, range).
    """
    nb = buckets or range_count(df)
    bits = max(0, (nb - 1).bit_length())
    work = df.withColumn("__h", order).withColumn(
        "__b", F.shiftright(F.col("__h"), 63 - bits).cast("int") if bits else F.lit(0))
    w = Window.partitionBy(*by, "__b").orderBy("__h", *tie_breakers)
    ranked = work.withColumn("__local", F.row_number().over(w) - 1)
    sizes = work.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__n"))
    wo = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(wo), F.lit(0))).drop("__n")
    joined = _join_on(ranked, offsets, by, "__b")
    return (joined.withColumn(out, (F.col("__off") + F.col("__local")).cast("bigint"))
                  .drop("__h", "__b", "__local", "__off"))


def value_buckets(df: DataFrame, value: str, buckets: int | None = None,
                  rel_error: float = 0.001) -> tuple[DataFrame, str]:
    """Add column ``__b``: the approximate-quantile range of ``value``, so that
    ranges hold similar numbers of rows and keep the value order."""
    nb = buckets or range_count(df)
    if nb <= 1:
        return df.withColumn("__b", F.lit(0.0)), "__b"
    probs = [i / nb for i in range(1, nb)]
    qs = df.approxQuantile(value, probs, rel_error) if probs else []
    bounds = sorted({float(q) for q in qs})
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("__b", F.lit(0.0)), "__b"
    bucketizer = Bucketizer(splits=splits, inputCol="__bv", outputCol="__b", handleInvalid="keep")
    with_v = df.withColumn("__bv", F.col(value).cast("double"))
    return bucketizer.transform(with_v).drop("__bv"), "__b"


def running_totals(df: DataFrame, order: str, sums: dict[str, str], by: Sequence[str] = (),
                   descending: bool = False, include_current: bool = True,
                   buckets: int | None = None) -> DataFrame:
    """Running sums of columns in ``order`` (unique per group) without
    a single-partition window.

    ``sums`` maps an input column to the output column name. With
    ``include_current`` the running sum includes the row itself.
    """
    key = "__ord"
    work = df.withColumn(key, (-F.col(order) if descending else F.col(order)).cast("double"))
    work, b = value_buckets(work, key, buckets)
    frame_end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*by, b).orderBy(key).rowsBetween(Window.unboundedPreceding, frame_end)
    for src, dst in sums.items():
        work = work.withColumn(f"__l_{dst}", F.coalesce(F.sum(src).over(w), F.lit(0)))
    totals = work.groupBy(*by, b).agg(*[F.sum(src).alias(f"__t_{dst}") for src, dst in sums.items()])
    wo = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    for _, dst in sums.items():
        totals = totals.withColumn(f"__o_{dst}", F.coalesce(F.sum(f"__t_{dst}").over(wo), F.lit(0)))
    totals = totals.drop(*[f"__t_{dst}" for dst in sums.values()])
    joined = _join_on(work, totals, by, b)
    for _, dst in sums.items():
        joined = joined.withColumn(dst, F.col(f"__o_{dst}") + F.col(f"__l_{dst}"))
    drop = [key, b] + [f"__l_{d}" for d in sums.values()] + [f"__o_{d}" for d in sums.values()]
    return joined.drop(*drop)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics
    (position ``p * (n - 1)``, as Spark's ``percentile``), per group.

    Works on distinct (group, value) counts, so repeated values collapse in
    the map-side aggregate, and ranks them in value ranges, so no task holds a
    whole group. NULL and NaN values are ignored. Returns (by..., p, value, n).
    """
    v = F.col(value).cast("double")
    counts = (df.where(v.isNotNull() & ~F.isnan(v))
                .groupBy(*by, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_totals(counts, "__v", {"__c": "__before"}, by=by,
                            include_current=False, buckets=buckets)
    if by:
        sizes = counts.groupBy(*by).agg(F.sum("__c").alias("__n"))
        ranked = _null_safe_join(ranked, sizes, list(by))
    else:
        ranked = ranked.withColumn("__n", counts.agg(F.sum("__c")).scalar())
    pos = F.col("p") * (F.col("__n") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    last = F.col("__before") + F.col("__c") - 1
    exploded = (ranked.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
                      .withColumn("__lo", lo).withColumn("__hi", hi))
    covers_lo = (F.col("__before") <= F.col("__lo")) & (F.col("__lo") <= last)
    covers_hi = (F.col("__before") <= F.col("__hi")) & (F.col("__hi") <= last)
    picked = exploded.where(covers_lo | covers_hi)
    agg = picked.groupBy(*by, "p").agg(
        F.max(F.when(covers_lo, F.col("__v"))).alias("__vlo"),
        F.max(F.when(covers_hi, F.col("__v"))).alias("__vhi"),
        F.first("__n").alias("n"),
        F.first("__lo").alias("__lo_r"),
    )
    frac = F.col("p") * (F.col("n") - 1) - F.col("__lo_r")
    return agg.select(*by, "p",
                      (F.col("__vlo") + frac * (F.col("__vhi") - F.col("__vlo"))).alias("value"),
                      F.col("n").cast("bigint").alias("n"))


def quantile_columns(q: DataFrame, by: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Turn rows of (by..., p, value) into one column per named probability."""
    return q.groupBy(*by).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
        for p, name in names.items()
    ])


def next_value(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
               out: str = "next_value", time_col: str | None = None,
               buckets: int | None = None) -> DataFrame:
    """The ``value`` of the following row of the same key in ``order``
    (which must be unique per key), NULL for the last row of a key.

    ``order[0]`` (or ``time_col``) is cut into global approximate-quantile
    ranges, so a key holding a large share of the rows is spread over many
    tasks. Each (key, range) is ordered by an ordinary window; the last row of
    a range takes the first value of the key's next non-empty range from a
    table with one row per (key, range).
    """
    tcol = time_col or order[0]
    is_time = isinstance(df.schema[tcol].dataType, T.TimestampType)
    t = F.unix_micros(F.col(tcol)) if is_time else F.col(tcol)
    work = df.withColumn("__t", t.cast("double"))
    work, b = value_buckets(work, "__t", buckets)
    w = Window.partitionBy(*key, b).orderBy(*order)
    work = (work.withColumn("__lead", F.lead(value).over(w))
                .withColumn("__rn", F.row_number().over(w))
                .withColumn("__has_next", F.lead(F.lit(1)).over(w).isNotNull()))
    firsts = work.where(F.col("__rn") == 1).select(*key, b, F.col(value).alias("__first"))
    wb = Window.partitionBy(*key).orderBy(b)
    firsts = firsts.withColumn("__next_first", F.lead("__first").over(wb)).drop("__first")
    joined = _join_on(work, firsts, key, b)
    nxt = F.when(F.col("__has_next"), F.col("__lead")).otherwise(F.col("__next_first"))
    return joined.withColumn(out, nxt).drop("__t", b, "__lead", "__rn", "__has_next", "__next_first")
