"""Closest-string join within a small edit distance, without all pairs.

Pigeonhole blocking: if ``lev(q, r) <= k`` then, cutting ``r`` into ``k + 1``
segments, at least one segment occurs unchanged in ``q`` shifted by at most
``k`` positions. Each reference name is indexed by its segments; each query
probes the substrings it could hold at those positions, for every reference
length within ``k`` of its own. Only pairs sharing a segment are compared with
``levenshtein``. Names shorter than ``k + 1`` characters would have empty
segments, so they are compared with every reference name of length at most
``2k + 1`` (a bounded set) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuzzy_match(queries: DataFrame, q_col: str, refs: DataFrame, r_col: str,
                max_edits: int) -> DataFrame:
    """(q_col, match, distance): for each distinct query string, the
    reference with the smallest Levenshtein distance (code points) when it is
    at most ``max_edits``, ties to the alphabetically first."""
    k = max_edits
    parts = k + 1
    q = queries.select(F.col(q_col).alias("q")).distinct().withColumn("qlen", F.length("q"))
    r = refs.select(F.col(r_col).alias("r")).distinct().withColumn("rlen", F.length("r"))

    # reference segments: (rlen, seg index, start, text)
    seg_rows = []
    for i in range(parts):
        start = F.floor(F.col("rlen") * i / parts).cast("int")
        end = F.floor(F.col("rlen") * (i + 1) / parts).cast("int")
        seg_rows.append(F.struct(F.lit(i).alias("seg"), start.alias("start"),
                                 F.substring("r", start + 1, end - start).alias("text")))
    r_long = r.where(F.col("rlen") >= parts).select("r", "rlen", F.inline(F.array(*seg_rows)))

    # query probes: for every admissible reference length, segment and shift
    lens = F.sequence(F.greatest(F.col("qlen") - k, F.lit(parts)), F.col("qlen") + k)
    q_probe = (q.where(F.col("qlen") + k >= parts)
                .withColumn("rlen", F.explode(lens))
                .withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                .withColumn("shift", F.explode(F.sequence(F.lit(-k), F.lit(k)))))
    start = F.floor(F.col("rlen") * F.col("seg") / parts).cast("int")
    end = F.floor(F.col("rlen") * (F.col("seg") + 1) / parts).cast("int")
    pos = start + F.col("shift")
    q_probe = (q_probe.where((pos >= 0) & (pos + (end - start) <= F.col("qlen")))
                      .select("q", "rlen", "seg", F.substring("q", pos + 1, end - start).alias("text")))
    blocked = q_probe.join(r_long, ["rlen", "seg", "text"]).select("q", "r").distinct()

    # short strings on either side: compare against the bounded short set
    short_r = r.where(F.col("rlen") <= 2 * k + 1)
    short_pairs = (q.where(F.col("qlen") < parts)
                     .withColumn("rlen", F.explode(F.sequence(F.lit(0), F.col("qlen") + k)))
                     .join(short_r, "rlen").select("q", "r"))
    short_refs = (r.where(F.col("rlen") < parts)
                   .withColumn("qlen", F.explode(F.sequence(F.lit(0), F.col("rlen") + k)))
                   .join(q, "qlen").select("q", "r"))
    pairs = blocked.unionByName(short_pairs).unionByName(short_refs).distinct()
    scored = pairs.withColumn("d", F.levenshtein("q", "r", k)).where((F.col("d") >= 0) & (F.col("d") <= k))
    best = scored.groupBy("q").agg(F.min(F.struct("d", "r")).alias("b"))
    return best.select(F.col("q").alias(q_col), F.col("b.r").alias("match"), F.col("b.d").alias("distance"))
