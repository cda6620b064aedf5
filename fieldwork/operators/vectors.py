"""Operators over embedding vectors stored as array<float|double> columns.

Vector arithmetic uses Spark's higher-order array functions, so it runs in
the JVM next to the data (Spark evaluates these lambdas without generated
code, but no row goes to Python). Vectors stay in their rows; the only
vectors carried as literals are of fixed size: a bias axis, or the mean and
the k principal components of a reconstruction. Gallery search packs the
gallery into blocks of bounded size instead of pairing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two equally long vectors."""
    return _sum(F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")))


def norm(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def scale(a: str | Column, factor: Column) -> Column:
    return F.transform(_col(a), lambda x: x.cast("double") * factor)


def add(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") + y.cast("double"))


def subtract(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") - y.cast("double"))


def cosine_similarity(a: str | Column, b: str | Column) -> Column:
    """Cosine of the angle between two vectors; NULL when either is zero."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb))


def l2_distance(a: str | Column, b: str | Column) -> Column:
    return norm(subtract(a, b))


def embedding_lookup(keys: DataFrame, key: str, vectors: DataFrame, vec_key: str, vec: str,
                     size: int, out: str = "vector") -> DataFrame:
    """Attach the vector of each key; keys without one get a zero vector."""
    zeros = F.array_repeat(F.lit(0.0), size)
    v = vectors.select(F.col(vec_key).alias("__k"),
                       F.transform(vec, lambda x: x.cast("double")).alias("__v"))
    joined = keys.join(v, keys[key] == v["__k"], "left")
    return joined.withColumn(out, F.coalesce("__v", zeros)).drop("__k", "__v")


def bias_component(e: str | Column, axis: Column) -> Column:
    """Projection of ``e`` onto the bias axis: (e . g / |g|^2) g."""
    return scale(axis, dot(e, axis) / dot(axis, axis))


def neutralize(e: str | Column, axis: Column) -> Column:
    """``e`` without its component along the bias axis (Bolukbasi et al.,
    2016): e - (e . g / |g|^2) g."""
    return subtract(e, bias_component(e, axis))


def equalize(e1: str | Column, e2: str | Column, axis: Column) -> tuple[Column, Column]:
    """Make a word pair symmetric about the bias axis (Bolukbasi et al.,
    2016): both keep the pair's mean off the axis and get equal and opposite
    components along it, scaled so each has unit length.

    mu = (e1 + e2) / 2, mu_b its bias component, mu_o = mu - mu_b; for each
    word, e_b its bias component and
    e' = sqrt(|1 - |mu_o|^2|) (e_b - mu_b) / |e - mu| + mu_o.
    """
    mu = scale(add(e1, e2), F.lit(0.5))
    mu_b = bias_component(mu, axis)
    mu_o = subtract(mu, mu_b)
    length = F.sqrt(F.abs(F.lit(1.0) - dot(mu_o, mu_o)))

    def one(e: str | Column) -> Column:
        corrected = scale(subtract(bias_component(e, axis), mu_b), length / norm(subtract(e, mu)))
        return add(corrected, mu_o)

    return one(e1), one(e2)


def verify_match(claims: DataFrame, claim_key: str, claim_vec: str, gallery: DataFrame,
                 gallery_key: str, gallery_vec: str, threshold: float = 0.7) -> DataFrame:
    """Check each claimed identity: L2 distance between the claim's vector and
    the gallery vector of the claimed key; accepted when below ``threshold``.
    Claims naming no gallery key get a NULL distance and are not accepted.
    An equi-join on the claimed key, so it scales with both sides."""
    g = gallery.select(F.col(gallery_key).alias("__gk"), F.col(gallery_vec).alias("__gv"))
    joined = claims.join(g, claims[claim_key] == g["__gk"], "left")
    dist = l2_distance(claim_vec, "__gv")
    return (joined.withColumn("distance", F.when(F.col("__gv").isNotNull(), dist))
                  .withColumn("accepted", F.coalesce(F.col("distance") < threshold, F.lit(False)))
                  .drop("__gk", "__gv"))


def triplet_margin(triples: DataFrame, vectors: DataFrame, key: str, vec: str,
                   alpha: float = 0.2, anchor: str = "anchor", positive: str = "positive",
                   negative: str = "negative") -> DataFrame:
    """Triplet loss of an embedding: the sum over (anchor, positive, negative)
    of max(|a - p|^2 - |a - n|^2 + alpha, 0), with the triplet count.
    Triples whose three vectors are not all present are skipped."""
    def side(name: str) -> DataFrame:
        return vectors.select(F.col(key).alias(name), F.col(vec).alias(f"__{name}"))

    t = triples.join(side(anchor), anchor).join(side(positive), positive).join(side(negative), negative)
    ap = subtract(f"__{anchor}", f"__{positive}")
    an = subtract(f"__{anchor}", f"__{negative}")
    loss = F.greatest(dot(ap, ap) - dot(an, an) + F.lit(alpha), F.lit(0.0))
    return t.agg(F.sum(loss).alias("loss"), F.count(F.lit(1)).cast("bigint").alias("triplets"))


def reconstruction_error(fit_on: DataFrame, vec: str, k: int) -> Column:
    """Column: distance of ``vec`` from its reconstruction by the top ``k``
    principal components of ``fit_on``: centre with the fit rows' mean,
    project, and measure what the projection leaves out.

    The fit needs only the d x d covariance (Spark ML ``PCA``); the k
    components (d x k numbers) are applied as literals, so scoring is a
    row-wise expression. With orthonormal components the squared error is
    |x - mean|^2 - |projection|^2.
    """
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector

    base = fit_on.withColumn("__vv", array_to_vector(F.transform(vec, lambda x: x.cast("double"))))
    centre = StandardScaler(withMean=True, withStd=False, inputCol="__vv", outputCol="__c").fit(base)
    pca = PCA(k=k, inputCol="__c", outputCol="__p").fit(centre.transform(base))
    mean = F.array(*[F.lit(float(m)) for m in centre.mean.toArray()])
    comps = pca.pc.toArray().T          # k rows of length d
    centred = subtract(F.transform(vec, lambda x: x.cast("double")), mean)
    proj = [dot(centred, F.array(*[F.lit(float(v)) for v in row])) for row in comps]
    left = dot(centred, centred) - sum((p * p for p in proj), F.lit(0.0))
    return F.sqrt(F.greatest(left, F.lit(0.0)))


def reconstruction_outliers(df: DataFrame, vec: str, k: int, percentile: float = 0.95,
                            calibration: DataFrame | None = None) -> DataFrame:
    """Flag vectors whose reconstruction error exceeds the ``percentile`` of
    the calibration rows' errors (default: all rows); exact percentile with
    linear interpolation. The components are fitted on the calibration rows.
    Adds ``error``, ``threshold`` and ``outlier``."""
    from fieldwork.operators.ordering import exact_quantiles

    calib = calibration if calibration is not None else df
    error = reconstruction_error(calib, vec, k)
    cut = exact_quantiles(calib.withColumn("error", error), "error", [percentile]).select("value").first()
    threshold = None if cut is None else cut[0]
    return (df.withColumn("error", error).withColumn("threshold", F.lit(threshold).cast("double"))
              .withColumn("outlier", F.coalesce(F.col("error") > F.col("threshold"), F.lit(False))))


def nearest_match(queries: DataFrame, q_key: str, q_vec: str, gallery: DataFrame, g_key: str, g_vec: str,
                  threshold: float = 0.7, block_rows: int = 5000) -> DataFrame:
    """For each query vector, the gallery entry at the smallest L2 distance,
    and no match (NULL) when that distance is above ``threshold``; ties go to
    the smaller gallery key. Returns (q_key, match, distance).

    Exact, so every query meets every gallery vector; no (query, gallery)
    row is ever formed. The gallery is cut into blocks of at most
    ``block_rows`` vectors by hash position, each block packed into one row;
    each query is repeated once per block and joined to that block on the
    block id, finds its nearest vector inside the row with ``aggregate``,
    and the per-block winners are reduced with a partial min aggregate.
    Nothing is broadcast, and a block row has a fixed size bound.
    """
    from fieldwork.functions.hashing import order_hash
    from fieldwork.operators.ordering import hash_positions

    g = gallery.where(F.col(g_vec).isNotNull()).select(
        F.col(g_key).alias("__gk"), F.transform(g_vec, lambda x: x.cast("double")).alias("__gv"))
    placed = hash_positions(g, order_hash("__gk"), tie_breakers=["__gk"])
    blocks = placed.groupBy((F.col("position") / block_rows).cast("long").alias("__blk")).agg(
        F.collect_list(F.struct("__gk", "__gv")).alias("__items"))
    n_blocks = blocks.agg(F.max("__blk")).first()[0]
    if n_blocks is None:
        return queries.select(F.col(q_key), F.lit(None).cast(gallery.schema[g_key].dataType).alias("match"),
                              F.lit(None).cast("double").alias("distance"))
    q = queries.select(F.col(q_key).alias("__qk"), F.transform(q_vec, lambda x: x.cast("double")).alias("__qv"))
    fanned = q.select("__qk", "__qv", F.explode(F.sequence(F.lit(0), F.lit(int(n_blocks)))).alias("__blk"))
    joined = fanned.join(blocks, "__blk")
    start = F.struct(F.lit(None).cast("double").alias("d"), F.lit(None).cast(g.schema["__gk"].dataType).alias("k"))

    def keep_nearer(best: Column, item: Column) -> Column:
        d = l2_distance("__qv", item["__gv"])
        cand = F.struct(d.alias("d"), item["__gk"].alias("k"))
        better = best["d"].isNull() | (d < best["d"]) | ((d == best["d"]) & (item["__gk"] < best["k"]))
        return F.when(d.isNotNull() & better, cand).otherwise(best)

    local = joined.select("__qk", F.aggregate("__items", start, keep_nearer).alias("b"))
    best = local.where(F.col("b.d").isNotNull()).groupBy("__qk").agg(F.min(F.struct("b.d", "b.k")).alias("m"))
    out = q.select("__qk").join(best, "__qk", "left")
    within = F.col("m.d") <= threshold
    return out.select(F.col("__qk").alias(q_key), F.when(within, F.col("m.k")).alias("match"),
                      F.col("m.d").alias("distance"))
