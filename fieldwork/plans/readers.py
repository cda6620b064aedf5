"""What readers do with articles: how long they stay, what they view together,
which categories and authors their views carry, and what they may like next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.hashing import order_hash
from fieldwork.operators.ordering import exact_quantiles, hash_positions
from fieldwork.operators.relational import top_k_per_group
from fieldwork.plans.sessions import PAGE_VIEWS, session_page_views, visitor_item_matrix
from fieldwork.session import output_dir, scratch_dir, stored
from fieldwork.sources.tables import read_table


# ------------------------------------------------------------ reading time

def reading_time(views: DataFrame) -> DataFrame:
    """Seconds until the next page view of the visit, and exits, per article.

    The median comes from ranked distinct times, so an article with very many
    views is spread over many tasks.
    """
    order = Window.partitionBy("visit_id").orderBy("view_time", "hit_number", "content_id")
    now = F.unix_micros("view_time")
    read = (views.where("view_time is not null").withColumn("micros", F.lead(now).over(order) - now)
            .where("content_id is not null").select("content_id", "micros", (F.col("micros") / 1e6).alias("seconds")))
    totals = read.groupBy("content_id").agg(
        F.count("*").alias("views"), F.count("micros").alias("timed_views"), (F.sum("micros") / 1e6).alias("total_seconds"),
        F.count_if(F.col("micros").isNull()).alias("exits"))
    median = exact_quantiles(read, "seconds", [0.5], by=["content_id"]).select("content_id", F.col("value").alias("median_seconds"))
    return totals.join(median, "content_id", "left").select(
        "content_id", "views", "timed_views", "total_seconds", F.try_divide("total_seconds", "timed_views").alias("mean_seconds"),
        "median_seconds", "exits", (100 * F.col("exits") / F.col("views")).alias("exit_pct"))


def article_reading_time(spark: SparkSession, root: str) -> DataFrame:
    """How long visitors stay on each article and how often it ends their visit."""
    return reading_time(session_page_views(spark, root))


# ------------------------------------------------------------ viewed together

def viewed_together(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles that share most visits with each article.

    Each pair of a visit is formed once and counted before it is turned round, so
    the shuffle holds one row per distinct pair and task, whatever the visits.
    """
    seen = views.where("content_id is not null").select("visit_id", "content_id").distinct()
    pairs = (seen.withColumnRenamed("content_id", "a").join(seen.withColumnRenamed("content_id", "b"), "visit_id")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("visits")))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("content_id"), F.col("b").alias("also_viewed_id"), "visits"),
                                         F.struct(F.col("b").alias("content_id"), F.col("a").alias("also_viewed_id"), "visits"))))
    return top_k_per_group(both, ["content_id"], [F.desc("visits"), F.col("also_viewed_id")], k).select(
        "content_id", "rank", "also_viewed_id", "visits")


def also_viewed_articles(spark: SparkSession, root: str) -> DataFrame:
    """Ten articles for each article's 'readers also viewed' box."""
    return viewed_together(session_page_views(spark, root))


# ------------------------------------------------------------ catalogue gaps

def repair_metadata(articles: DataFrame, views: DataFrame) -> DataFrame:
    """Categories and authors, those missing taken from most of the article's
    views (ties: alphabetically first), with the source of each."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("category", "author")])
    carried = views.select("content_id", F.inline(kinds)).where("content_id is not null and value <> ''")
    counts = carried.groupBy("content_id", "kind", "value").agg(F.count("*").alias("n"))
    usual = counts.groupBy(F.col("content_id").alias("viewed_id")).agg(*[
        F.min(F.when(F.col("kind") == k, F.struct(-F.col("n"), "value")))["value"].alias(f"viewed_{k}") for k in ("category", "author")])

    def repaired(k: str) -> list:
        own, seen = F.col(k), F.col(f"viewed_{k}")
        return [F.coalesce(own, seen).alias(k), F.when(own.isNotNull(), "catalogue").when(seen.isNotNull(), "views").alias(f"{k}_source")]

    return articles.join(usual, F.col("item_id").cast("string") == F.col("viewed_id"), "left").select(
        "item_id", *repaired("category"), *repaired("author"))


def article_metadata_repair(spark: SparkSession, root: str) -> DataFrame:
    """The article catalogue with gaps filled from what page views carry."""
    return repair_metadata(read_table(spark, root, "articles"), session_page_views(spark, root))


# ------------------------------------------------------------ recommendations

# Chosen on views hidden from the fit; few factors generalise best where visits are few.
FACTORS = 4
REGULARISATION = 1.0
CONFIDENCE = 1.0


def _numbered(matrix: DataFrame, column: str) -> DataFrame:
    """A number from 0 for each distinct value, as the factorisation needs."""
    return hash_positions(matrix.select(column).distinct(), order_hash(column), tie_breakers=[column], out="number").select(
        column, F.col("number").cast("int").alias("number"))


def fit_tastes(matrix: DataFrame, folder: str) -> ALSModel:
    """Factorise who viewed what (implicit feedback) and save the model with the
    numbers of visitors and articles below ``folder``."""
    spark = matrix.sparkSession
    for column in ("visitor_id", "content_id"):
        _numbered(matrix, column).write.mode("overwrite").parquet(f"{folder}/{column}")
    rows = (matrix.join(spark.read.parquet(f"{folder}/visitor_id").withColumnRenamed("number", "visitor"), "visitor_id")
            .join(spark.read.parquet(f"{folder}/content_id").withColumnRenamed("number", "article"), "content_id"))
    als = ALS(rank=FACTORS, maxIter=8, regParam=REGULARISATION, implicitPrefs=True, alpha=CONFIDENCE, seed=7, userCol="visitor", itemCol="article", ratingCol="weight")
    model = als.fit(rows.select("visitor", "article", F.log1p(F.col("views")).cast("float").alias("weight")))
    model.write().overwrite().save(f"{folder}/model")
    return model


def best_of_strongest(visitors: DataFrame, model: ALSModel, numbers: DataFrame, most: int = 16_384) -> DataFrame:
    """The ``wanted`` best articles of each visitor, where the strongest articles
    settle them: columns visitor, article and score, article null where they don't.

    A score is at most the length of the visitor's factors times that of the
    article's. So once the last wanted score reaches this bound for the next
    article by length, no weaker article can enter the list. A short head of
    the articles is tried first, a longer one for visitors it leaves open.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    head = (model.itemFactors.join(numbers, F.col("id") == F.col("number")).select("id", "features", "content_id", length.alias("length"))
            .orderBy(F.desc("length"), "content_id").limit(most + 1).select("id", "features", "length").collect())
    ids = np.array([r["id"] for r in head])
    factors = np.array([r["features"] for r in head], dtype="float32")
    lengths = np.array([r["length"] for r in head])
    sizes = [n for n in (256, 2048) if n < min(len(head), most)] + [min(len(head), most)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visitor, wanted = batch["visitor"].to_numpy(), batch["wanted"].to_numpy()
            own = np.array(batch["features"].tolist(), dtype="float32").reshape(len(batch), -1)
            left = np.arange(len(batch))
            for size in sizes:
                unsettled = []
                for rows in np.array_split(left, len(left) * size // (1 << 20) + 1):
                    # Summed in the order and precision of the model's own search, so that both give equal scores.
                    scores = sum(own[rows, i, None] * factors[:size, i] for i in range(factors.shape[1]))
                    order = np.argsort(-scores, axis=1, kind="stable")
                    scores = np.take_along_axis(scores, order, axis=1)
                    if size == len(ids):
                        settled = np.ones(len(rows), dtype=bool)
                    else:
                        last = scores[np.arange(len(rows)), np.minimum(wanted[rows], size) - 1]
                        bound = np.linalg.norm(own[rows], axis=1) * lengths[size] * (1 + 1e-6)
                        settled = (wanted[rows] <= size) & (last >= bound)
                    at, place = np.nonzero(settled[:, None] & (np.arange(size) < wanted[rows][:, None]))
                    yield pd.DataFrame({"visitor": visitor[rows[at]], "article": pd.array(ids[order[at, place]], dtype="Int32"),
                                        "score": scores[at, place]})
                    unsettled.append(rows[~settled])
                left = np.concatenate(unsettled)
            yield pd.DataFrame({"visitor": visitor[left], "article": pd.array([None] * len(left), dtype="Int32"),
                                "score": np.zeros(len(left), dtype="float32")})

    with_factors = visitors.join(model.userFactors, F.col("visitor") == F.col("id")).select("visitor", "wanted", "features")
    return with_factors.mapInPandas(search, "visitor int, article int, score float")


def unviewed_best(matrix: DataFrame, model: ALSModel, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best articles that each visitor has not viewed.

    The best k + v hold k unviewed ones for a visitor who viewed v. Most visitors
    find theirs among the strongest articles; the others are scored against all,
    in bands of similar v, so few lists are much longer than they need be.
    """
    spark = matrix.sparkSession
    visitors = spark.read.parquet(f"{folder}/visitor_id").withColumnRenamed("number", "visitor")
    numbers = spark.read.parquet(f"{folder}/content_id")
    articles = numbers.withColumnRenamed("number", "article")
    own = matrix.groupBy("visitor_id").agg(F.count("*").alias("v")).join(visitors, "visitor_id").select("visitor", "v")
    tried = stored(best_of_strongest(own.select("visitor", (F.col("v") + k).alias("wanted")), model, numbers), "best-of-strongest")
    found = tried.where("article is not null")
    open_bands = stored(own.join(tried.where("article is null").select("visitor"), "visitor").select(
        "visitor", F.ceil(F.log2("v")).cast("int").alias("band")), "visitor-bands")
    for (size,) in open_bands.select("band").distinct().collect():
        part = model.recommendForUserSubset(open_bands.where(F.col("band") == size).select("visitor"), k + (1 << size))
        found = found.union(part.select("visitor", F.inline("recommendations")))
    scored = (found.join(visitors, "visitor").join(articles, "article")
              .select("visitor_id", "content_id", F.col("score").cast("double").alias("score")))
    fresh = scored.join(matrix.select("visitor_id", "content_id"), ["visitor_id", "content_id"], "left_anti")
    return top_k_per_group(fresh, ["visitor_id"], [F.desc("score"), F.col("content_id")], k).select("visitor_id", "rank", "content_id", "score")


def popular_unviewed(matrix: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles with most visitors that each visitor has not viewed.

    A visitor who viewed v articles finds them among the first k + v, so the
    ranking is joined only that far.
    """
    ranked = matrix.groupBy("content_id").agg(F.count("*").alias("visitors"))
    own = matrix.groupBy("visitor_id").agg(F.count("*").alias("v"))
    longest = own.agg(F.max("v")).first()[0] or 0
    top = ranked.orderBy(F.desc("visitors"), "content_id").limit(k + longest)
    top = top.withColumn("place", F.row_number().over(Window.orderBy(F.desc("visitors"), "content_id")))
    places = own.select("visitor_id", F.explode(F.sequence(F.lit(1), F.col("v") + k)).alias("place"))
    fresh = places.join(top, "place").join(matrix.select("visitor_id", "content_id"), ["visitor_id", "content_id"], "left_anti")
    return top_k_per_group(fresh, ["visitor_id"], [F.col("place")], k).select("visitor_id", "content_id")


def recommend_unviewed(matrix: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Ten unviewed articles for every visitor, with the share of hidden articles
    that such lists find: each visitor's latest new article is hidden, and the
    model and the most popular articles are judged on it."""
    latest = Window.partitionBy("visitor_id").orderBy(F.desc_nulls_last("first_view"), F.desc("content_id"))
    everyone = Window.partitionBy("visitor_id")
    marked = matrix.withColumn("hidden", (F.row_number().over(latest) == 1) & (F.count("*").over(everyone) > 1))
    path = scratch_dir(matrix.sparkSession, "views-with-hidden")
    marked.write.parquet(path)
    marked = matrix.sparkSession.read.parquet(path)
    hidden, rest = marked.where("hidden").select("visitor_id", "content_id"), marked.where("not hidden")
    n = hidden.count()

    def rate(lists: DataFrame) -> float:
        return lists.join(hidden, ["visitor_id", "content_id"], "left_semi").count() / n

    hit_rate = rate(unviewed_best(rest, fit_tastes(rest, f"{folder}/test"), f"{folder}/test", k)) if n else None
    popular = rate(popular_unviewed(rest, k)) if n else None
    best = unviewed_best(marked, fit_tastes(marked, f"{folder}/all"), f"{folder}/all", k) if marked.count() else None
    if best is None:
        best = matrix.sparkSession.createDataFrame([], "visitor_id string, rank int, content_id string, score double")
    return best.withColumns({"hit_rate": F.lit(hit_rate).cast("double"), "popular_hit_rate": F.lit(popular).cast("double")})


def recommend_from_views(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations learned from what all visitors viewed."""
    return recommend_unviewed(visitor_item_matrix(spark, root), output_dir(spark, "recommend_from_views"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what the jobs return.

READING_TIME = f"""
WITH v AS (SELECT *, lead(view_time) OVER w AS next_time
           FROM ({PAGE_VIEWS}) WHERE view_time IS NOT NULL
           WINDOW w AS (PARTITION BY visit_id ORDER BY view_time, hit_number NULLS FIRST, content_id NULLS FIRST)),
t AS (SELECT content_id, (epoch_us(next_time) - epoch_us(view_time)) / 1e6 AS s FROM v WHERE content_id IS NOT NULL)
SELECT content_id, count(*) AS views, count(s) AS timed_views, sum(s) AS total_seconds, avg(s) AS mean_seconds,
       median(s) AS median_seconds, count(*) - count(s) AS exits, 100.0 * (count(*) - count(s)) / count(*) AS exit_pct
FROM t GROUP BY content_id
"""

ALSO_VIEWED = f"""
WITH s AS (SELECT DISTINCT visit_id, content_id FROM ({PAGE_VIEWS}) WHERE content_id IS NOT NULL),
p AS (SELECT a.content_id, b.content_id AS also_viewed_id, count(*) AS visits
      FROM s a JOIN s b ON a.visit_id = b.visit_id AND a.content_id <> b.content_id GROUP BY ALL)
SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY visits DESC, also_viewed_id) AS INTEGER) AS rank,
       also_viewed_id, visits
FROM p QUALIFY rank <= 10
"""

REPAIRED_METADATA = f"""
WITH v AS ({PAGE_VIEWS}),
c AS (SELECT content_id, category, row_number() OVER (PARTITION BY content_id ORDER BY count(*) DESC, category) AS r
      FROM v WHERE category <> '' GROUP BY content_id, category),
w AS (SELECT content_id, author, row_number() OVER (PARTITION BY content_id ORDER BY count(*) DESC, author) AS r
      FROM v WHERE author <> '' GROUP BY content_id, author)
SELECT item_id, coalesce(a.category, c.category) AS category,
       CASE WHEN a.category IS NOT NULL THEN 'catalogue' WHEN c.category IS NOT NULL THEN 'views' END AS category_source,
       coalesce(a.author, w.author) AS author,
       CASE WHEN a.author IS NOT NULL THEN 'catalogue' WHEN w.author IS NOT NULL THEN 'views' END AS author_source
FROM articles a LEFT JOIN c ON c.content_id = CAST(item_id AS VARCHAR) AND c.r = 1
LEFT JOIN w ON w.content_id = CAST(item_id AS VARCHAR) AND w.r = 1
"""
