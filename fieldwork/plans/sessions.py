"""Site visit jobs: page views flattened from nested visits, next-article
examples and model, daily article views, the visitor x article matrix,
content vocabularies, tag profiles, recommendations and similar articles.

Visits hold hits and hits hold (index, value) custom dimensions: 10 is the
viewed item id, 7 its category and 2 its author. Dimensions are read with
array functions (no join), so repeated or missing indexes are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash_split
from fieldwork.operators.intervals import count_overlaps
from fieldwork.operators.ordering import next_value
from fieldwork.operators.tag_search import best_items
from fieldwork.session import output_dir, scratch_dir, stored
from fieldwork.sources.files import write_csv
from fieldwork.sources.tables import read_table

CONTENT_ID, CATEGORY, AUTHOR = 10, 7, 2
VOCAB_KINDS = ["content_id", "category", "author"]


def lookup_attribute(pairs: str | Column, index: int) -> Column:
    """Largest value among the (index, value) pairs with that index; NULL
    when there is none or it is empty."""
    p = F.col(pairs) if isinstance(pairs, str) else pairs
    values = F.transform(F.filter(p, lambda d: d["index"] == index), lambda d: d["value"])
    best = F.array_max(values)
    return F.when(best != "", best)


def page_views(sessions: DataFrame) -> DataFrame:
    """One row per page hit with visitor, visit, hit number, view time and
    the item, category and author of the hit's dimensions."""
    hits = sessions.select("visitor_id", "visit_id", "visit_start", F.inline("hits"))
    pages = hits.where(F.col("hit_type") == "PAGE")
    view_time = F.timestamp_micros(F.unix_micros("visit_start") + F.col("time") * 1000)
    return pages.select(
        "visitor_id", "visit_id", "hit_number", view_time.alias("view_time"),
        lookup_attribute("custom_dimensions", CONTENT_ID).alias("content_id"),
        lookup_attribute("custom_dimensions", CATEGORY).alias("category"),
        lookup_attribute("custom_dimensions", AUTHOR).alias("author"))


def _views(spark: SparkSession, root: str) -> DataFrame:
    return page_views(read_table(spark, root, "web_sessions"))


def session_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Nested visits flattened to one row per page hit."""
    return _views(spark, root)


def next_item_examples_from(views: DataFrame) -> DataFrame:
    """Each page view with the next article the same visitor viewed
    (ordered by time, visit, hit); last views dropped; 90/10 split by
    (visitor, content) so equal pairs share a side."""
    known = views.where(F.col("content_id").isNotNull())
    with_next = next_value(known, ["visitor_id"], ["view_time", "visit_id", "hit_number"],
                           "content_id", out="next_content_id")
    split = hash_split("visitor_id", "content_id", buckets=10, ranges={"train": (0, 9), "eval": (9, 10)})
    return with_next.where(F.col("next_content_id").isNotNull()).select(
        "visitor_id", "visit_id", "hit_number", "content_id", "category", "author", "next_content_id",
        split.alias("split"))


def next_item_examples(spark: SparkSession, root: str) -> DataFrame:
    """Next-article examples, written as train and eval CSV folders."""
    examples = next_item_examples_from(_views(spark, root))
    folder = output_dir(spark, "next_item_examples")
    for split in ("train", "eval"):
        write_csv(examples.where(F.col("split") == split).drop("split"), f"{folder}/{split}", header=True)
    return examples


def content_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct item ids, categories and authors seen in page views, written
    as one text file per kind."""
    views = _views(spark, root)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in VOCAB_KINDS])
    vocab = views.select(F.inline(kinds)).where(F.col("value").isNotNull()).distinct()
    folder = output_dir(spark, "content_vocabularies")
    vocab.repartition("kind").write.mode("overwrite").partitionBy("kind").text(folder)
    return vocab


def article_views_daily(spark: SparkSession, root: str) -> DataFrame:
    """Views and distinct visitors per article and UTC day, with metadata."""
    views = _views(spark, root).where(F.col("content_id").rlike("^[0-9]+$"))
    daily = views.groupBy(F.col("content_id").try_cast("bigint").alias("item_id"),
                          F.to_date("view_time").alias("view_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("views"),
        F.count_distinct("visitor_id").cast("bigint").alias("visitors"))
    articles = read_table(spark, root, "articles").select("item_id", "title", "category")
    return daily.where(F.col("item_id").isNotNull()).join(articles, "item_id", "left")


def unviewed_articles(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue articles whose id never appears as a viewed content id."""
    viewed = _views(spark, root).where(F.col("content_id").isNotNull()).select("content_id").distinct()
    articles = read_table(spark, root, "articles").select("item_id", "title", "category")
    keyed = articles.withColumn("content_id", F.col("item_id").cast("string"))
    return keyed.join(viewed, "content_id", "left_anti").select("item_id", "title", "category")


def visitor_item_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sparse visitor x article interactions: views, first and last view."""
    views = _views(spark, root).where(F.col("content_id").isNotNull())
    return views.groupBy("visitor_id", "content_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("views"),
        F.min("view_time").alias("first_view"), F.max("view_time").alias("last_view"))


# --------------------------------------------------------- content based

def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (visitor, item): the latest, ties to the larger rating."""
    best = F.max(F.struct("rated_at", "rating")).alias("b")
    return ratings.groupBy("visitor_id", "item_id").agg(best).select(
        "visitor_id", "item_id", F.col("b.rating").alias("rating"))


def article_tags(articles: DataFrame) -> DataFrame:
    """(item_id, tag) for each distinct tag of each article."""
    return articles.select("item_id", F.explode(F.array_distinct("tags")).alias("tag")) \
        .where(F.col("tag").isNotNull())


def tag_ratings(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Sum ``raw`` of a visitor's latest ratings per tag of the rated items."""
    rated = latest_ratings(ratings).where(F.col("rating").isNotNull())
    return rated.join(item_tags, "item_id").groupBy("visitor_id", "tag").agg(F.sum("rating").alias("raw"))


def user_profiles(ratings: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Rating-weighted tag sums per visitor, scaled to total one and ranked."""
    raw = tag_ratings(ratings, item_tags)
    total = Window.partitionBy("visitor_id")
    weighted = raw.withColumn("weight", F.col("raw") / F.sum("raw").over(total))
    order = Window.partitionBy("visitor_id").orderBy(F.desc("weight"), "tag")
    return weighted.select("visitor_id", "tag", "weight", F.row_number().over(order).cast("int").alias("rank"))


def visitor_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's tag profile from their ratings."""
    ratings = read_table(spark, root, "article_ratings")
    tags = article_tags(read_table(spark, root, "articles"))
    return user_profiles(ratings, tags)


def recommend(raw: DataFrame, item_tags: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` unrated items per visitor by profile . item tags (score > 0),
    ties to the smaller item id. ``raw`` holds tag sums as of ``tag_ratings``;
    they are added before the division by the visitor's total, so that equal
    scores are exactly equal."""
    raw = stored(raw, "tag-sums")
    found = best_items(raw.select(F.col("visitor_id").alias("user_id"), "tag", F.col("raw").alias("weight")), item_tags,
                       rated.select(F.col("visitor_id").alias("user_id"), "item_id"), k)
    totals = raw.groupBy(F.col("visitor_id").alias("user_id")).agg(F.sum("raw").alias("total"))
    return found.join(totals, "user_id").select(
        F.col("user_id").alias("visitor_id"), "item_id", (F.col("weight") / F.col("total")).alias("score"), "rank")


def recommend_articles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top 10 unrated articles for each visitor by tag-profile score."""
    ratings = read_table(spark, root, "article_ratings")
    tags = article_tags(read_table(spark, root, "articles"))
    return recommend(tag_ratings(ratings, tags), tags, ratings, k)


def backtest(ratings: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Hide each visitor's latest rated article and look for it in the top ``k``
    that the visitor's other ratings lead to.

    One row per visitor with two or more known ratings of catalogue articles:
    visitor_id, hidden_item_id, its rank (NULL if it is not among the top) and
    hit_rate, the share of all rows with a rank.
    """
    tags = article_tags(articles)
    newest = F.max(F.struct("rated_at", "rating")).alias("b")
    known = (ratings.groupBy("visitor_id", "item_id").agg(newest).where("b.rating is not null")
             .join(articles.select("item_id").distinct(), "item_id", "left_semi"))
    hidden = stored(known.groupBy("visitor_id").agg(F.count("*").alias("n"), F.max(F.struct("b.rated_at", "item_id")).alias("last")).where(
        "n >= 2").select("visitor_id", F.col("last.item_id").alias("item_id")), "hidden-ratings")
    shown = ratings.join(hidden.select("visitor_id"), "visitor_id", "left_semi").join(hidden, ["visitor_id", "item_id"], "left_anti")
    found = recommend(tag_ratings(shown, tags), tags, shown, k).drop("score")
    rows = stored(hidden.join(found, ["visitor_id", "item_id"], "left"), "backtest")
    hit_rate = rows.select(F.avg(F.col("rank").isNotNull().cast("double"))).scalar()
    return rows.select("visitor_id", F.col("item_id").alias("hidden_item_id"), "rank", hit_rate.alias("hit_rate"))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether the top 10 would have shown each visitor's latest rated article."""
    return backtest(read_table(spark, root, "article_ratings"), read_table(spark, root, "articles"))


def overlapping_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits with the number of others by the same visitor that they overlap
    in time, a sign of shared accounts or double tracking. A visit ends with
    its latest hit."""
    start, last = F.unix_micros("visit_start"), F.array_max(F.transform("hits", lambda h: h["time"]))
    end = start + F.greatest(F.coalesce(last, F.lit(0)), F.lit(0)) * 1000
    visits = read_table(spark, root, "web_sessions").select("visit_id", "visitor_id", "visit_start", start.alias("from"), end.alias("to"))
    return count_overlaps(visits, "visitor_id", "from", "to", "overlapping_visits").select(
        "visit_id", "visitor_id", "visit_start", F.timestamp_micros("to").alias("visit_end"), "overlapping_visits")


# Articles with more distinct tags than this are compared through the tag
# join instead of subset keys (2^n - 1 keys per article).
MAX_SUBSET_TAGS = 10


def tag_sets(articles: DataFrame) -> DataFrame:
    """(item_id, tag_set, n): each article's distinct non-null tags, sorted;
    articles without tags are left out."""
    tag_set = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    return articles.select("item_id", tag_set.alias("tag_set")) \
        .select("item_id", "tag_set", F.size("tag_set").alias("n")).where(F.col("n") > 0)


def nonempty_subsets(sorted_set: Column) -> Column:
    """All 2^n - 1 nonempty subsets of a sorted array, each still sorted."""
    def bit(i: Column) -> Column:
        return F.pow(F.lit(2), i).cast("int")

    masks = F.sequence(F.lit(1), bit(F.size(sorted_set)) - 1)
    return F.transform(masks, lambda m: F.filter(sorted_set, lambda _, i: m.bitwiseAND(bit(i)) != 0))


def cosine(a_set: Column, a_n: Column, b_set: Column, b_n: Column) -> Column:
    """Cosine of two 0/1 tag vectors given as distinct tag arrays."""
    return F.size(F.array_intersect(a_set, b_set)) / F.sqrt((a_n * b_n).cast("double"))


def similar_articles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five most similar other articles by cosine of tag sets.

    Exact without comparing all articles that share a tag. Every article is
    filed under each nonempty subset J of its tags and its tag count q; each
    (J, q) file keeps only its k + 1 smallest item ids. For article a, look up
    the files of every J within its own tags. Any article b in file (J, q)
    has cosine >= |J| / sqrt(|a| q), so if b is missing from the file of
    J = a and b's shared tags, k other articles with smaller ids and at least
    b's cosine already outrank it. The looked-up candidates therefore hold
    the true top k; their cosines are recomputed exactly from the tag sets.

    Work grows with articles x 2^tags (tags per article are few), and the
    per-file limit runs map side, so a tag carried by a third of all
    articles adds no quadratic term. Articles with more than MAX_SUBSET_TAGS
    tags are paired through the tag join instead, in both directions.
    """
    sets = tag_sets(read_table(spark, root, "articles"))
    short = sets.where(F.col("n") <= MAX_SUBSET_TAGS)
    keyed = short.select("item_id", "tag_set", "n", F.explode(nonempty_subsets("tag_set")).alias("key"))
    in_file = Window.partitionBy("key", "n").orderBy("item_id")
    files = (keyed.withColumn("pos", F.row_number().over(in_file)).where(F.col("pos") <= k + 1)
             .select("key", F.col("item_id").alias("b"), F.col("tag_set").alias("b_set"), F.col("n").alias("b_n")))
    probes = keyed.select(F.col("item_id").alias("a"), F.col("tag_set").alias("a_set"),
                          F.col("n").alias("a_n"), "key")
    from_files = probes.join(files, "key").where(F.col("a") != F.col("b")).select(
        "a", "b", cosine(F.col("a_set"), F.col("a_n"), F.col("b_set"), F.col("b_n")).alias("similarity"))

    long_ids = sets.where(F.col("n") > MAX_SUBSET_TAGS)
    all_tags = sets.select("item_id", F.explode("tag_set").alias("tag"))
    long_tags = long_ids.select(F.col("item_id").alias("long_id"), F.explode("tag_set").alias("tag"))
    long_pairs = all_tags.join(long_tags, "tag").where(F.col("item_id") != F.col("long_id")) \
        .select("item_id", "long_id").distinct()
    both_ways = long_pairs.select(F.col("item_id").alias("a"), F.col("long_id").alias("b")).unionByName(
        long_pairs.select(F.col("long_id").alias("a"), F.col("item_id").alias("b")))
    sa = sets.select(F.col("item_id").alias("a"), F.col("tag_set").alias("a_set"), F.col("n").alias("a_n"))
    sb = sets.select(F.col("item_id").alias("b"), F.col("tag_set").alias("b_set"), F.col("n").alias("b_n"))
    from_long = both_ways.join(sa, "a").join(sb, "b").select(
        "a", "b", cosine(F.col("a_set"), F.col("a_n"), F.col("b_set"), F.col("b_n")).alias("similarity"))

    # A candidate may arrive through several keys with the same cosine;
    # dense_rank over (cosine, id) counts each distinct partner once.
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = (from_files.unionByName(from_long).withColumn("rank", F.dense_rank().over(order))
              .where(F.col("rank") <= k).dropDuplicates(["a", "b"]))
    return ranked.select(F.col("a").alias("item_id"), F.col("b").alias("similar_item_id"), "similarity",
                         F.col("rank").cast("int").alias("rank"))


# ------------------------------------------------------------ next item

# Views that a context needs before its own counts weigh as much as overall popularity.
PRIOR_VIEWS = 5000
CONTEXTS = ["content_id", "category", "author"]
_ENTRIES = "array<struct<id:string,share:double,seen:double>>"


def transition_shares(train: DataFrame, shares: DataFrame, context: str, k: int, prior: int) -> DataFrame:
    """Per context value: ``weight``, how far its own counts are trusted, and
    its ``k`` likeliest next items with their overall share and the part of the
    smoothed share that was seen in this context."""
    counts = train.where(F.col(context).isNotNull()).groupBy(context, "next_content_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(context))
    parts = counts.join(shares, "next_content_id").withColumns(
        {"seen": F.col("n") / (total + prior), "weight": total / (total + prior)})
    order = Window.partitionBy(context).orderBy(
        F.desc(F.col("share") * (1 - F.col("weight")) + F.col("seen")), "next_content_id")
    top = parts.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k)
    entry = F.struct(F.col("next_content_id").alias("id"), "share", "seen")
    return top.groupBy(context).agg(F.first("weight").alias(f"{context}_weight"),
                                    F.collect_list(entry).cast(_ENTRIES).alias(f"{context}_top"))


def rank_next_items(train: DataFrame, views: DataFrame, k: int = 10, prior: int = PRIOR_VIEWS) -> DataFrame:
    """``views`` with ``ranked``, the ``k`` likeliest next items of each.

    The score is the mean of three shares: how often an item follows this
    item, this category and this author. Each is smoothed towards the item's
    overall share, so a context seen a few times cannot displace popular items.
    """
    shares = train.groupBy("next_content_id").agg(F.count(F.lit(1)).alias("n")).select(
        "next_content_id", (F.col("n") / train.select(F.count(F.lit(1))).scalar()).alias("share"))
    popular = shares.orderBy(F.desc("share"), "next_content_id").limit(k).collect()
    entries = F.array(*[F.struct(F.lit(r.next_content_id).alias("id"), F.lit(r.share).alias("share"),
                                 F.lit(0.0).alias("seen")) for r in popular]).cast(_ENTRIES)
    trusted = F.lit(0.0)
    for context in CONTEXTS:
        views = views.join(transition_shares(train, shares, context, k, prior), context, "left")
        entries = F.concat(F.coalesce(f"{context}_top", F.array().cast(_ENTRIES)), entries)
        trusted += F.coalesce(f"{context}_weight", F.lit(0.0))

    def score(item: Column) -> Column:
        own = F.filter("entries", lambda e: e["id"] == item)
        seen = F.aggregate(own, F.lit(0.0), lambda total, e: total + e["seen"])
        return own[0]["share"] * (len(CONTEXTS) - F.col("trusted")) + seen

    candidates = F.array_distinct(F.transform("entries", lambda e: e["id"]))
    scored = F.array_sort(F.transform(candidates, lambda i: F.struct((-score(i)).alias("order"), i.alias("id"))))
    return (views.withColumns({"entries": entries, "trusted": trusted})
            .withColumn("ranked", F.slice(F.transform(scored, lambda s: s["id"]), 1, k))
            .drop("entries", "trusted", *[f"{c}_{part}" for c in CONTEXTS for part in ("weight", "top")]))


def next_item_model(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Rank likely next articles by smoothed train transitions from the current
    article, its category and its author, and report top-1 and top-10 accuracy
    on the eval examples."""
    examples = next_item_examples_from(_views(spark, root))
    articles = read_table(spark, root, "articles").select(
        F.col("item_id").cast("string").alias("content_id"), F.col("category").alias("a_category"))
    examples = examples.join(articles, "content_id", "left").withColumn(
        "category", F.coalesce("category", "a_category")).drop("a_category")
    train = examples.where(F.col("split") == "train")
    evals = examples.where(F.col("split") == "eval")
    hits = rank_next_items(train, evals, k).select(
        F.array_contains("ranked", F.col("next_content_id")).cast("double").alias("top_k"),
        (F.get("ranked", F.lit(0)) == F.col("next_content_id")).cast("double").alias("top_1"))
    stats = hits.agg(F.avg("top_k").alias("top_k"), F.coalesce(F.avg("top_1"), F.lit(0.0)).alias("top_1"),
                     F.count(F.lit(1)).cast("double").alias("n_eval"))
    n_train = train.select(F.count(F.lit(1)).cast("double")).scalar()
    n_items = train.select(F.count_distinct("next_content_id").cast("double")).scalar()
    metrics = {f"top_{k}_accuracy": F.col("top_k"), "top_1_accuracy": F.col("top_1"),
               "n_train": n_train, "n_eval": F.col("n_eval"), "n_items": n_items}
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
        for name, value in metrics.items()])))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what some jobs return.

PAGE_VIEWS = """
WITH h AS (SELECT visitor_id, visit_id, visit_start, unnest(hits) AS hit FROM web_sessions)
SELECT visitor_id, visit_id, hit.hit_number AS hit_number,
       visit_start + to_milliseconds(hit.time) AS view_time,
       nullif(list_max(list_transform(list_filter(hit.custom_dimensions, lambda d: d.index = 10),
                                      lambda d: d.value)), '') AS content_id,
       nullif(list_max(list_transform(list_filter(hit.custom_dimensions, lambda d: d.index = 7),
                                      lambda d: d.value)), '') AS category,
       nullif(list_max(list_transform(list_filter(hit.custom_dimensions, lambda d: d.index = 2),
                                      lambda d: d.value)), '') AS author
FROM h WHERE hit.hit_type = 'PAGE'
"""

VISITOR_ITEM_INTERACTIONS = f"""
WITH v AS ({PAGE_VIEWS})
SELECT visitor_id, content_id, count(*) AS views, min(view_time) AS first_view, max(view_time) AS last_view
FROM v WHERE content_id IS NOT NULL GROUP BY visitor_id, content_id
"""

UNVIEWED_ARTICLES = f"""
WITH v AS ({PAGE_VIEWS})
SELECT item_id, title, category FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.content_id = CAST(a.item_id AS VARCHAR))
"""


# ------------------------------------------------------------ engagement

def article_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per article: page views and visitors, ratings and mean latest rating,
    and catalogue metadata. Views and ratings are joined full outer (an
    article may have either), then enriched from the catalogue (left)."""
    views = _views(spark, root).where(F.col("content_id").rlike("^[0-9]+$")).groupBy(
        F.col("content_id").try_cast("bigint").alias("item_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("views"),
        F.count_distinct("visitor_id").cast("bigint").alias("visitors"))
    rated = latest_ratings(read_table(spark, root, "article_ratings")).groupBy("item_id").agg(
        F.count("rating").cast("bigint").alias("ratings"), F.avg("rating").alias("mean_rating"))
    articles = read_table(spark, root, "articles").select("item_id", "title", "category")
    both = views.where(F.col("item_id").isNotNull()).join(rated, "item_id", "full")
    return both.join(articles, "item_id", "left").select(
        "item_id", "title", "category", F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("visitors", F.lit(0)).alias("visitors"), F.coalesce("ratings", F.lit(0)).alias("ratings"),
        "mean_rating")


def ratings_unknown_articles(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows whose article is missing from the catalogue."""
    ratings = read_table(spark, root, "article_ratings")
    articles = read_table(spark, root, "articles").select("item_id")
    return ratings.join(articles, "item_id", "left_anti").select(*ratings.columns)


def category_view_share(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each category's share of page views and its ``k`` most viewed items."""
    from fieldwork.operators.relational import share_of_total, top_k_per_group

    views = _views(spark, root)
    per_item = views.groupBy("category", "content_id").agg(F.count(F.lit(1)).alias("views"))
    per_cat = share_of_total(per_item.groupBy("category").agg(F.sum("views").alias("views")), "views")
    top = top_k_per_group(per_item.where(F.col("content_id").isNotNull()), ["category"],
                          [F.desc("views"), F.col("content_id")], k)
    lists = top.groupBy("category").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "content_id"))), lambda s: s["content_id"]).alias("top_items"))
    return per_cat.join(lists, per_cat["category"].eqNullSafe(lists["category"]), "left") \
        .select(per_cat["category"], F.col("views").cast("bigint"), "share_pct", "top_items")


ENGAGEMENT_BY_ARTICLE = f"""
WITH v AS ({PAGE_VIEWS}),
vi AS (SELECT CAST(content_id AS BIGINT) AS item_id, count(*) AS views, count(DISTINCT visitor_id) AS visitors
       FROM v WHERE regexp_full_match(content_id, '[0-9]+') GROUP BY 1),
lr AS (SELECT item_id, rating FROM (
         SELECT item_id, rating, row_number() OVER (PARTITION BY visitor_id, item_id
                                                   ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
         FROM article_ratings) WHERE rn = 1),
ra AS (SELECT item_id, count(rating) AS ratings, avg(rating) AS mean_rating FROM lr GROUP BY item_id),
b AS (SELECT coalesce(vi.item_id, ra.item_id) AS item_id, views, visitors, ratings, mean_rating
      FROM vi FULL JOIN ra ON vi.item_id = ra.item_id)
SELECT b.item_id, a.title, a.category, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors,
       coalesce(ratings, 0) AS ratings, mean_rating
FROM b LEFT JOIN articles a ON a.item_id = b.item_id
"""

RATINGS_OF_UNKNOWN_ARTICLES = """
SELECT * FROM article_ratings r WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.item_id = r.item_id)
"""

SIMILAR_ARTICLES = """
WITH t AS (SELECT item_id, list_sort(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS s
           FROM articles),
s AS (SELECT item_id, s, len(s) AS n FROM t WHERE len(s) > 0),
p AS (SELECT a.item_id AS item_id, b.item_id AS similar_item_id,
             len(list_intersect(a.s, b.s)) / sqrt(CAST(a.n * b.n AS DOUBLE)) AS similarity
      FROM s a JOIN s b ON a.item_id <> b.item_id AND len(list_intersect(a.s, b.s)) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS rank
      FROM p)
SELECT item_id, similar_item_id, similarity, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""

ARTICLE_VIEWS_DAILY = f"""
WITH v AS ({PAGE_VIEWS}),
d AS (SELECT TRY_CAST(content_id AS BIGINT) AS item_id, CAST(view_time AS DATE) AS view_date,
             count(*) AS views, count(DISTINCT visitor_id) AS visitors
      FROM v WHERE regexp_full_match(content_id, '[0-9]+') GROUP BY 1, 2)
SELECT d.item_id, d.view_date, d.views, d.visitors, a.title, a.category
FROM d LEFT JOIN articles a ON a.item_id = d.item_id
WHERE d.item_id IS NOT NULL
"""

VISITOR_PROFILES = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY visitor_id, item_id
                                        ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
           FROM article_ratings),
latest AS (SELECT visitor_id, item_id, rating FROM r WHERE rn = 1 AND rating IS NOT NULL),
t AS (SELECT DISTINCT item_id, tag FROM (SELECT item_id, unnest(tags) AS tag FROM articles) WHERE tag IS NOT NULL),
raw AS (SELECT l.visitor_id, t.tag, sum(l.rating) AS raw FROM latest l JOIN t ON l.item_id = t.item_id
        GROUP BY l.visitor_id, t.tag),
w AS (SELECT visitor_id, tag, raw / sum(raw) OVER (PARTITION BY visitor_id) AS weight FROM raw)
SELECT visitor_id, tag, weight,
       CAST(row_number() OVER (PARTITION BY visitor_id ORDER BY weight DESC, tag) AS INTEGER) AS rank
FROM w
"""

RECOMMENDED_ARTICLES = """
WITH latest AS (
    SELECT visitor_id, item_id, rating,
           row_number() OVER (PARTITION BY visitor_id, item_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS r
    FROM article_ratings
), t AS (
    SELECT DISTINCT item_id, tag FROM (SELECT item_id, unnest(tags) AS tag FROM articles) WHERE tag IS NOT NULL
), w AS (
    SELECT visitor_id, tag, sum(rating) AS raw FROM latest JOIN t USING (item_id)
    WHERE r = 1 AND rating IS NOT NULL GROUP BY visitor_id, tag
), totals AS (
    SELECT visitor_id, sum(raw) AS total FROM w GROUP BY visitor_id
), scored AS (
    SELECT visitor_id, item_id, sum(raw) AS s FROM w JOIN t USING (tag) GROUP BY visitor_id, item_id
), rated AS (
    SELECT DISTINCT visitor_id, item_id, 1 AS seen FROM article_ratings
), ranked AS (
    SELECT s.visitor_id, s.item_id, s.s, row_number() OVER (PARTITION BY s.visitor_id ORDER BY s.s DESC, s.item_id) AS place
    FROM scored s LEFT JOIN rated r ON s.visitor_id = r.visitor_id AND s.item_id = r.item_id WHERE r.seen IS NULL
)
SELECT visitor_id, item_id, s / total AS score, place AS rank FROM ranked JOIN totals USING (visitor_id) WHERE place <= 10
"""

OVERLAPPING_VISITS = """
WITH ends AS (
    SELECT visit_id, max(h.time) AS last FROM (SELECT visit_id, unnest(hits) AS h FROM web_sessions) GROUP BY visit_id
), v AS (
    SELECT s.visit_id, s.visitor_id, s.visit_start,
           s.visit_start + to_milliseconds(CAST(greatest(coalesce(e.last, 0), 0) AS BIGINT)) AS visit_end
    FROM web_sessions s LEFT JOIN ends e ON s.visit_id = e.visit_id
)
SELECT a.visit_id, a.visitor_id, a.visit_start, a.visit_end, count(b.visit_id) AS overlapping_visits
FROM v a LEFT JOIN v b ON a.visitor_id = b.visitor_id AND a.visit_id <> b.visit_id
     AND a.visit_start <= b.visit_end AND b.visit_start <= a.visit_end
GROUP BY a.visit_id, a.visitor_id, a.visit_start, a.visit_end
"""
