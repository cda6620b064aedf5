"""Headline jobs: de-duplication, link sources, vocabulary, id sequences,
next-word examples and a sarcasm classifier.

Stored headlines repeat some rows as exact copies; every job works on one
row per ``headline_id``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash_split
from fieldwork.operators.text import (build_vocabulary, encode_tokens, next_token_examples,
                                      normalize_space, pad_front, tokenize)
from fieldwork.operators.web import second_level_label, url_host
from fieldwork.session import output_dir
from fieldwork.sources.tables import read_table

VOCAB_SIZE = 10000
SEQUENCE_LENGTH = 40


def distinct_headlines(headlines: DataFrame) -> DataFrame:
    """One row per headline_id (copies are identical) with the copy count."""
    return headlines.groupBy("headline_id").agg(
        F.max("headline").alias("headline"), F.max("article_link").alias("article_link"),
        F.max("is_sarcastic").alias("is_sarcastic"), F.count(F.lit(1)).cast("bigint").alias("n_copies"))


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_headlines(read_table(spark, root, "headlines"))


def headline_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct headlines with normalised text and their copy counts."""
    d = _distinct(spark, root)
    return d.select("headline_id", normalize_space("headline").alias("clean_text"), "article_link",
                    "is_sarcastic", "n_copies")


def headline_link_sources(spark: SparkSession, root: str) -> DataFrame:
    """Headlines and sarcasm rate per site of the article link."""
    d = _distinct(spark, root)
    source = second_level_label(url_host("article_link"))
    return d.groupBy(source.alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("headlines"),
        F.avg(F.col("is_sarcastic").cast("double")).alias("sarcastic_rate"))


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root).select("headline_id", "is_sarcastic", tokenize("headline").alias("tokens"))


def headline_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Word ids by falling frequency (1 unknown, 0 padding), written one word per line."""
    vocab = build_vocabulary(_tokens(spark, root), "headline_id", "tokens", VOCAB_SIZE)
    folder = output_dir(spark, "headline_vocabulary")
    vocab.orderBy("id").select("word").coalesce(1).write.mode("overwrite").text(folder)
    return vocab


def _sequences(spark: SparkSession, root: str) -> DataFrame:
    docs = _tokens(spark, root)
    vocab = build_vocabulary(docs, "headline_id", "tokens", VOCAB_SIZE)
    encoded = encode_tokens(docs, "headline_id", "tokens", vocab)
    return encoded.join(docs.select("headline_id", "is_sarcastic"), "headline_id")


def headline_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each headline as 40 word ids, cut or zero-padded at the front."""
    seq = _sequences(spark, root)
    return seq.select("headline_id", pad_front("ids", SEQUENCE_LENGTH).alias("ids"),
                      F.size("ids").cast("int").alias("length"), "is_sarcastic")


def headline_next_word_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every headline prefix (39 ids, front-padded) with the following word id."""
    seq = _sequences(spark, root)
    return next_token_examples(seq, "headline_id", "ids", SEQUENCE_LENGTH - 1)


def sarcasm_pipeline() -> Pipeline:
    """Word tokens -> hashed term frequencies -> IDF -> logistic regression."""
    tokens = SQLTransformer(statement=(
        "SELECT *, filter(split(regexp_replace(lower(headline), '(?U)[^\\\\w\\\\s'']', ''), "
        "'(?U)\\\\s+'), t -> t != '') AS tokens FROM __THIS__"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01)
    return Pipeline(stages=[tokens, tf, idf, lr])


def headline_sarcasm_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the text classifier on 80% of distinct headlines (hash split) and
    score the held-out 20%."""
    d = _distinct(spark, root).withColumn("label", F.col("is_sarcastic").cast("double"))
    split = hash_split("headline_id", buckets=5, ranges={"train": (0, 4), "test": (4, 5)})
    d = d.withColumn("split", split)
    model = sarcasm_pipeline().fit(d.where(F.col("split") == "train"))
    model.write().overwrite().save(output_dir(spark, "headline_sarcasm_model"))
    scored = model.transform(d.where(F.col("split") == "test"))
    prob = vector_to_array("probability").getItem(1)
    return scored.select("headline_id", F.col("is_sarcastic").cast("int").alias("label"),
                         prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw table that state what some jobs return.

DISTINCT_HEADLINES = r"""
SELECT headline_id, lower(regexp_replace(trim(max(headline)), '\s+', ' ', 'g')) AS clean_text,
       max(article_link) AS article_link, max(is_sarcastic) AS is_sarcastic, count(*) AS n_copies
FROM headlines GROUP BY headline_id
"""

SARCASM_RATE_BY_SITE = r"""
WITH d AS (SELECT headline_id, max(article_link) AS link, max(is_sarcastic) AS y
           FROM headlines GROUP BY headline_id),
h AS (SELECT lower(regexp_extract(link, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)) AS host, y FROM d)
SELECT nullif(regexp_extract(host, '([^.]+)\.[^.]+$', 1), '') AS source, count(*) AS headlines,
       avg(y) AS sarcastic_rate
FROM h GROUP BY 1
"""


# ----------------------------------------------------------- more reports

def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class and weighted: precision, recall, F1, false-positive rate and
    support, plus accuracy, from one confusion table."""
    conf = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    # each confusion cell counts toward its true class (tp or fn) and its
    # predicted class (fp when they differ); one grouped sum per class
    hit = F.col("y") == F.col("p")
    roles = F.array(
        F.struct(F.col("y").alias("c"), F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("fp"), F.when(~hit, F.col("n")).otherwise(0).alias("fn")),
        F.struct(F.col("p").alias("c"), F.lit(0).cast("long").alias("tp"),
                 F.when(~hit, F.col("n")).otherwise(0).alias("fp"), F.lit(0).cast("long").alias("fn")))
    per = conf.select(F.inline(roles)).groupBy("c").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    total = conf.select(F.sum("n")).scalar()
    correct = conf.select(F.sum(F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0))).scalar()
    tp, fp, fn = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    negatives = total - (tp + fn)
    fpr = F.when(negatives > 0, fp / negatives)
    rows = per.select(F.col("c").cast("string").alias("class"), precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"), fpr.alias("false_positive_rate"),
                      (tp + fn).cast("bigint").alias("support"))
    weighted = rows.agg(
        (F.sum(F.coalesce("precision", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.coalesce("recall", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.coalesce("f1", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("f1"),
        (F.sum(F.coalesce("false_positive_rate", F.lit(0.0)) * F.col("support")) / F.sum("support"))
        .alias("false_positive_rate"),
        F.sum("support").cast("bigint").alias("support")).select(F.lit("weighted").alias("class"), "*")
    accuracy = rows.limit(1).select(F.lit("accuracy").alias("class"), (correct / total).alias("precision"),
                                    (correct / total).alias("recall"), (correct / total).alias("f1"),
                                    F.lit(None).cast("double").alias("false_positive_rate"),
                                    total.cast("bigint").alias("support"))
    return rows.unionByName(weighted).unionByName(accuracy)


def headline_sarcasm_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the sarcasm classifier on its held-out headlines."""
    return classification_report(headline_sarcasm_classifier(spark, root))


def headline_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Headlines rebuilt from their word ids ('?' for unknown words): the
    round trip of vocabulary encoding."""
    from fieldwork.operators.text import decode_tokens

    docs = _tokens(spark, root)
    vocab = build_vocabulary(docs, "headline_id", "tokens", VOCAB_SIZE)
    encoded = encode_tokens(docs, "headline_id", "tokens", vocab)
    decoded = decode_tokens(encoded, "headline_id", "ids", vocab)
    return decoded.join(docs.select("headline_id", F.array_join("tokens", " ").alias("tokens_text")), "headline_id")
