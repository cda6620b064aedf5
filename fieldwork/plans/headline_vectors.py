"""Word vectors learned from headlines, with the direction between a pair of
words taken out of all others, so that models built on them don't inherit it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.text import tokenize
from fieldwork.operators.vectors import cosine_similarity, dot, equalize, neutralize, subtract
from fieldwork.plans.articles import train_word_vectors
from fieldwork.plans.headlines import distinct_headlines
from fieldwork.session import output_dir
from fieldwork.sources.files import write_parquet
from fieldwork.sources.tables import read_table

GENDER_PAIR = ("man", "woman")


def debias(vectors: DataFrame, pair: tuple[str, str] = GENDER_PAIR) -> DataFrame:
    """``vectors`` (word, vector) with a ``debiased`` vector per word and the
    cosine of both with the pair's direction.

    The pair itself ends up equally far from every other word. Where a word of the
    pair has no vector, or both have the same, nothing changes and the cosines are
    NULL. Only the pair's one row is sent to every task.
    """
    own = vectors.select("word", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    ends = own.agg(*[F.max(F.when(F.col("word") == w, F.col("vector"))).alias(f"end{i}") for i, w in enumerate(pair)])
    axis = subtract("end1", "end0")
    ends = ends.select("end0", "end1", F.when(dot(axis, axis) > 0, axis).alias("axis"))
    first, second = equalize("end0", "end1", F.col("axis"))
    changed = F.when(F.col("word") == pair[0], first).when(F.col("word") == pair[1], second).otherwise(neutralize("vector", F.col("axis")))
    out = own.crossJoin(F.broadcast(ends)).withColumn("debiased", F.when(F.col("axis").isNull(), F.col("vector")).otherwise(changed))
    return out.select("word", "vector", "debiased", cosine_similarity("vector", F.col("axis")).alias("bias_before"),
                      cosine_similarity("debiased", F.col("axis")).alias("bias_after"))


def headline_word_debias(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of all words that headlines use at least five times, learned,
    stored and freed of the gender direction."""
    docs = distinct_headlines(read_table(spark, root, "headlines")).select(tokenize("headline").alias("tokens")).where("tokens is not null")
    path = write_parquet(train_word_vectors(docs, "tokens"), output_dir(spark, "headline_word_vectors"))
    return debias(spark.read.parquet(path))
