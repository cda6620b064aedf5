"""Crawled documents to training tokens, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps or changes; the last returns token digests. ``run`` writes each stage's
result to the shared checkpoint folder and reads it again, so a lost executor
costs the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import bpe, decontaminate, near_copies, quality, surrogates
from fieldwork.llm.batches import free_name
from fieldwork.llm.queries import SURROGATE_KEY, quality_model, rank_file
from fieldwork.session import prepare, scratch_dir
from fieldwork.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    prepare(spark)
    score = free_name(docs, "quality")
    scored = quality.score_quality(docs, quality_model(spark, folder), score_col=score)
    return scored.filter(F.col(score) >= 0.3).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    prepare(spark)
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain an item of the ``benchmark`` table."""
    prepare(spark)
    items = free_name(docs, "items")
    found = decontaminate.find_items(docs, read_table(spark, folder, "benchmark"), found_col=items)
    return found.filter(F.size(items) == 0).drop(items)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of the personal data in each text."""
    prepare(spark)
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with the bytes they decode to as a digest."""
    prepare(spark)
    tokens = bpe.encode_and_decode(docs.select("doc_id", "text"), rank_file()).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}".replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
