"""Queries over the crawl tables; each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (
    bpe,
    clustering,
    decontaminate,
    near_copies,
    neighbours,
    packing,
    quality,
    sentences,
    suffixes,
    surrogates,
    toxicity,
    urls,
    whitening,
)
from fieldwork.llm.labelled import labelled_sample
from fieldwork.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> bytes:
    """Ranks of the multilingual tokenizer in the folder TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, rank_file()).select("doc_id", "tokens.*").select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Model fitted on the labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return quality.fit_quality(labelled_sample(read_table(spark, folder, "documents"), labels, "quality", quality.SAMPLE_DOCS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 and more counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder), score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and more counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_DOCS))
    scored = toxicity.score_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def earlier_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier documents."""
    cleaned = suffixes.remove_earlier_strings(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentence runs that occur earlier."""
    return sentences.remove_repeated_passages(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per pair."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("found")).select("doc_id", "found.*")


URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL alone."""
    return urls.judge(read_table(spark, folder, "pages"), URL_RULES)


SURROGATE_KEY = "fieldwork"


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY, count_col="n_replaced")


def near_copies_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"))


PACKING_RANK_FILE = "byte_bpe_50k.tiktoken"


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_RANK_FILE))
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), ranks)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector along the 16 leading whitened components."""
    rows, fitted = whitening.whiten(read_table(spark, folder, "embeddings"))
    shares, n, error = (fitted.explained.tolist(), fitted.count, fitted.identity_error) if fitted else ([], 0, 0.0)
    explained = F.lit(shares).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def vectors_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors in 8 clusters; the first centroids go by a hash of the id."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = clustering.cluster_vectors(read_table(spark, folder, "embeddings"), start, clusters=8, rounds=10)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
