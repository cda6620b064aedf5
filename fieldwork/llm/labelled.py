"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and 0/1 labels of at most ``size`` labelled documents.

    The documents with the smallest hash of their id are taken, half of them
    from each label as far as it has that many, so a rare label is well
    covered. Rows without id, label or text take no part. Because ``size``
    bounds the sample, it is broadcast to the scan of the texts.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")).dropna()
    order = F.xxhash64("_id", F.lit(17))
    picked = [known.filter(F.col("label") == v).orderBy(order, "_id").limit(size // 2) for v in (0, 1)]
    chosen = picked[0].unionByName(picked[1]).dropDuplicates(["_id"])
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
    return texts.join(F.broadcast(chosen), "_id").select("_id", "text", "label")
