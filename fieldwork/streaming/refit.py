"""Retrain the birth-weight model whenever new training files land.

A file stream watches the landing folder of headerless example CSV files. Each
micro-batch (new files) adds its sums to those saved by earlier ones, and a
linear model of everything landed so far is solved from them. Old files are
not read again, so a fit costs as much as its new files. Sums and model are
saved under the batch id: a batch that is run again after a failure replaces
its own, and no model is ever overwritten by a later one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators.regression import Moments, sum_moments
from fieldwork.plans.births import IS_MALE_VOCAB, PLURALITY_VOCAB

EXAMPLE_CSV_SCHEMA = T.StructType([
    T.StructField("weight_pounds", T.DoubleType()),
    T.StructField("is_male", T.StringType()),
    T.StructField("mother_age", T.IntegerType()),
    T.StructField("plurality", T.StringType()),
    T.StructField("gestation_weeks", T.IntegerType()),
    T.StructField("key", T.StringType()),
])

LOG_SCHEMA = "batch_id long, new_rows long, train_rows long, train_rmse double, model_path string"
SUMS_SCHEMA = "batch_id long, rows long, terms array<double>, target array<double>, squares double"

# Where the slope over a number may change.
AGE_BENDS = (20, 25, 30, 35, 40)
GESTATION_BENDS = (26, 30, 34, 37, 39, 41)


def weight_terms() -> dict[str, Column]:
    """What the model adds up: categories, and numbers with slopes that may
    change at fixed points, those of gestation also apart for single births."""
    age, weeks = F.col("mother_age"), F.col("gestation_weeks")
    single = (F.col("plurality") == PLURALITY_VOCAB[0]).cast("double")
    bent = lambda x, at: F.greatest(x - at, F.lit(0))
    return {
        "base": F.lit(1.0),
        **{f"is_male={v}": (F.col("is_male") == v).cast("double") for v in IS_MALE_VOCAB},
        **{f"plurality={v}": (F.col("plurality") == v).cast("double") for v in PLURALITY_VOCAB},
        "mother_age": age, **{f"mother_age>{a}": bent(age, a) for a in AGE_BENDS},
        "gestation_weeks": weeks, **{f"gestation_weeks>{w}": bent(weeks, w) for w in GESTATION_BENDS},
        "single:gestation_weeks": single * weeks,
    }


def predict_weight(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``prediction``; ``model`` has a coefficient for each term."""
    held = {r["term"]: r["coefficient"] for r in model.collect()}
    parts = [F.coalesce(term.cast("double"), F.lit(0.0)) * F.lit(held[name]) for name, term in weight_terms().items()]
    return examples.withColumn("prediction", sum(parts, F.lit(0.0)))


def _saved(spark: SparkSession, sums: str, batch_id: int) -> Moments:
    """Sums of all batches up to ``batch_id``."""
    rows = spark.read.schema(SUMS_SCHEMA).parquet(f"{sums}/*").where(F.col("batch_id") <= batch_id).collect()
    width = len(weight_terms())
    return sum((Moments(r["rows"], np.array(r["terms"]).reshape(width, width), np.array(r["target"]), r["squares"])
                for r in sorted(rows, key=lambda r: r["batch_id"])), Moments(0, np.zeros((width, width)), np.zeros(width), 0.0))


def refit_batch(models: str, log: str):
    """The ``foreachBatch`` function: add the new files' sums, fit, save, log."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, terms = batch.sparkSession, weight_terms()
        new = sum_moments(batch, list(terms.values()), "weight_pounds")
        if new.rows == 0:
            return
        row = (batch_id, new.rows, new.terms.ravel().tolist(), new.target.tolist(), new.squares)
        spark.createDataFrame([row], SUMS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{models}/sums/{batch_id}")
        total = _saved(spark, f"{models}/sums", batch_id)
        found, path = total.fit(), f"{models}/model/{batch_id}"
        spark.createDataFrame(list(zip(terms, found.tolist())), "term string, coefficient double").coalesce(1) \
            .write.mode("overwrite").parquet(path)
        spark.createDataFrame([(batch_id, new.rows, total.rows, total.rmse(found), path)], LOG_SCHEMA).coalesce(1) \
            .write.mode("overwrite").json(f"{log}/{batch_id}")

    return run


def refit_on_arrival(spark: SparkSession, landing: str, models: str, log: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Process the files that landed since the last call, one fit per batch of
    new files, and return the fit log (one row per model)."""
    stream = (spark.readStream.schema(EXAMPLE_CSV_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).csv(landing))
    query = (stream.writeStream.foreachBatch(refit_batch(models, log))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).json(f"{log}/*")


def births_refit_on_arrival(spark: SparkSession, root: str, files_per_batch: int = 4) -> DataFrame:
    """Land the train examples of the births as CSV files and retrain the
    model once per batch of newly landed files."""
    import uuid

    from fieldwork.plans.births import EXAMPLE_COLUMNS, _examples
    from fieldwork.session import output_dir
    from fieldwork.sources.files import write_csv

    run = output_dir(spark, "births_refit_on_arrival", uuid.uuid4().hex[:8])
    train = _examples(spark, root).where(F.col("split") == "train").select(*EXAMPLE_COLUMNS, "key")
    write_csv(train, f"{run}/landing", header=False)
    return refit_on_arrival(spark, f"{run}/landing", f"{run}/models", f"{run}/log", f"{run}/checkpoint",
                            files_per_batch)
