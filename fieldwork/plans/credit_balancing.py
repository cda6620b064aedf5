"""Whether balancing the classes helps default models: each is fitted on
unbalanced, undersampled and oversampled applications and judged on the same
untouched ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash_bucket
from fieldwork.operators.ensembles import grouped_auc
from fieldwork.plans.credit import KEY, LABEL, balance_classes, fit_credit_features
from fieldwork.session import scratch_dir
from fieldwork.sources.tables import read_table, spread

BALANCINGS = ("none", "under", "over")


def classifiers(n_features: int, seed: int = 5) -> dict:
    return {"logistic": LogisticRegression(maxIter=50, regParam=0.01),
            "boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.15, seed=seed),
            "random_forest": RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed),
            "mlp": MultilayerPerceptronClassifier(layers=[n_features, 16, 2], maxIter=60, seed=seed)}


def judge_by_group(scored: DataFrame, by: list[str]) -> DataFrame:
    """Confusion counts at probability 0.5, their ratios and the exact AUC of
    rows with ``target`` and ``probability``; NULL where undefined."""
    bad, called = F.col(LABEL) == 1, F.col("probability") >= 0.5
    counts = scored.groupBy(*by).agg(F.count_if(bad & called).alias("tp"), F.count_if(~bad & called).alias("fp"),
                                     F.count_if(~bad & ~called).alias("tn"), F.count_if(bad & ~called).alias("fn"))
    ratios = (counts.withColumn("precision", F.try_divide("tp", F.col("tp") + F.col("fp")))
              .withColumn("recall", F.try_divide("tp", F.col("tp") + F.col("fn")))
              .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    return ratios.join(grouped_auc(scored, by, "probability", LABEL), by).withColumnRenamed("auc", "roc_auc")


def balancing_effect(applications: DataFrame) -> DataFrame:
    """One row per balancing and model. A fifth of the train applications, by a
    hash of the key, is never balanced, fitted on or used for any statistic."""
    spark = applications.sparkSession
    train = applications.where(F.col(LABEL).isNotNull())
    held_out = hash_bucket(5, KEY, seed=29) == 0
    features = fit_credit_features(train.where(~held_out))
    folder = scratch_dir(spark, "balancing")
    features.vectors(train).withColumn("label", F.col(LABEL).cast("double")).withColumn("held_out", held_out).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    fit, judged = rows.where("not held_out"), rows.where("held_out")
    sizes = []
    for balancing in BALANCINGS:
        part = (fit if balancing == "none" else balance_classes(fit, LABEL, mode=balancing)).persist()
        n, defaults = part.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
        sizes.append((balancing, n, defaults))

        def judge(named: tuple) -> None:
            name, classifier = named
            scored = classifier.fit(part).transform(judged).select(LABEL, vector_to_array("probability")[1].alias("probability"))
            scored.write.parquet(f"{folder}/scored/balancing={balancing}/model={name}")

        # Each fit is a chain of short jobs; together they keep the cluster busy.
        with ThreadPoolExecutor() as pool:
            list(pool.map(judge, classifiers(len(features.names)).items()))
        part.unpersist()
    found = judge_by_group(spark.read.parquet(f"{folder}/scored"), ["balancing", "model"])
    return found.join(spark.createDataFrame(sizes, "balancing string, n_fit long, n_fit_defaults long"), "balancing").select(
        "balancing", "model", "n_fit", "n_fit_defaults", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "roc_auc")


def credit_balancing_effect(spark: SparkSession, root: str) -> DataFrame:
    """Default models with and without balanced classes, on the same applications."""
    return balancing_effect(spread(read_table(spark, root, "credit_applications"), KEY))
