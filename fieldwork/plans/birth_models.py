"""Birth-weight models that learn how categories act together, compared with
the one that is given hashed crosses of them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, SQLTransformer, VectorAssembler
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans.births import _examples, weight_model_pipeline
from fieldwork.session import output_dir

FACTORS = 6
INPUTS = ["is_male", "mother_age", "plurality", "gestation_weeks"]
UNKNOWN_WEIGHT, UNKNOWN_GESTATION = 99.99, 99


def interaction_features() -> Pipeline:
    """One-hot categories and buckets, scaled numbers and two constants."""
    shared = weight_model_pipeline().getStages()[:5]
    scaled = SQLTransformer(statement="""
        SELECT *, (coalesce(gest_d, 38) - 38) / 10 AS gest_s, (coalesce(age_d, 27) - 27) / 20 AS age_s, 1.0D AS one, 1.0D AS other_one
        FROM __THIS__""")
    assemble = VectorAssembler(inputCols=["is_male_oh", "plurality_oh", "age_oh", "gest_oh", "gest_s", "age_s", "one", "other_one"],
                               outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*shared, scaled, assemble])


def counted_examples(examples: DataFrame) -> DataFrame:
    """One row for all examples with the same inputs: their mean weight, and
    ``share``, their number over the mean number of a row."""
    groups = examples.groupBy(*INPUTS).agg(F.count(F.lit(1)).alias("n"), F.avg("weight_pounds").alias("weight_pounds"))
    groups = groups.coalesce(examples.sparkSession.sparkContext.defaultParallelism).persist()
    usual = groups.agg(F.avg("n")).first()[0]
    return groups.withColumn("share", F.col("n") / F.lit(usual)).drop("n")


def fit_interaction_model(examples: DataFrame, factors: int = FACTORS) -> PipelineModel:
    """Factorisation machine over one-hot categories and buckets.

    Each value gets a short learned vector, and two values act together by the
    product of theirs. So every pair has an effect of its own, with far fewer
    weights than pairs, and rare pairs borrow from common ones. The products with
    the constants are the effects of single values and the intercept.

    The machine goes over its rows hundreds of times, so examples with the same
    inputs are one row. It takes no row weights, but it is a sum of products of two
    features: with features times share^(1/4) and the weight times share^(1/2), the
    squared error of a row counts ``share`` times.
    """
    counted = counted_examples(examples)
    features = interaction_features().fit(counted)
    weighted = Interaction(inputCols=["root", "features"], outputCol="weighted").transform(
        features.transform(counted).withColumns({"root": F.pow("share", F.lit(0.25)), "target": F.col("weight_pounds") * F.sqrt("share")}))
    machine = FMRegressor(featuresCol="weighted", labelCol="target", factorSize=factors, maxIter=300, stepSize=0.05,
                          regParam=1e-5, seed=7, fitIntercept=False, fitLinear=False)
    return PipelineModel(stages=[features, machine.fit(weighted).setFeaturesCol("features")])


def compare_weight_models(examples: DataFrame, folder: str) -> DataFrame:
    """Columns model, rmse and mae: the error on eval examples of each model
    fitted on the train examples, and of always guessing the train mean."""
    used = examples.select("weight_pounds", *INPUTS, "split")
    train, held = (used.where(F.col("split") == part).persist() for part in ("train", "eval"))
    guess = F.lit(train.agg(F.avg("weight_pounds")).first()[0])
    found = [("train mean", held.withColumn("prediction", guess))]
    for name, fit in (("hashed crosses", weight_model_pipeline().fit), ("learned interactions", fit_interaction_model)):
        model = fit(train)
        model.write().overwrite().save(f"{folder}/{name.replace(' ', '-')}")
        found.append((name, model.transform(held)))
    rows = []
    for name, scored in found:
        error = F.col("prediction") - F.col("weight_pounds")
        rmse, mae = scored.agg(F.sqrt(F.avg(error * error)), F.avg(F.abs(error))).first()
        rows.append((name, rmse, mae))
    train.unpersist(), held.unpersist()
    return examples.sparkSession.createDataFrame(rows, "model string, rmse double, mae double")


def birth_weight_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Eval error of the birth-weight models with given and learned
    interactions, on births whose weight and gestation are known."""
    known = (F.col("weight_pounds") != UNKNOWN_WEIGHT) & (F.col("gestation_weeks") != UNKNOWN_GESTATION)
    return compare_weight_models(_examples(spark, root).where(known), output_dir(spark, "birth_weight_models"))
