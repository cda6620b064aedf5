"""Loan default jobs: feature preparation, reports, class balancing, the
external-score evaluation, boosted-tree model, tuning, model comparison and
explanations.

Train rows carry a target; score rows (target NULL) are the applications still
to decide. Every fitted statistic comes from train rows only.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassificationModel, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.hashing import hash_bucket, order_hash
from fieldwork.operators.drift import compare_samples
from fieldwork.operators.ensembles import auc_by_trees, grouped_auc, scored_unseen, shapley_by_coalitions
from fieldwork.operators.metrics import confusion_counts, roc_auc_from_curve, roc_curve
from fieldwork.operators.ordering import _null_safe_join, exact_quantiles, hash_positions
from fieldwork.operators.profiling import missing_report, pearson
from fieldwork.session import output_dir, scratch_dir
from fieldwork.sources.files import write_csv, write_json
from fieldwork.sources.tables import read_table, spread

KEY = "sk_id_curr"
LABEL = "target"
EMPLOYED_SENTINEL = 365243


def _applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit_applications")


def _spread_applications(spark: SparkSession, root: str) -> DataFrame:
    return spread(_applications(spark, root), KEY)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def flag_sentinel(df: DataFrame, col: str, value, flag: str) -> DataFrame:
    """Add a 0/1 flag for the sentinel and turn the sentinel into NULL."""
    hit = F.col(col).eqNullSafe(F.lit(value))
    return df.withColumn(flag, hit.cast("int")).withColumn(col, F.when(~hit, F.col(col)))


# ------------------------------------------------------------ preparation

def _constant_array(values: list[str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _one_hot(col: str, values: list[str]) -> Column:
    """One 0/1 number per value; all zeros for NULL and unknown values."""
    return F.transform(_constant_array(values), lambda v: F.coalesce((F.col(col) == v).cast("double"), F.lit(0.0)))


class CreditFeatures:
    """Fitted statistics of the feature preparation: category vocabularies,
    numeric medians, minima and maxima, all learned on train rows."""

    def __init__(self, categories: dict[str, list[str]], medians: dict[str, float | None],
                 minima: dict[str, float | None], maxima: dict[str, float | None]):
        self.categories = categories
        self.medians = medians
        self.minima = minima
        self.maxima = maxima

    @property
    def names(self) -> list[str]:
        """Feature names in assembled order: numeric columns, then one-hot columns."""
        out = list(self.medians)
        for col, values in self.categories.items():
            out += [f"{col}_{v}" for v in values]
        return out

    def to_json(self) -> str:
        return json.dumps({"categories": self.categories, "medians": self.medians,
                           "minima": self.minima, "maxima": self.maxima})

    @classmethod
    def from_json(cls, text: str) -> "CreditFeatures":
        d = json.loads(text)
        return cls(d["categories"], d["medians"], d["minima"], d["maxima"])

    def feature_values(self) -> Column:
        """Array of doubles, one per feature name, in ``names`` order.

        A vocabulary is one constant array, so its size adds no expressions.
        """
        cols = []
        for c in self.medians:
            lo, hi, med = self.minima[c], self.maxima[c], self.medians[c]
            x = F.coalesce(F.col(c).cast("double"), F.lit(med).cast("double"))
            if lo is None or hi is None or hi == lo:
                scaled = F.when(x.isNotNull(), F.lit(0.5))
            else:
                scaled = (x - F.lit(lo)) / F.lit(hi - lo)
            cols.append(scaled)
        return F.concat(F.array(*cols).cast("array<double>"), *[_one_hot(c, v) for c, v in self.categories.items()])

    def transform(self, df: DataFrame) -> DataFrame:
        """(sk_id_curr, target, features map) with the fitted statistics."""
        prepared = flag_sentinel(df, "days_employed", EMPLOYED_SENTINEL, "days_employed_anom")
        return prepared.select(KEY, LABEL, F.map_from_arrays(_constant_array(self.names), self.feature_values()).alias("features"))

    def vectors(self, df: DataFrame) -> DataFrame:
        """(sk_id_curr, target, features vector) for MLlib estimators."""
        prepared = flag_sentinel(df, "days_employed", EMPLOYED_SENTINEL, "days_employed_anom")
        return prepared.select(KEY, LABEL, array_to_vector(self.feature_values()).alias("features"))


def fit_credit_features(apps: DataFrame) -> CreditFeatures:
    """Learn vocabularies, exact medians and ranges on the train rows."""
    prepared = flag_sentinel(apps, "days_employed", EMPLOYED_SENTINEL, "days_employed_anom")
    train = _train(prepared)
    strings = [f.name for f in prepared.schema.fields if isinstance(f.dataType, T.StringType)]
    numeric = [f.name for f in prepared.schema.fields
               if f.name not in (KEY, LABEL) and not isinstance(f.dataType, (T.StringType, T.BooleanType))]
    categories: dict[str, list[str]] = {c: [] for c in strings}
    if strings:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in strings])
        vocab = train.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
        for row in vocab.orderBy("c", "v").collect():
            categories[row.c].append(row.v)
    nums = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in numeric])
    long = train.select(F.inline(nums))
    med = {r.c: r.value for r in exact_quantiles(long, "x", [0.5], by=["c"]).collect()}
    rng = {r.c: (r.lo, r.hi) for r in long.groupBy("c").agg(F.min("x").alias("lo"),
                                                          F.max("x").alias("hi")).collect()}
    return CreditFeatures(
        categories,
        {c: med.get(c) for c in numeric},
        {c: rng.get(c, (None, None))[0] for c in numeric},
        {c: rng.get(c, (None, None))[1] for c in numeric})


def save_features(spark: SparkSession, fitted: CreditFeatures, path: str) -> None:
    """Store the fitted statistics as one JSON document (a one-row text file)."""
    spark.createDataFrame([(fitted.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_features(spark: SparkSession, path: str) -> CreditFeatures:
    return CreditFeatures.from_json(spark.read.text(path).first().value)


def _fitted(spark: SparkSession, apps: DataFrame) -> CreditFeatures:
    fitted = fit_credit_features(apps)
    save_features(spark, fitted, output_dir(spark, "credit_feature_stats"))
    return fitted


def credit_prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly flag, train-aligned one-hot categories, median imputation and
    0-1 scaling, as a feature map per application."""
    apps = _applications(spark, root)
    return _fitted(spark, apps).transform(apps)


# ---------------------------------------------------------------- reports

def credit_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share per column and the share of incomplete rows."""
    apps = _applications(spark, root)
    return missing_report(apps, nan_as_missing=False)


def credit_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features ranked by Pearson correlation with the default label."""
    apps = _train(flag_sentinel(_applications(spark, root), "days_employed", EMPLOYED_SENTINEL, "__anom"))
    numeric = [f.name for f in apps.schema.fields
               if f.name not in (KEY, LABEL, "__anom")
               and not isinstance(f.dataType, (T.StringType, T.BooleanType))]
    stats = apps.agg(*[F.struct(
        F.lit(c).alias("column_name"),
        pearson(c, LABEL).alias("corr"),
        F.count(c).cast("bigint").alias("n")).alias(f"s{i}") for i, c in enumerate(numeric)])
    # one row holding every column's statistics: rank by sorting that array
    ordered = F.array_sort(F.array(*[F.col(f"s{i}") for i in range(len(numeric))]),
                           lambda a, b: F.when(a["corr"].isNull() & b["corr"].isNull(),
                                               F.when(a["column_name"] < b["column_name"], -1).otherwise(1))
                           .when(a["corr"].isNull(), 1).when(b["corr"].isNull(), -1)
                           .when(a["corr"] > b["corr"], -1).when(a["corr"] < b["corr"], 1)
                           .when(a["column_name"] < b["column_name"], -1).otherwise(1))
    return stats.select(F.posexplode(ordered).alias("pos", "s")).select(
        "s.column_name", "s.corr", "s.n", (F.col("pos") + 1).cast("int").alias("rank_desc"))


def _age_years() -> Column:
    return -F.col("days_birth") / F.lit(365.0)


def credit_default_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per right-closed five-year age band, (20, 25] to (65, 70]."""
    train = _train(_applications(spark, root)).withColumn("age_years", _age_years())
    upper = (F.ceil(F.col("age_years") / 5) * 5).cast("int")
    banded = train.where((F.col("age_years") > 20) & (F.col("age_years") <= 70)).withColumn("upper", upper)
    return banded.groupBy("upper").agg(
        F.count(F.lit(1)).cast("bigint").alias("applicants"),
        F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
        F.avg("age_years").alias("mean_age_years"),
    ).select(
        F.format_string("(%d, %d]", F.col("upper") - 5, F.col("upper")).alias("band"),
        (F.col("upper") - 5).cast("int").alias("lower"), F.col("upper").cast("int").alias("upper"),
        "applicants", "default_rate", "mean_age_years")


def kernel_density(df: DataFrame, value: Column, by: str, grid: list[float],
                   bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``value`` per class on a fixed grid: each
    row meets every grid point once, then one grouped average."""
    g = F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("grid")
    z = (F.col("grid") - F.col("__x")) / F.lit(bandwidth)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (df.select(F.col(by), value.alias("__x"), g)
              .groupBy(by, "grid").agg((F.avg(phi) / F.lit(bandwidth)).alias("density")))


def credit_age_density_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Age densities of defaulters and repayers on 20, 20.5, ..., 70 (h = 2)."""
    train = _train(_applications(spark, root))
    grid = [20 + 0.5 * i for i in range(101)]
    dens = kernel_density(train, _age_years(), LABEL, grid, 2.0)
    return dens.select(F.col(LABEL).cast("int").alias("target"), F.col("grid").alias("age_years"), "density")


def credit_ext_source_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve, tie-aware AUC and threshold-0.5 confusion metrics of
    1 - ext_source_2 as a default score."""
    train = _train(_applications(spark, root)).where(F.col("ext_source_2").isNotNull())
    scored = train.select(F.col(LABEL).cast("int").alias("y"), (1 - F.col("ext_source_2")).alias("s"))
    curve = roc_curve(scored, "y", "s")
    p = scored.select(F.sum("y").cast("double")).scalar()
    n = scored.select(F.sum(1 - F.col("y")).cast("double")).scalar()
    auc = roc_auc_from_curve(curve, p, n)
    conf = confusion_counts(scored, "y", F.col("s") >= 0.5)
    extra = [conf.select(c).scalar().alias(c) for c in
             ("tp", "fp", "tn", "fn", "precision", "recall", "f1", "mcc")]
    return curve.select("score", "tpr", "fpr", auc.alias("auc"), *extra)


def balance_classes(df: DataFrame, label: str, mode: str = "under", seed: int = 11,
                    key: str = KEY) -> DataFrame:
    """Equalise the classes of a two-class label.

    ``under`` keeps every row of the smaller class and an equal-sized seeded
    subset of the larger. ``over`` keeps every row and adds seeded repeats of
    minority rows until the classes are equal: each minority row is repeated
    ``extra // n_min`` times, and the first ``extra % n_min`` in hash order once
    more.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    n_min = sizes.select(F.min("__size")).scalar()
    n_max = sizes.select(F.max("__size")).scalar()
    ranked = hash_positions(df, order_hash(key, seed=seed), by=[label], tie_breakers=[key])
    ranked = ranked.join(sizes, label)
    is_min = F.col("__size") == n_min
    if mode == "under":
        return ranked.where(is_min | (F.col("position") < n_min)).drop("position", "__size")
    if mode != "over":
        raise ValueError("mode must be 'under' or 'over'")
    extra = n_max - n_min
    copies = F.when(is_min, F.floor(extra / n_min) + F.when(F.col("position") < extra % n_min, 1).otherwise(0)
                    ).otherwise(F.lit(0)).cast("int")
    repeated = ranked.withColumn("__copy", F.explode(F.sequence(F.lit(0), copies)))
    return repeated.drop("position", "__size", "__copy")


def credit_balanced_training(spark: SparkSession, root: str, mode: str = "under",
                             seed: int = 11) -> DataFrame:
    """Train rows with the default classes balanced by under- or oversampling."""
    train = _train(_applications(spark, root))
    out = balance_classes(train, LABEL, mode=mode, seed=seed)
    rest = [c for c in train.columns if c not in (KEY, LABEL)]
    return out.select(KEY, LABEL, *rest)


# ------------------------------------------------------------------ models

def _parts(vec: DataFrame, seed: int = 3) -> DataFrame:
    """Hash split of train rows: ``part`` is fit (70%), choose (15%) or report (15%)."""
    bucket = hash_bucket(20, KEY, seed=seed)
    return vec.withColumn("part", F.when(bucket < 3, "choose").when(bucket < 6, "report").otherwise("fit"))


def _label_double(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def _prob_default() -> Column:
    return vector_to_array("probability").getItem(1)


def fit_default_model(spark: SparkSession, apps: DataFrame, most_trees: int = 60) -> tuple[CreditFeatures, GBTClassificationModel]:
    """Boosted trees, as many as rank a part of the train rows best that they
    were not fitted on; saved with their feature importances."""
    fitted = _fitted(spark, apps)
    train = _parts(_label_double(fitted.vectors(_train(apps)))).persist()
    fit, choose = train.where("part = 'fit'"), train.where("part = 'choose'")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=most_trees, maxDepth=3, stepSize=0.1, seed=5)
    longest = gbt.fit(fit)
    best = auc_by_trees(longest, choose).where("auc is not null").orderBy(F.desc("auc"), "trees").first()
    # The same seed grows the same first trees.
    model = gbt.copy({gbt.maxIter: best["trees"]}).fit(fit) if best and best["trees"] < most_trees else longest
    train.unpersist()
    folder = output_dir(spark, "credit_default_model")
    model.write().overwrite().save(f"{folder}/model")
    names = fitted.names
    imp = model.featureImportances.toArray().tolist()
    spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/importances")
    return fitted, model


def credit_default_model(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of the boosted-tree default model for the score rows, with
    its AUC on train rows used neither for fitting nor for choosing."""
    apps = _spread_applications(spark, root)
    fitted, model = fit_default_model(spark, apps)
    folder = output_dir(spark, "credit_default_model")
    vec = _label_double(fitted.vectors(apps))
    valid_pred = model.transform(_parts(_train(vec)).where("part = 'report'"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                        metricName="areaUnderROC").evaluate(valid_pred)
    scored = model.transform(vec.where(F.col(LABEL).isNull()))
    out = scored.select(KEY, _prob_default().alias("probability"), F.lit(float(auc)).alias("valid_auc"))
    write_csv(out.select(KEY, F.col("probability").alias("TARGET")), f"{folder}/submission", header=True)
    return spark.read.schema("sk_id_curr bigint, TARGET double").option("header", "true") \
        .csv(f"{folder}/submission").select(KEY, F.col("TARGET").alias("probability"),
                                            F.lit(float(auc)).alias("valid_auc"))


def credit_model_fairness(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """How the default model treats applicants of each gender and age band, on
    probabilities from models that were fitted without the applicant."""
    apps = _spread_applications(spark, root)
    train = _label_double(_fitted(spark, apps).vectors(_train(apps))).withColumn("fold", hash_bucket(folds, KEY, seed=13)).persist()
    gbt = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.15, seed=5)
    path = scratch_dir(spark, "unseen-applications")
    scored_unseen(gbt, train, "fold", folds).select(KEY, _prob_default().alias("probability")).write.parquet(path)
    train.unpersist()
    upper = (F.ceil(_age_years() / 5) * 5).cast("int")
    band = F.when((_age_years() > 20) & (_age_years() <= 70), F.format_string("(%d, %d]", upper - 5, upper))
    groups = _train(apps).select(KEY, LABEL, F.inline(F.array(
        F.struct(F.lit("code_gender").alias("attribute"), F.col("code_gender").alias("value")),
        F.struct(F.lit("age_band").alias("attribute"), band.alias("value")))))
    rows = groups.where("attribute = 'code_gender' or value is not null").join(spark.read.parquet(path), KEY)
    by = ["attribute", "value"]
    means = rows.groupBy(*by).agg(F.count("*").alias("applicants"), F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
                                  F.avg("probability").alias("mean_probability"))
    return _null_safe_join(means, grouped_auc(rows, by, "probability", LABEL), by)


def credit_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each feature's distribution differs between the train applications
    and those still to score."""
    apps = flag_sentinel(_applications(spark, root), "days_employed", EMPLOYED_SENTINEL, "__anom").drop("__anom")
    found = compare_samples(apps, F.col(LABEL).isNotNull(), [c for c in apps.columns if c not in (KEY, LABEL)])
    return found.select(
        "feature", "kind", F.col("n_a").alias("n_train"), F.col("n_b").alias("n_score"), F.col("missing_a_pct").alias("missing_train_pct"),
        F.col("missing_b_pct").alias("missing_score_pct"), F.col("mean_a").alias("mean_train"), F.col("mean_b").alias("mean_score"), "distance")


def credit_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the default model's features, normalised and ranked."""
    folder = output_dir(spark, "credit_default_model")
    credit_default_model(spark, root)
    imp = spark.read.parquet(f"{folder}/importances")
    total = imp.select(F.sum("importance")).scalar()
    rows = imp.agg(F.collect_list(F.struct(
        (-F.col("importance")).alias("neg"), F.col("feature"), F.col("importance"))).alias("all"))
    ranked = rows.select(F.posexplode(F.array_sort("all")).alias("pos", "r"))
    return ranked.select(F.col("r.feature").alias("feature"),
                         F.when(total > 0, F.col("r.importance") / total).otherwise(F.lit(0.0)).alias("importance"),
                         (F.col("pos") + 1).cast("int").alias("rank"))


def _draw(rng: random.Random, spec: tuple):
    kind = spec[0]
    if kind == "uniform":
        return rng.uniform(spec[1], spec[2])
    if kind == "log":
        return math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
    if kind == "step":
        return rng.randrange(spec[1], spec[2] + 1, spec[3])
    if kind == "choice":
        return rng.choice(spec[1])
    raise ValueError(kind)


# Search spaces: (kind, low, high[, step]) or ("choice", options).
GBT_SPACE = {"maxDepth": ("step", 2, 5, 1), "stepSize": ("log", 0.03, 0.3),
             "subsamplingRate": ("uniform", 0.6, 1.0), "maxIter": ("step", 10, 30, 10)}
LOGISTIC_SPACE = {"regParam": ("log", 1e-4, 1.0), "elasticNetParam": ("uniform", 0.0, 1.0),
                  "maxIter": ("choice", [25, 50])}


def _cross_validated(estimator, trials: list[dict], data: DataFrame, folds: int = 5) -> list[tuple[float, float, int]]:
    """Mean and deviation of ROC AUC over hashed folds, and the iterations of a
    fit on all rows, for each parameter map. The maps share a fold's rows and
    are fitted side by side, as one fit is a chain of short jobs."""
    maps = [{estimator.getParam(name): value for name, value in params.items()} for params in trials]
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps,
                        evaluator=BinaryClassificationEvaluator(labelCol="label"),
                        numFolds=folds, foldCol="fold", parallelism=len(maps), seed=1)
    model = cv.fit(data)
    # Boosting grows as many trees as it is told to; the logistic model may stop earlier.
    iterations = [params["maxIter"] if isinstance(estimator, GBTClassifier) else estimator.fit(data, m).summary.totalIterations
                  for params, m in zip(trials, maps)]
    return [(float(mean), float(std), int(n)) for mean, std, n in zip(model.avgMetrics, model.stdMetrics, iterations)]


def credit_model_tuning(spark: SparkSession, root: str, n_random: int = 4, seed: int = 17) -> DataFrame:
    """Random and grid search over boosted-tree and logistic parameters,
    each trial scored by 5-fold cross-validated ROC AUC."""
    apps = _spread_applications(spark, root)
    fitted = _fitted(spark, apps)
    data = (_label_double(fitted.vectors(apps)).where(F.col(LABEL).isNotNull())
            .withColumn("fold", hash_bucket(5, KEY, seed=seed))).persist()
    rng = random.Random(seed)
    trials = []
    for t in range(n_random):
        family = "gbt" if t % 2 == 0 else "logistic"
        space = GBT_SPACE if family == "gbt" else LOGISTIC_SPACE
        trials.append(("random", family, {k: _draw(rng, v) for k, v in space.items()}))
    for depth in (2, 4):
        trials.append(("grid", "gbt", {"maxDepth": depth, "stepSize": 0.1, "subsamplingRate": 1.0,
                                        "maxIter": 20}))
    for reg in (0.001, 0.1):
        trials.append(("grid", "logistic", {"regParam": reg, "elasticNetParam": 0.0, "maxIter": 50}))
    estimators = {"gbt": GBTClassifier(labelCol="label", seed=seed), "logistic": LogisticRegression(labelCol="label")}
    scores = {family: iter(_cross_validated(estimator, [p for _, f, p in trials if f == family], data))
              for family, estimator in estimators.items()}
    results = []
    counters = {"random": 0, "grid": 0}
    for method, family, params in trials:
        counters[method] += 1
        text = {"model": family, **{k: repr(v) if isinstance(v, float) else str(v) for k, v in params.items()}}
        results.append((method, counters[method], text, *next(scores[family])))
    data.unpersist()
    schema = ("method string, trial int, params map<string,string>, mean_auc double, "
              "std_auc double, n_iterations int")
    log = spark.createDataFrame(results, schema)
    folder = output_dir(spark, "credit_model_tuning")
    write_json(log, f"{folder}/trials")
    trials_df = spark.read.schema(schema).json(f"{folder}/trials")
    # one row per trial: rank within each search method
    w = Window.partitionBy("method").orderBy(F.desc("mean_auc"), "trial")
    return trials_df.select("method", "trial", "params", "mean_auc", "std_auc", "n_iterations",
                            F.row_number().over(w).cast("int").alias("rank"))


def credit_classifier_comparison(spark: SparkSession, root: str, seed: int = 23) -> DataFrame:
    """Accuracy, weighted F1, ROC AUC and log loss of several classifier
    families on a repeatable 20% hold-out of the train rows."""
    apps = _spread_applications(spark, root)
    fitted = _fitted(spark, apps)
    data = _label_double(fitted.vectors(apps)).where(F.col(LABEL).isNotNull()) \
        .withColumn("held_out", hash_bucket(5, KEY, seed=seed) == 0).persist()
    train = data.where(~F.col("held_out"))
    test = data.where("held_out")
    n_features = len(fitted.names)
    clip = array_to_vector(F.transform(vector_to_array("features"), lambda x: F.greatest(x, F.lit(0.0))))
    models = {
        "logistic": LogisticRegression(maxIter=50, regParam=0.01),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=30, maxDepth=5, seed=seed),
        "linear_svc": LinearSVC(maxIter=50, regParam=0.01),
        "naive_bayes": NaiveBayes(smoothing=1.0),
        "mlp": MultilayerPerceptronClassifier(layers=[n_features, 16, 2], maxIter=100, seed=seed),
        "one_vs_rest": OneVsRest(classifier=LogisticRegression(maxIter=50, regParam=0.01)),
    }
    rows = []
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    maj = test.withColumn("prediction", F.lit(float(majority)))
    rows.append(("majority", *_class_metrics(maj, has_scores=False, has_prob=False)))
    for name, est in models.items():
        fit_df = train.withColumn("features", clip) if name == "naive_bayes" else train
        test_df = test.withColumn("features", clip) if name == "naive_bayes" else test
        model = est.fit(fit_df)
        pred = model.transform(test_df)
        rows.append((name, *_class_metrics(pred, has_scores="rawPrediction" in pred.columns,
                                           has_prob="probability" in pred.columns)))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, f1 double, roc_auc double, "
                                       "log_loss double")


def _class_metrics(pred: DataFrame, has_scores: bool, has_prob: bool):
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(pred)
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(pred)
    auc = (BinaryClassificationEvaluator(rawPredictionCol="rawPrediction").evaluate(pred)
           if has_scores else None)
    loss = (MulticlassClassificationEvaluator(metricName="logLoss").evaluate(pred)
            if has_prob else None)
    return float(acc), float(f1), auc if auc is None else float(auc), loss if loss is None else float(loss)


# ------------------------------------------------------------- explanation

def explain_default_model(fitted: CreditFeatures, model: GBTClassificationModel, apps: DataFrame, background: int = 8) -> DataFrame:
    """Shapley values of each application column for the model's probability,
    against ``background`` train applications."""
    vec = fitted.vectors(apps).select(KEY, LABEL, vector_to_array("features").alias("x"))
    others = [r["x"] for r in vec.where(F.col(LABEL).isNotNull()).orderBy(order_hash(KEY, seed=37), KEY).limit(background).collect()]
    columns = list(fitted.medians) + list(fitted.categories)
    groups = list(range(len(fitted.medians))) + [
        len(fitted.medians) + i for i, values in enumerate(fitted.categories.values()) for _ in values]
    score = lambda rows: model.transform(rows).withColumn("p", _prob_default())
    return shapley_by_coalitions(vec.select(KEY, "x"), KEY, others, groups, columns, score)


def credit_shapley_explanations(spark: SparkSession, root: str) -> DataFrame:
    """What each column of an application adds to the default model's
    probability, compared with the mean of a fixed set of train applications
    (``baseline``), and the column's mean absolute share over all applications."""
    apps = _spread_applications(spark, root)
    path = scratch_dir(spark, "attributions")
    explain_default_model(*fit_default_model(spark, apps), apps).write.parquet(path)
    parts = spark.read.parquet(path)
    sizes = parts.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    return parts.join(F.broadcast(sizes), "feature").select(KEY, "feature", "attribution", "mean_abs_attribution", "baseline")


def credit_local_surrogates(spark: SparkSession, root: str, samples: int = 200,
                            width: float = 0.75, seed: int = 29) -> DataFrame:
    """Explain each application still to decide by a weighted linear fit to
    the default model's probability on perturbations around it.

    Perturbations add seeded uniform noise of train deviation to every
    feature; weights fall with the scaled distance (kernel width ``width``).
    The model runs on all perturbations at once; one small ridge fit per
    application runs in ``applyInPandas``.
    """
    import numpy as np
    import pandas as pd

    apps = _spread_applications(spark, root)
    fitted, model = fit_default_model(spark, apps)
    vec = fitted.vectors(apps)
    names = fitted.names
    k = len(names)
    train_arr = vec.where(F.col(LABEL).isNotNull()).select(vector_to_array("features").alias("a"))
    sd = train_arr.select(*[F.stddev_pop(F.col("a")[i]).alias(f"s{i}") for i in range(k)]).first()
    sds = [float(sd[i] or 0.0) for i in range(k)]
    chosen = vec.where(F.col(LABEL).isNull()).select(KEY, vector_to_array("features").alias("x"))
    noise = F.transform(F.col("x"), lambda v, i: v + F.array(*[F.lit(s) for s in sds])[i] * F.lit(math.sqrt(3)) * (
        2 * (F.xxhash64(F.lit(seed), F.col(KEY), F.col("sample"), i).bitwiseAND(F.lit((1 << 52) - 1))
             / F.lit(float(1 << 52))) - 1))
    perturbed = (chosen.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
                 .withColumn("z", F.when(F.col("sample") == 0, F.col("x")).otherwise(noise)))
    scored = model.transform(perturbed.withColumn("features", array_to_vector("z")))
    rows = scored.select(KEY, "x", "z", vector_to_array("probability").getItem(1).alias("p"))

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        x0 = np.asarray(pdf["x"].iloc[0], dtype=float)
        z = np.vstack(pdf["z"].to_numpy()).astype(float)
        scale = np.where(np.asarray(sds) > 0, np.asarray(sds), 1.0)
        d = np.sqrt((((z - x0) / scale) ** 2).sum(axis=1) / max(k, 1))
        wts = np.exp(-(d ** 2) / (width ** 2))
        design = np.hstack([np.ones((len(z), 1)), z - x0])
        wd = design * wts[:, None]
        ridge = np.eye(design.shape[1]) * 1e-3
        ridge[0, 0] = 0.0
        coef = np.linalg.solve(design.T @ wd + ridge, wd.T @ pdf["p"].to_numpy())
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "feature": names, "coefficient": coef[1:],
                             "intercept": coef[0]})

    return rows.groupBy(KEY).applyInPandas(
        fit_one, "sk_id_curr long, feature string, coefficient double, intercept double")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what some jobs return.

def _missing_count_sql() -> str:
    from fieldwork.sources.tables import SCHEMAS

    cols = [f.name for f in SCHEMAS["credit_applications"].fields]
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
             f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct "
             f"FROM credit_applications" for c in cols]
    any_gap = " OR ".join(f"{c} IS NULL" for c in cols)
    parts.append(f"SELECT '__any__', count(*) FILTER (WHERE {any_gap}), "
                 f"100.0 * count(*) FILTER (WHERE {any_gap}) / count(*) FROM credit_applications")
    return "\nUNION ALL ".join(parts)


CREDIT_MISSING_COUNTS = _missing_count_sql()

DEFAULT_RATE_BY_AGE_BAND = """
WITH t AS (SELECT -days_birth / 365.0 AS age, target FROM credit_applications WHERE target IS NOT NULL),
b AS (SELECT *, CAST(ceil(age / 5) * 5 AS INTEGER) AS u FROM t WHERE age > 20 AND age <= 70)
SELECT printf('(%d, %d]', u - 5, u) AS band, u - 5 AS lower, u AS upper, count(*) AS applicants,
       avg(target) AS default_rate, avg(age) AS mean_age_years
FROM b GROUP BY u
"""


# ---------------------------------------------------------- more reports

def credit_contract_gender_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Applications by contract type and gender, with row, column and grand totals."""
    from fieldwork.operators.relational import crosstab

    return crosstab(_applications(spark, root), "name_contract_type", "code_gender")


def credit_clean_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric application columns ready for modelling: employment sentinel
    to NULL, NULLs filled with the train median, skewed columns capped at
    the 1st/99th percentile and log- or exp-transformed."""
    from fieldwork.operators.cleaning import impute, numeric_columns, treat_skew

    apps = flag_sentinel(_applications(spark, root), "days_employed", EMPLOYED_SENTINEL, "days_employed_anom")
    cols = numeric_columns(apps, exclude=(KEY, LABEL, "days_employed_anom"))
    filled = impute(apps.select(KEY, LABEL, *cols), _train(apps), cols, "median")
    return treat_skew(filled, cols)


def credit_logistic_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss per iteration of the logistic default model on the prepared features."""
    apps = _spread_applications(spark, root)
    fitted = _fitted(spark, apps)
    train = _label_double(fitted.vectors(apps)).where(F.col(LABEL).isNotNull())
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


CONTRACT_GENDER_COUNTS = """
SELECT coalesce(name_contract_type, '__total__') AS name_contract_type,
       coalesce(code_gender, '__total__') AS code_gender, count(*) AS count
FROM credit_applications GROUP BY CUBE (name_contract_type, code_gender)
"""

_NUMERIC = ["cnt_children", "amt_income_total", "amt_credit", "amt_annuity", "days_birth", "days_employed",
            "ext_source_1", "ext_source_2", "ext_source_3"]
TARGET_CORRELATIONS = """
WITH t AS (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed)
           FROM credit_applications WHERE target IS NOT NULL),
u AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, corr(CAST({c} AS DOUBLE), CAST(target AS DOUBLE)) AS r, "
    f"count({c}) AS n FROM t" for c in _NUMERIC) + """),
v AS (SELECT column_name, CASE WHEN isnan(r) THEN NULL ELSE r END AS corr, n FROM u)
SELECT column_name, corr, n,
       CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank_desc
FROM v
"""
