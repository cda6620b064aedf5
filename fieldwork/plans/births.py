"""Natality jobs: clean load, profiles, training sets, feature transform,
birth-weight model and batch scoring.

Raw birth records arrive with redelivered copies, sentinels (weight 99.99,
gestation 99) and untidy text. The clean load merges them into a table keyed
by ``record_id``; the training set doubles every valid record into an
observed and a masked example (sex unknown, plurality only single or
multiple), as a model must work before an ultrasound.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Bucketizer, FeatureHasher, OneHotEncoder, SQLTransformer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.hashing import hash_split, order_hash, row_key
from fieldwork.operators.ordering import exact_quantiles, hash_positions, quantile_columns
from fieldwork.operators.profiling import correlation_matrix, profile, slice_rates
from fieldwork.session import output_dir, scratch_dir
from fieldwork.sources.files import (create_table_as, delete_own_path, path_exists, write_csv,
                                     write_json)
from fieldwork.sources.tables import SCHEMAS, read_table

BIRTH_COLUMNS = [f.name for f in SCHEMAS["births"].fields]

# Plurality labels for 1..5 babies, and the masked label for more than one.
PLURALITY_LABELS = ["Single(1)", "Twins(2)", "Triplets(3)", "Quadruplets(4)", "Quintuplets(5)"]
MULTIPLE_LABEL = "Multiple(2+)"
# Vocabularies of the fitted transform (alphabetical order of the labels).
IS_MALE_VOCAB = ["False", "True", "Unknown"]
PLURALITY_VOCAB = ["Multiple(2+)", "Quadruplets(4)", "Quintuplets(5)", "Single(1)", "Triplets(3)",
                   "Twins(2)"]
EXAMPLE_COLUMNS = ["weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks"]
POUNDS_TO_KG = 0.45359237


# ---------------------------------------------------------------- clean load

def normalize_births(raw: DataFrame) -> DataFrame:
    """Null the sentinels and normalise text, column by column (only the
    columns present are touched, so callers may project first)."""
    w = F.col("weight_pounds")
    g = F.col("gestation_weeks")
    race = F.lower(F.regexp_replace(F.col("mother_race"), r"^\s+|\s+$", ""))
    rules = {
        "state": F.upper(F.regexp_replace(F.col("state"), r"^\s+|\s+$", "")),
        "weight_pounds": F.when((w != 99.99) & (w > 0), w),
        "mother_age": F.when(F.col("mother_age") > 0, F.col("mother_age")),
        "gestation_weeks": F.when((g != 99) & (g > 0), g),
        "mother_race": F.when(race != "", race),
    }
    return raw.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in raw.columns])


def latest_per_key(df: DataFrame, key: str = "record_id", order: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the latest ``order`` value.

    ``max(struct(order, ...))`` is a partial aggregate, so a key delivered
    many times collapses map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__best")
    return (df.groupBy(key).agg(best)
              .select(key, *[F.col(f"__best.{c}").alias(c) for c in [order] + others])
              .select(*df.columns))


def clean_births(raw: DataFrame) -> DataFrame:
    return latest_per_key(normalize_births(raw))


def merge_into(spark: SparkSession, updates: DataFrame, target: str, key: str, order: str,
               partition: str) -> None:
    """Upsert ``updates`` into the Parquet table at ``target``.

    Only the partitions that receive updates are read, merged (latest
    ``order`` wins per key) and rewritten; other partitions stay untouched, so
    reruns and repeated deliveries leave one row per key.
    """
    columns = updates.columns
    if path_exists(spark, target):
        touched = [r[0] for r in updates.select(partition).distinct().collect()]
        in_touched = F.col(partition).isin([v for v in touched if v is not None])
        if None in touched:
            in_touched = in_touched | F.col(partition).isNull()
        existing = spark.read.schema(updates.schema).parquet(target).where(in_touched).select(*columns)
        combined = existing.unionByName(updates)
    else:
        combined = updates
    merged = latest_per_key(combined, key, order)
    # Written straight from the key-hashed merge (no shuffle by partition
    # value), so a large partition is written by many tasks, not one.
    stage = scratch_dir(spark, "merge")
    merged.write.mode("overwrite").partitionBy(partition).parquet(stage)
    staged = spark.read.schema(updates.schema).parquet(stage).select(*columns)
    (staged.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition).parquet(target))
    delete_own_path(spark, stage)


def load_clean_births(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Merge cleaned raw records into the clean table at ``target``, which is
    Parquet partitioned by ``source_year``, and return the table."""
    merge_into(spark, clean_births(raw), target, "record_id", "loaded_at", "source_year")
    return spark.read.schema(SCHEMAS["births"]).parquet(target).select(*BIRTH_COLUMNS)


def births_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated births keyed by record_id (merged into the clean table)."""
    raw = read_table(spark, root, "births")
    return load_clean_births(spark, raw, output_dir(spark, "births_clean"))


def _clean(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The clean table's content computed in the plan (no write), limited to
    ``columns`` when given. Copies of a record are identical, so keeping the
    latest copy of only the needed columns gives the same rows, and the long
    remarks text never enters the deduplication shuffle."""
    raw = read_table(spark, root, "births")
    if columns:
        keep = ["record_id", "loaded_at"] + [c for c in columns if c not in ("record_id", "loaded_at")]
        raw = raw.select(*keep)
    return clean_births(raw)


# ------------------------------------------------------------ exploration

def births_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every raw births column, copies included."""
    return profile(read_table(spark, root, "births"))


def births_explore_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Birth counts and mean weight for each value of each candidate feature."""
    raw = read_table(spark, root, "births")
    valid = raw.where((F.col("source_year") > 2000) & (F.col("weight_pounds") > 0))
    fields = ["is_male", "mother_age", "plurality", "gestation_weeks"]
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]
    long = valid.select("weight_pounds", F.inline(F.array(*pairs)))
    return long.groupBy("field", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_babies"),
        F.avg("weight_pounds").alias("avg_wt"))


def births_weight_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of birth weight per state."""
    clean = _clean(spark, root, "weight_pounds", "state").where(
        F.col("weight_pounds").isNotNull() & F.col("state").isNotNull())
    q = exact_quantiles(clean, "weight_pounds", [0.25, 0.5, 0.75], by=["state"])
    cols = quantile_columns(q, ["state"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    counts = q.groupBy("state").agg(F.max("n").alias("births"))
    return counts.join(cols, "state").select("state", "births", "q1", "median", "q3")


def births_weight_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate weight percentiles in one pass (rank error below 0.01%)."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    clean = _clean(spark, root, "weight_pounds").where(F.col("weight_pounds").isNotNull())
    approx = clean.agg(F.percentile_approx("weight_pounds", probs, 10000).alias("qs"))
    return approx.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("value"))))


def births_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact and approximate distinct counts of a few columns (raw rows)."""
    raw = read_table(spark, root, "births")
    cols = ["state", "mother_race", "mother_age", "record_id"]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]
    # A value's copies go before the sketch is made: one sketch per column and task, not one per value.
    values = raw.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull()).distinct()
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("exact"),
        F.approx_count_distinct("v", 0.01).cast("bigint").alias("approx"))


def births_weight_gestation_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of births per plurality, 1-lb weight bin and 2-week gestation bin."""
    clean = _clean(spark, root, "weight_pounds", "gestation_weeks", "plurality").where(
        F.col("weight_pounds").isNotNull() & F.col("gestation_weeks").isNotNull()
        & F.col("plurality").isNotNull())
    return clean.groupBy(
        "plurality",
        F.floor("weight_pounds").cast("int").alias("weight_bin"),
        (F.lit(18) + 2 * F.floor((F.col("gestation_weeks") - 18) / 2)).cast("int").alias("gestation_bin"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("births"))


def births_weight_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of weight per plurality."""
    clean = _clean(spark, root, "weight_pounds", "plurality").where(
        F.col("weight_pounds").isNotNull() & F.col("plurality").isNotNull())
    q = exact_quantiles(clean, "weight_pounds", [0.25, 0.5, 0.75], by=["plurality"])
    quart = quantile_columns(q, ["plurality"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    fences = quart.select("plurality", "q1", "median", "q3",
                          (F.col("q3") - F.col("q1")).alias("iqr"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = F.col("weight_pounds")
    joined = clean.select("plurality", "weight_pounds").join(fences, "plurality")
    return joined.groupBy("plurality", "q1", "median", "q3").agg(
        F.min(F.when(w >= lo, w)).alias("lower_whisker"),
        F.max(F.when(w <= hi, w)).alias("upper_whisker"),
        F.count_if((w < lo) | (w > hi)).cast("bigint").alias("outliers"))


def births_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and covariance among the numeric birth features."""
    cols = ["weight_pounds", "mother_age", "plurality", "gestation_weeks"]
    clean = _clean(spark, root, *cols).dropna(subset=cols)
    return correlation_matrix(clean, cols)


def births_low_weight_slices(spark: SparkSession, root: str) -> DataFrame:
    """Low-birth-weight rate per slice against the overall rate."""
    features = ["cigarette_use", "alcohol_use", "mother_married", "plurality", "is_male"]
    clean = _clean(spark, root, "weight_pounds", *features).where(F.col("weight_pounds").isNotNull())
    features = ["cigarette_use", "alcohol_use", "mother_married", "plurality", "is_male"]
    return slice_rates(clean, features, F.col("weight_pounds") < 5.5)


def births_weight_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean weight by year and plurality, with a total row (year NULL)."""
    clean = _clean(spark, root, "weight_pounds", "source_year", "plurality").where(
        F.col("weight_pounds").isNotNull())
    w = F.col("weight_pounds")
    return clean.rollup("source_year").agg(
        *[F.avg(F.when(F.col("plurality") == k, w)).alias(f"p{k}") for k in range(1, 6)],
        F.avg(w).alias("all_pluralities"),
        F.count(F.lit(1)).cast("bigint").alias("births"))


def births_state_share(spark: SparkSession, root: str) -> DataFrame:
    """Each state's share of births and mean weight, ranked by births."""
    clean = _clean(spark, root, "state", "weight_pounds")
    total = clean.select(F.count(F.lit(1))).scalar()
    per_state = clean.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("births"),
        F.avg("weight_pounds").alias("mean_weight"))
    # one row per state: the ranking window runs over the small grouped result
    w = Window.orderBy(F.col("births").desc(), F.col("state").asc_nulls_last())
    return per_state.select(
        "state", "births", (F.lit(100.0) * F.col("births") / total).alias("share_pct"),
        "mean_weight", F.rank().over(w).cast("int").alias("rank"))


def births_stratified_sample(spark: SparkSession, root: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """round(fraction x class size) records from each plurality class,
    chosen by a seeded hash order."""
    clean = _clean(spark, root, "plurality").select("record_id", "plurality")
    ranked = hash_positions(clean, order_hash("record_id", seed=seed), by=["plurality"],
                            tie_breakers=["record_id"])
    sizes = clean.groupBy("plurality").agg(F.count(F.lit(1)).alias("__size"))
    joined = ranked.join(sizes, ranked["plurality"].eqNullSafe(sizes["plurality"])).drop(sizes["plurality"])
    keep = F.col("position") < F.round(F.lit(fraction) * F.col("__size"))
    return joined.where(keep).select("record_id", "plurality")


# ----------------------------------------------------------- training set

def training_examples(raw: DataFrame) -> DataFrame:
    """Valid records, each as an observed and a masked example, keyed by the
    SHA-224 of the example's fields and split 3:1 by birth month."""
    valid = raw.where(
        (F.col("source_year") > 2000) & (F.col("weight_pounds") > 0) & (F.col("mother_age") > 0)
        & (F.col("plurality") > 0) & (F.col("gestation_weeks") > 0) & (F.col("source_month") > 0))
    labels = F.array(*[F.lit(x) for x in PLURALITY_LABELS])
    observed = F.struct(
        F.when(F.col("is_male"), F.lit("True")).otherwise(F.lit("False")).alias("is_male"),
        F.try_element_at(labels, F.col("plurality")).alias("plurality"))
    masked = F.struct(
        F.lit("Unknown").alias("is_male"),
        F.when(F.col("plurality") == 1, F.lit(PLURALITY_LABELS[0]))
         .otherwise(F.lit(MULTIPLE_LABEL)).alias("plurality"))
    split = hash_split("source_year", "source_month", buckets=4,
                       ranges={"train": (0, 3), "eval": (3, 4)})
    doubled = valid.select("weight_pounds", "mother_age", "gestation_weeks", split.alias("split"),
                           F.inline(F.array(observed, masked)))
    return doubled.select(
        "weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks",
        row_key("weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks").alias("key"),
        "split")


def write_training_set(spark: SparkSession, examples: DataFrame, folder: str,
                       table: str = "births_examples") -> DataFrame:
    """Headerless CSV folders per split, plus a catalog table of all examples."""
    for split in ("train", "eval"):
        part = examples.where(F.col("split") == split).select(*EXAMPLE_COLUMNS, "key")
        write_csv(part, f"{folder}/{split}", header=False)
    return create_table_as(examples, table, f"{folder}/table")


def births_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, augmented train and eval examples, written as CSV and a table."""
    examples = training_examples(read_table(spark, root, "births"))
    return write_training_set(spark, examples, output_dir(spark, "births_training_set"))


def _examples(spark: SparkSession, root: str) -> DataFrame:
    return training_examples(read_table(spark, root, "births"))


def births_training_shards(spark: SparkSession, root: str, size: int = 512,
                           seed: int = 7) -> DataFrame:
    """Train examples shuffled with a seed into numbered shards of ``size``.

    Positions come from a seeded hash order of key and copy number, so a
    repeated example spreads over many ranges and the shards do not depend on
    how the input is split into files or tasks.
    """
    train = _examples(spark, root).where(F.col("split") == "train").select("key")
    copies = train.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    numbered = copies.select("key", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("copy"))
    ranked = hash_positions(numbered, order_hash("key", "copy", seed=seed), tie_breakers=["key", "copy"])
    shards = ranked.select(
        "key", (F.col("position") / size).cast("bigint").alias("shard"),
        (F.col("position") % size).cast("int").alias("position"))
    folder = output_dir(spark, "births_training_shards")
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (shards.repartition(n_tasks, "shard").write.mode("overwrite")
           .partitionBy("shard").parquet(folder))
    return spark.read.parquet(folder).select("key", F.col("shard").cast("bigint"), "position")


# -------------------------------------------------------- fitted transform

def fit_example_transform(train: DataFrame) -> PipelineModel:
    """Learn means and population deviations on ``train`` and return a
    saveable transform that applies them, with the fixed vocabularies."""
    stats = train.agg(
        F.avg("mother_age").alias("ma_mean"), F.stddev_pop("mother_age").alias("ma_sd"),
        F.avg("gestation_weeks").alias("gw_mean"), F.stddev_pop("gestation_weeks").alias("gw_sd"),
    ).first()

    def lit(x):
        return "CAST(NULL AS DOUBLE)" if x is None else f"CAST('{float(x)!r}' AS DOUBLE)"

    male_vocab = ", ".join(f"'{v}'" for v in IS_MALE_VOCAB)
    plur_vocab = ", ".join(f"'{v}'" for v in PLURALITY_VOCAB)
    statement = f"""
        SELECT key, split, weight_pounds,
               try_divide(mother_age - {lit(stats.ma_mean)}, {lit(stats.ma_sd)}) AS mother_age_scaled,
               try_divide(gestation_weeks - {lit(stats.gw_mean)}, {lit(stats.gw_sd)})
                   AS gestation_weeks_scaled,
               CAST(array_position(array({male_vocab}), is_male) - 1 AS INT) AS is_male_id,
               CAST(coalesce(nullif(array_position(array({plur_vocab}), plurality), 0) - 1,
                             {len(PLURALITY_VOCAB)}) AS INT) AS plurality_id
        FROM __THIS__"""
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def births_fit_transform(spark: SparkSession, root: str) -> DataFrame:
    """Scale and index train and eval examples with statistics of train."""
    examples = _examples(spark, root)
    model = fit_example_transform(examples.where(F.col("split") == "train"))
    path = output_dir(spark, "births_transform")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(examples)


# ---------------------------------------------------------------- model

def weight_model_pipeline() -> Pipeline:
    """Categories one-hot, numbers raw and bucketized, and hashed crosses of
    buckets with each other and with the categories, into a linear model."""
    age_splits = [float("-inf")] + [float(x) for x in range(15, 50, 5)] + [float("inf")]
    gest_splits = [float("-inf")] + [float(x) for x in range(24, 46, 2)] + [float("inf")]
    prep = SQLTransformer(statement="""
        SELECT *, CAST(mother_age AS DOUBLE) AS age_d, CAST(gestation_weeks AS DOUBLE) AS gest_d
        FROM __THIS__""")
    buckets = Bucketizer(splitsArray=[age_splits, gest_splits], inputCols=["age_d", "gest_d"],
                         outputCols=["age_bucket", "gest_bucket"], handleInvalid="keep")
    crosses = SQLTransformer(statement="""
        SELECT *,
               concat_ws('x', CAST(age_bucket AS STRING), CAST(gest_bucket AS STRING)) AS age_gest,
               concat_ws('x', CAST(age_bucket AS STRING), plurality) AS age_plur,
               concat_ws('x', CAST(gest_bucket AS STRING), plurality) AS gest_plur,
               concat_ws('x', CAST(gest_bucket AS STRING), is_male) AS gest_male,
               concat_ws('x', is_male, plurality) AS male_plur
        FROM __THIS__""")
    index = StringIndexer(inputCols=["is_male", "plurality"], outputCols=["is_male_ix", "plurality_ix"],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["is_male_ix", "plurality_ix", "age_bucket", "gest_bucket"],
                           outputCols=["is_male_oh", "plurality_oh", "age_oh", "gest_oh"],
                           handleInvalid="keep")
    hashed = FeatureHasher(inputCols=["age_gest", "age_plur", "gest_plur", "gest_male", "male_plur"],
                           outputCol="crossed", numFeatures=1024)
    assemble = VectorAssembler(
        inputCols=["is_male_oh", "plurality_oh", "age_d", "gest_d", "age_oh", "gest_oh", "crossed"],
        outputCol="features", handleInvalid="keep")
    reg = LinearRegression(featuresCol="features", labelCol="weight_pounds", regParam=0.001,
                           elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[prep, buckets, crosses, index, onehot, hashed, assemble, reg])


def metric_rows(metrics: dict) -> "F.Column":
    """Generator column turning named metric columns into (metric, value) rows."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
        for name, value in metrics.items()]))


def train_weight_model(spark: SparkSession, examples: DataFrame, path: str) -> PipelineModel:
    """Fit the birth-weight model on the train examples and save it."""
    train = examples.where(F.col("split") == "train")
    model = weight_model_pipeline().fit(train)
    model.write().overwrite().save(path)
    return model


def birth_weight_regression(spark: SparkSession, root: str) -> DataFrame:
    """Eval rmse, mae, r2 and the example counts of the birth-weight model."""
    examples = _examples(spark, root)
    path = output_dir(spark, "birth_weight_model")
    model = train_weight_model(spark, examples, path)
    train = examples.where(F.col("split") == "train")
    scored = model.transform(examples.where(F.col("split") == "eval"))
    err = F.col("prediction") - F.col("weight_pounds")
    y = F.col("weight_pounds")
    total_ss = F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(y)
    stats = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.sum(err * err) / total_ss).alias("r2"),
        F.count(F.lit(1)).cast("double").alias("n_eval"))
    n_train = train.select(F.count(F.lit(1)).cast("double")).scalar()
    return stats.select(metric_rows({"rmse": F.col("rmse"), "mae": F.col("mae"), "r2": F.col("r2"),
                                     "n_train": n_train, "n_eval": F.col("n_eval")}))


def records_as_examples(clean: DataFrame) -> DataFrame:
    """Clean records with all model inputs present, in example form."""
    labels = F.array(*[F.lit(x) for x in PLURALITY_LABELS])
    usable = clean.where(F.col("is_male").isNotNull() & F.col("plurality").isNotNull()
                         & F.col("mother_age").isNotNull() & F.col("gestation_weeks").isNotNull())
    return usable.select(
        "record_id",
        F.when(F.col("is_male"), F.lit("True")).otherwise(F.lit("False")).alias("is_male"),
        "mother_age",
        F.try_element_at(labels, F.col("plurality")).alias("plurality"),
        "gestation_weeks")


def score_records(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """record_id and predicted weight in pounds, one row per usable record."""
    scored = model.transform(records_as_examples(clean))
    return scored.select("record_id", F.col("prediction").cast("double").alias("predicted_weight_pounds"))


PREDICTION_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("predicted_weight_pounds", T.DoubleType()),
])


def birth_weight_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score clean records with the saved birth-weight model (trained first
    when none is saved) and write the predictions as JSON lines."""
    path = output_dir(spark, "birth_weight_model")
    if path_exists(spark, path):
        model = PipelineModel.load(path)
    else:
        model = train_weight_model(spark, _examples(spark, root), path)
    needed = ["is_male", "plurality", "mother_age", "gestation_weeks"]
    preds = score_records(model, _clean(spark, root, *needed))
    out = output_dir(spark, "birth_weight_predictions")
    write_json(preds, out)
    return spark.read.schema(PREDICTION_SCHEMA).json(out)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what some of the jobs above return; tests compare them.

CLEAN_BIRTHS = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn FROM births)
  WHERE rn = 1)
SELECT record_id, source_year, source_month, upper(trim(state)) AS state,
       CASE WHEN weight_pounds <> 99.99 AND weight_pounds > 0 THEN weight_pounds END AS weight_pounds,
       is_male,
       CASE WHEN mother_age > 0 THEN mother_age END AS mother_age,
       plurality,
       CASE WHEN gestation_weeks <> 99 AND gestation_weeks > 0 THEN gestation_weeks END AS gestation_weeks,
       nullif(lower(trim(mother_race)), '') AS mother_race,
       mother_married, cigarette_use, alcohol_use, loaded_at, remarks
FROM latest
"""

BIRTH_COUNTS_BY_FIELD_VALUE = """
WITH v AS (SELECT * FROM births WHERE source_year > 2000 AND weight_pounds > 0)
SELECT 'is_male' AS field, CAST(is_male AS VARCHAR) AS value, count(*) AS num_babies,
       avg(weight_pounds) AS avg_wt FROM v GROUP BY 2
UNION ALL SELECT 'mother_age', CAST(mother_age AS VARCHAR), count(*), avg(weight_pounds) FROM v GROUP BY 2
UNION ALL SELECT 'plurality', CAST(plurality AS VARCHAR), count(*), avg(weight_pounds) FROM v GROUP BY 2
UNION ALL SELECT 'gestation_weeks', CAST(gestation_weeks AS VARCHAR), count(*), avg(weight_pounds)
          FROM v GROUP BY 2
"""

BIRTH_WEIGHT_GESTATION_BINS = f"""
WITH c AS ({CLEAN_BIRTHS})
SELECT plurality, CAST(floor(weight_pounds) AS INTEGER) AS weight_bin,
       CAST(18 + 2 * floor((gestation_weeks - 18) / 2.0) AS INTEGER) AS gestation_bin,
       count(*) AS births
FROM c
WHERE weight_pounds IS NOT NULL AND gestation_weeks IS NOT NULL AND plurality IS NOT NULL
GROUP BY 1, 2, 3
"""

BIRTH_SHARE_BY_STATE = f"""
WITH c AS ({CLEAN_BIRTHS}),
s AS (SELECT state, count(*) AS births, avg(weight_pounds) AS mean_weight FROM c GROUP BY state)
SELECT state, births, 100.0 * births / (SELECT count(*) FROM c) AS share_pct, mean_weight,
       CAST(rank() OVER (ORDER BY births DESC, state ASC NULLS LAST) AS INTEGER) AS rank
FROM s
"""

BIRTH_WEIGHT_BY_YEAR_AND_PLURALITY = f"""
WITH c AS ({CLEAN_BIRTHS})
SELECT source_year,
       avg(CASE WHEN plurality = 1 THEN weight_pounds END) AS p1,
       avg(CASE WHEN plurality = 2 THEN weight_pounds END) AS p2,
       avg(CASE WHEN plurality = 3 THEN weight_pounds END) AS p3,
       avg(CASE WHEN plurality = 4 THEN weight_pounds END) AS p4,
       avg(CASE WHEN plurality = 5 THEN weight_pounds END) AS p5,
       avg(weight_pounds) AS all_pluralities, count(*) AS births
FROM c WHERE weight_pounds IS NOT NULL
GROUP BY ROLLUP (source_year)
"""

BIRTH_WEIGHT_QUARTILES_BY_STATE = f"""
WITH c AS ({CLEAN_BIRTHS})
SELECT state, count(*) AS births, quantile_cont(weight_pounds, 0.25) AS q1,
       quantile_cont(weight_pounds, 0.5) AS median, quantile_cont(weight_pounds, 0.75) AS q3
FROM c WHERE weight_pounds IS NOT NULL AND state IS NOT NULL
GROUP BY state
"""

BIRTH_WEIGHT_BOX_STATS = f"""
WITH c AS (SELECT * FROM ({CLEAN_BIRTHS}) WHERE weight_pounds IS NOT NULL AND plurality IS NOT NULL),
q AS (SELECT plurality, quantile_cont(weight_pounds, 0.25) AS q1, quantile_cont(weight_pounds, 0.5) AS median,
             quantile_cont(weight_pounds, 0.75) AS q3 FROM c GROUP BY plurality)
SELECT q.plurality, q1, median, q3,
       min(CASE WHEN weight_pounds >= q1 - 1.5 * (q3 - q1) THEN weight_pounds END) AS lower_whisker,
       max(CASE WHEN weight_pounds <= q3 + 1.5 * (q3 - q1) THEN weight_pounds END) AS upper_whisker,
       count(*) FILTER (WHERE weight_pounds < q1 - 1.5 * (q3 - q1)
                           OR weight_pounds > q3 + 1.5 * (q3 - q1)) AS outliers
FROM c JOIN q USING (plurality)
GROUP BY q.plurality, q1, median, q3
"""

LOW_WEIGHT_RATE_BY_SLICE = f"""
WITH c AS (SELECT *, CASE WHEN weight_pounds < 5.5 THEN 1.0 ELSE 0.0 END AS low
           FROM ({CLEAN_BIRTHS}) WHERE weight_pounds IS NOT NULL),
o AS (SELECT avg(low) AS overall FROM c),
s AS (
  SELECT 'cigarette_use' AS feature, CAST(cigarette_use AS VARCHAR) AS value, count(*) AS births,
         avg(low) AS low_rate FROM c GROUP BY 2
  UNION ALL SELECT 'alcohol_use', CAST(alcohol_use AS VARCHAR), count(*), avg(low) FROM c GROUP BY 2
  UNION ALL SELECT 'mother_married', CAST(mother_married AS VARCHAR), count(*), avg(low) FROM c GROUP BY 2
  UNION ALL SELECT 'plurality', CAST(plurality AS VARCHAR), count(*), avg(low) FROM c GROUP BY 2
  UNION ALL SELECT 'is_male', CAST(is_male AS VARCHAR), count(*), avg(low) FROM c GROUP BY 2)
SELECT feature, value, births, low_rate, overall AS overall_rate,
       CASE WHEN overall <> 0 THEN low_rate / overall END AS lift
FROM s, o
"""

_FEATURES = ["weight_pounds", "mother_age", "plurality", "gestation_weeks"]
FEATURE_CORRELATIONS = f"""
WITH c AS ({CLEAN_BIRTHS}),
f AS (SELECT * FROM c WHERE {" AND ".join(f"{x} IS NOT NULL" for x in _FEATURES)})
""" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) AS corr, "
    f"covar_samp(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) AS covariance FROM f"
    for x in _FEATURES for y in _FEATURES)
