"""Taxi fare jobs: cleaning rules and rejects, the keyed train/valid/test
split with time features, trip geometry, rule baselines, hourly summary and a
random hyperparameter search for a fare model.
"""

from __future__ import annotations

import math
import random
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash_split
from fieldwork.session import output_dir
from fieldwork.sources.files import write_csv, write_json
from fieldwork.sources.tables import read_table

# Bounding box of valid rides (degrees) and the grid laid over it.
LON_LO, LON_HI = -78.0, -70.0
LAT_LO, LAT_HI = 37.0, 45.0
GRID = 16
MIN_FARE = 2.5
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_trips")


def pickup_ts(col: str = "pickup_datetime") -> Column:
    return F.try_to_timestamp(F.col(col), F.lit(TIME_FORMAT))


def _in_area() -> Column:
    lon_ok = [F.col(c).between(LON_LO, LON_HI) for c in COORDS if "longitude" in c]
    lat_ok = [F.col(c).between(LAT_LO, LAT_HI) for c in COORDS if "latitude" in c]
    cond = lon_ok[0]
    for c in lon_ok[1:] + lat_ok:
        cond = cond & c
    return cond


def _any_null() -> Column:
    cond = F.col(COORDS[0]).isNull()
    for c in COORDS[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def rejection_reason() -> Column:
    """The first cleaning rule a ride breaks, NULL for a valid ride."""
    return (F.when(pickup_ts().isNull(), F.lit("unparseable_time"))
             .when(~F.coalesce(F.col("fare_amount") >= MIN_FARE, F.lit(False)), F.lit("fare_below_minimum"))
             .when(~F.coalesce(F.col("passenger_count") > 0, F.lit(False)), F.lit("no_passengers"))
             .when(_any_null(), F.lit("missing_coordinate"))
             .when(~_in_area(), F.lit("outside_area")))


def training_rides(trips: DataFrame) -> DataFrame:
    """Valid rides with pickup time, weekday name, hour and a 70/15/15 split by key."""
    valid = trips.where(rejection_reason().isNull())
    ts = pickup_ts()
    split = hash_split("key", buckets=20, ranges={"train": (0, 14), "valid": (14, 17), "test": (17, 20)})
    return valid.select(
        "key", "fare_amount", ts.alias("pickup_ts"), F.date_format(ts, "EEE").alias("dayofweek"),
        F.hour(ts).cast("int").alias("hourofday"), *COORDS, "passenger_count", split.alias("split"))


def taxi_fare_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Clean rides as fare examples, each split written as sharded CSV."""
    rides = training_rides(_trips(spark, root))
    folder = output_dir(spark, "taxi_fare_training_set")
    for split in ("train", "valid", "test"):
        write_csv(rides.where(F.col("split") == split).drop("split"), f"{folder}/{split}", header=False)
    return rides


def taxi_invalid_rides(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rides with the first cleaning rule each breaks."""
    trips = _trips(spark, root)
    return trips.select("key", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def trip_features(rides: DataFrame) -> DataFrame:
    """Scaled coordinates, straight-line distance in degrees, 16 x 16 grid
    cells of pickup and dropoff and their cross."""
    def scaled(c, lo, hi):
        return (F.col(c) - lo) / (hi - lo)

    plon = scaled("pickup_longitude", LON_LO, LON_HI)
    plat = scaled("pickup_latitude", LAT_LO, LAT_HI)
    dlon = scaled("dropoff_longitude", LON_LO, LON_HI)
    dlat = scaled("dropoff_latitude", LAT_LO, LAT_HI)

    def cell(lat, lon):
        raw = F.floor(GRID * lat) * GRID + F.floor(GRID * lon)
        return F.least(F.greatest(raw, F.lit(0)), F.lit(GRID * GRID - 1)).cast("int")

    dist = F.sqrt(F.pow(F.col("dropoff_longitude") - F.col("pickup_longitude"), 2)
                  + F.pow(F.col("dropoff_latitude") - F.col("pickup_latitude"), 2))
    out = rides.select(
        "key", plon.alias("pickup_lon_scaled"), plat.alias("pickup_lat_scaled"),
        dlon.alias("dropoff_lon_scaled"), dlat.alias("dropoff_lat_scaled"), dist.alias("euclidean"),
        cell(plat, plon).alias("pickup_cell"), cell(dlat, dlon).alias("dropoff_cell"))
    return out.withColumn("cross", (F.col("pickup_cell") * (GRID * GRID) + F.col("dropoff_cell")).cast("int"))


def taxi_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Trip geometry features of every clean ride."""
    return trip_features(training_rides(_trips(spark, root)))


def _examples(spark: SparkSession, root: str) -> DataFrame:
    rides = training_rides(_trips(spark, root))
    return rides.join(trip_features(rides), "key")


def taxi_fare_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the train-mean fare and of a fare-per-degree rule on the
    valid and test splits."""
    ex = _examples(spark, root)
    train = ex.where(F.col("split") == "train")
    mean_fare = train.select(F.avg("fare_amount")).scalar()
    per_degree = train.select(F.sum("fare_amount") / F.sum("euclidean")).scalar()
    held = ex.where(F.col("split").isin("valid", "test"))
    rules = F.array(F.struct(F.lit("mean").alias("rule"), mean_fare.alias("pred")),
                    F.struct(F.lit("per_degree").alias("rule"), (F.col("euclidean") * per_degree).alias("pred")))
    long = held.select("split", "fare_amount", F.inline(rules))
    return long.groupBy("rule", "split").agg(
        F.sqrt(F.avg(F.pow(F.col("pred") - F.col("fare_amount"), 2))).alias("rmse"),
        F.count(F.lit(1)).cast("bigint").alias("n"))


def taxi_rides_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rides, mean fare, mean passengers and share per weekday and hour."""
    rides = training_rides(_trips(spark, root))
    total = rides.select(F.count(F.lit(1))).scalar()
    return rides.groupBy("dayofweek", "hourofday").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("passenger_count").alias("mean_passengers"),
    ).withColumn("share_pct", F.lit(100.0) * F.col("rides") / total)


# Search space of the fare model: (kind, low, high[, step]) or ("choice", options).
FARE_SPACE = {
    "regParam": ("log", 1e-4, 1.0),
    "elasticNetParam": ("uniform", 0.0, 1.0),
    "nbuckets": ("step", 4, 16, 4),
    "loss": ("choice", ["squaredError", "huber"]),
}
TRIALS_AT_ONCE = 4


def _draw(rng: random.Random, spec: tuple):
    kind = spec[0]
    if kind == "uniform":
        return rng.uniform(spec[1], spec[2])
    if kind == "log":
        return math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
    if kind == "step":
        return rng.randrange(spec[1], spec[2] + 1, spec[3])
    return rng.choice(spec[1])


def fare_pipeline(params: dict) -> Pipeline:
    """Distance and scaled points, weekday and hour one-hot, and a hashed
    cross of pickup and dropoff cells at ``nbuckets`` resolution."""
    from pyspark.ml.feature import SQLTransformer

    nb = int(params["nbuckets"])
    cells = SQLTransformer(statement=f"""
        SELECT *,
          concat_ws('_', CAST(floor(pickup_lat_scaled * {nb}) AS STRING),
                         CAST(floor(pickup_lon_scaled * {nb}) AS STRING)) AS p_cell,
          concat_ws('_', CAST(floor(dropoff_lat_scaled * {nb}) AS STRING),
                         CAST(floor(dropoff_lon_scaled * {nb}) AS STRING)) AS d_cell,
          concat_ws('x', CAST(floor(pickup_lat_scaled * {nb}) AS STRING),
                         CAST(floor(pickup_lon_scaled * {nb}) AS STRING),
                         CAST(floor(dropoff_lat_scaled * {nb}) AS STRING),
                         CAST(floor(dropoff_lon_scaled * {nb}) AS STRING)) AS pd_cross,
          CAST(hourofday AS STRING) AS hour_s
        FROM __THIS__""")
    index = StringIndexer(inputCols=["dayofweek", "hour_s"], outputCols=["dow_ix", "hour_ix"],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["dow_ix", "hour_ix"], outputCols=["dow_oh", "hour_oh"],
                           handleInvalid="keep")
    hashed = FeatureHasher(inputCols=["p_cell", "d_cell", "pd_cross"], outputCol="cells", numFeatures=4096)
    assemble = VectorAssembler(inputCols=["euclidean", "pickup_lon_scaled", "pickup_lat_scaled",
                                          "dropoff_lon_scaled", "dropoff_lat_scaled", "passenger_count",
                                          "dow_oh", "hour_oh", "cells"], outputCol="features")
    reg = LinearRegression(labelCol="fare_amount", featuresCol="features", maxIter=50,
                           regParam=float(params["regParam"]),
                           elasticNetParam=float(params["elasticNetParam"]) if params["loss"] == "squaredError"
                           else 0.0, loss=params["loss"], solver="l-bfgs")
    return Pipeline(stages=[cells, index, onehot, hashed, assemble, reg])


def _rmse(model: PipelineModel, df: DataFrame) -> float:
    pred = model.transform(df)
    return float(pred.select(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("fare_amount"), 2)))).first()[0])


def taxi_fare_model_tuning(spark: SparkSession, root: str, trials: int = 10, seed: int = 13) -> DataFrame:
    """Ten random trials of the fare model scored on valid; the best is
    refitted on train, saved and scored on test (trial 0).

    Every step of a fit starts a task for each partition, so the examples are held
    in as many partitions as tasks can run at once, and trials run side by side."""
    ex = _examples(spark, root).coalesce(spark.sparkContext.defaultParallelism).persist()
    train, valid, test = (ex.where(F.col("split") == s) for s in ("train", "valid", "test"))
    ex.count()
    rng = random.Random(seed)
    drawn = [{k: _draw(rng, v) for k, v in FARE_SPACE.items()} for _ in range(trials)]
    results = []
    best = None
    with ThreadPool(TRIALS_AT_ONCE) as pool:
        scores = pool.map(inheritable_thread_target(spark)(lambda p: _rmse(fare_pipeline(p).fit(train), valid)), drawn)
    for t, (params, score) in enumerate(zip(drawn, scores), 1):
        text = {k: repr(v) if isinstance(v, float) else str(v) for k, v in params.items()}
        results.append((t, text, score, None))
        if best is None or score < best[1]:
            best = (params, score, text)
    final = fare_pipeline(best[0]).fit(train)
    folder = output_dir(spark, "taxi_fare_model_tuning")
    final.write().overwrite().save(f"{folder}/best_model")
    results.append((0, best[2], best[1], _rmse(final, test)))
    ex.unpersist()
    schema = "trial int, params map<string,string>, valid_rmse double, test_rmse double"
    write_json(spark.createDataFrame(results, schema), f"{folder}/trials")
    log = spark.read.schema(schema).json(f"{folder}/trials")
    order = Window.partitionBy((F.col("trial") > 0).alias("g")).orderBy("valid_rmse", "trial")
    return log.select("trial", "params", "valid_rmse", "test_rmse",
                      F.when(F.col("trial") > 0, F.row_number().over(order)).cast("int").alias("rank"))


# ------------------------------------------------------------ reference SQL
# DuckDB statement over the raw table that states what a job returns.

REJECTED_RIDES = """
SELECT key, reason FROM (
  SELECT key, CASE
    WHEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') IS NULL THEN 'unparseable_time'
    WHEN NOT coalesce(fare_amount >= 2.5, false) THEN 'fare_below_minimum'
    WHEN NOT coalesce(passenger_count > 0, false) THEN 'no_passengers'
    WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL
         OR dropoff_latitude IS NULL THEN 'missing_coordinate'
    WHEN NOT (pickup_longitude BETWEEN -78 AND -70 AND dropoff_longitude BETWEEN -78 AND -70
              AND pickup_latitude BETWEEN 37 AND 45 AND dropoff_latitude BETWEEN 37 AND 45)
         THEN 'outside_area'
  END AS reason FROM taxi_trips)
WHERE reason IS NOT NULL
"""


def taxi_trip_pca(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Leading principal components of the standardised trip features, with
    each component's sign fixed so its largest loading is positive."""
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler as Assembler
    from pyspark.ml.functions import vector_to_array

    feats = trip_features(training_rides(_trips(spark, root)))
    cols = ["pickup_lon_scaled", "pickup_lat_scaled", "dropoff_lon_scaled", "dropoff_lat_scaled", "euclidean"]
    assembled = Assembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="std", withMean=True, withStd=True).fit(assembled) \
        .transform(assembled)
    model = PCA(k=k, inputCol="std", outputCol="pcs").fit(scaled)
    pc = model.pc.toArray()
    signs = [1.0 if abs(pc[:, j].max()) >= abs(pc[:, j].min()) else -1.0 for j in range(k)]
    arr = vector_to_array("pcs")
    return model.transform(scaled).select(
        "key", *[(arr[j] * signs[j]).alias(f"pc{j + 1}") for j in range(k)])

RIDES_BY_HOUR = f"""
WITH bad AS ({REJECTED_RIDES}),
t AS (SELECT try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') AS ts, fare_amount, passenger_count
      FROM taxi_trips r WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.key = r.key))
SELECT strftime(ts, '%a') AS dayofweek, CAST(hour(ts) AS INTEGER) AS hourofday, count(*) AS rides,
       avg(fare_amount) AS mean_fare, avg(passenger_count) AS mean_passengers,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM t GROUP BY 1, 2
"""
