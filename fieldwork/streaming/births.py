"""Birth scoring messages as a Structured Streaming job.

Messages arrive as JSON or ten-field CSV payloads. Each micro-batch is parsed
with JVM-side functions, rejected messages go to a quarantine table, and the
accepted ones are scored with the saved birth-weight model, grouped by 20 s
event-time window and key shard so each scoring task gets a compact batch.

Exactly-once output: ``foreachBatch`` may run a batch again after a failure,
and a message may be delivered twice. Before appending, a batch drops the
messages already present in the target's event-date partitions it touches
(partition pruning keeps that lookup to the days in the batch), so replays
and redeliveries leave one row per message. The checkpoint keeps the source
position across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fieldwork.plans.births import IS_MALE_VOCAB, POUNDS_TO_KG
from fieldwork.sources.files import path_exists
from fieldwork.streaming.windows import whole_windows

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("format", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FIELDS = ["source_id", "source_timestamp", "mother_age", "plurality", "gestation_weeks", "is_male",
          "mother_race", "mother_married", "cigarette_use", "alcohol_use"]
REQUIRED = ["mother_age", "gestation_weeks", "is_male", "plurality"]

_JSON_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS]
                            + [T.StructField("_corrupt", T.StringType())])

SCORED_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source_timestamp", T.TimestampType()),
    T.StructField("mother_age", T.DoubleType()),
    T.StructField("plurality", T.StringType()),
    T.StructField("gestation_weeks", T.LongType()),
    T.StructField("is_male", T.StringType()),
    T.StructField("mother_race", T.StringType()),
    T.StructField("mother_married", T.BooleanType()),
    T.StructField("cigarette_use", T.BooleanType()),
    T.StructField("alcohol_use", T.BooleanType()),
    T.StructField("estimated_weight_kg", T.DoubleType()),
])
SCORED_COLUMNS = [f.name for f in SCORED_SCHEMA.fields]
STORED_SCHEMA = T.StructType([*SCORED_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def read_message_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet message files as a stream with a declared schema, oldest first."""
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(folder))


def _bool(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed fields of every message plus ``reject_reason`` (NULL when
    accepted): malformed JSON, a CSV field count other than ten, or a missing
    or empty required field."""
    js = F.from_json(F.col("payload"), _JSON_SCHEMA,
                     {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parts = F.split(F.col("payload"), ",", -1)
    is_json = F.lower(F.col("format")) == "json"
    raw = messages.select(
        "message_id", "published_at", "format", "payload",
        F.when(is_json, js).alias("j"), F.when(~is_json, parts).alias("c"))

    def field(i: int, name: str) -> Column:
        return F.when(is_json, F.col(f"j.{name}")).otherwise(F.try_element_at(F.col("c"), F.lit(i + 1)))

    fields = {name: field(i, name) for i, name in enumerate(FIELDS)}
    bad_json = is_json & (F.col("j").isNull() | F.col("j._corrupt").isNotNull())
    bad_csv = ~is_json & (F.size("c") != len(FIELDS))
    missing = None
    for name in REQUIRED:
        gap = F.coalesce(F.trim(fields[name]), F.lit("")) == ""
        missing = gap if missing is None else missing | gap
    reason = (F.when(bad_json, F.lit("malformed_json")).when(bad_csv, F.lit("csv_field_count"))
               .when(missing, F.lit("missing_required_field")))
    return raw.select(
        "message_id", "published_at", "format", "payload", reason.alias("reject_reason"),
        F.coalesce(F.trim(fields["source_id"]).try_cast("bigint"), F.col("message_id")).alias("source_id"),
        F.trim(fields["source_timestamp"]).try_cast("timestamp").alias("source_timestamp"),
        F.trim(fields["mother_age"]).try_cast("double").alias("mother_age"),
        F.trim(fields["plurality"]).alias("plurality"),
        F.trim(fields["gestation_weeks"]).try_cast("bigint").alias("gestation_weeks"),
        F.trim(fields["is_male"]).alias("is_male"),
        fields["mother_race"].alias("mother_race"),
        _bool(fields["mother_married"]).alias("mother_married"),
        _bool(fields["cigarette_use"]).alias("cigarette_use"),
        _bool(fields["alcohol_use"]).alias("alcohol_use"))


def _as_trained(text: Column) -> Column:
    """The text in the spelling that the model was trained on, whatever its case."""
    known = [F.when(F.lower(text) == v.lower(), F.lit(v)) for v in IS_MALE_VOCAB]
    return F.coalesce(*known, text)


def score_messages(model: PipelineModel, accepted: DataFrame, shards: int | None = None) -> DataFrame:
    """Scored rows: predicted pounds converted to kg and rounded to 2 places,
    NULL when the prediction is negative. Rows are grouped by 20 s window and
    key shard before the model runs, so each task scores whole groups; by
    default there are as many shards as shuffle partitions. Messages without a
    readable time form a group of their own."""
    shards = shards or int(accepted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (accepted
               .withColumn("__window", F.floor(F.unix_seconds("source_timestamp") / 20))
               .withColumn("__shard", F.pmod(F.xxhash64("source_id"), F.lit(shards)))
               .repartition(shards, "__window", "__shard"))
    features = grouped.withColumn("is_male_f", F.col("is_male")).withColumn("is_male", _as_trained(F.col("is_male"))) \
        .withColumn("mother_age_f", F.col("mother_age")) \
        .withColumn("mother_age", F.col("mother_age").cast("int")) \
        .withColumn("gestation_f", F.col("gestation_weeks")) \
        .withColumn("gestation_weeks", F.col("gestation_weeks").cast("int"))
    scored = model.transform(features)
    kg = F.when(F.col("prediction") >= 0, F.round(F.col("prediction") * POUNDS_TO_KG, 2))
    return scored.select(
        "source_id", "source_timestamp", F.col("mother_age_f").alias("mother_age"), "plurality",
        F.col("gestation_f").alias("gestation_weeks"), F.col("is_male_f").alias("is_male"), "mother_race", "mother_married",
        "cigarette_use", "alcohol_use", kg.cast("double").alias("estimated_weight_kg"))


def _append_new(spark: SparkSession, rows: DataFrame, target: str, key: str, date_col: str) -> None:
    """Append rows whose key is not yet in the target's touched date partitions."""
    rows = rows.dropDuplicates([key]).withColumn(date_col, F.to_date("source_timestamp"))
    if path_exists(spark, target):
        dates = [r[0] for r in rows.select(date_col).distinct().collect()]
        touched = F.col(date_col).isin([d for d in dates if d is not None]) | F.col(date_col).isNull()
        rows = rows.join(spark.read.schema(STORED_SCHEMA).parquet(target).where(touched).select(key), key, "left_anti")
    rows.write.mode("append").partitionBy(date_col).parquet(target)


def _run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run the stream over every file present now.

    Each micro-batch opens and commits every partition of the state, however
    little it holds, so the stream gets one partition for each task that can run
    at once. A stream that goes on from a checkpoint keeps its partitions."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:  # the stream takes its own copy of the settings as it starts
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()


def scoring_batch(model_path: str, target: str, quarantine: str, shards: int | None = None):
    """The ``foreachBatch`` function of the scoring stream.

    Rejects are partitioned by batch, so a replayed batch replaces its own."""
    model = PipelineModel.load(model_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_messages(batch).persist()
        rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
            "message_id", "published_at", "format", "payload", "reject_reason",
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        (rejected.dropDuplicates(["message_id", "reject_reason"])
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(quarantine))
        accepted = parsed.where(F.col("reject_reason").isNull())
        scored = score_messages(model, accepted, shards).persist()
        _append_new(spark, scored, target, "source_id", "event_date")
        scored.unpersist()
        parsed.unpersist()

    return run


def run_scoring_stream(spark: SparkSession, source: str, model_path: str, target: str,
                       quarantine: str, checkpoint: str, shards: int | None = None,
                       window_seconds: int | None = None) -> DataFrame:
    """Process every message file present now (``availableNow``), append
    predictions to ``target`` and rejects to ``quarantine``, and return the
    typed target table. Running it again continues from the checkpoint.

    With ``window_seconds`` the messages of a window are scored together, even
    if they arrive in several micro-batches; the latest window then waits for
    a later message."""
    messages = read_message_stream(spark, source)
    if window_seconds:
        messages = whole_windows(messages, window_seconds, shards or spark.sparkContext.defaultParallelism).drop("window_start", "shard")
    _run_available(spark, messages.writeStream
                   .foreachBatch(scoring_batch(model_path, target, quarantine, shards))
                   .option("checkpointLocation", checkpoint))
    return read_scored(spark, target)


def read_scored(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(target) \
        .select(*SCORED_COLUMNS)


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("mean_gestation_weeks", T.DoubleType()),
])


def window_counts(messages: DataFrame, size: str = "20 seconds", lateness: str = "10 seconds") -> DataFrame:
    """Accepted, deduplicated messages per event-time window, with a
    watermark: a window is emitted once, after the watermark passes its end.

    The watermark is taken on all parsed messages (rejected ones too, as they
    still carry event time), then rejects are dropped and copies removed
    within the watermark."""
    parsed = parse_messages(messages).where(F.col("source_timestamp").isNotNull())
    timed = parsed.withWatermark("source_timestamp", lateness)
    # one predicate that names the event time: the optimizer pushes filters
    # that do not below the watermark, and rejects must still move it
    keep = F.when(F.col("source_timestamp").isNotNull(), F.col("reject_reason").isNull()).otherwise(False)
    accepted = timed.where(keep).dropDuplicatesWithinWatermark(["source_id"])
    counts = accepted.groupBy(F.window("source_timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg("gestation_weeks").alias("mean_gestation_weeks"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.col("n_messages").cast("bigint"), "mean_gestation_weeks")


def run_window_counts(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Run the windowed count over every message file present now, appending
    finished windows to Parquet at ``target``, and return the table."""
    _run_available(spark, window_counts(read_message_stream(spark, source)).writeStream
                   .outputMode("append").format("parquet")
                   .option("path", target).option("checkpointLocation", checkpoint))
    return spark.read.schema(WINDOW_SCHEMA).parquet(target)
