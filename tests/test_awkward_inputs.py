"""Jobs on inputs with missing partition values, odd text, ties and large vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldwork.plans import births, credit, sessions
from fieldwork.sources.tables import read_table
from fieldwork.streaming.births import parse_messages, scoring_batch


def test_records_without_a_year_survive_the_next_delivery(spark, small, scratch):
    raw = read_table(spark, small, "births").orderBy("record_id").limit(40)
    raw = raw.withColumn("source_year", F.lit(None).cast(raw.schema["source_year"].dataType))
    n = raw.select("record_id").distinct().count()
    more = raw.withColumn("record_id", F.col("record_id") + 10**9)
    births.load_clean_births(spark, raw, f"{scratch}/clean")
    assert births.load_clean_births(spark, more, f"{scratch}/clean").count() == 2 * n


def test_shards_do_not_depend_on_file_splits(spark, small):
    def shards():
        return sorted(map(tuple, births.births_training_shards(spark, small, size=50).collect()))

    first, old = shards(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert shards() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_equal_scores_are_ordered_by_item(spark, small):
    got = sessions.recommend_articles(spark, small).orderBy("visitor_id", "rank").collect()
    assert got
    for a, b in zip(got, got[1:]):
        if a.visitor_id == b.visitor_id:
            assert a.score > b.score or (a.score == b.score and a.item_id < b.item_id)


def test_many_categories_are_all_encoded(spark):
    n = 10_500
    apps = spark.range(n).select(
        F.col("id").alias("sk_id_curr"), (F.col("id") % 2).cast("int").alias("target"), F.lit(1).alias("days_employed"),
        F.concat(F.lit("kind"), F.col("id")).alias("kind"))
    fitted = credit.fit_credit_features(apps)
    row = fitted.transform(apps.where("sk_id_curr = 10400")).first()
    assert len(fitted.categories["kind"]) == n
    assert row.features["kind_kind10400"] == 1.0 and sum(v for k, v in row.features.items() if k.startswith("kind_")) == 1.0


def test_messages_without_time_are_scored_and_replays_change_nothing(spark, small, scratch):
    # Messages made up for this test: two spellings of one boolean, an unreadable time, a broken payload.
    fields = "{},{},30,Single(1),39,{},1,true,false,false"
    rows = [(1, fields.format(1, "2020-01-01T00:00:00Z", "true")), (2, fields.format(2, "2020-01-01T00:00:00Z", "True")),
            (3, fields.format(3, "soon", "True")), (4, "broken")]
    batch = spark.createDataFrame(rows, "message_id long, payload string").select(
        "message_id", F.current_timestamp().alias("published_at"), F.lit("csv").alias("format"), "payload")
    assert parse_messages(batch).where("reject_reason is null").count() == 3
    model = os.path.join(scratch, "model")
    births.train_weight_model(spark, births._examples(spark, small), model)
    run = scoring_batch(model, f"{scratch}/scored", f"{scratch}/rejects")
    run(batch, 0)
    run(batch, 0)
    scored = {r.source_id: r for r in spark.read.parquet(f"{scratch}/scored").collect()}
    assert spark.read.parquet(f"{scratch}/scored").count() == 3 and spark.read.parquet(f"{scratch}/rejects").count() == 1
    assert scored[1].estimated_weight_kg == scored[2].estimated_weight_kg == scored[3].estimated_weight_kg
    assert scored[1].is_male == "true"
