"""Declared schemas of the raw tables and the reader that applies them.

Reading with a declared schema keeps job output schemas stable and lets Spark
skip schema inference; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldwork.session import prepare

_DIM = T.ArrayType(T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("value", T.StringType()),
]))

_HIT = T.StructType([
    T.StructField("hit_number", T.IntegerType()),
    T.StructField("hit_type", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("custom_dimensions", _DIM),
])

SCHEMAS: dict[str, T.StructType] = {
    "births": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("source_year", T.IntegerType()),
        T.StructField("source_month", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("weight_pounds", T.DoubleType()),
        T.StructField("is_male", T.BooleanType()),
        T.StructField("mother_age", T.IntegerType()),
        T.StructField("plurality", T.IntegerType()),
        T.StructField("gestation_weeks", T.IntegerType()),
        T.StructField("mother_race", T.StringType()),
        T.StructField("mother_married", T.BooleanType()),
        T.StructField("cigarette_use", T.BooleanType()),
        T.StructField("alcohol_use", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]),
    "birth_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("format", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "articles": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("published_on", T.DateType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("body", T.StringType()),
    ]),
    "web_sessions": T.StructType([
        T.StructField("visit_id", T.LongType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_start", T.TimestampType()),
        T.StructField("hits", T.ArrayType(_HIT)),
    ]),
    "article_ratings": T.StructType([
        T.StructField("visitor_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "taxi_trips": T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
    ]),
    "credit_applications": T.StructType([
        T.StructField("sk_id_curr", T.LongType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("name_contract_type", T.StringType()),
        T.StructField("code_gender", T.StringType()),
        T.StructField("flag_own_car", T.StringType()),
        T.StructField("cnt_children", T.IntegerType()),
        T.StructField("amt_income_total", T.DoubleType()),
        T.StructField("amt_credit", T.DoubleType()),
        T.StructField("amt_annuity", T.DoubleType()),
        T.StructField("days_birth", T.IntegerType()),
        T.StructField("days_employed", T.IntegerType()),
        T.StructField("occupation_type", T.StringType()),
        T.StructField("organization_type", T.StringType()),
        T.StructField("ext_source_1", T.DoubleType()),
        T.StructField("ext_source_2", T.DoubleType()),
        T.StructField("ext_source_3", T.DoubleType()),
    ]),
    "retail_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("retailer", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "headlines": T.StructType([
        T.StructField("headline_id", T.LongType()),
        T.StructField("headline", T.StringType()),
        T.StructField("article_link", T.StringType()),
        T.StructField("is_sarcastic", T.IntegerType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Tables with a declared schema are read with it; the wide page-traffic
    table, whose day columns vary with the extract, keeps the file schema.
    """
    prepare(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(rows: DataFrame, key: str, least: int = 10_000) -> DataFrame:
    """``rows`` dealt by ``key`` over as many tasks as can run at once, with
    ``least`` rows or more for each; fewer rows than two such tasks stay as they are.

    A table stored in a few large row groups is read by as few tasks, and all
    that follows up to the next shuffle runs in them too. Models that go over the
    rows many times, or score many variants of each, should start from here.
    """
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // least)
    return rows.repartition(tasks, key) if tasks > 1 else rows
