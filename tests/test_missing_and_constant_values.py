"""Missing fares and constant columns, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.operators.profiling import correlation_matrix, pearson
from fieldwork.plans import taxi
from fieldwork.sources.tables import read_table


def test_rides_without_fare_or_passengers_are_rejected(spark, small):
    rides = taxi.training_rides(read_table(spark, small, "taxi_trips"))
    assert not rides.isEmpty()
    trips = read_table(spark, small, "taxi_trips")
    for column in ("fare_amount", "passenger_count"):
        assert taxi.training_rides(trips.withColumn(column, F.lit(None).cast("double"))).isEmpty()


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 7.9, 5.0)], "a double, b double, c double")
    got = rows.agg(pearson("a", "b"), F.corr("a", "b"), pearson("a", "c")).first()
    assert abs(got[0] - got[1]) < 1e-12 and got[2] is None
    assert correlation_matrix(rows, ["a", "c"]).count() == 4
