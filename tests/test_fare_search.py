"""The random search for a fare model, on made-up rides."""

from __future__ import annotations

import itertools
import threading

from fieldwork.plans import taxi


def test_trials_run_side_by_side_and_are_all_judged(spark, scratch, monkeypatch):
    rides = [(f"k{i}", 4.0 + i % 17, f"2012-03-{1 + i % 28:02d} {i % 24:02d}:10:00 UTC", -74.0 + i % 7 / 100, 40.7, -73.9, 40.7 + i % 5 / 100, 1.0)
             for i in range(200)]
    spark.createDataFrame(rides, "key string, fare_amount double, pickup_datetime string, pickup_longitude double, pickup_latitude double, "
                                 "dropoff_longitude double, dropoff_latitude double, passenger_count double").write.parquet(f"{scratch}/taxi_trips.parquet")
    build, calls, both = taxi.fare_pipeline, itertools.count(), threading.Barrier(2, timeout=60)

    def once_both_have_begun(params):
        if next(calls) < 2:
            both.wait()
        return build(params)

    monkeypatch.setattr(taxi, "fare_pipeline", once_both_have_begun)
    rows = {r.trial: r for r in taxi.taxi_fare_model_tuning(spark, scratch, trials=2).collect()}
    assert sorted(rows) == [0, 1, 2] and {rows[1]["rank"], rows[2]["rank"]} == {1, 2}
    assert rows[0].valid_rmse == min(rows[1].valid_rmse, rows[2].valid_rmse) and rows[0].test_rmse > 0
