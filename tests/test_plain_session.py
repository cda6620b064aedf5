"""Jobs in a session that sets nothing of its own."""

from __future__ import annotations

from fieldwork.plans.taxi import taxi_rides_by_hour
from fieldwork.session import prepare


def test_jobs_run_without_a_session_time_zone(spark, small):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.session.timeZone")
    prepare(plain)
    assert plain.conf.get("spark.sql.session.timeZone") == "UTC"
    assert taxi_rides_by_hour(plain, small).count() > 0
