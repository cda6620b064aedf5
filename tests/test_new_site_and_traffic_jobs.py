"""Recommendations and their backtest, overlapping visits, weekly event trends,
spike alerts, traffic directions and sales per nation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fieldwork.plans import events, sales, sessions, traffic, traffic_direction
from tests.compare import assert_same, duck


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sessions.recommend_articles, sessions.RECOMMENDED_ARTICLES),
    (sessions.overlapping_visits, sessions.OVERLAPPING_VISITS),
    (events.event_weekly_trend, events.WEEKLY_TREND),
], ids=["recommend", "overlaps", "weekly"])
def test_matches_reference_sql(spark, data_dir, extract, job, sql):
    got = job(spark, f"{data_dir}/{extract}").toPandas()
    assert len(got)
    assert_same(got, duck(f"{data_dir}/{extract}", sql), list(got.columns))


def test_backtest_hides_the_latest_rated_article(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    articles = [(i, [t]) for i, t in enumerate(["a", "a", "b", "b", "a", "c"])]
    ratings = [("u", 0, 5.0, day(1)), ("u", 2, 1.0, day(2)), ("u", 4, 3.0, day(3)), ("u", 4, 4.0, day(0)),  # finds 4 behind 1
               ("v", 5, 5.0, day(1)), ("v", 3, 2.0, day(1)),  # the same time: the larger id is hidden, and no tag leads to it
               ("w", 0, 2.0, day(1)), ("w", 1, None, day(2)), ("w", 99, 4.0, day(3))]  # one known rating only
    found = sessions.backtest(spark.createDataFrame(ratings, "visitor_id string, item_id long, rating double, rated_at timestamp"),
                              spark.createDataFrame(articles, "item_id long, tags array<string>"))
    assert sorted(tuple(r) for r in found.collect()) == [("u", 4, 2, 0.5), ("v", 5, None, 0.5)]


def pages(spark, rows: list[list[int | None]]):
    """Made-up daily views, one row per page."""
    days = [f"d{dt.date(2025, 9, 1) + dt.timedelta(days=i):%Y%m%d}" for i in range(len(rows[0]))]
    return spark.createDataFrame([(f"p{i}", *r) for i, r in enumerate(rows)], ", ".join(["page string", *(f"{d} long" for d in days)]))


def test_alerts_stay_quiet_for_a_while(spark):
    series = [10] * 30
    for i in (3, 9, 12, 17, 18, 26):
        series[i] = 500
    series[25] = None
    quiet = traffic.spike_alerts(pages(spark, [series, [None] * 30, [0] * 8 + [1] + [0] * 21]), factor=3)
    want, last = [], -1
    for i, v in enumerate(series):
        before = [x for x in series[max(0, i - 7):i] if x is not None]
        if v is not None and before and v * len(before) > 3 * sum(before) and i - last > 7:
            want.append(("p0", dt.date(2025, 9, 1) + dt.timedelta(days=i), v, sum(before) / len(before)))
            last = i
    assert len(want) > 1
    assert sorted(tuple(r) for r in quiet.collect()) == [*want, ("p2", dt.date(2025, 9, 9), 1, 0.0)]


def test_directions_use_earlier_days_only_and_beat_the_commonest(spark, scratch):
    rng = random.Random(5)
    week = [100, 120, 140, 160, 130, 90, 80]  # made-up weekly rhythm
    rows = [[week[i % 7] * (p + 1) + rng.randint(0, 3) for i in range(70)] for p in range(12)] + [[0] * 70]
    first = traffic_direction.traffic_direction_from(pages(spark, rows), f"{scratch}/a", hold_out=20)
    before = {(r["page"], r["day"]): r for r in first.collect()}
    assert len(before) == 13 * 20 and all(abs(r["p_down"] + r["p_stay"] + r["p_up"] - 1) < 1e-9 for r in before.values())
    report = spark.read.json(f"{scratch}/a/report").first()
    assert report["accuracy"] > report["accuracy_of_commonest"] and report["examples"] == 260
    changed = [[*r[:60], 7, *r[61:]] for r in rows]
    day = dt.date(2025, 9, 1) + dt.timedelta(days=60)
    after = traffic_direction.traffic_direction_from(pages(spark, changed), f"{scratch}/b", hold_out=20).collect()
    same = [r for r in after if r["day"] <= day]
    assert len(same) == 13 * 11 and all(r["p_up"] == before[r["page"], r["day"]]["p_up"] for r in same)


def test_every_customer_and_order_counts_once(spark, scratch):
    def export(name: str, schema: str, rows: list):
        spark.createDataFrame(rows, schema).write.option("header", "true").csv(f"{scratch}/{name}.csv")

    export("region", "r_regionkey int, r_name string", [(0, "NORTH")])
    export("nation", "n_nationkey int, n_name string, n_regionkey int", [(1, "A", 0), (2, "B", 0), (3, "C", 9)])
    export("customer", "c_custkey int, c_nationkey int", [(1, 1), (2, 1), (3, 3), (4, None), (5, 77)])
    export("orders", "o_orderkey int, o_custkey int, o_totalprice double",
           [(1, 1, 1000000.125), (2, 1, None), (3, 3, 500000.0), (4, 5, 250000.0), (5, None, 100000.0), (6, 99, 149999.875)])
    got = {r["nation"]: tuple(r)[2:] for r in sales.nation_sales(spark, scratch).collect()}
    assert got == {"A": (2, 2, 1000000.125, pytest.approx(50.00000625), "1,000,000.13"), "B": (0, 0, 0.0, 0.0, "0.00"),
                   "C": (1, 1, 500000.0, 25.0, "500,000.00"), None: (2, 3, 499999.875, pytest.approx(24.99999375), "499,999.88")}
