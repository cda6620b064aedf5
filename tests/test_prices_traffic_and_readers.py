"""Prices over time and between shops, record lows from a stream, traffic by
segment and its forecast, readers' habits and recommendations, word vectors
without a gender direction, balanced default models and the birth feed's report."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest

from fieldwork.plans import births_feed, credit_balancing, headline_vectors, prices, readers, retail, traffic_outlook
from fieldwork.sources.tables import SCHEMAS
from fieldwork.streaming.prices import run_low_price_alerts
from tests.compare import assert_same, duck


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (traffic_outlook.traffic_by_segment, traffic_outlook.VIEWS_BY_SEGMENT),
    (readers.article_reading_time, readers.READING_TIME),
    (readers.also_viewed_articles, readers.ALSO_VIEWED),
    (readers.article_metadata_repair, readers.REPAIRED_METADATA),
], ids=["segments", "reading", "also viewed", "metadata"])
def test_matches_reference_sql(spark, data_dir, extract, job, sql):
    got = job(spark, f"{data_dir}/{extract}").toPandas()
    assert len(got)
    assert_same(got, duck(f"{data_dir}/{extract}", sql), list(got.columns))


@pytest.mark.parametrize("job,sql", [(prices.price_changes, prices.PRICE_CHANGES), (prices.compare_retailers, prices.RETAILERS_COMPARED)], ids=["changes", "retailers"])
def test_prices_match_reference_sql(spark, data_dir, job, sql):
    stored = retail.history_rows(retail.offers_from_pages(spark.read.parquet(f"{data_dir}/odd/retail_pages.parquet"))).toPandas()
    day = dt.date(2026, 1, 1)
    # Made-up offers: names that differ in case and white space, a blank one, a price of zero, a tie.
    rows = [(day, "b", "  Mesa ", "u", 0.0), (day, "a", "MESA", "u", 0.0), (day, "a", "mesa", "v", 1299.9), (day, "a", " ", "w", 5.0), (day, "a", None, "w", 5.0),
            (day + dt.timedelta(days=9), "a", "mesa", "u", 85.0), (day + dt.timedelta(days=9), "c", "mesa", "u", 1234567.891)]
    rows += [tuple(r) for r in stored[["offer_date", "retailer", "name", "url", "price"]].itertuples(index=False)]
    history = spark.createDataFrame(rows, "offer_date date, retailer string, name string, url string, price double")
    got = job(history).toPandas()
    con = duckdb.connect()
    con.register("history_rows", history.toArrow())
    con.execute("CREATE VIEW history AS SELECT * FROM history_rows")
    assert_same(got, con.execute(sql).fetchdf(), list(got.columns))


def test_comparison_opens_as_one_file_a_day(spark, scratch):
    rows = [(dt.date(2026, 1, d), f'tv 32", size {i}', 1.5) for d in (1, 2) for i in range(50)]
    path = prices.export_by_day(spark.createDataFrame(rows, "offer_date date, product string, best_price double"), "offer_date", f"{scratch}/out")
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(path).count() == 2
    back = duckdb.sql(f"SELECT product, best_price FROM read_csv('{path}/offer_date=2026-01-01/*.csv', header=true, quote='\"', escape='\"')").fetchall()
    assert sorted(back) == sorted((r[1], r[2]) for r in rows[:50])


def page(number: int, minute: int, shop: str, offers: list[tuple[str, str]]) -> tuple:
    """A made-up shop page."""
    cards = "".join(f'<div class="product-card"><a class="title" href="/produto/{i}">{name}</a><span class="price">{price}</span></div>'
                    for i, (name, price) in enumerate(offers))
    return number, f"https://{shop}.example/", shop, dt.datetime(2026, 1, 1, 0, minute), f"<html><body>{cards}</body></html>"


def test_record_lows_do_not_depend_on_batches_or_restarts(spark, scratch):
    rng = random.Random(3)
    pages = [page(i if i % 7 else 1000 - i, i // 2, f"shop-{i % 3}", [(rng.choice(["TV", " tv", "Mesa", "mesa ", "Fone"]), f"R$ {rng.randint(50, 400)},00") for _ in range(3)])
             for i in range(40)]
    pages.append(page(2000, 50, "shop-0", [("", "R$ 1,00"), ("Novo", "R$ 9,00"), ("tv", "")]))
    pages.sort(key=lambda p: (p[3], p[0]))
    lows, want = {}, set()
    for row in retail.offers_from_pages(spark.createDataFrame(pages, SCHEMAS["retail_pages"])).groupBy("page_id", "fetched_at", prices.product_name("name").alias("product")) \
            .agg({"price": "min"}).orderBy("fetched_at", "page_id").collect():
        number, _, product, price = row
        if product is None or price is None:
            continue
        if product in lows and price < lows[product]:
            want.add((number, product, price, lows[product]))
        lows[product] = min(price, lows.get(product, price))
    assert len(want) > 3

    def arrive(name: str, part: list) -> None:
        spark.createDataFrame(part, SCHEMAS["retail_pages"]).coalesce(1).write.parquet(f"{scratch}/{name}")

    for run, cuts in (("one", [0, 41]), ("many", [0, 10, 11, 30, 41])):
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            arrive(f"{run}/b{i}", pages[a:b])
            # Every arrival is a restart of the stream.
            found = run_low_price_alerts(spark, f"{scratch}/{run}/b*", f"{scratch}/{run}-lows", f"{scratch}/{run}-checkpoint").collect()
        assert {(r["page_id"], r["product"], r["price"], r["previous_low"]) for r in found} == want and len(found) == len(want)


def test_each_page_is_forecast_by_its_best_method(spark):
    rng = random.Random(1)
    days = [f"d{dt.date(2025, 9, 1) + dt.timedelta(days=i):%Y%m%d}" for i in range(80)]
    rows = {"flat": [7] * 80, "weekly": [[10, 90, 30, 20, 70, 5, 60][i % 7] + i // 7 for i in range(80)], "walk": [], "noise": [rng.randint(0, 99) for _ in range(80)], "none": [None] * 80}
    level = 500
    for _ in range(80):
        level += rng.choice([-40, 40])
        rows["walk"].append(level)
    table = spark.createDataFrame([(p, *x) for p, x in rows.items()], ", ".join(["page string", *(f"{d} long" for d in days)]))
    got = traffic_outlook.selected_forecast(table).orderBy("page", "step").collect()
    assert len(got) == 5 * 14
    rules = {"naive": lambda z: z[-1], "moving_average": lambda z: sum(z[-7:]) / 7, "seasonal": lambda z: z[-7] + (z[-7] - z[-35]) / 4}
    for name, values in rows.items():
        z = [float(v or 0) for v in values]
        mae = {m: sum(abs(rule(z[:t]) - z[t]) for t in range(50, 80)) / 30 for m, rule in rules.items()}
        best = next(m for m in rules if mae[m] <= min(mae.values()) + 1e-9)
        mine = [r for r in got if r["page"] == name]
        for step, row in enumerate(mine, 1):
            z.append(rules[best](z))
            assert (row["step"], row["method"], row["day"]) == (step, best, dt.date(2025, 9, 1) + dt.timedelta(days=79 + step))
            assert row["forecast"] == pytest.approx(z[-1]) and row["mae"] == pytest.approx(mae[best])
    assert {r["method"] for r in got} == set(rules)


def test_recommends_unviewed_articles_that_similar_visitors_viewed(spark, scratch):
    rng = random.Random(2)
    time = dt.datetime(2026, 1, 1)
    rows = []
    for v in range(120):  # two made-up circles of readers with 40 articles each
        for a in rng.sample(range(40), rng.choice([3, 8, 20])):
            rows.append((f"v{v}", f"{'xy'[v % 2]}{a:02d}", rng.randint(1, 3), time + dt.timedelta(hours=rng.randint(0, 99)), time))
    rows.append(("single", "x00", 1, None, None))
    matrix = spark.createDataFrame(rows, "visitor_id string, content_id string, views long, first_view timestamp, last_view timestamp")
    got = readers.recommend_unviewed(matrix, f"{scratch}/model").collect()
    viewed = {(r[0], r[1]) for r in rows}
    assert len(got) == 121 * 10 and not viewed & {(r["visitor_id"], r["content_id"]) for r in got}
    own = sum(r["content_id"][0] == "xy"[int(r["visitor_id"][1:]) % 2] for r in got if r["visitor_id"] != "single")
    assert own > 0.95 * 1200
    assert got[0]["hit_rate"] > 1.5 * 10 / 80 and got[0]["popular_hit_rate"] is not None
    assert readers.recommend_unviewed(matrix.limit(0), f"{scratch}/none").count() == 0


def test_strongest_articles_settle_most_lists_and_the_others_are_searched_in_full(spark, scratch, monkeypatch):
    rng = random.Random(5)
    time = dt.datetime(2026, 1, 1)
    # Made-up visitors, who view some articles far more often than others.
    rows = [(f"v{v:02d}", f"a{a:03d}", 1, time, time) for v in range(80)
            for a in {int(300 * rng.random() ** 4) for _ in range(rng.choice([2, 6, 15]))}]
    matrix = spark.createDataFrame(rows, "visitor_id string, content_id string, views long, first_view timestamp, last_view timestamp")
    folder = f"{scratch}/strongest"
    model = readers.fit_tastes(matrix, folder)

    def scores() -> dict:
        return {(r["visitor_id"], r["rank"]): r["score"] for r in readers.unviewed_best(matrix, model, folder).collect()}

    settle = readers.best_of_strongest
    monkeypatch.setattr(readers, "best_of_strongest", lambda *args: settle(*args, most=14))
    searched = scores()
    with monkeypatch.context() as patched:
        patched.setattr(readers, "best_of_strongest", settle)
        patched.setattr(readers.ALSModel, "recommendForUserSubset", None)  # no visitor may need all articles
        settled = scores()
    assert len(settled) == 80 * 10 and settled == pytest.approx(searched, abs=1e-6)
    factors = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    names = {r["number"]: r["content_id"] for r in spark.read.parquet(f"{folder}/content_id").collect()}
    viewed = {(r[0], r[1]) for r in rows}
    numbers = {r["number"]: r["visitor_id"] for r in spark.read.parquet(f"{folder}/visitor_id").collect()}
    for user in model.userFactors.collect():
        visitor = numbers[user["id"]]
        best = sorted((sum(x * y for x, y in zip(user["features"], f)) for i, f in factors.items() if (visitor, names[i]) not in viewed), reverse=True)
        assert [settled[visitor, rank] for rank in range(1, 11)] == pytest.approx(best[:10], abs=1e-6)


def test_most_popular_unviewed_match_brute_force(spark):
    rng = random.Random(4)
    rows = sorted({(f"v{rng.randint(0, 9)}", f"a{int(rng.random() ** 2 * 25):02d}") for _ in range(120)})
    got = readers.popular_unviewed(spark.createDataFrame(rows, "visitor_id string, content_id string"), 5).collect()
    counts = {a: sum(r[1] == a for r in rows) for _, a in rows}
    want = {(v, a) for v in {r[0] for r in rows} for a in sorted((a for a in counts if (v, a) not in rows), key=lambda a: (-counts[a], a))[:5]}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_pair_is_equally_far_from_all_other_words(spark):
    rng = np.random.default_rng(6)
    vectors = {w: (rng.normal(size=8) / 4).tolist() for w in ("man", "woman", "nurse", "pilot")} | {"zero": [0.0] * 8}
    table = spark.createDataFrame(list(vectors.items()), "word string, vector array<double>")
    got = {r["word"]: r for r in headline_vectors.debias(table).collect()}
    g = np.array(vectors["woman"]) - vectors["man"]
    m = (np.array(vectors["woman"]) + vectors["man"]) / 2
    m -= m @ g / (g @ g) * g
    s = np.sqrt(abs(1 - m @ m)) * g / np.linalg.norm(g)
    assert np.allclose(got["man"]["debiased"], m - s) and np.allclose(got["woman"]["debiased"], m + s)
    for word in ("nurse", "pilot"):
        assert abs(got[word]["bias_after"]) < 1e-9 < abs(got[word]["bias_before"])
        far = [np.linalg.norm(np.array(got[word]["debiased"]) - got[w]["debiased"]) for w in ("man", "woman")]
        assert far[0] == pytest.approx(far[1])
    assert got["zero"]["bias_before"] is None and got["zero"]["debiased"] == [0.0] * 8
    same = headline_vectors.debias(table, ("man", "absent")).collect()
    assert all(r["debiased"] == r["vector"] and r["bias_before"] is None and r["bias_after"] is None for r in same)


def test_balanced_models_are_judged_on_the_same_rows(spark):
    rows = [("none", 1, 0.9), ("none", 1, 0.5), ("none", 0, 0.5), ("none", 0, 0.1), ("under", 1, 0.2), ("under", 0, 0.1), ("one class", 0, 0.1)]
    got = {r[0]: tuple(r)[1:] for r in credit_balancing.judge_by_group(spark.createDataFrame(rows, "balancing string, target int, probability double"), ["balancing"]).collect()}
    assert got["none"] == (2, 1, 1, 0, pytest.approx(2 / 3), 1.0, pytest.approx(0.8), 0.875)
    assert got["under"] == (0, 0, 1, 1, None, 0.0, None, 1.0)
    assert got["one class"] == (0, 0, 1, 0, None, None, None, None)


def test_unknown_and_impossible_births_count_once(spark):
    # Made-up births with deliberately wrong values.
    rows = [(99.99, 99, 1, 1, 20), (float("nan"), 0, 6, 13, 0), (float("inf"), 40, 0, 0, -1), (-1.0, None, 5, 12, 99), (None, -3, None, None, None), (7.5, 38, 2, 6, 30)]
    births = spark.createDataFrame(rows, "weight_pounds double, gestation_weeks int, plurality int, source_month int, mother_age int").selectExpr("*", "'x' AS state")
    got = {r[0]: tuple(r)[1:] for r in births_feed.sentinel_report(births).collect()}
    assert got["weight_pounds"] == (6, 1, 1, 3, pytest.approx(400 / 6)) and got["gestation_weeks"] == (6, 1, 1, 2, 50.0)
    assert [got[c][1:4] for c in ("plurality", "source_month", "mother_age", "state")] == [(1, 0, 2), (1, 0, 2), (1, 0, 2), (0, 0, 0)]
    assert {tuple(r)[1:] for r in births_feed.sentinel_report(births.limit(0)).collect()} == {(0, 0, 0, 0, None)}
