"""Queries against their DuckDB reference SQL on the small extract and on
the extract with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from fieldwork.plans import births, credit, events, headlines, retail, sessions, taxi, traffic
from tests.compare import assert_same, duck

CASES = [
    (births.births_explore_by_field, births.BIRTH_COUNTS_BY_FIELD_VALUE),
    (births.births_weight_gestation_histogram, births.BIRTH_WEIGHT_GESTATION_BINS),
    (births.births_state_share, births.BIRTH_SHARE_BY_STATE),
    (births.births_weight_pivot, births.BIRTH_WEIGHT_BY_YEAR_AND_PLURALITY),
    (births.births_weight_quantiles_by_state, births.BIRTH_WEIGHT_QUARTILES_BY_STATE),
    (births.births_weight_box_stats, births.BIRTH_WEIGHT_BOX_STATS),
    (births.births_low_weight_slices, births.LOW_WEIGHT_RATE_BY_SLICE),
    (births.births_clean_load, births.CLEAN_BIRTHS),
    (credit.credit_missing_report, credit.CREDIT_MISSING_COUNTS),
    (credit.credit_default_rate_by_age, credit.DEFAULT_RATE_BY_AGE_BAND),
    (headlines.headline_dedup, headlines.DISTINCT_HEADLINES),
    (headlines.headline_link_sources, headlines.SARCASM_RATE_BY_SITE),
    (sessions.session_page_views, sessions.PAGE_VIEWS),
    (sessions.visitor_item_matrix, sessions.VISITOR_ITEM_INTERACTIONS),
    (sessions.unviewed_articles, sessions.UNVIEWED_ARTICLES),
    (taxi.taxi_invalid_rides, taxi.REJECTED_RIDES),
    (retail.retail_url_sources, retail.PAGE_URL_SOURCES),
    (sessions.similar_articles, sessions.SIMILAR_ARTICLES),
    (events.event_action_values, events.ACTION_VALUES),
    (events.event_daily_forecasts, events.DAILY_EVENT_FORECASTS),
    (events.embedding_identity_check, events.IDENTITY_CHECK),
    (sessions.article_views_daily, sessions.ARTICLE_VIEWS_DAILY),
    (sessions.visitor_profiles, sessions.VISITOR_PROFILES),
    (traffic.traffic_to_long, traffic.TRAFFIC_LONG),
    (traffic.traffic_weekly, traffic.TRAFFIC_WEEKLY_MEANS),
    (traffic.traffic_autocorrelation, traffic.AUTOCORRELATION),
    (traffic.traffic_interpolate_gaps, traffic.INTERPOLATED_GAPS),
    (births.births_correlation_matrix, births.FEATURE_CORRELATIONS),
    (credit.credit_target_correlations, credit.TARGET_CORRELATIONS),
    (traffic.traffic_window_examples, traffic.WINDOW_EXAMPLES),
    (traffic.traffic_clean_spikes, traffic.CAPPED_SPIKES),
    (taxi.taxi_rides_by_hour, taxi.RIDES_BY_HOUR),
]


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, extract, job, sql):
    folder = os.path.join(data_dir, extract)
    if extract == "odd" and not os.path.isdir(folder):
        pytest.skip("no odd extract")
    got = job(spark, folder).toPandas()
    want = duck(folder, sql)
    assert_same(got, want, list(got.columns))


MORE = [
    (credit.credit_contract_gender_crosstab, credit.CONTRACT_GENDER_COUNTS),
    (sessions.article_engagement, sessions.ENGAGEMENT_BY_ARTICLE),
    (sessions.ratings_unknown_articles, sessions.RATINGS_OF_UNKNOWN_ARTICLES),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_queries_match_reference_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "odd")
    got = job(spark, folder).toPandas()
    assert_same(got, duck(folder, sql), list(got.columns))
