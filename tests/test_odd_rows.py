"""Reports on the small tables with NULLs, repeated rows and repeated keys,
compared with their reference SQL."""

import os

import pytest

from payscope.plans import (
    features_sql,
    flat_export_sql,
    jobs,
    merchant_review_sql,
    overview_sql,
    signals_sql,
    user_review_sql,
    watchlists_sql,
)
from payscope.sources import feeds_sql
from tests.oracle import assert_same, duckdb_views

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [
    (jobs.daily_overview, overview_sql.DAILY_OVERVIEW_SQL),
    (jobs.overview_board, overview_sql.OVERVIEW_BOARD_SQL),
    (jobs.transaction_cadence, signals_sql.TRANSACTION_CADENCE_SQL),
    (jobs.median_amount, features_sql.MEDIAN_AMOUNT_SQL),
    (jobs.top_user_concentration, features_sql.TOP_USER_CONCENTRATION_SQL),
    (jobs.merchant_profile, merchant_review_sql.MERCHANT_PROFILE_SQL),
    (jobs.user_profile, user_review_sql.USER_PROFILE_SQL),
    (jobs.channel_anomalies, flat_export_sql.CHANNEL_ANOMALIES_SQL),
    (jobs.user_watchlist, watchlists_sql.USER_WATCHLIST_SQL),
    (jobs.feed_load_summary, feeds_sql.FEED_LOAD_SUMMARY_SQL),
    (jobs.check_raw_constraints, feeds_sql.CHECK_RAW_CONSTRAINTS_SQL),
]


@pytest.fixture(scope="module")
def odd_duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd-row tables")
    return duckdb_views(ODD)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, job, sql):
    assert_same(job(spark, ODD), odd_duck, sql, min_rows=0)
