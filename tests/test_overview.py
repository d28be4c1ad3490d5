import pytest

from payscope.plans import jobs
from payscope.plans.fact_sql import (
    BUILD_TRANSACTIONS_SQL,
    DERIVE_MERCHANTS_SQL,
    DERIVE_USERS_SQL,
    RESOLVE_REPORT_PERIOD_SQL,
)
from payscope.plans.overview_sql import (
    DAILY_CHANNEL_BREAKDOWN_SQL,
    DAILY_OVERVIEW_SQL,
    MONTH_DAILY_OVERVIEW_SQL,
    NEW_MERCHANTS_BY_DAY_SQL,
    OVERVIEW_BOARD_SQL,
)
from tests.oracle import assert_same

CASES = [
    (jobs.build_transactions, BUILD_TRANSACTIONS_SQL),
    (jobs.derive_merchants, DERIVE_MERCHANTS_SQL),
    (jobs.derive_users, DERIVE_USERS_SQL),
    (jobs.resolve_report_period, RESOLVE_REPORT_PERIOD_SQL),
    (jobs.daily_channel_breakdown, DAILY_CHANNEL_BREAKDOWN_SQL),
    (jobs.daily_overview, DAILY_OVERVIEW_SQL),
    (jobs.month_daily_overview, MONTH_DAILY_OVERVIEW_SQL),
    (jobs.new_merchants_by_day, NEW_MERCHANTS_BY_DAY_SQL),
    (jobs.overview_board, OVERVIEW_BOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)
