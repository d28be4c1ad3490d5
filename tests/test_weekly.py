import pytest

from payscope.plans import jobs
from payscope.plans.weekly_sql import (
    CONSISTENT_TOP_MERCHANTS_SQL,
    NEW_TOP_MERCHANTS_SQL,
    TOP_MERCHANTS_BY_COUNT_SQL,
    TOP_MERCHANTS_BY_VOLUME_SQL,
)
from tests.oracle import assert_same

CASES = [
    (jobs.top_merchants_by_volume, TOP_MERCHANTS_BY_VOLUME_SQL),
    (jobs.top_merchants_by_count, TOP_MERCHANTS_BY_COUNT_SQL),
    (jobs.new_top_merchants, NEW_TOP_MERCHANTS_SQL),
    (jobs.consistent_top_merchants, CONSISTENT_TOP_MERCHANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)
