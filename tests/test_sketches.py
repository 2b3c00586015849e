"""Tests comparing sketch estimates with exact results, on data large enough to produce approximation error."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import assert_matches_sql, fetch_sql_rows
from touchledger.plans.common_sql import IS_TIMED, journeys, is_valid_date
from touchledger.plans.sketches import (
    LAG_QUANTILES,
    approx_audience_overlap,
    approx_channel_reach,
    approx_conversion_lag_quantiles,
    approx_heavy_users,
)
from touchledger.plans.sketches_sql import APPROX_HEAVY_USERS_SQL


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_three_percent(spark, data_dir):
    exact_sql = f"""
        SELECT channel_name, grain, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([event_date, left(event_date, 7), 'all']) AS period
              FROM session_sources WHERE {is_valid_date("event_date")})
        GROUP BY ALL"""
    estimates = sorted(approx_channel_reach(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert (
            1 <= estimate.users <= estimate.sessions
            and abs(estimate.users - exact[4]) <= 0.03 * exact[4]
        )


def test_overlap_error_is_within_three_percent_of_audience_union(spark, data_dir):
    audiences = {
        name: set(users)
        for name, users in fetch_sql_rows(
            data_dir,
            "SELECT channel_name, list(user_id) FROM session_sources GROUP BY 1",
        )
    }
    estimates = sorted(approx_audience_overlap(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for row in estimates:
        a = audiences[row.channel_a]
        b = audiences[row.channel_b]
        assert (row.users_a, row.users_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert abs(row.users_both - len(a & b)) <= 0.03 * len(a | b)
        assert 0 <= row.users_both <= min(row.users_a, row.users_b)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT channel_name, list_sort(list(conversion_second - session_second))
        FROM {journeys(IS_TIMED)} GROUP BY 1"""
    lags = dict(fetch_sql_rows(data_dir, exact_sql))
    estimates = approx_conversion_lag_quantiles(spark, data_dir).collect()
    assert {row.channel_name: row.touches for row in estimates} == {
        name: len(values) for name, values in lags.items()
    }
    for row in estimates:
        values = lags[row.channel_name]
        for name, quantile in LAG_QUANTILES.items():
            assert bisect_left(values, row[name]) / len(values) <= quantile + 0.001
            assert bisect_right(values, row[name]) / len(values) >= quantile - 0.001


def test_heavy_user_detection_has_no_false_negatives(spark, large_dir):
    assert_matches_sql(
        approx_heavy_users(spark, large_dir), large_dir, APPROX_HEAVY_USERS_SQL
    )
