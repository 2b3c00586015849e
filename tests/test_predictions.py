"""Test predictions for accuracy on held-out data and for leakage of future data."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.shop import ShopDataset, build_dirty_shop
from tests.support import assert_rows_equal, fetch_sql_rows
from touchledger.plans.common_sql import (
    IS_TIMED,
    VALID_CHANNEL_DAYS,
    TIMED_ORDERS,
    TIMED_SESSIONS,
    journeys,
)
from touchledger.plans.predictions import (
    SESSION_EFFECTS,
    conversion_propensity,
    customer_value_prediction,
    learned_attribution,
)
from touchledger.plans.spend import budget_reallocation, channel_spend_forecast
from touchledger.sources.schemas import CONVERSIONS, SESSIONS
from touchledger.sources.tables import Table

LABELLED_SESSIONS = f"""
    SELECT session_id, event_date,
           concat(holder_engagement = 1, closer_engagement = 1, impression_interaction = 1, channel_name),
           EXISTS (SELECT 1 FROM {TIMED_ORDERS} o
                   WHERE o.user_id = s.user_id AND conversion_second - session_second BETWEEN 1 AND 86400)::INTEGER
    FROM {TIMED_SESSIONS} s"""


def labelled_sessions(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(
        fetch_sql_rows(data_dir, LABELLED_SESSIONS),
        columns=["session_id", "date", "kind", "followed"],
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(probabilities: pd.Series | float, labels: pd.Series) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def build_shop_before(cutoff_date: str) -> ShopDataset:
    """Build the dirty shop dataset, excluding sessions and orders on or after the cutoff date."""
    shop = build_dirty_shop(seed=1)
    for spec in (SESSIONS, CONVERSIONS):
        shop.rows[spec.name] = [
            row for row in shop.rows[spec.name] if row[2] < cutoff_date
        ]
    return shop


def test_learned_effects_match_observed_conversion_rates(spark, medium_dir, output_dir):
    credit = learned_attribution(
        spark, medium_dir, output_dir=output_dir, conversion_type="order"
    ).toPandas()
    assert_rows_equal(
        zip(credit.conv_id, credit.session_id),
        fetch_sql_rows(
            medium_dir, f"SELECT conv_id, session_id FROM {journeys(IS_TIMED)}"
        ),
    )
    assert credit.effect.between(0, 1, inclusive="neither").all()
    assert np.allclose(
        credit.ihc, credit.effect / credit.groupby("conv_id").effect.transform("sum")
    )

    sessions = labelled_sessions(medium_dir)
    effects = credit.merge(sessions).groupby("kind").effect
    assert effects.nunique().max() == 1
    observed = (
        sessions.groupby("kind").followed.agg(["mean", "size"]).query("size >= 200")
    )
    assert (
        len(observed) > 10
        and (effects.first()[observed.index] - observed["mean"]).abs().max() < 0.01
    )
    assert_rows_equal(
        Table(spark, output_dir, SESSION_EFFECTS.spec)
        .read()
        .select("conv_type_id")
        .distinct(),
        [("order",)],
    )


def test_propensity_outperforms_conversion_rate_baselines(spark, medium_dir):
    sessions = labelled_sessions(medium_dir)
    train = sessions[sessions.date < "2023-08-31"]
    holdout = sessions[sessions.date >= "2023-09-01"]
    predictions = conversion_propensity(spark, medium_dir).toPandas()
    assert_rows_equal(
        zip(predictions.session_id, predictions.followed),
        zip(holdout.session_id, holdout.followed),
    )

    scored = holdout.merge(predictions)
    baseline = scored.kind.map(train.groupby("kind").followed.mean()).fillna(
        train.followed.mean()
    )
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert area_under_roc(scored.probability, scored.followed) >= area_under_roc(
        baseline, scored.followed
    )
    assert log_loss(scored.probability, scored.followed) < log_loss(
        scored.followed.mean(), scored.followed
    )


def test_propensity_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    expected_df = conversion_propensity(
        spark, build_shop_before("2023-09-03").write(tmp_path)
    ).drop("followed")
    assert not expected_df.isEmpty()
    assert_rows_equal(
        conversion_propensity(spark, awkward_dir)
        .drop("followed")
        .join(expected_df, "session_id", "left_semi"),
        expected_df,
    )


def test_predicted_value_top_decile_has_at_least_as_many_buyers_as_recency_baseline(
    spark, medium_dir
):
    known_users_sql = f"""
        SELECT user_id, first(channel_name ORDER BY session_second, session_id),
               (SELECT coalesce(sum(revenue), 0) FROM {TIMED_ORDERS} o
                WHERE o.user_id = s.user_id AND conv_date BETWEEN '2023-09-01' AND '2023-09-30')
        FROM {TIMED_SESSIONS} s WHERE event_date < '2023-09-01' GROUP BY user_id ORDER BY max(session_second) DESC"""
    by_recency = fetch_sql_rows(medium_dir, known_users_sql)
    users = sorted(
        customer_value_prediction(spark, medium_dir).collect(),
        key=lambda row: (-row[3], row.user_id),
    )
    assert_rows_equal([row[:3] for row in users], by_recency)

    decile_size = len(users) // 10
    assert sum(row[2] > 0 for row in users[:decile_size]) >= sum(
        row[2] > 0 for row in by_recency[:decile_size]
    )
    assert (
        0.5
        < sum(row.predicted_revenue for row in users)
        / sum(row.actual_revenue for row in users)
        < 2
    )
    assert users[-1].predicted_revenue >= 0


def test_predicted_value_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    expected_df = customer_value_prediction(
        spark, build_shop_before("2023-09-01").write(tmp_path)
    )
    assert_rows_equal(
        customer_value_prediction(spark, awkward_dir).drop("actual_revenue"),
        expected_df.drop("actual_revenue"),
    )


def test_forecast_is_no_worse_than_trailing_mean_baseline(spark, large_dir):
    expected_sql = f"""
        SELECT channel_name, ahead::VARCHAR, coalesce(sum(cost) FILTER (day = ahead), 0),
               coalesce(sum(cost) FILTER (date BETWEEN '2023-08-27' AND '2023-09-23'), 0) / 28
        FROM (SELECT *, DATE '2023-09-24' + unnest([0, 1, 2, 3, 4, 5, 6]) AS ahead FROM {VALID_CHANNEL_DAYS})
        GROUP BY channel_name, ahead HAVING min(date) < '2023-09-24'"""
    forecasts = channel_spend_forecast(spark, large_dir).collect()
    assert_rows_equal(
        [row[:4] for row in forecasts], fetch_sql_rows(large_dir, expected_sql)
    )
    assert min(row.forecast_cost for row in forecasts) >= 0
    absolute_error = sum(abs(row.forecast_cost - row.actual_cost) for row in forecasts)
    assert absolute_error <= sum(
        abs(row.baseline_cost - row.actual_cost) for row in forecasts
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tmp_path
):
    shop = ShopDataset()
    for day in pd.date_range("2023-07-01", "2023-09-30"):
        cost = (
            5000.0
            if f"{day:%m-%d}" in ("09-12", "09-26")
            else 30.0 if day.day_name() == "Sunday" else 10.0
        )
        shop.session(str(day), "u", str(day), cost=cost)
    sunday_cost, *other_day_costs = (
        day.forecast_cost
        for day in sorted(channel_spend_forecast(spark, shop.write(tmp_path)).collect())
    )
    assert 22 < sunday_cost < 30 and all(9 < cost < 14 for cost in other_day_costs)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_budget_reallocation_maximizes_expected_revenue_within_bounds(
    spark, request, data
):
    channels = budget_reallocation(spark, request.getfixturevalue(data)).collect()
    factors = [row.new_cost / row.cost for row in channels]
    marginal_returns = [
        row.ihc_revenue / math.sqrt(row.cost * row.new_cost) for row in channels
    ]
    assert sum(row.new_cost for row in channels) == pytest.approx(
        sum(row.cost for row in channels), rel=1e-10
    )
    assert 0.5 <= min(factors) and max(factors) <= 2
    max_marginal_gain = max(
        value for value, factor in zip(marginal_returns, factors) if factor < 2
    )
    min_marginal_loss = min(
        value for value, factor in zip(marginal_returns, factors) if factor > 0.5
    )
    assert max_marginal_gain <= min_marginal_loss * (1 + 1e-9)
    assert [row.expected_revenue for row in channels] == pytest.approx(
        [row.ihc_revenue * math.sqrt(row.new_cost / row.cost) for row in channels]
    )


def test_single_channel_budget_is_unchanged(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("s", "u", "2023-08-01 00:00:00", cost=4.0)
        .order("c", "u", "2023-08-02 00:00:00", 10.0, s=1.0)
    )
    assert_rows_equal(
        budget_reallocation(spark, shop.write(tmp_path)),
        [("Referral", 4.0, 10.0, 4.0, 10.0)],
    )
