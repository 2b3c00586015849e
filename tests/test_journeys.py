"""Tests for customer journeys, stored journey queries and rule-based attribution."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shop import ShopDataset
from tests.support import assert_rows_equal
from touchledger.operators.scorers import make_chunked_scorer
from touchledger.plans.heuristics import (
    custom_scorer,
    journeys_since_last_order,
    last_non_direct_attribution,
    lookback_window_sensitivity,
    time_decay_attribution,
)
from touchledger.plans.journeys import customer_journeys
from touchledger.plans.own_queries import journeys_by_parameters, parameterized_query


def test_journey_includes_all_sessions_strictly_before_conversion(spark, golden_dir):
    expected = {
        "c1": "s1 s2",
        "c2": "s1 s2 s3 s4",
        "c3": "s7",
        "c4": "s7",
        "c5": "s7",
        "c6": "s8",
        "c7": "s8",
    }
    assert_rows_equal(
        customer_journeys(spark, golden_dir).select(
            "conversion_id", "session_id", "position", "conversion"
        ),
        [
            (conv_id, session_id, position, int(conv_id != "c6"))
            for conv_id, sessions in expected.items()
            for position, session_id in enumerate(sessions.split(), start=1)
        ],
    )


def test_date_range_filters_both_sessions_and_orders(spark, golden_dir):
    result_df = parameterized_query(
        spark, golden_dir, start_date="2023-08-30", end_date="2023-08-31"
    )
    expected = [
        ("c1", "s2"),
        ("c3", "s7"),
        ("c4", "s7"),
        ("c5", "s7"),
        ("c6", "s8"),
        ("c7", "s8"),
    ]
    assert_rows_equal(result_df.select("conversion_id", "session_id"), expected)


def test_custom_query_binds_missing_date_to_null_and_leaves_no_temp_view(
    spark, golden_dir
):
    query = """
        WITH early AS (SELECT * FROM conversions WHERE conv_date <= :end_date AND conv_id RLIKE '^c[0-9]{1}$')
        SELECT count(*), :start_date IS NULL FROM early; """
    assert_rows_equal(
        parameterized_query(spark, golden_dir, query=query, end_date="2023-08-30"),
        [(3, True)],
    )
    assert not spark.catalog.tableExists("conversions")


@pytest.mark.parametrize("start_date", ["2023-08-29' OR '1'='1", "2023-09-02"])
def test_stored_query_rejects_invalid_dates(spark, golden_dir, start_date):
    with pytest.raises(ValueError):
        journeys_by_parameters(spark, golden_dir, start_date=start_date)


def test_last_non_direct_attribution_skips_direct_visits(spark, golden_dir):
    result_df = last_non_direct_attribution(spark, golden_dir).where(
        F.col("conv_id").isin("c2", "c8")
    )
    assert_rows_equal(
        result_df,
        [
            ("c2", "s3", "Paid Search Brand", "non_direct_click", 200.0),
            ("c8", None, None, "no_journey", 50.0),
        ],
    )


def test_order_timestamp_tie_assigns_sessions_to_lowest_id(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("s1", "u", "2023-08-01 09:00:00")
        .session("s2", "u", "2023-08-01 10:00:00")
    )
    shop.order("b", "u", "2023-08-01 10:00:00").order(
        "a", "u", "2023-08-01 10:00:00"
    ).order("c", "u", "2023-08-02 00:00:00", -4.0)
    assert_rows_equal(
        journeys_since_last_order(spark, shop.write(tmp_path)),
        [("s1", "a", 1, 1, 1.0, 10.0), ("s2", "c", 1, 1, 1.0, -4.0)],
    )


def test_time_decay_distributes_credit_across_very_old_sessions(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("s1", "u", "1970-01-01 00:00:00")
        .session("s2", "u", "1970-01-08 00:00:00")
    )
    credit_df = time_decay_attribution(
        spark, shop.order("c", "u", "2023-08-01 00:00:00", 9.0).write(tmp_path)
    )
    assert_rows_equal(
        credit_df.select("session_id", "ihc", "ihc_revenue"),
        [("s1", 1 / 3, 3.0), ("s2", 2 / 3, 6.0)],
    )


def test_lookback_window_start_is_inclusive(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("s1", "u", "2023-08-01 11:59:59", "Early")
        .session("s2", "u", "2023-08-01 12:00:00", "Edge")
    )
    shop.session("s3", "u", "2023-08-02 12:00:00", "Late")
    data_dir = shop.order("c", "u", "2023-08-02 12:00:00").write(tmp_path)
    assert_rows_equal(
        lookback_window_sensitivity(spark, data_dir, lookback_days=[1, 2]),
        [
            (1, "Edge", 1, 1.0, 10.0),
            (2, "Early", 1, 0.5, 5.0),
            (2, "Edge", 1, 0.5, 5.0),
        ],
    )


@pytest.fixture
def by_position_in_pandas():
    def score(journey):
        size = journey["journey_length"][0]
        positions = journey["position"]
        assert (
            journey["conversion_id"].nunique() == 1
            and (positions.diff()[1:] == 1).all()
        )
        credit = (
            [1 / size] * size
            if size <= 2
            else [0.4, *[0.2 / (size - 2)] * (size - 2), 0.4]
        )
        return journey.assign(
            ihc=[credit[position - 1] for position in positions],
            remark="not a credit field",
        )

    return score


@pytest.mark.parametrize("limits", [{}, {"rows_per_call": 5}])
def test_chunked_pandas_scorer_matches_default_for_all_journey_lengths(
    spark, awkward_dir, by_position_in_pandas, limits
):
    scored_df = custom_scorer(
        spark, awkward_dir, scorer=make_chunked_scorer(by_position_in_pandas, **limits)
    )
    assert_rows_equal(scored_df, custom_scorer(spark, awkward_dir))


def test_chunked_scorer_respects_rows_per_call_limit(spark, golden_dir):
    sizes_df = custom_scorer(
        spark,
        golden_dir,
        scorer=make_chunked_scorer(
            lambda pdf: pdf.assign(ihc=len(pdf)), rows_per_call=3
        ),
    )
    assert_rows_equal(
        sizes_df.where("conversion_id = 'c2'").select("ihc"),
        [(3.0,), (3.0,), (3.0,), (1.0,)],
    )


def test_rejects_scorer_output_without_ihc_column(spark, golden_dir):
    with pytest.raises(ValueError, match="lacks ihc"):
        custom_scorer(spark, golden_dir, scorer=lambda journeys: journeys)
    with pytest.raises(PySparkException, match="lacks ihc"):
        custom_scorer(
            spark, golden_dir, scorer=make_chunked_scorer(lambda journey: journey)
        ).collect()
