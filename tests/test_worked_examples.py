"""Edge-case tests for the analysis jobs, with hand-computed expected results."""

from datetime import date, timedelta

from tests.shop import FEED_START, ShopDataset, build_golden_shop
from tests.support import assert_rows_equal, session_settings
from touchledger.plans.attribution import attribution_run_date_range
from touchledger.plans.audits import orphan_references, revenue_reconciliation
from touchledger.plans.customers import (
    acquisition_cohort_value,
    engagement_funnel,
    new_vs_repeat_credit,
    view_through_credit,
)
from touchledger.plans.exchange import split_journeys, whole_journey_batches
from touchledger.plans.ingest import feed_lateness
from touchledger.plans.journeys import (
    channel_pair_lift,
    channel_transitions,
    journey_length_profile,
    top_conversion_paths,
)
from touchledger.plans.phases import channel_roles
from touchledger.plans.reports import (
    channel_period_rollup,
    channel_report_whole_orders,
    daily_channel_metrics,
    rolling_channel_kpis,
)
from touchledger.plans.spend import (
    spend_anomalies,
    spend_response_curves,
    unconverted_spend,
)
from touchledger.sources.schemas import CONVERSION_FEED, COSTS, ATTRIBUTION


def day(offset: int) -> str:
    """Return the ISO date ``offset`` days after Monday, 2023-07-03."""
    return str(date(2023, 7, 3) + timedelta(days=offset))


def test_reconciliation_assigns_first_matching_status(spark, tmp_path):
    shop = build_golden_shop().trained("c2").trained("c8").trained("c9")
    shop.order("c9", "u2", "2023-09-01 00:00:00", 7.0).order(
        "c10", "u2", "2023-09-01 00:00:00", 9.0
    )
    assert_rows_equal(
        revenue_reconciliation(spark, shop.write(tmp_path)),
        [
            ("2023-08-30", "credited", 3, 30.0, 30.0, 0.0),
            ("2023-08-31", "credited", 3, 160.0, 160.0, 160.0),
            ("2023-09-01", "credited", 1, 200.0, 200.0, 200.0),
            ("2023-09-01", "no_journey", 1, 50.0, 0.0, 0.0),
            ("2023-09-01", "training", 1, 7.0, 0.0, 0.0),
            ("2023-09-01", "unscored", 1, 9.0, 0.0, 0.0),
        ],
    )


def test_rolling_window_spans_seven_days(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("a", "u", f"{day(0)} 10:00:00", cost=4.0)
        .session("b", "u", f"{day(8)} 10:00:00", cost=1.0)
    )
    kpis_df = rolling_channel_kpis(
        spark, shop.order("c", "u", f"{day(1)} 10:00:00", 40.0, a=0.5).write(tmp_path)
    )
    first_week_rows = [
        (day(offset), 4.0, 0.5, 20.0, 8.0, 5.0, None) for offset in range(7)
    ]
    second_week_rows = [
        (day(7), 0.0, 0.0, 0.0, 0.0, 0.0, 5.0),
        (day(8), 1.0, 0.0, 0.0, 0.0, 0.0, 5.0),
    ]
    assert_rows_equal(kpis_df.drop("channel_name"), first_week_rows + second_week_rows)


def test_rollup_starts_weeks_on_monday_and_separates_totals_from_channel_named_all(
    spark, tmp_path
):
    shop = (
        ShopDataset()
        .session("sunday", "u", "2023-07-30 23:59:59", cost=1.0)
        .session("bad", "u", "2023-7-31 10:00:00")
    )
    shop.session("monday", "u", "2023-07-31 00:00:00", cost=2.0).session(
        "next", "u", "2023-08-01 x", "(all)", cost=4.0
    )
    rollup_df = channel_period_rollup(spark, shop.write(tmp_path)).filter(
        "channel_name = '(all)'"
    )
    totals = [
        ("2023-07-24", 1, 1.0),
        ("2023-07-31", 2, 6.0),
        ("2023-07", 2, 3.0),
        ("2023-08", 1, 4.0),
        ("all", 3, 7.0),
    ]
    channel_rows = [
        (False, period, 1, 4.0) for period in ("2023-07-31", "2023-08", "all")
    ]
    assert_rows_equal(
        rollup_df.select("is_total", "period", "sessions", "cost"),
        [(True, *row) for row in totals] + channel_rows,
    )


def test_spend_anomalies_require_threshold_breach_and_seven_days_of_recent_history(
    spark, tmp_path
):
    shop = ShopDataset()
    cases = {
        "double": (7, 7, 20),
        "spike": (7, 28, 21),
        "half": (7, 7, 5),
        "drop": (7, 7, 4),
    }
    for channel, (history_days, target_day, cost) in (
        cases | {"young": (6, 7, 99), "stale": (7, 29, 99)}
    ).items():
        for offset in range(history_days):
            shop.session(
                f"{channel}{offset}", "u", f"{day(offset)} 10:00:00", channel, cost=10.0
            )
        shop.session(channel, "u", f"{day(target_day)} 10:00:00", channel, cost=cost)
    assert_rows_equal(
        spend_anomalies(spark, shop.write(tmp_path)),
        [
            ("spike", day(28), 21.0, 10.0, 2.1, "spike"),
            ("drop", day(7), 4.0, 10.0, 0.4, "drop"),
        ],
    )


def test_cohort_value_uses_calendar_weeks_and_only_orders_after_first_session(
    spark, tmp_path
):
    first_session_ts = f"{day(6)} 23:59:59"
    shop = (
        ShopDataset()
        .session("b", "u", first_session_ts, "Video Ads", cost=2.0)
        .session("a", "u", first_session_ts, cost=1.0)
    )
    shop.order("at once", "u", first_session_ts, 99.0).order(
        "monday", "u", f"{day(7)} 00:00:00", 5.0
    )
    shop.session("c", "v", f"{day(0)} 00:00:00").order(
        "later", "v", f"{day(21)} 00:00:00", 7.0
    )
    weekly_rows = [(0, 2, 0, 0.0, 3.0), (1, 2, 1, 5.0, 3.0), (3, 2, 1, 12.0, 3.0)]
    assert_rows_equal(
        acquisition_cohort_value(spark, shop.write(tmp_path)),
        [("Referral", day(0), *row) for row in weekly_rows],
    )


def test_engagement_funnel_enforces_step_order(spark, tmp_path):
    early_ts = f"{day(0)} 10:00:00"
    late_ts = f"{day(0)} 10:00:01"
    shop = ShopDataset().session("1", "visitor", early_ts)
    shop.session("2", "backwards", early_ts, flags="c").session(
        "3", "backwards", late_ts, "Video Ads", "h"
    )
    for user, order_ts, revenue in [
        ("same second", early_ts, 5.0),
        ("free", late_ts, 0.0),
        ("buyer", late_ts, 5.0),
    ]:
        shop.session(user, user, early_ts, flags="hc").order(
            user, user, order_ts, revenue
        )
    assert_rows_equal(
        engagement_funnel(spark, shop.write(tmp_path)), [("Referral", 5, 4, 3, 1)]
    )


def test_single_session_is_first_and_last_touch_but_not_assist(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("lone", "v", f"{day(0)} 10:00:00", "B")
        .order("d", "v", f"{day(5)} 10:00:00")
    )
    for offset, (channel, flags) in enumerate([("A", "c"), ("B", "h"), ("A", "c")]):
        shop.session(f"s{offset}", "u", f"{day(offset)} 10:00:00", channel, flags)
    roles_df = channel_roles(
        spark, shop.order("c", "u", f"{day(5)} 10:00:00").write(tmp_path)
    )
    assert_rows_equal(
        roles_df,
        [("A", 1, 1, 1, 1, 8 / 11, 0.0, 1.0), ("B", 2, 1, 1, 1, 14 / 11, 1.0, 0.0)],
    )


def test_length_profile_excludes_sessions_at_order_time_and_interpolates_median(
    spark, tmp_path
):
    shop = (
        ShopDataset()
        .session("s", "u", f"{day(0)} 10:00:00")
        .session("untimed", "u", f"{day(-1)} 7:00:00")
    )
    for seconds, revenue in [(0, 3.0), (1, 1.0), (2, -1.0), (5, 0.0), (52, 4.0)]:
        shop.order(f"c{seconds}", "u", f"{day(0)} 10:00:{seconds:02}", revenue)
    assert_rows_equal(
        journey_length_profile(spark, shop.write(tmp_path)),
        [(0, 1, 3.0, None, None), (1, 4, 4.0, 15.0, 3.5)],
    )


def test_date_range_is_inclusive_and_excludes_earlier_sessions(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("old", "u", "2023-08-28 23:59:59", "Video Ads")
        .session("in", "u", "2023-08-29 00:00:00")
    )
    shop.session("untimed", "u", "2023-08-29 unknown", cost=4.0)
    shop.order("last", "u", "2023-09-01 23:59:59", 30.0).order(
        "after", "u", "2023-09-02 00:00:00"
    )
    report_df = attribution_run_date_range(spark, shop.write(tmp_path))
    assert_rows_equal(report_df, [("Referral", "2023-08-29", 4.0, 1.0, 30.0, 4.0, 7.5)])


def test_r_squared_is_null_for_constant_revenue_regardless_of_merge_order(
    spark, tmp_path
):
    shop = ShopDataset()
    for channel in range(150):
        for offset in range(40):
            session_id = f"s{channel}_{offset}"
            timestamp = f"{day(offset)} 10:00:00"
            shop.session(session_id, "u", timestamp, str(channel), cost=1.0 + offset)
            shop.order(session_id, "u", timestamp, 7.3 + channel, **{session_id: 1})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            spend_response_curves(spark, shop.write(tmp_path)).select("r_squared"),
            [(None,)] * 150,
        )


def test_paths_pairs_and_transitions_handle_repeated_channels(spark, tmp_path):
    shop = (
        ShopDataset()
        .order("c1", "u", f"{day(3)} 10:00:00", 5.0)
        .order("c2", "u", f"{day(9)} 10:00:00", -2.0)
    )
    for offset, channel in enumerate("BABA"):
        shop.session(f"s{offset}", "u", f"{day(offset)} 10:00:00", channel)
    shop.session("gone", "v", f"{day(0)} 10:00:00", "B").session(
        "lone", "w", f"{day(0)} 10:00:00", "C"
    )
    data_dir = shop.order("c3", "w", f"{day(1)} 10:00:00").write(tmp_path)
    assert_rows_equal(
        top_conversion_paths(spark, data_dir),
        [("B > A", 1, 2, 3.0, 3.5), ("C", 2, 1, 10.0, 1.0)],
    )
    assert_rows_equal(
        channel_pair_lift(spark, data_dir), [("A", "B", 2, 2, 2, 3.0, 1.5)]
    )
    from_b_df = (
        channel_transitions(spark, data_dir)
        .filter("from_state = 'channel:B'")
        .drop("from_state")
    )
    assert_rows_equal(
        from_b_df, [(state, 1, 1 / 3) for state in ("channel:A", "conversion", "exit")]
    )


def test_journey_is_assigned_to_batch_of_first_row(spark, golden_dir):
    batches_df = whole_journey_batches(spark, golden_dir, batch_size=3).filter(
        "conversion_id <= 'c3'"
    )
    assert_rows_equal(batches_df, [("c1", 2, 1, 1), ("c2", 4, 3, 1), ("c3", 1, 7, 3)])
    assert_rows_equal(
        split_journeys(spark, golden_dir, batch_size=3), [("c2", 4, 1, 2, 200.0)]
    )


def test_orphan_references_reports_missing_parents_and_credit_outside_journey(
    spark, tmp_path
):
    shop = (
        build_golden_shop()
        .add(ATTRIBUTION, ("x", "y", 1.0), ("c1", "s3", 0.1))
        .add(COSTS, ("y", 1.0))
    )
    issues = [
        ("credit_without_session", "x", "y"),
        ("credit_without_conversion", "x", "y"),
    ]
    issues += [
        ("cost_without_session", None, "y"),
        ("training_without_conversion", "z", None),
    ]
    orphans_df = orphan_references(
        spark, shop.trained("z").trained("z").trained(None).write(tmp_path)
    )
    assert_rows_equal(orphans_df, [*issues, ("credit_outside_journey", "c1", "s3")])


def test_view_through_window_is_one_day_and_uncredited_order_counts_as_first(
    spark, tmp_path
):
    shop = (
        ShopDataset()
        .session("s", "u", f"{day(0)} 10:00:00", flags="i")
        .order("a", "u", f"{day(0)} 10:00:00")
    )
    shop.order("b", "u", f"{day(0)} 10:00:00", s=0.1).order(
        "c", "u", f"{day(1)} 10:00:00", s=0.2
    )
    data_dir = shop.order("d", "u", f"{day(1)} 10:00:01", s=0.4).write(tmp_path)
    views_df = view_through_credit(spark, data_dir).drop("channel_name")
    assert_rows_equal(
        views_df, [("recent_view", 1, 1, 0.2, 2.0), ("other_view", 1, 2, 0.5, 5.0)]
    )
    assert_rows_equal(
        new_vs_repeat_credit(spark, data_dir), [("Referral", "repeat", 3, 1, 0.7, 7.0)]
    )


def test_spend_at_last_order_timestamp_is_unconverted(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("a", "u", f"{day(0)} 09:59:59", cost=3.0)
        .session("b", "u", f"{day(0)} 10:00:00", cost=1.0)
    )
    shop.session("free", "u", f"{day(1)} 10:00:00").order(
        "refund", "u", f"{day(0)} 10:00:00", -5.0
    )
    daily_df = unconverted_spend(spark, shop.write(tmp_path)).drop("channel_name")
    assert_rows_equal(
        daily_df, [(day(0), 2, 4.0, 1, 1.0, 0.25), (day(1), 1, 0.0, 1, 0.0, None)]
    )


def test_feed_lateness_deduplicates_dated_deliveries_and_allows_negative_lag(
    spark, tmp_path
):
    deliveries = [
        (1, "2023-09-03"),
        (2, "2023-08-31"),
        (2, "2023-08-31"),
        (3, "2023-08-31"),
        (4, "2023-9-1"),
        (5, None),
    ]
    shop = ShopDataset().add(
        CONVERSION_FEED,
        *(
            (seq, FEED_START, "c", None, date_str, "", 1.0)
            for seq, date_str in deliveries
        ),
    )
    assert_rows_equal(
        feed_lateness(spark, shop.write(tmp_path)).drop("feed"),
        [(-1, 1, 1 / 3), (2, 2, 1.0)],
    )


def test_split_order_is_double_counted_until_credit_is_normalised(spark, tmp_path):
    shop = (
        ShopDataset()
        .session("a", "u", f"{day(0)} 10:00:00", cost=4.0)
        .session("b", "u", f"{day(0)} 11:00:00")
    )
    data_dir = shop.order(
        "c", "u", f"{day(1)} 10:00:00", 20.0, a=1.0, b=1.0, unknown=0.5
    ).write(tmp_path)
    assert_rows_equal(
        daily_channel_metrics(spark, data_dir),
        [("Referral", day(0), 2, 1, 2.0, 40.0, 4.0)],
    )
    assert_rows_equal(
        channel_report_whole_orders(spark, data_dir),
        [("Referral", day(0), 4.0, 1.0, 20.0, 4.0, 5.0)],
    )
