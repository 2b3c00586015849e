"""Tests that small incremental updates shuffle only a fraction of the history and match a full rebuild."""

from collections.abc import Iterator
from datetime import datetime

import pytest

from tests.shop import ShopDataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_shuffled_rows,
    session_settings,
    shuffles_of_writes,
)
from touchledger.operators import sifting
from touchledger.operators.sifting import bloom_semi_join, bloom_anti_join
from touchledger.plans.rescoring import rescore_after_feeds
from touchledger.plans.rescoring_sql import RESCORE_AFTER_FEEDS_SQL
from touchledger.plans.schedule import daily_run, scheduled_daily_runs
from touchledger.plans.schedule_sql import SCHEDULED_DAILY_RUNS_SQL
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    COST_FEED,
    SESSION_FEED,
    SESSIONS,
)
from touchledger.sources.tables import Table

HISTORY_SIZE = 6_000
RECEIVED_AT = datetime(2023, 10, 1, 12)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write a large history with a few feed updates.

    The updates change a session's channel, reassign one to another user, move one to after its order, add a new
    session, and correct one revenue and one cost.
    """
    shop = ShopDataset()
    for i in range(HISTORY_SIZE):
        channel = f"Partner {i}" if i < 8 else "Referral"
        shop.session(f"s{i}", f"u{i}", "2023-09-01 10:00:00", channel, cost=1.0)
        shop.order(f"c{i}", f"u{i}", "2023-09-02 10:00:00", **{f"s{i}": 0.5})
    shop.add(
        SESSION_FEED,
        (1, RECEIVED_AT, "s1", "u1", "2023-09-01", "10:00:00", "Video Ads", 0, 0, 0),
        (2, RECEIVED_AT, "s2", "u3", "2023-09-01", "09:00:00", "Social Ads", 1, 0, 0),
        (3, RECEIVED_AT, "s4", "u4", "2023-09-03", "10:00:00", "Partner 4", 0, 0, 0),
        (4, RECEIVED_AT, "later", "u7", "2023-10-01", "10:00:00", "Partner 7", 0, 0, 0),
    )
    shop.add(
        CONVERSION_FEED, (1, RECEIVED_AT, "c5", "u5", "2023-09-02", "10:00:00", 70.0)
    )
    return shop.add(COST_FEED, (1, RECEIVED_AT, "s6", 3.0)).write(
        tmp_path_factory.mktemp("history")
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(("key_count", "words"), [(0, 100), (300, 100), (300, 2)])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, key_count, words
):
    monkeypatch.setattr(sifting, "MAX_FILTER_WORDS", words)
    df = spark.range(2_000).selectExpr("string(nullif(id % 1000, 0)) AS key", "id")
    keys_df = spark.range(key_count).selectExpr(
        "string(nullif(id % 250 * 5, 0)) AS key"
    )
    assert_rows_equal(
        bloom_semi_join(df, keys_df, "key"), df.join(keys_df, "key", "left_semi")
    )
    assert_rows_equal(
        bloom_anti_join(df, keys_df, "key"), df.join(keys_df, "key", "left_anti")
    )


def test_incremental_rescoring_avoids_full_shuffle_of_inputs_and_attribution(
    spark, as_if_large, history_dir
):
    with shuffles_of_writes() as shuffled_row_counts:
        attribution_df = rescore_after_feeds(spark, history_dir)
    assert_matches_sql(attribution_df, history_dir, RESCORE_AFTER_FEEDS_SQL)
    assert (
        0
        < sum(shuffled_row_counts) + count_shuffled_rows(attribution_df)
        < HISTORY_SIZE / 5
    )


def test_daily_run_avoids_full_shuffle_of_history(
    spark, as_if_large, history_dir, output_dir
):
    daily_run(spark, history_dir, run_date="2023-09-30", output_dir=output_dir)
    with shuffles_of_writes() as shuffled_row_counts:
        reports_df = scheduled_daily_runs(spark, history_dir, output_dir=output_dir)
    assert_matches_sql(reports_df, history_dir, SCHEDULED_DAILY_RUNS_SQL)
    assert 0 < sum(shuffled_row_counts) < HISTORY_SIZE / 5


def test_daily_run_reflects_sessions_updated_by_another_job(
    spark, tmp_path, output_dir
):
    data_dir = (
        ShopDataset()
        .session("s", "u", "2023-09-01 10:00:00")
        .order("c", "u", "2023-09-02 10:00:00")
        .write(tmp_path)
    )
    daily_run(spark, data_dir, run_date="2023-09-30", output_dir=output_dir)
    sessions_table = Table(spark, output_dir, SESSIONS)
    sessions_table.merge(sessions_table.read().replace("Referral", "Video Ads"))
    report_df = daily_run(spark, data_dir, run_date="2023-10-01", output_dir=output_dir)
    assert_rows_equal(report_df.select("channel_name", "ihc"), [("Video Ads", 1.0)])
