"""Test that jobs filtered by date range or key scan only a small fraction of historical data."""

from collections.abc import Iterator
from datetime import date, timedelta

import pytest

from tests.shop import FEED_START, ShopDataset, build_response_body, write_parquet
from tests.support import count_scanned_rows, session_settings
from touchledger.functions.calendar import DateRange
from touchledger.plans.attribution import model_credit
from touchledger.plans.ingest import session_feed_merge
from touchledger.plans.training import load_model
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    ATTRIBUTION,
    SCORING_RESPONSES,
    SESSION_FEED,
    SESSIONS,
)
from touchledger.sources.tables import Table
from touchledger.streaming.credit import (
    ORDER_CREDIT,
    stream_attribution_upsert,
    stream_conversion_journeys,
)

HISTORY_SIZE = 8_000


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    shop = ShopDataset().add(
        SESSION_FEED,
        (1, FEED_START, "s1", "u1", "2023-06-02", "09:00:00", "Referral", 0, 0, 0),
    )
    for i in range(HISTORY_SIZE):
        day = date(2023, 1, 1) + timedelta(days=i % 365)
        shop.session(f"s{i}", f"u{i}", f"{day} 10:00:00")
        shop.order(f"c{i}", f"u{i}", f"{day} 11:00:00", **{f"s{i}": 1.0})
    return shop.write(tmp_path_factory.mktemp("history"))


@pytest.fixture(autouse=True)
def as_if_large(spark) -> Iterator[None]:
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_date_range_prunes_scan_after_merge(spark, history_dir, output_dir):
    session_feed_merge(spark, history_dir, output_dir=output_dir)
    inputs = Inputs(
        spark, history_dir, {SESSIONS.name: Inputs(spark, output_dir).sessions}
    )
    credit_df = model_credit(
        inputs, load_model(inputs), DateRange("2023-06-01", "2023-06-04")
    )
    assert 0 < count_scanned_rows(credit_df, output_dir) < HISTORY_SIZE / 5


@pytest.mark.parametrize(
    ("job", "table", "feed", "delivery"),
    [
        (
            stream_attribution_upsert,
            ATTRIBUTION,
            SCORING_RESPONSES,
            (1, 1, FEED_START, 200, build_response_body(("c7", "s7", 0.5))),
        ),
        (
            stream_conversion_journeys,
            ORDER_CREDIT,
            CONVERSION_FEED,
            (1, FEED_START, "c", "u7", "2024", "", 5.0),
        ),
    ],
)
def test_single_key_micro_batch_prunes_scan(
    spark, history_dir, tmp_path, monkeypatch, job, table, feed, delivery
):
    output_dir = str(tmp_path / "output")
    original_patch = Table.patch
    scanned_row_counts = []

    def patch_and_record_scan(target, df, *args, **kwargs):
        if target.spec.name == table.name:
            scanned_row_counts.append(count_scanned_rows(df, output_dir))
        original_patch(target, df, *args, **kwargs)

    monkeypatch.setattr(Table, "patch", patch_and_record_scan)
    write_parquet(feed, [delivery], tmp_path / "inbox" / feed.name / "1.parquet")
    job(spark, history_dir, output_dir=output_dir, inbox_dir=str(tmp_path / "inbox"))
    assert 0 < sum(scanned_row_counts) < HISTORY_SIZE / 5
