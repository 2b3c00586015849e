"""Tests for daily runs: point-in-time inputs, report history and recovery after a failure."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.shop import ShopDataset
from tests.support import assert_rows_equal
from touchledger.plans.schedule import daily_run, scheduled_daily_runs
from touchledger.sources.schemas import CONVERSION_FEED, CONVERSIONS
from touchledger.sources.tables import Table

HISTORY = [
    ("2023-09-30", 10.0, "2023-09-30", "2023-09-30"),
    ("2023-10-01", 25.0, "2023-09-30", "2023-10-01"),
    ("2023-10-02", 25.0, "2023-09-30", "2023-10-01"),
    ("2023-10-09", 25.0, "2023-10-09", "2023-10-09"),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write an order with a correction, a stale update, an invalid update, and a user change that is later reverted."""
    shop = (
        ShopDataset()
        .session("s", "u", "2023-09-01 10:00:00", cost=2.0)
        .order("c", "u", "2023-09-02 10:00:00", 10.0)
    )
    updates = [
        (5, 1, "u", 25.0),
        (4, 2, "u", 99.0),
        (9, 2, "u", None),
        (6, 3, "other", 25.0),
        (7, 9, "u", 25.0),
    ]
    for feed_id, day, user, revenue in updates:
        shop.add(
            CONVERSION_FEED,
            (
                feed_id,
                datetime(2023, 10, day, 23),
                "c",
                user,
                "2023-09-02",
                "10:00:00",
                revenue,
            ),
        )
    return shop.write(tmp_path)


def test_runs_resume_after_failure_and_track_inserted_and_updated_dates(
    spark, data_dir, output_dir, monkeypatch
):
    original_merge = Table.merge

    def fail_after_attribution_write(table, rows, label):
        if table.spec is CONVERSIONS and label.endswith("2023-10-03"):
            raise RuntimeError("the cluster is gone")
        return original_merge(table, rows, label)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(Table, "merge", fail_after_attribution_write)
        scheduled_daily_runs(spark, data_dir, output_dir=output_dir)

    columns = ["run_date", "ihc_revenue", "inserted_date", "updated_date"]
    assert_rows_equal(
        daily_run(spark, data_dir, run_date="2023-10-09", output_dir=output_dir).select(
            columns
        ),
        HISTORY[3:],
    )
    files = sorted(Path(output_dir).rglob("*"))
    assert_rows_equal(
        scheduled_daily_runs(spark, data_dir, output_dir=output_dir).select(columns),
        HISTORY,
    )
    assert sorted(Path(output_dir).rglob("*")) == files
    exported_csv = Path(output_dir, "exports", "channel_reporting.csv").read_text()
    assert exported_csv.splitlines()[1:] == [
        "Referral,2023-09-01,2.0,1.0,25.0,2.0,12.5"
    ]


def test_run_is_not_committed_until_previous_report_is_published(
    spark, data_dir, output_dir, monkeypatch
):
    def fail_before_history_append(table, rows, label):
        raise RuntimeError("the cluster is gone")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(Table, "append", fail_before_history_append)
        scheduled_daily_runs(spark, data_dir, output_dir=output_dir)

    resumed_df = daily_run(
        spark, data_dir, run_date="2023-09-30", output_dir=output_dir
    )
    assert_rows_equal(
        resumed_df.select("run_date", "ihc_revenue", "inserted_date", "updated_date"),
        HISTORY[:1],
    )


def test_rejects_malformed_run_date_before_writing(spark, data_dir, output_dir):
    with pytest.raises(ValueError):
        daily_run(spark, data_dir, run_date="2023-10-1", output_dir=output_dir)
    assert not Path(output_dir).exists()
