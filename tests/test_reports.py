"""Test the channel report against manually calculated values."""

from pathlib import Path

from tests.shop import build_golden_shop, build_response_body
from tests.support import assert_rows_equal
from touchledger.plans.reports import (
    channel_report_changes,
    channel_report_cost_once,
    channel_report_export,
    channel_report_refresh,
    dropped_channel_days,
)
from touchledger.sources.schemas import REPORT
from touchledger.sources.tables import Table

HEADER = "channel_name,date,cost,ihc,ihc_revenue,cpo,roas"


def read_exported_lines(output_dir: str) -> list[str]:
    return Path(output_dir, "exports", "channel_reporting.csv").read_text().splitlines()


def test_exported_csv_matches_expected_values(spark, golden_dir, output_dir):
    channel_report_export(spark, golden_dir, output_dir=output_dir)
    assert read_exported_lines(output_dir) == [
        HEADER,
        # With no cost row to divide by, ROAS defaults to 0.
        "Direct Traffic,2023-09-01,0.0,0.5,99.2,0.0,0.0",
        # The credit upper bound of 2 is inclusive, and the session's cost is counted for both orders.
        "Display Ads,2023-08-31,6.0,2.0,60.0,3.0,10.0",
        "Organic Traffic,2023-08-30,0.0,0.75,100.0,0.0,0.0",
        # Credit is rounded to 0 before CPO is calculated, so CPO defaults to 0.
        "Paid Search Brand,2023-08-31,4.0,0.0,0.8,0.0,0.2",
        # One session's cost is counted twice; another's is counted once even though it has no credit.
        "Social Ads,2023-08-29,5.0,0.75,100.0,6.67,20.0",
    ]


def test_empty_report_overwrites_table_and_export(
    spark, golden_dir, empty_dir, output_dir
):
    for data_dir in (golden_dir, empty_dir):
        channel_report_refresh(spark, data_dir, output_dir=output_dir)
        channel_report_export(spark, data_dir, output_dir=output_dir)
    assert Table(spark, output_dir, REPORT).read().isEmpty()
    assert read_exported_lines(output_dir) == [HEADER]


def test_drops_channel_days_with_excess_or_no_credit(spark, golden_dir):
    assert_rows_equal(
        dropped_channel_days(spark, golden_dir),
        [
            ("Referral", "2023-08-30", "over", 1, 1.0, 3.0, 30.0),
            ("Video Ads", "2023-08-30", "no_credit", 1, 9.0, 0.0, 0.0),
        ],
    )


def test_deduplicated_cost_matches_source_total(spark, golden_dir):
    assert (
        sum(row.cost for row in channel_report_cost_once(spark, golden_dir).collect())
        == 20.0
    )


def test_scoring_responses_insert_update_and_delete_report_rows(
    spark, tmp_path, output_dir
):
    shop = build_golden_shop().reply(
        1,
        build_response_body(
            ("c3", "s7", 0.0), ("c8", "s8", 0.5), ("c8", "s5", 0.25), ("c7", "s5", 0.0)
        ),
    )
    assert_rows_equal(
        channel_report_changes(spark, shop.write(tmp_path), output_dir=output_dir),
        [
            ("Referral", "2023-08-30", "inserted", None, 3.0, None, 2.0, None, 20.0),
            ("Display Ads", "2023-08-31", "deleted", 6.0, None, 2.0, None, 60.0, None),
            ("Social Ads", "2023-08-29", "updated", 5.0, 6.0, 0.75, 1.0, 100.0, 112.5),
        ],
    )
    published_channels = {
        row.channel_name for row in Table(spark, output_dir, REPORT).read().collect()
    }
    assert "Referral" in published_channels and "Display Ads" not in published_channels
