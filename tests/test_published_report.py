"""Tests for exporting the published report and running SQL files against all tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.shop import ShopDataset, build_golden_shop
from tests.support import assert_rows_equal, collect_rows
from touchledger.plans.maintenance import ensure_tables
from touchledger.plans.own_queries import channel_summary, run_sql_file
from touchledger.plans.reports import channel_report_refresh, export_published_report


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = build_golden_shop().write(tmp_path_factory.mktemp("published"))
    channel_report_refresh(spark, data_dir, output_dir=data_dir)
    return data_dir


def test_export_matches_published_table_after_sources_change(spark, tmp_path):
    data_dir = build_golden_shop().write(tmp_path)
    published_rows = collect_rows(
        channel_report_refresh(spark, data_dir, output_dir=data_dir, all_days=True)
    )
    ShopDataset().write(tmp_path)
    assert len(published_rows) == 7
    assert_rows_equal(
        export_published_report(spark, data_dir, output_dir=data_dir).drop(
            "cpo", "roas"
        ),
        published_rows,
    )


def test_export_raises_for_missing_table_and_writes_header_for_empty_table(
    spark, output_dir
):
    with pytest.raises(FileNotFoundError):
        export_published_report(spark, output_dir)
    ensure_tables(spark, output_dir)
    export_published_report(spark, output_dir, output_dir=output_dir)
    export_path = Path(output_dir, "exports", "channel_reporting.csv")
    assert (
        export_path.read_text() == "channel_name,date,cost,ihc,ihc_revenue,cpo,roas\n"
    )


def test_sql_file_can_query_all_tables_and_binds_parameters_as_literals(
    spark, folder, tmp_path
):
    tables = [
        "session_sources",
        "conversions",
        "session_costs",
        "attribution_customer_journey",
        "channel_reporting",
    ]
    query_file = tmp_path / "counts.sql"
    query_file.write_text(
        f"SELECT :label, :share, :gap, {', '.join(f'(SELECT count(*) FROM {t})' for t in tables)};"
    )
    parameters = {"label": "x'; DROP TABLE conversions --", "share": 0.5, "gap": None}
    result_df = run_sql_file(
        spark, folder, query_file=str(query_file), parameters=parameters
    )
    assert_rows_equal(result_df, [(*parameters.values(), 8, 8, 7, 11, 5)])
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql_file(
            spark, folder, query_file=str(query_file), parameters={"label": "x"}
        )
    with pytest.raises(FileNotFoundError):
        run_sql_file(spark, folder, query_file=str(tmp_path / "absent.sql"))


def test_channel_summary_applies_only_specified_filters(spark, folder):
    summary_df = channel_summary(
        spark, folder, min_revenue=200.0, skip_channel="Video Ads"
    )
    expected = [
        ("Referral", 1, 1.0, 0.0, 0, 0.0),
        ("Social Ads", 2, 3.0, 50.0, 1, 100.0),
    ]
    assert_rows_equal(summary_df.filter("channel_name >= 'R'"), expected)
