"""Test feed merges and input data quality audits."""

import unicodedata

import regex
from pyspark.sql import functions as F

from tests.shop import CHANNELS, FEED_START, build_golden_shop
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows
from touchledger.plans.audits import (
    channel_label_audit,
    get_table_validity,
    validate_constraints,
)
from touchledger.plans.ingest import (
    conversion_feed_merge,
    cost_restatement,
    session_feed_merge,
)
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import CONVERSION_FEED, COST_FEED
from touchledger.sources.versions import VersionedFolder


def test_incomplete_latest_record_is_quarantined_and_not_merged(
    spark, tmp_path, output_dir
):
    refund_row = (1, FEED_START, "c1", "u1", "2023-08-31", "12:00:00", -5.0)
    incomplete_row = (2, FEED_START, "c1", None, "2023-08-31", "12:00:00", None)
    data_dir = (
        build_golden_shop()
        .add(CONVERSION_FEED, incomplete_row, refund_row, incomplete_row)
        .write(tmp_path)
    )
    merged_df = conversion_feed_merge(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(
        merged_df.filter(F.col("origin") != "kept"),
        [(*refund_row[2:], 100.0, "replaced")],
    )
    quarantine_df = spark.read.parquet(
        VersionedFolder(
            spark, f"{output_dir}/conversion_feed_quarantine"
        ).current_path()
    )
    assert_rows_equal(quarantine_df, [(*incomplete_row, "missing user_id, revenue")])


def test_session_merge_is_idempotent_and_visible_to_downstream_jobs(
    spark, awkward_dir, output_dir
):
    first_run_rows = collect_rows(
        session_feed_merge(spark, awkward_dir, output_dir=output_dir).drop("origin")
    )
    rerun_df = session_feed_merge(spark, awkward_dir, output_dir=output_dir)
    assert rerun_df.filter(F.col("origin") == "inserted").isEmpty()
    assert_rows_equal(Inputs(spark, output_dir).sessions, first_run_rows)


def test_cost_restatement_overwrites_with_null_and_is_idempotent(
    spark, tmp_path, output_dir
):
    cost_updates = [
        (1, "s1", 5.0),
        (2, "s1", None),
        (3, "s2", 0.0),
        (4, "unknown", 8.0),
        (5, None, 1.0),
    ]
    shop = build_golden_shop().add(
        COST_FEED,
        *((record_id, FEED_START, *fields) for record_id, *fields in cost_updates),
    )
    data_dir = shop.write(tmp_path)
    assert_rows_equal(
        cost_restatement(spark, data_dir, output_dir=output_dir),
        [("Social Ads", "2023-08-29", 1, 3.0, 1.0)],
    )
    assert cost_restatement(spark, data_dir, output_dir=output_dir).isEmpty()
    assert ("unknown", 8.0) in collect_rows(Inputs(spark, output_dir).costs)


def test_constraint_validation_reports_validity_per_table(spark, tmp_path):
    shop = (
        build_golden_shop()
        .session("s9", "u", "2023-02-30 10:00:00")
        .add(COST_FEED, *[(1, FEED_START, "s1", None)] * 2)
    )
    table_validity = get_table_validity(
        validate_constraints(spark, shop.write(tmp_path))
    )
    assert len(table_validity) == 7
    assert [table for table, is_valid in table_validity.items() if not is_valid] == [
        "cost_feed",
        "session_sources",
    ]


def test_label_audit_matches_python_reference(spark, awkward_dir):
    def normalize_label(label: str) -> str:
        return regex.sub(
            r"\p{White_Space}+", " ", unicodedata.normalize("NFKC", label).lower()
        ).strip(" ")

    canonical_labels = {normalize_label(label): label for label in CHANNELS}
    totals_sql = """
        SELECT channel_name, count(*), coalesce(sum(cost), 0)
        FROM session_sources LEFT JOIN session_costs USING (session_id) GROUP BY 1"""
    expected = []
    for label, session_count, cost in fetch_sql_rows(awkward_dir, totals_sql):
        canonical_label = canonical_labels.get(normalize_label(label))
        status = (
            "known"
            if label in CHANNELS
            else "variant" if canonical_label else "unknown"
        )
        expected.append(
            (
                label,
                normalize_label(label),
                status,
                canonical_label,
                session_count,
                cost,
            )
        )
    assert {row[2] for row in expected} == {"known", "variant", "unknown"}
    assert_rows_equal(channel_label_audit(spark, awkward_dir), expected)
