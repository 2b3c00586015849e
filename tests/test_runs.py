"""End-to-end tests for attribution runs: published output, idempotency and recovery after a failure."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.shop import FEED_START, build_golden_shop, build_response_body
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from touchledger.plans import attribution
from touchledger.plans.attribution import (
    AttributionRun,
    attribution_backfill,
    attribution_run,
    attribution_run_from_responses,
    score_journeys,
)
from touchledger.plans.attribution_sql import (
    ATTRIBUTION_BACKFILL_SQL,
    ATTRIBUTION_RUN_SQL,
    SCORE_JOURNEYS_SQL,
)
from touchledger.plans.ingest import conversion_feed_merge, session_feed_merge
from touchledger.plans.reports import channel_report_refresh
from touchledger.plans.rescoring import rescore_after_feeds, rescore_stale_journeys
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    ATTRIBUTION,
    REPORT,
    SESSION_FEED,
)
from touchledger.sources.tables import Table


class StoppedSparkStub(Exception):
    """Simulates a cluster failure."""


def stop(*_):
    raise StoppedSparkStub


def test_run_is_idempotent(spark, golden_dir, output_dir, caplog):
    first_run_rows = collect_rows(
        attribution_run(spark, golden_dir, output_dir=output_dir)
    )
    with caplog.at_level(logging.INFO, "touchledger"):
        assert_rows_equal(
            attribution_run(spark, golden_dir, output_dir=output_dir), first_run_rows
        )
    assert "scored 11 journey rows and wrote 5 report rows" in caplog.text
    assert_rows_equal(
        Table(spark, output_dir, REPORT).read(), [row[:5] for row in first_run_rows]
    )


@pytest.mark.parametrize(
    ("bounds", "journey_rows"),
    [({"start_date": "2023-08-31"}, 4), ({"end_date": "2023-08-30"}, 3)],
)
def test_run_accepts_open_ended_date_range(
    spark, golden_dir, output_dir, bounds, journey_rows
):
    attribution_run(spark, golden_dir, output_dir=output_dir, **bounds)
    attribution_df = Table(spark, output_dir, ATTRIBUTION).read()
    assert attribution_df.count() == journey_rows
    assert all(
        total == pytest.approx(1)
        for _, total in attribution_df.groupBy("conv_id").agg(F.sum("ihc")).collect()
    )


@pytest.mark.parametrize(
    "options",
    [
        {"start_date": "2023-8-1"},
        {"start_date": "2023-09-02", "end_date": "2023-09-01"},
        {"rule_set": "absent"},
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, golden_dir, output_dir, options
):
    with pytest.raises(ValueError):
        attribution_run(spark, golden_dir, output_dir=output_dir, **options)
    assert not Path(output_dir).exists()


def test_failed_run_preserves_previous_report_and_resumes_without_rescoring(
    spark, golden_dir, output_dir, monkeypatch
):
    Table(spark, output_dir, ATTRIBUTION).replace(Inputs(spark, golden_dir).credit)
    old_report = collect_rows(
        channel_report_refresh(spark, golden_dir, output_dir=output_dir)
    )
    with monkeypatch.context() as patched, pytest.raises(StoppedSparkStub):
        patched.setattr(AttributionRun, "publish_report", stop)
        attribution_run(spark, golden_dir, output_dir=output_dir, run_id="monday")
    assert_rows_equal(Table(spark, output_dir, REPORT).read(), old_report)

    monkeypatch.setattr(attribution, "model_credit", stop)
    assert_matches_sql(
        attribution_run(spark, golden_dir, output_dir=output_dir, run_id="monday"),
        golden_dir,
        ATTRIBUTION_RUN_SQL,
    )
    assert_matches_sql(
        Table(spark, output_dir, ATTRIBUTION).read(), golden_dir, SCORE_JOURNEYS_SQL
    )
    for run_options in (
        {"run_id": "tuesday"},
        {"run_id": "monday", "rule_set": "unpaid"},
        {},
    ):
        with pytest.raises(StoppedSparkStub):
            attribution_run(spark, golden_dir, output_dir=output_dir, **run_options)


def test_same_run_id_recomputes_report_after_data_changes(spark, tmp_path):
    new_order = (1, FEED_START, "c9", "u2", "2023-09-01", "00:00:00", 500.0)
    data_dir = build_golden_shop().add(CONVERSION_FEED, new_order).write(tmp_path)

    def run_and_sum_revenue() -> float:
        return (
            attribution_run(spark, data_dir, output_dir=data_dir, run_id="r")
            .agg(F.sum("ihc_revenue"))
            .first()[0]
        )

    assert run_and_sum_revenue() == pytest.approx(360, abs=0.05)
    for job in (rescore_after_feeds, conversion_feed_merge):
        job(spark, data_dir, output_dir=data_dir)
    assert run_and_sum_revenue() == pytest.approx(860, abs=0.05)


def test_backfill_rerun_includes_late_arriving_orders(spark, tmp_path, output_dir):
    attribution_backfill(
        spark, build_golden_shop().write(tmp_path), output_dir=output_dir
    )
    data_dir = (
        build_golden_shop()
        .order("c9", "u2", "2023-08-31 00:00:00", 500.0)
        .write(tmp_path)
    )
    assert_matches_sql(
        attribution_backfill(spark, data_dir, output_dir=output_dir),
        data_dir,
        ATTRIBUTION_BACKFILL_SQL,
    )


def test_different_report_options_reuse_attribution_and_reconcile_costs(
    spark, golden_dir, output_dir, monkeypatch
):
    attribution_run(spark, golden_dir, output_dir=output_dir, run_id="monday")
    monkeypatch.setattr(attribution, "model_credit", stop)
    report_df = attribution_run(
        spark,
        golden_dir,
        output_dir=output_dir,
        run_id="monday",
        all_days=True,
        cost_once=True,
    )
    assert_rows_equal(report_df.agg(F.count("*"), F.sum("cost")), [(7, 20.0)])


def test_resumed_backfill_skips_completed_months(
    spark, golden_dir, output_dir, monkeypatch
):
    original_publish_report = AttributionRun.publish_report
    with monkeypatch.context() as patched, pytest.raises(StoppedSparkStub):
        patched.setattr(
            AttributionRun,
            "publish_report",
            lambda run: (
                stop()
                if run.dates.start == "2023-09-01"
                else original_publish_report(run)
            ),
        )
        attribution_backfill(spark, golden_dir, output_dir=output_dir, months_at_once=1)
    august_files = sorted(Path(output_dir, "months", "2023-08").rglob("*"))

    assert_matches_sql(
        attribution_backfill(spark, golden_dir, output_dir=output_dir),
        golden_dir,
        ATTRIBUTION_BACKFILL_SQL,
    )
    assert sorted(Path(output_dir, "months", "2023-08").rglob("*")) == august_files


def test_long_backfill_with_staged_months_matches_reference_sql(spark, tmp_path):
    shop = (
        build_golden_shop()
        .trained("c3")
        .order("alone in its month", "u1", "2022-12-31 00:00:00")
    )
    for month in ("2023-01", "2023-02"):
        shop.session(month, "u9", f"{month}-10 10:00:00", cost=2.5).order(
            month, "u9", f"{month}-28 10:00:00"
        )
        shop.session(f"{month} untimed", "u9", f"{month}-10 unknown", cost=1.0)
    data_dir = shop.write(tmp_path)
    assert_matches_sql(
        attribution_backfill(spark, data_dir), data_dir, ATTRIBUTION_BACKFILL_SQL
    )


def test_failed_response_affects_only_its_own_batch(
    spark, tmp_path, output_dir, caplog
):
    shop = (
        build_golden_shop()
        .reply(1, build_response_body(("c7", "s8", 1.0)))
        .reply(2, build_response_body(("c7", "s8", 0.5)), status=206)
    )
    data_dir = shop.reply(3, None, status=None).write(tmp_path)
    Table(spark, output_dir, ATTRIBUTION).replace(Inputs(spark, data_dir).credit)
    with caplog.at_level(logging.INFO, "touchledger"):
        report_df = attribution_run_from_responses(
            spark, data_dir, output_dir=output_dir
        )
    assert_rows_equal(
        report_df, [("Display Ads", "2023-08-31", 3.0, 1.0, 60.0, 3.0, 20.0)]
    )
    assert "2 replies failed" in caplog.text


def test_rescoring_updates_only_stale_journeys_and_is_idempotent(
    spark, tmp_path, output_dir
):
    shop = (
        build_golden_shop().trained("c3").session("late", "u4", "2023-08-31 08:30:00")
    )
    data_dir = shop.order("c9", "u2", "2023-09-01 00:00:00").write(tmp_path)
    first_run_df = rescore_stale_journeys(spark, data_dir, output_dir=output_dir)
    expected_origins = dict.fromkeys(["c1", "c2", "c4", "c5", "c6"], "kept") | {
        "c7": "rescored",
        "c9": "new",
    }
    assert_rows_equal(
        first_run_df.select("conv_id", "origin").distinct(), expected_origins.items()
    )
    assert_rows_equal(
        rescore_stale_journeys(spark, data_dir, output_dir=output_dir),
        first_run_df.withColumn("origin", F.lit("kept")),
    )


def test_incremental_rescoring_matches_full_scoring_after_merge(spark, tmp_path):
    reassigned_session = (
        1,
        FEED_START,
        "s8",
        "u5",
        "2023-08-31",
        "07:00:00",
        "Display Ads",
        0,
        0,
        0,
    )
    new_order = (1, FEED_START, "c9", "u2", "2023-09-01", "00:00:00", 5.0)
    data_dir = (
        build_golden_shop()
        .add(SESSION_FEED, reassigned_session)
        .add(CONVERSION_FEED, new_order)
        .write(tmp_path)
    )
    for job in (
        score_journeys,
        rescore_after_feeds,
        session_feed_merge,
        conversion_feed_merge,
    ):
        job(spark, data_dir, output_dir=data_dir)
    table = Table(spark, data_dir, ATTRIBUTION)
    assert_rows_equal(table.read(), score_journeys(spark, data_dir))
    patch_df = spark.read.parquet(table.path_of(table.current().folders[-1]))
    assert_rows_equal(patch_df.select("conv_id").distinct(), [("c8",), ("c9",)])
