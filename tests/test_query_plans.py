"""Tests for physical plan properties that determine whether a job scales on a cluster."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.shop import FEED_START, build_golden_shop, build_response_body
from tests.support import assert_rows_equal, session_settings
from touchledger.functions.calendar import DateRange
from touchledger.models import odds
from touchledger.operators.merge import lookup_rows
from touchledger.plans.attribution import model_credit
from touchledger.plans.exchange import attribution_upsert
from touchledger.plans.heuristics import (
    attribution_model_comparison,
    journeys_since_last_order,
    last_non_direct_attribution,
)
from touchledger.plans.ingest import (
    conversion_feed_merge,
    cost_restatement,
    session_feed_merge,
)
from touchledger.plans.own_queries import parameterized_query
from touchledger.plans.predictions import conversion_propensity
from touchledger.plans.reports import channel_report
from touchledger.plans.rescoring import rescore_stale_journeys
from touchledger.plans.sketches import approx_audience_overlap
from touchledger.plans.stages import attribution_records
from touchledger.plans.training import load_model
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    ATTRIBUTION,
    REDISTRIBUTION_RULES,
    SESSION_FEED,
    SESSIONS,
    TRAINING,
)
from touchledger.sources.tables import Table


@pytest.fixture
def plan_of(spark, capsys) -> Iterator[Callable[[DataFrame], str]]:
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


def shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    )


def test_scoring_shuffles_sessions_once_and_uses_no_python_udfs(
    spark, small_dir, plan_of
):
    inputs = Inputs(spark, small_dir)
    plan = plan_of(load_model(inputs).score(inputs.sessions, inputs.conversions))
    assert shuffle_keys(plan) == ["user_id", "user_id"]
    assert plan.count("Window [") == 4 and "Python" not in plan


def test_date_filters_are_pushed_down_to_scans(spark, small_dir, plan_of):
    inputs = Inputs(spark, small_dir)
    credit_df = model_credit(
        inputs, load_model(inputs), DateRange("2023-08-29", "2023-09-01")
    )
    query_df = parameterized_query(
        spark, small_dir, start_date="2023-08-29", end_date="2023-09-01"
    )
    for plan in (plan_of(credit_df), plan_of(query_df)):
        assert (
            "GreaterThanOrEqual(event_date,2023-08-29)" in plan
            and "LessThanOrEqual(conv_date,2023-09-01)" in plan
        )


def test_report_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(channel_report(spark, small_dir))
    assert "struct<session_id:string,event_date:string,channel_name:string>" in plan
    assert "struct<conv_id:string,revenue:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        last_non_direct_attribution,
        journeys_since_last_order,
        attribution_model_comparison,
    ],
)
def test_timeline_jobs_never_join_orders_with_sessions(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert shuffle_keys(plan).count("user_id") == 1 and "Join [user_id" not in plan


def test_audience_overlap_uses_equi_join_across_multiple_partitions(
    spark, large_dir, plan_of
):
    pairs_df = approx_audience_overlap(spark, large_dir)
    assert not re.search("Cartesian|NestedLoop", plan_of(pairs_df))
    assert len(set(pairs_df.select(F.spark_partition_id()).collect())) > 1


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (attribution_upsert, ATTRIBUTION),
        (rescore_stale_journeys, ATTRIBUTION),
        (session_feed_merge, SESSIONS),
        (conversion_feed_merge, CONVERSIONS),
        (cost_restatement, COSTS),
    ],
)
def test_merge_writes_incrementally_without_full_outer_join(
    spark, tmp_path, plan_of, job, spec
):
    shop = (
        build_golden_shop()
        .order("c9", "u3", "2023-09-01 00:00:00")
        .reply(1, build_response_body(("c1", "s1", 0.1)))
    )
    for feed, table in (
        (SESSION_FEED, SESSIONS),
        (CONVERSION_FEED, CONVERSIONS),
        (COST_FEED, COSTS),
    ):
        shop.add(feed, (1, FEED_START, *shop.rows[table.name][0]))
    data_dir = shop.write(tmp_path)
    assert "FullOuter" not in plan_of(job(spark, data_dir, output_dir=data_dir))
    assert spark.read.parquet(f"{data_dir}/{spec.name}/data-*").count() == 1


def test_predictions_shuffle_only_for_levels_beyond_broadcast_limit(
    spark, small_dir, plan_of, monkeypatch
):
    broadcast_result_df = conversion_propensity(spark, small_dir)
    assert "level" not in shuffle_keys(plan_of(broadcast_result_df))
    monkeypatch.setattr(odds, "MAX_BROADCAST_LEVELS", 3)
    assert_rows_equal(conversion_propensity(spark, small_dir), broadcast_result_df)


def test_json_response_bodies_and_entries_are_parsed_once(spark, small_dir, plan_of):
    assert plan_of(attribution_records(spark, small_dir)).count("from_json") == 2


def test_lookup_filters_table_before_applying_patches(
    spark, small_dir, output_dir, plan_of
):
    credit_df = Inputs(spark, small_dir).credit
    table = Table(spark, output_dir, ATTRIBUTION).create_if_absent(credit_df)
    table.patch(credit_df.filter("ihc = 1"))
    plan = plan_of(
        lookup_rows(table, credit_df.filter("ihc > 0.5").select("session_id"))
    )
    assert plan.index("LeftAnti") < plan.index("LeftSemi")


def test_catalog_tables_bucketed_by_user_are_scored_without_shuffle(
    spark, small_dir, tmp_path, plan_of
):
    file_inputs = Inputs(spark, small_dir)
    catalog_inputs = Inputs(spark, "catalog:shop")
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}'")
    for spec in (SESSIONS, CONVERSIONS):
        file_inputs.read(spec).write.bucketBy(4, "user_id").saveAsTable(
            f"shop.{spec.name}"
        )
    for spec in (TRAINING, REDISTRIBUTION_RULES):
        file_inputs.read(spec).write.saveAsTable(f"shop.{spec.name}")
    credit_df = load_model(catalog_inputs).score(
        catalog_inputs.sessions, catalog_inputs.conversions
    )
    assert "Exchange" not in plan_of(credit_df)
    assert_rows_equal(
        credit_df,
        load_model(file_inputs).score(file_inputs.sessions, file_inputs.conversions),
    )
