"""Hot key splitting changes how rows are partitioned without changing the results."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    get_reference_sql,
)
from touchledger.catalog import discover_jobs
from touchledger.frames import create_local_df
from touchledger.operators.journeys import build_journey_groups
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.skew import HotKeys
from touchledger.scratch import materialize
from touchledger.session import (
    HOT_KEY_ROWS_SETTING,
    HOT_KEY_SHARE_SETTING,
    get_parallelism,
)
from touchledger.sources.inputs import Inputs

AGGREGATES = {
    F.sum: sum,
    F.min: lambda values: min(values, default=None),
    F.max: lambda values: max(values, default=None),
}
WINDOW_FRAMES = {
    Span.ALL: lambda values, i: values,
    Span.BEFORE: lambda values, i: values[:i],
    Span.SO_FAR: lambda values, i: values[: i + 1],
    Span.AFTER: lambda values, i: values[i + 1 :],
}


def compute_expected_aggregates(rows: list[tuple]) -> list[tuple]:
    results = []
    for key in {row[0] for row in rows}:
        group = sorted(row for row in rows if row[0] == key)
        values = [row[-1] for row in group]
        for i, row in enumerate(group):
            windows = [
                [value for value in frame(values, i) if value is not None]
                for frame in WINDOW_FRAMES.values()
            ]
            results.append(
                (
                    *row,
                    *(
                        aggregate(window)
                        for aggregate in AGGREGATES.values()
                        for window in windows
                    ),
                )
            )
    return results


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaaaabbc"),
            st.text('a éＡ\U0001f39f"\\', max_size=2),
            st.none() | st.integers(-9, 9),
        ),
        min_size=50,
        max_size=120,
    )
)
def test_window_aggregates_match_for_sliced_and_unsliced_groups(
    spark, eager_splitting, samples
):
    rows = [
        (key, sort_key, i, value) for i, (key, sort_key, value) in enumerate(samples)
    ]
    groups = OrderedGroups.of(
        create_local_df(spark, rows, "key STRING, place STRING, number INT, value INT"),
        ["key"],
        ["place", "number"],
    )
    window_aggregates = {
        f"{aggregate.__name__}_{frame.name}": Fold(aggregate, "value", frame)
        for aggregate in AGGREGATES
        for frame in WINDOW_FRAMES
    }
    assert groups.sliced is not None
    assert_rows_equal(
        groups.fold(**window_aggregates).rows(), compute_expected_aggregates(rows)
    )


@pytest.mark.parametrize("count", [0, 5, 700])
def test_global_positions_have_no_gaps(spark, eager_splitting, count):
    names = [str(number) for number in random.Random(0).sample(range(10_000), count)]
    global_group = OrderedGroups.single(
        create_local_df(spark, [(name,) for name in names], "name STRING"), ["name"]
    )
    expected = [
        (name, position, count) for position, name in enumerate(sorted(names), start=1)
    ]
    assert_rows_equal(global_group.numbered("position", "size").rows(), expected)


@pytest.fixture
def many(spark):
    keys = ["hot"] * 60 + ["hot but unknown"] * 30 + ["a", "a", "b", "unknown", None]
    return create_local_df(
        spark,
        [(key, f"row {i}") for i, key in enumerate(keys)],
        "key STRING, id STRING",
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, eager_splitting, many, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("a", 2), ("b", 3), ("unused", 4)], "key STRING, value INT"
    )
    hot_keys = HotKeys.of(many, "key")
    assert set(hot_keys.grid) == {"hot", "hot but unknown"}
    assert_rows_equal(
        hot_keys.lookup(many, lookup_df, how, spread_by="id"),
        many.join(lookup_df, "key", how),
    )


def test_detects_hot_keys_by_join_cardinality(spark, eager_splitting, many):
    right_df = create_local_df(
        spark,
        [(key, i) for i, key in enumerate(["hot"] * 40 + ["a"] * 7 + ["b"])],
        "key STRING, n INT",
    )
    hot_keys = HotKeys.of_pairs(many, right_df, "key")
    assert {"hot", "a"} <= set(hot_keys.grid) and "b" not in hot_keys.grid
    assert min(hot_keys.grid["hot"]) > 1
    assert_rows_equal(
        hot_keys.pair_up(many, right_df, left_id="id", right_id="n"),
        many.join(right_df, "key"),
    )


def test_key_within_per_task_share_is_not_split(spark):
    key = F.when(F.col("id") % 3 == 0, "a third").otherwise(
        (F.col("id") % 50).cast("string")
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        assert set(
            HotKeys.of(spark.range(30_000).select(key.alias("key")), "key").grid
        ) == {"a third"}


def test_join_fan_out_from_few_orders_makes_active_user_a_hot_key(spark):
    sessions = spark.range(400_000).select(
        F.when(F.col("id") % 20 < 2, F.col("id") % 20).otherwise(F.col("id"))
    )
    orders = create_local_df(spark, [(0,), (0,), (0,), (0,), (1,)], "key BIGINT")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "50000"}):
        assert set(HotKeys.of_pairs(sessions.toDF("key"), orders, "key").grid) == {0}


def test_large_journey_with_identical_timestamps_is_split_into_small_slices(spark):
    sessions = spark.range(60_000).select(
        F.col("id").cast("string").alias("session_id"),
        F.when(F.col("id") % 3 == 0, "bot")
        .otherwise(F.col("id").cast("string"))
        .alias("user_id"),
        F.lit("2023-08-01").alias("event_date"),
        F.lit("00:00:00").alias("event_time"),
    )
    orders = create_local_df(
        spark,
        [("c", "bot", "2023-08-02", "00:00:00")],
        "conv_id STRING, user_id STRING, conv_date STRING, conv_time STRING",
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "2000"}):
        journeys = build_journey_groups(sessions, orders)
    slice_sizes = [
        row["count"] for row in journeys.sliced.groupBy("_slice").count().collect()
    ]
    assert journeys.whole.isEmpty()
    assert sum(slice_sizes) == 20_000 and max(slice_sizes) < 500


def test_hot_key_rows_are_balanced_across_partitions(spark):
    df = spark.range(40_000).select(F.lit("bot").alias("key"), "id")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "10000"}):
        numbered_df = (
            OrderedGroups.of(df, ["key"], ["id"]).numbered("position", "size").rows()
        )
    counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("position") == F.col("id") + 1)
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 40_000 and max(
        partition_counts
    ) < 1.5 * 40_000 / get_parallelism(spark)


@pytest.mark.parametrize(
    "name",
    [
        "score_journeys",
        "assign_batches",
        "journeys_since_last_order",
        "lookback_window_sensitivity",
    ],
)
def test_hot_key_splitting_with_broadcast_joins_matches_reference_sql(
    spark, medium_dir, name
):
    job = discover_jobs()[name]
    inputs = Inputs(spark, medium_dir)
    with session_settings(
        spark, {HOT_KEY_ROWS_SETTING: "1500", HOT_KEY_SHARE_SETTING: "0.05"}
    ):
        assert HotKeys.of(inputs.sessions, "user_id")
        assert_matches_sql(job(spark, medium_dir), medium_dir, get_reference_sql(job))


def test_key_with_small_inputs_and_billion_row_join_is_split_by_default(spark):
    sessions, orders = (
        materialize(
            spark.range(size).selectExpr("'device' AS user_id", "string(id) id")
        )
        for size in (200_000, 5_000)
    )
    [(session_buckets, order_buckets)] = HotKeys.of_pairs(
        sessions, orders, "user_id"
    ).grid.values()
    assert session_buckets * order_buckets >= 8 * get_parallelism(spark)
