"""Customer journey analysis: journey records, lengths and channel paths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.operators.events import with_conversion_second, with_session_second
from touchledger.operators.journeys import (
    RECORD_INPUT_COLUMNS,
    build_journey_groups,
    journey_record_columns,
)
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.timelines import (
    build_buyer_timelines,
    select_conversions,
    get_journey_channels,
    compute_journey_lengths,
    running_session_count,
)
from touchledger.operators.transitions import count_transitions, with_probability
from touchledger.scratch import materialize
from touchledger.sources.inputs import Inputs

PATH_SEPARATOR = " > "


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's journey from all of the buyer's earlier sessions, numbered by position."""
    inputs = Inputs(spark, data_dir)
    journeys = build_journey_groups(
        inputs.sessions, inputs.conversions, *RECORD_INPUT_COLUMNS
    )
    return (
        journeys.fold(position=Fold(F.sum, F.lit(1), Span.SO_FAR))
        .rows()
        .select(*journey_record_columns(), "position")
    )


def journey_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and time to purchase by journey length (sessions before the order)."""
    inputs = Inputs(spark, data_dir)
    timelines = build_buyer_timelines(
        with_session_second(inputs.sessions),
        with_conversion_second(inputs.conversions),
        "session_second",
        "conversion_second",
        "revenue",
    ).fold(
        journey_length=running_session_count(),
        began=Fold(F.min, "session_second", Span.SO_FAR),
    )
    seconds = (F.col("conversion_second") - F.col("began")).alias("seconds")
    orders = (
        select_conversions(timelines)
        .select("journey_length", seconds, "conv_id", "revenue")
        .fillna(0, ["seconds"])
    )

    # Compute the median from ranks to avoid skew: Spark's median collects each group's values in one task,
    # and most orders have short journeys.
    by_duration = OrderedGroups.of(
        materialize(orders), ["journey_length"], ["seconds", "conv_id"]
    )
    ranked = by_duration.numbered("rank", "orders").rows()
    duration = F.when(F.col("journey_length") > 0, F.col("seconds"))
    is_median_row = (2 * F.col("rank") - F.col("orders")).between(0, 2)
    return ranked.groupBy("journey_length").agg(
        F.count("*").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.avg(duration).alias("mean_seconds"),
        F.avg(F.when(is_median_row, duration)).alias("median_seconds"),
    )


def top_conversion_paths(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Rank the most common conversion paths. A path lists a journey's distinct channels in first-touch order."""
    inputs = Inputs(spark, data_dir)
    ordered_channels = F.sort_array(F.collect_list(F.struct("debut", "channel_name")))[
        "channel_name"
    ]
    journeys = (
        get_journey_channels(inputs.sessions, inputs.conversions)
        .groupBy("conv_id")
        .agg(
            F.array_join(ordered_channels, PATH_SEPARATOR).alias("path"),
            F.max("revenue").alias("revenue"),
        )
    )
    paths = (
        journeys.join(
            compute_journey_lengths(inputs.sessions, inputs.conversions), "conv_id"
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("revenue").alias("revenue"),
            F.avg("journey_length").alias("mean_sessions"),
        )
    )
    sort_order = [F.desc("journeys"), F.asc("path")]
    path_rank = F.row_number().over(Window.orderBy(sort_order)).alias("path_rank")
    return (
        paths.orderBy(sort_order)
        .limit(top)
        .select("path", path_rank, "journeys", "revenue", "mean_sessions")
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between channels and to a first order or exit, for flow diagrams and Markov chains."""
    inputs = Inputs(spark, data_dir)
    return with_probability(count_transitions(inputs.sessions, inputs.conversions))


def channel_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence lift for each pair of channels that appear in the same journey.

    Journeys are pre-aggregated by channel set, so pairs are generated once per distinct set.
    """
    inputs = Inputs(spark, data_dir)
    journeys = (
        get_journey_channels(inputs.sessions, inputs.conversions)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("channel_name")).alias("channels"),
            F.max("revenue").alias("revenue"),
        )
    )
    channel_sets = materialize(
        journeys.groupBy("channels").agg(
            F.count("*").alias("journeys"), F.sum("revenue").alias("revenue")
        )
    )
    exploded = channel_sets.select(
        "*", F.posexplode("channels").alias("index", "channel_a")
    )
    remaining_channels = F.slice("channels", F.col("index") + 2, F.size("channels"))
    pairs = (
        exploded.withColumn("channel_b", F.explode(remaining_channels))
        .groupBy("channel_a", "channel_b")
        .agg(
            F.sum("journeys").alias("journeys_both"), F.sum("revenue").alias("revenue")
        )
    )

    def count_by_channel(suffix: str) -> DataFrame:
        channel = F.col("channel_a").alias(f"channel_{suffix}")
        return exploded.groupBy(channel).agg(
            F.sum("journeys").alias(f"journeys_{suffix}")
        )

    total_journeys = channel_sets.agg(F.sum("journeys")).scalar()
    lift = (
        F.col("journeys_both")
        / F.col("journeys_a")
        * total_journeys
        / F.col("journeys_b")
    )
    pair_counts = pairs.join(count_by_channel("a"), "channel_a").join(
        count_by_channel("b"), "channel_b"
    )
    return pair_counts.select(
        "channel_a",
        "channel_b",
        "journeys_both",
        "journeys_a",
        "journeys_b",
        "revenue",
        lift.alias("lift"),
    )
