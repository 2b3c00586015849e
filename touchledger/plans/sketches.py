"""Audience metrics computed from bounded-size sketches to avoid shuffling all users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.functions.calendar import is_real_date
from touchledger.operators.events import with_conversion_second, with_session_second
from touchledger.operators.journeys import build_journey_rows
from touchledger.operators.ordered import OrderedGroups
from touchledger.scratch import materialize, new_scratch_path
from touchledger.session import get_parallelism
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table

# Sketches keep 2^14 entries, for a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
# Quantiles have a relative rank error of at most 1/2,000.
QUANTILE_ACCURACY = 2_000
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

_CHANNELS_PER_BLOCK = 16

DAILY_REACH = TableSpec(
    "daily_channel_reach",
    {
        "channel_name": "STRING",
        "date": "STRING",
        "sessions": "BIGINT",
        "user_sketch": "BINARY",
    },
    key=("channel_name", "date"),
)


def _user_id_hash() -> Column:
    """Hash the user id, because sketches ignore empty strings."""
    return F.xxhash64("user_id")


def _read_coalesced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sessions coalesced to the cluster's parallelism, so the final sketch merge does not grow with the data."""
    return Inputs(spark, data_dir).sessions.coalesce(get_parallelism(spark))


def approx_channel_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate each channel's distinct users per day, per month and overall.

    Publishes one HyperLogLog sketch per channel and day, and rolls up all periods from those sketches.
    """
    sessions = _read_coalesced_sessions(spark, data_dir).filter(
        is_real_date("event_date")
    )
    daily_reach = sessions.groupBy(
        "channel_name", F.col("event_date").alias("date")
    ).agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(_user_id_hash(), SKETCH_LOG_SIZE).alias("user_sketch"),
    )
    return reach_by_period(
        Table(spark, output_dir or new_scratch_path(spark), DAILY_REACH).replace(
            daily_reach
        )
    )


def reach_by_period(daily_reach: DataFrame) -> DataFrame:
    """Roll up ``daily_channel_reach`` into daily, monthly and all-time session and user counts."""
    period_by_grain = {
        "day": F.col("date"),
        "month": F.substring("date", 1, 7),
        "all": F.lit("all"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), period.alias("period"))
            for grain, period in period_by_grain.items()
        )
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("user_sketch"))
    return (
        daily_reach.select("*", F.inline(periods))
        .groupBy("channel_name", "grain", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.least(approx_users, F.sum("sessions")).alias("users"),
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each pair of channels shares, to identify duplicate spend on the same audience.

    Sessions are aggregated into one Theta sketch per channel, and each output row intersects two sketches. Sketches
    are joined in small blocks distributed across all tasks, which avoids shuffling each one once per pair.
    """
    sessions = _read_coalesced_sessions(spark, data_dir)
    sketches = sessions.groupBy("channel_name").agg(
        F.theta_sketch_agg(_user_id_hash(), SKETCH_LOG_SIZE).alias("sketch")
    )
    channels = (
        OrderedGroups.single(sketches, ["channel_name"])
        .numbered("number", "channels")
        .rows()
    )
    approx_users = F.theta_sketch_estimate("sketch").alias("users")
    channel_struct = F.struct(
        F.col("channel_name").alias("channel"), "sketch", approx_users
    )
    by_block = channels.groupBy(
        F.ceil(F.col("number") / _CHANNELS_PER_BLOCK).alias("block")
    )
    blocks = materialize(by_block.agg(F.collect_list(channel_struct).alias("members")))

    num_partitions = get_parallelism(spark)
    block_a = F.explode(F.sequence(F.lit(1), "block_b")).alias("block_a")
    block_pairs = (
        blocks.toDF("block_b", "members_b")
        .repartition(num_partitions)
        .select("*", block_a)
    )
    block_pairs = block_pairs.repartition(num_partitions, "block_a").join(
        blocks.toDF("block_a", "members_a"), "block_a"
    )
    channel_pairs = block_pairs.withColumn("a", F.explode("members_a")).withColumn(
        "b", F.explode("members_b")
    )
    shared_users = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return channel_pairs.filter("a.channel < b.channel").select(
        *(
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("channel", "users")
            for side in "ab"
        ),
        F.least(shared_users, "a.users", "b.users").alias("users_both"),
    )


def approx_conversion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the session-to-conversion lag per channel, to help choose a lookback window.

    The join output feeds directly into per-task quantile sketches, so individual lags are never stored or shuffled.
    """
    inputs = Inputs(spark, data_dir)
    journey_rows = build_journey_rows(
        with_session_second(inputs.sessions), with_conversion_second(inputs.conversions)
    )
    lag_seconds = F.col("conversion_second") - F.col("session_second")
    channel_lags = journey_rows.groupBy("channel_name").agg(
        F.count("*").alias("touches"),
        F.percentile_approx(
            lag_seconds, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("lags"),
    )
    quantiles = [
        F.get("lags", index).alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    return channel_lags.select("channel_name", "touches", *quantiles)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find users with at least ``1 / one_in`` of all sessions, which are likely bots or shared devices.

    A frequent-items sketch yields a bounded candidate set with no false negatives; only the candidates are counted.
    """
    users = _read_coalesced_sessions(spark, data_dir).select("user_id")
    total_sessions = users.count()
    [(frequent_user_ids,)] = users.freqItems(
        ["user_id"], support=1 / (2 * one_in)
    ).collect()
    candidates = F.broadcast(
        create_local_df(
            spark, [(user_id,) for user_id in frequent_user_ids], "user_id STRING"
        )
    )
    session_counts = (
        users.join(candidates, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("sessions"))
    )
    return session_counts.filter(
        F.col("sessions") * one_in >= total_sessions
    ).withColumn("total_sessions", F.lit(total_sessions).cast("long"))
