"""Orders per session for each channel, estimated by expectation maximisation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.numeric import array_sum, sum_columns
from touchledger.models.mixes import (
    ChannelValues,
    count_journeys_by_mix,
    compute_journey_mixes,
)
from touchledger.scratch import materialize
from touchledger.session import run_concurrently


def estimate_order_rates(
    sessions: DataFrame, conversions: DataFrame, iterations: int
) -> DataFrame:
    """Return ``sessions``, attributed ``orders`` and the per-session order ``rate`` for each ``channel_name``.

    All rates start at 1. Each iteration allocates every journey's order in proportion to the rates of its
    sessions' channels (E-step), then sets each rate to the channel's attributed orders per session (M-step).
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    channels, mixes = run_concurrently(
        sessions.sparkSession,
        partial(
            materialize,
            sessions.groupBy("channel_name").agg(F.count("*").alias("sessions")),
        ),
        partial(
            materialize,
            count_journeys_by_mix(compute_journey_mixes(sessions, conversions)),
        ),
    )
    total_weight = array_sum(
        F.transform("parts", lambda entry: entry["share"] * entry["value"])
    )
    orders = (F.col("orders_per_pull") * F.col("share") * F.col("value")).alias(
        "orders"
    )

    channel_rates = channels.withColumn("rate", F.lit(1.0))
    for _ in range(iterations):
        rate_lookup = ChannelValues.of(
            channel_rates.select("channel_name", F.col("rate").alias("value"))
        )
        weighted_mixes = rate_lookup.attach(mixes).withColumn(
            "orders_per_pull", F.col("journeys") / total_weight
        )
        attributed = weighted_mixes.select("orders_per_pull", F.inline("parts")).select(
            "channel_name", orders
        )
        totals = (
            union_all([channels, attributed])
            .groupBy("channel_name")
            .agg(*sum_columns("sessions", "orders"))
        )
        channel_rates = totals.withColumn("rate", F.col("orders") / F.col("sessions"))
    return channel_rates
