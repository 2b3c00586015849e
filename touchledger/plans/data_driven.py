"""Data-driven attribution models, fitted on both converting and non-converting users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.calendar import parse_epoch_day, epoch_day
from touchledger.functions.numeric import round_float_noise, sum_columns
from touchledger.models.incrementality import estimate_matched_effects, build_exposures
from touchledger.models.markov import compute_removal_effects
from touchledger.models.media_mix import fit_media_mix_by_market, fit_media_mix
from touchledger.models.mixes import count_journeys_by_mix, compute_journey_mixes
from touchledger.models.order_rates import estimate_order_rates
from touchledger.models.segments import cluster_mixes
from touchledger.models.shapley import compute_shapley_values
from touchledger.operators.events import (
    with_epoch_day,
    with_conversion_second,
    with_session_second,
)
from touchledger.operators.phase_model import get_known_channels
from touchledger.operators.report import aggregate_daily_spend, with_cost
from touchledger.operators.skew import lookup
from touchledger.operators.transitions import count_transitions
from touchledger.scratch import materialize, new_scratch_path
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import MARKET_REVENUE, MARKET_SPEND, TableSpec
from touchledger.sources.tables import Table

SEGMENT_PROFILES = TableSpec(
    "journey_segment_profiles",
    {
        "segment": "INT",
        "journeys": "BIGINT",
        "channel_name": "STRING",
        "share": "DOUBLE",
    },
    key=("segment", "channel_name"),
)


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel by its Markov removal effect: the share of first orders that would be lost without it."""
    inputs = Inputs(spark, data_dir)
    return compute_removal_effects(
        count_transitions(inputs.sessions, inputs.conversions)
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the conversion rate to the known channels by Shapley value (mean marginal contribution)."""
    inputs = Inputs(spark, data_dir)
    return compute_shapley_values(
        inputs.sessions, inputs.conversions, get_known_channels(inputs.rules)
    )


def channel_order_rates(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate orders per session for each channel by alternating credit allocation and rate updates."""
    inputs = Inputs(spark, data_dir)
    return estimate_order_rates(inputs.sessions, inputs.conversions, iterations)


def journey_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster journeys into segments by channel mix, and publish each segment's size and mean mix."""
    inputs = Inputs(spark, data_dir)
    journeys = materialize(compute_journey_mixes(inputs.sessions, inputs.conversions))
    segmentation = cluster_mixes(count_journeys_by_mix(journeys), segments)
    Table(spark, output_dir or new_scratch_path(spark), SEGMENT_PROFILES).replace(
        segmentation.profiles
    )
    labelled_journeys = lookup(
        journeys, segmentation.members, "mix_id", spread_by="conv_id"
    )
    return labelled_journeys.select("conv_id", "journey_length", "segment")


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily revenue on channel spend, with adstock, saturation, trend and weekday effects.

    The model needs no user-level tracking, so it serves as a cross-check on session attribution. Returns each paid
    channel's revenue contribution, its ROAS with a 95% confidence interval, and its marginal ROAS.
    """
    inputs = Inputs(spark, data_dir)
    spend = with_epoch_day(aggregate_daily_spend(inputs.sessions, inputs.costs))
    revenue = with_epoch_day(
        inputs.conversions.groupBy("conv_date").agg(*sum_columns("revenue")),
        "conv_date",
    )
    return fit_media_mix(spend, revenue)


def market_media_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a media mix model on daily spend and revenue for each market that has no session tracking."""
    inputs = Inputs(spark, data_dir)
    spend = with_epoch_day(inputs.read(MARKET_SPEND), "spend_date").groupBy(
        "market_id", "channel_name", "day"
    )
    revenue = with_epoch_day(inputs.read(MARKET_REVENUE), "revenue_date").groupBy(
        "market_id", "day"
    )
    return fit_media_mix_by_market(
        spend.agg(*sum_columns("cost")), revenue.agg(*sum_columns("revenue"))
    )


def channel_incrementality(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: str = "2023-09-01",
    exposure_days: int = 14,
    outcome_days: int = 16,
) -> DataFrame:
    """Estimate each paid channel's incremental paying orders, with a 95% confidence interval.

    Users exposed to the channel within ``exposure_days`` of the start are matched with similar unexposed users and
    compared on their orders in the following ``outcome_days``. Orders placed during the exposure window do not count
    as outcomes, so keep it short for channels that convert immediately. A channel is paid if it had spend in that
    window; the spend is returned as ``cost`` alongside the estimate.
    """
    first_day = parse_epoch_day(start_date)
    inputs = Inputs(spark, data_dir)
    sessions = with_session_second(inputs.sessions)
    paying_orders = with_conversion_second(inputs.conversions).filter(
        F.col("revenue") > 0
    )
    exposure_sessions = sessions.filter(
        epoch_day("event_date").between(first_day, first_day + exposure_days - 1)
    )
    spend = (
        with_cost(exposure_sessions, inputs.costs)
        .groupBy("channel_name")
        .agg(*sum_columns("cost"))
    )
    effects = estimate_matched_effects(
        build_exposures(sessions, paying_orders, first_day, exposure_days, outcome_days)
    )
    return spend.filter(round_float_noise("cost") > 0).join(effects, "channel_name")
