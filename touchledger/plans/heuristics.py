"""Rule-based attribution: standard baselines for comparison with the three-phase model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.calendar import SECONDS_PER_DAY, format_epoch_day, epoch_day
from touchledger.functions.numeric import (
    is_flag_set,
    coalesce_zero,
    ratio_or_null,
    sum_columns,
)
from touchledger.operators.events import with_conversion_second, with_session_second
from touchledger.operators.journeys import build_journey_groups
from touchledger.operators.ordered import Fold, Span
from touchledger.operators.report import credited_revenue, with_cost
from touchledger.operators.scorers import (
    FIRST_LAST_SHARE,
    MIDDLE_SHARE,
    Scorer,
    apply_scorer,
    position_based,
)
from touchledger.operators.skew import lookup
from touchledger.operators.timelines import (
    build_buyer_timelines,
    count_channel_touches,
    select_conversions,
    next_event,
    is_session,
    previous_event,
    select_sessions,
    running_session_count,
)
from touchledger.sources.inputs import Inputs

DIRECT_CHANNEL = "Direct Traffic"


def custom_scorer(
    spark: SparkSession, data_dir: str, *, scorer: Scorer = position_based
) -> DataFrame:
    """Score every journey with a user-supplied scorer, defaulting to position-based attribution.

    See ``operators.scorers`` for the scorer interface.
    """
    inputs = Inputs(spark, data_dir)
    return apply_scorer(inputs.sessions, inputs.conversions, scorer)


def time_decay_attribution(
    spark: SparkSession, data_dir: str, *, half_life_days: float = 7
) -> DataFrame:
    """Attribute each order to its sessions with exponential time decay, halving the weight every ``half_life_days``."""
    inputs = Inputs(spark, data_dir)
    journeys = build_journey_groups(
        with_session_second(inputs.sessions),
        with_conversion_second(inputs.conversions),
        "session_second",
        "conversion_second",
        "revenue",
    )
    # Measure age from the journey's last session. The shares are the same, but the weights cannot all underflow.
    age_seconds = F.col("last_second") - F.col("session_second")
    weighted = journeys.fold(last_second=Fold(F.max, "session_second")).with_columns(
        weight=F.pow(F.lit(0.5), age_seconds / (half_life_days * SECONDS_PER_DAY))
    )
    credited = (
        weighted.fold(total=Fold(F.sum, "weight"))
        .rows()
        .withColumn("ihc", F.col("weight") / F.col("total"))
    )
    seconds_before = (F.col("conversion_second") - F.col("session_second")).alias(
        "seconds_before"
    )
    return credited.select(
        "conv_id", "session_id", seconds_before, "ihc", credited_revenue()
    )


def last_non_direct_attribution(
    spark: SparkSession, data_dir: str, *, direct_channel: str = DIRECT_CHANNEL
) -> DataFrame:
    """Give each order to the buyer's last click that was not direct traffic, or else to their last session."""
    inputs = Inputs(spark, data_dir)
    is_non_direct_click = (
        is_session()
        & (F.col("channel_name") != direct_channel)
        & ~is_flag_set("impression_interaction")
    )
    columns = ("channel_name", "impression_interaction", "revenue")
    timelines = build_buyer_timelines(inputs.sessions, inputs.conversions, *columns)
    orders = select_conversions(
        timelines.fold(
            click=previous_event(is_non_direct_click, "channel_name"),
            visit=previous_event(is_session(), "channel_name"),
        )
    )
    credited_session = F.coalesce("click", "visit")
    basis = F.when(F.isnotnull("click"), "non_direct_click").when(
        F.isnotnull("visit"), "fallback"
    )
    return orders.select(
        "conv_id",
        credited_session["event_id"].alias("session_id"),
        credited_session["channel_name"].alias("channel_name"),
        basis.otherwise("no_journey").alias("basis"),
        "revenue",
    )


def journeys_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply linear attribution to the sessions since the buyer's previous order, so none is credited twice."""
    inputs = Inputs(spark, data_dir)
    timelines = build_buyer_timelines(
        inputs.sessions, inputs.conversions, "revenue"
    ).fold(visits=running_session_count())
    with_order_bounds = timelines.fold(
        used_up=Fold(F.max, F.when(~is_session(), F.col("visits")), Span.BEFORE),
        next_order=next_event(~is_session(), "visits", "revenue"),
    )
    assigned_sessions = select_sessions(with_order_bounds).filter(
        F.isnotnull("next_order")
    )
    journey_length = F.col("next_order.visits") - coalesce_zero("used_up")
    return assigned_sessions.select(
        "session_id",
        F.col("next_order.event_id").alias("conv_id"),
        (F.col("visits") - coalesce_zero("used_up")).alias("position"),
        journey_length.alias("journey_length"),
        (1 / journey_length).alias("ihc"),
        (F.col("next_order.revenue") / journey_length).alias("ihc_revenue"),
    )


def _model_shares(length: Column) -> dict[str, dict[str, Column]]:
    """Return each model's base share per session and its additional shares for the first and last sessions."""
    base_share = F.when(length > 2, MIDDLE_SHARE / (length - 2)).otherwise(1 / length)
    first_last_bonus = F.when(length > 2, FIRST_LAST_SHARE - base_share)
    return {
        "first_touch": {"first": F.lit(1.0)},
        "last_touch": {"last": F.lit(1.0)},
        "linear": {"every": 1 / length},
        "position": {
            "every": base_share,
            "first": first_last_bonus,
            "last": first_last_bonus,
        },
    }


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel performance under first-touch, last-touch, linear and position-based attribution.

    Journeys are never expanded into rows. Each session sums its base and first-touch shares over all later orders,
    and each order's last-touch share is assigned directly to the channel of the preceding session.
    """
    inputs = Inputs(spark, data_dir)
    timelines = build_buyer_timelines(
        inputs.sessions, inputs.conversions, "channel_name", "revenue"
    ).fold(
        visits=running_session_count(),
        previous=previous_event(is_session(), "channel_name"),
    )
    visits = F.col("visits")
    is_journey_end = ~is_session() & (visits > 0)
    position_filters = {"every": is_session(), "first": is_session() & (visits == 1)}
    models = _model_shares(visits)

    window_aggs, credit_columns = {}, {}
    for model, shares in models.items():
        for measure, value in (("orders", F.lit(1.0)), ("revenue", F.col("revenue"))):
            credit_terms = []
            for position, share in shares.items():
                credit = F.when(is_journey_end, share * value)
                if position in position_filters:
                    window_aggs[f"{model}_{measure}_{position}"] = Fold(
                        F.sum, credit, Span.AFTER
                    )
                    credit = F.when(
                        position_filters[position],
                        F.col(f"{model}_{measure}_{position}"),
                    )
                credit_terms.append(coalesce_zero(credit))
            credit_columns[f"{model}_{measure}"] = sum(credit_terms)

    channel = F.coalesce("channel_name", "previous.channel_name").alias("channel_name")
    credited = (
        timelines.fold(**window_aggs)
        .rows()
        .filter(visits > 0)
        .withColumns(credit_columns)
        .select(channel, *credit_columns)
    )
    spend = with_cost(inputs.sessions, inputs.costs).select("channel_name", "cost")
    channel_totals = (
        union_all([credited, spend])
        .groupBy("channel_name")
        .agg(*sum_columns("cost", *credit_columns))
    )
    model_structs = [
        F.struct(
            F.lit(model).alias("model"),
            *(F.col(f"{model}_{name}").alias(name) for name in ("orders", "revenue")),
        )
        for model in models
    ]
    unpivoted = channel_totals.select(
        "channel_name", "cost", F.inline(F.array(model_structs))
    )
    return unpivoted.select(
        "model",
        "channel_name",
        "orders",
        "revenue",
        "cost",
        ratio_or_null("revenue", "cost").alias("roas"),
    )


def lookback_window_sensitivity(
    spark: SparkSession, data_dir: str, *, lookback_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compare each channel's linear attribution across lookback windows.

    A channel's session count in a window is its cumulative count at the order minus that at the window start, so
    the cost does not depend on the number of sessions in the window.
    """
    inputs = Inputs(spark, data_dir)
    sessions = with_session_second(inputs.sessions)
    conversions = with_conversion_second(inputs.conversions)
    windows = sorted(set(lookback_days))
    first_touches = sessions.groupBy("user_id", "channel_name").agg(
        F.min("session_second").alias("debut")
    )
    probes = (
        lookup(conversions, first_touches, "user_id", spread_by="conv_id")
        .withColumn("days_back", F.explode(F.lit([0, *windows])))
        .filter(
            F.col("days_back")
            < (F.col("conversion_second") - F.col("debut")) / SECONDS_PER_DAY
        )
    )
    shifted_probes = probes.withColumn(
        "conv_date", format_epoch_day(epoch_day("conv_date") - F.col("days_back"))
    )
    touch_counts = count_channel_touches(
        sessions, conversions, shifted_probes, "days_back", "revenue"
    )

    def touches_before(days: int) -> Column:
        return coalesce_zero(
            F.max(F.when(F.col("days_back") == days, F.col("touches")))
        )

    window_counts = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            (touches_before(0) - touches_before(days)).alias("touches"),
        )
        for days in windows
    ]
    # Repartition by conv_id so the groupBy and the window below share one shuffle.
    by_order = touch_counts.repartition("conv_id")
    per_channel = by_order.groupBy("conv_id", "channel_name", "revenue").agg(
        F.array(window_counts).alias("inside")
    )
    window_touches = (
        per_channel.select("*", F.inline("inside"))
        .drop("inside")
        .filter(F.col("touches") > 0)
    )
    share = F.col("touches") / F.sum("touches").over(
        Window.partitionBy("conv_id", "lookback_days")
    )
    return (
        window_touches.withColumn("ihc", share)
        .groupBy("lookback_days", "channel_name")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("ihc").alias("orders"),
            F.sum(credited_revenue()).alias("revenue"),
        )
    )
