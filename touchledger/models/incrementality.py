"""Incremental orders per channel, estimated by coarsened exact matching.

A user is exposed to a channel if they had a session on it in the exposure window. The outcome is their order count
in a later window shared by all users, which prevents reverse causality and keeps order timing from determining who
counts as exposed. Exposed users are matched to controls on session history, orders before the outcome window, and
session count on other channels. Unobserved purchase intent still confounds the estimate, so use it to decide where
to run an experiment, not as a substitute for one.
"""

from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.calendar import SECONDS_PER_DAY
from touchledger.functions.numeric import coalesce_zero, sum_or_zero
from touchledger.models.behaviour import log2_bucket
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize

_HISTORY_COLUMNS = ["visit_band", "idle_band", "order_band"]
_STRATUM_COLUMNS = [*_HISTORY_COLUMNS, "activity"]
_MOMENT_COLUMNS = ("users", "orders", "squares")
_MAX_ACTIVITY_BUCKET = 4
_Z_95 = NormalDist().inv_cdf(0.975)


def build_exposures(
    sessions: DataFrame,
    conversions: DataFrame,
    start_day: int,
    exposure_days: int,
    outcome_days: int,
) -> DataFrame:
    """Return one row per user and exposed channel, with the user's other sessions grouped under a null channel.

    Each row has the user's history features, ``orders`` in the outcome window, and bucketed session counts for all
    channels (``all_activity``) and excluding the row's channel (``other_activity``). ``stands_for_user`` flags
    exactly one row per user, for deduplication.
    """
    exposure_start, exposure_end, outcome_end = (
        day * SECONDS_PER_DAY
        for day in accumulate([start_day, exposure_days, outcome_days])
    )
    session_ts = F.col("session_second")
    order_ts = F.col("conversion_second")
    order_counts = (
        conversions.filter(order_ts < outcome_end)
        .groupBy("user_id")
        .agg(
            F.count_if(order_ts < exposure_end).alias("earlier_orders"),
            F.count_if(order_ts >= exposure_end).alias("orders"),
        )
    )
    channel = F.when(session_ts >= exposure_start, F.col("channel_name")).alias(
        "channel_name"
    )
    exposures = (
        lookup(
            sessions.filter(session_ts < exposure_end),
            order_counts,
            "user_id",
            "left",
            spread_by="session_id",
        )
        .groupBy("user_id", "earlier_orders", "orders", channel)
        .agg(
            F.count_if(session_ts >= exposure_start).alias("touches"),
            F.count_if(session_ts < exposure_start).alias("visits"),
            F.max(F.when(session_ts < exposure_start, session_ts)).alias("last_seen"),
        )
    )
    user_window = Window.partitionBy("user_id")
    total_touches = F.sum("touches").over(user_window)
    inactive_weeks = F.floor(
        (exposure_start - F.max("last_seen").over(user_window)) / (7 * SECONDS_PER_DAY)
    )
    return exposures.select(
        "channel_name",
        (F.row_number().over(user_window.orderBy("channel_name")) == 1).alias(
            "stands_for_user"
        ),
        log2_bucket(F.sum("visits").over(user_window), 3).alias("visit_band"),
        log2_bucket(inactive_weeks, 1).alias("idle_band"),
        log2_bucket("earlier_orders", 1).alias("order_band"),
        log2_bucket(total_touches, _MAX_ACTIVITY_BUCKET).alias("all_activity"),
        log2_bucket(total_touches - F.col("touches"), _MAX_ACTIVITY_BUCKET).alias(
            "other_activity"
        ),
        coalesce_zero("orders").alias("orders"),
    )


def estimate_matched_effects(exposures: DataFrame) -> DataFrame:
    """Estimate each channel's incremental orders and lift by comparing matched users with their controls.

    A channel's control totals are the stratum totals minus those of its exposed users, so no rows are needed for
    unexposed user-channel pairs. Exposed users in a stratum without controls stay unmatched.
    """
    moment_aggs = [
        F.sum(F.col("orders") ** power).alias(name)
        for power, name in enumerate(_MOMENT_COLUMNS)
    ]
    group_stats = materialize(
        exposures.groupBy(exposures.drop("orders").columns).agg(*moment_aggs)
    )
    exposed = group_stats.filter(F.isnotnull("channel_name"))

    def sum_moments(
        df: DataFrame, output_col: str, activity_col: str, *keys: str
    ) -> DataFrame:
        totals = F.struct(
            *(F.sum(moment).alias(moment) for moment in _MOMENT_COLUMNS)
        ).alias(output_col)
        return df.groupBy(
            *keys, *_HISTORY_COLUMNS, F.col(activity_col).alias("activity")
        ).agg(totals)

    strata = (
        sum_moments(exposed, "treated", "other_activity", "channel_name")
        .join(
            sum_moments(
                group_stats.filter("stands_for_user"), "everyone", "all_activity"
            ),
            _STRATUM_COLUMNS,
            "left",
        )
        .join(
            sum_moments(exposed, "exposed", "all_activity", "channel_name"),
            ["channel_name", *_STRATUM_COLUMNS],
            "left",
        )
    )
    users = F.col("treated.users")
    orders = F.col("treated.orders")
    stratum_users, stratum_orders, stratum_sum_sq = (
        F.col(f"everyone.{moment}") for moment in _MOMENT_COLUMNS
    )
    control_users = stratum_users - coalesce_zero("exposed.users")
    control_mean = F.try_divide(
        stratum_orders - coalesce_zero("exposed.orders"), control_users
    )
    # Small samples underestimate the variance, so use the stratum variance as a lower bound.
    stratum_variance = (
        stratum_sum_sq / stratum_users - (stratum_orders / stratum_users) ** 2
    )
    treated_variance = F.greatest(
        F.col("treated.squares") / users - (orders / users) ** 2, stratum_variance
    )
    channel_stats = strata.groupBy("channel_name").agg(
        F.sum(users).cast("long").alias("exposed_users"),
        sum_or_zero(F.when(control_users > 0, users))
        .cast("long")
        .alias("matched_users"),
        sum_or_zero(F.when(control_users > 0, orders)).cast("long").alias("orders"),
        F.sum(users * control_mean).alias("expected_orders"),
        F.sum(
            users * treated_variance
            + users**2 * F.try_divide(stratum_variance, control_users)
        ).alias("variance"),
    )
    incremental_orders = F.col("orders") - F.col("expected_orders")
    margin_of_error = _Z_95 * F.sqrt(F.greatest("variance", F.lit(0.0)))
    estimates = {
        "incremental_orders": incremental_orders,
        "incremental_low": incremental_orders - margin_of_error,
        "incremental_high": incremental_orders + margin_of_error,
        "lift": F.try_divide(incremental_orders, "expected_orders"),
    }
    return channel_stats.withColumns(estimates).drop("variance")
