"""Point-in-time features and outcome labels for sessions and users. Requires valid event timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.calendar import SECONDS_PER_DAY
from touchledger.functions.numeric import (
    as_column,
    is_flag_set,
    coalesce_zero,
    sum_or_zero,
)
from touchledger.operators.events import first_visit
from touchledger.operators.ordered import Fold, Span
from touchledger.operators.timelines import (
    is_session,
    select_sessions,
    running_session_count,
    build_user_timelines,
)
from touchledger.sources.schemas import FLAG_COLUMNS


def log2_bucket(count: Column | str, max_bucket: int) -> Column:
    """Bucket a count on a log2 scale (0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, ...), capped at ``max_bucket``."""
    return F.least(
        F.when(as_column(count) > 0, F.length(F.bin(count))).otherwise(0),
        F.lit(max_bucket),
    )


def flag_pattern() -> Column:
    """Encode a session's three flags as a bit string, such as ``010``."""
    return F.concat(
        *(is_flag_set(flag).cast("int").cast("string") for flag in FLAG_COLUMNS)
    ).alias("flags")


def label_sessions(
    sessions: DataFrame, conversions: DataFrame, horizon_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each session with its channel, flags, user history features and conversion label.

    The ``followed`` label is true if the user's next order is within ``horizon_seconds`` of the session.
    """
    columns = ("channel_name", "flags", "session_second", "conversion_second")
    timelines = build_user_timelines(
        sessions.select("*", flag_pattern()), conversions, *columns
    ).fold(
        visits=running_session_count(),
        orders=Fold(F.sum, (~is_session()).cast("int"), Span.SO_FAR),
        next_order=Fold(F.min, "conversion_second", Span.AFTER),
    )
    converted = F.coalesce(
        F.col("next_order") - F.col("session_second") <= horizon_seconds, F.lit(False)
    )
    return select_sessions(timelines).select(
        "session_id",
        "session_second",
        "channel_name",
        "flags",
        log2_bucket("visits", 8).alias("visit_band"),
        log2_bucket("orders", 1).alias("order_band"),
        converted.alias("followed"),
    )


def build_user_snapshots(
    sessions: DataFrame, conversions: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build a feature snapshot for each user with a session before epoch day ``as_of_day``.

    Features cover first channel, recency, visits and orders. The label is ``revenue`` over the next ``horizon_days``.
    """
    cutoff = as_of_day * SECONDS_PER_DAY
    session_stats = (
        sessions.filter(F.col("session_second") < cutoff)
        .groupBy("user_id")
        .agg(
            first_visit()["channel_name"].alias("first_channel"),
            F.count("*").alias("visits"),
            F.max("session_second").alias("last_visit"),
        )
    )
    seconds_after_cutoff = F.col("conversion_second") - cutoff
    order_stats = (
        conversions.filter(seconds_after_cutoff < horizon_days * SECONDS_PER_DAY)
        .groupBy("user_id")
        .agg(
            F.count_if(seconds_after_cutoff < 0).alias("orders"),
            F.max(F.when(seconds_after_cutoff < 0, F.col("conversion_second"))).alias(
                "last_order"
            ),
            sum_or_zero(F.when(seconds_after_cutoff >= 0, F.col("revenue"))).alias(
                "revenue"
            ),
        )
    )
    return session_stats.join(order_stats, "user_id", "left").select(
        "user_id",
        "first_channel",
        log2_bucket(F.floor((cutoff - F.col("last_visit")) / SECONDS_PER_DAY), 5).alias(
            "idle_band"
        ),
        F.coalesce(F.col("last_order") <= F.col("last_visit"), F.lit(True)).alias(
            "still_looking"
        ),
        log2_bucket("visits", 6).alias("visit_band"),
        log2_bucket("orders", 3).alias("order_band"),
        coalesce_zero("revenue").alias("revenue"),
    )
