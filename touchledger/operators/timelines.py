"""Compute journey metrics from per-user event timelines.

A journey is the part of a user's timeline before a conversion. Running aggregates over the timeline therefore
cover all of a user's journeys at once, at a cost that scales with sessions plus conversions rather than with
their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.frames import union_all, is_broadcastable
from touchledger.operators.events import conversion_datetime, session_datetime
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.skew import HotKeys, lookup

# False sorts first, so a conversion precedes sessions in the same second, which excludes them from its journey.
_EVENT_ORDER = ("moment", "is_session", "event_id")


def _union_events(
    sessions: DataFrame, conversions: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    def to_events(
        df: DataFrame, event_time: Column, is_session: bool, id_column: str
    ) -> DataFrame:
        return df.select(
            "user_id",
            event_time.alias("moment"),
            F.lit(is_session).alias("is_session"),
            F.col(id_column).alias("event_id"),
            *(name for name in columns if name in df.columns),
        )

    return union_all(
        [
            to_events(sessions, session_datetime(), True, "session_id"),
            to_events(conversions, conversion_datetime(), False, "conv_id"),
        ]
    )


def build_user_timelines(
    sessions: DataFrame, conversions: DataFrame, *columns: str
) -> OrderedGroups:
    """Combine each user's sessions and conversions in chronological order.

    Each row has ``user_id``, ``moment`` (a datetime string), ``is_session``, ``event_id`` (the session or
    conversion id) and the given ``columns``, which are null for event types that lack them.
    """
    return OrderedGroups.of(
        _union_events(sessions, conversions, columns), ["user_id"], _EVENT_ORDER
    )


def build_buyer_timelines(
    sessions: DataFrame, conversions: DataFrame, *columns: str
) -> OrderedGroups:
    """Like ``build_user_timelines``, but may prune users without conversions, since they have no journeys."""
    events = _union_events(
        _prune_non_buyers(sessions, conversions), conversions, columns
    )
    return OrderedGroups.of(
        events, ["user_id"], _EVENT_ORDER, _find_hot_users(sessions, conversions)
    )


def _find_hot_users(sessions: DataFrame, conversions: DataFrame) -> HotKeys:
    return HotKeys.of(_union_events(sessions, conversions, ()), "user_id")


def _prune_non_buyers(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Drop sessions of non-buyers (most users) when a broadcast join can do so without an extra shuffle."""
    buyers = conversions.select("user_id")
    return (
        sessions.join(buyers, "user_id", "left_semi")
        if is_broadcastable(buyers)
        else sessions
    )


def is_session() -> Column:
    return F.col("is_session")


def running_session_count() -> Fold:
    """Count sessions cumulatively: the journey position on session rows, the journey length on conversion rows."""
    return Fold(F.sum, is_session().cast("int"), Span.SO_FAR)


def _event_struct_when(condition: Column, fields: tuple[Column | str, ...]) -> Column:
    return F.when(condition, F.struct(*_EVENT_ORDER, *fields))


def previous_event(condition: Column, *fields: Column | str) -> Fold:
    """Return the nearest preceding event matching ``condition``, as a struct of ``event_id`` and ``fields``."""
    return Fold(F.max, _event_struct_when(condition, fields), Span.BEFORE)


def next_event(condition: Column, *fields: Column | str) -> Fold:
    """Return the nearest following event matching ``condition``, as a struct of ``event_id`` and ``fields``."""
    return Fold(F.min, _event_struct_when(condition, fields), Span.AFTER)


def select_conversions(timelines: OrderedGroups) -> DataFrame:
    return (
        timelines.rows().filter(~is_session()).withColumnRenamed("event_id", "conv_id")
    )


def select_sessions(timelines: OrderedGroups) -> DataFrame:
    return (
        timelines.rows()
        .filter(is_session())
        .withColumnRenamed("event_id", "session_id")
    )


def compute_journey_lengths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``journey_length`` for each conversion that has a journey."""
    timelines = build_buyer_timelines(sessions, conversions).fold(
        journey_length=running_session_count()
    )
    return (
        select_conversions(timelines)
        .filter(F.col("journey_length") > 0)
        .select("conv_id", "journey_length")
    )


def get_journey_channels(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per channel in each journey, with the conversion's columns, ``channel_name`` and ``debut``.

    ``debut`` is a sort key that orders a journey's channels by first touch.
    """
    first_touches = (
        _prune_non_buyers(sessions, conversions)
        .groupBy("user_id", "channel_name")
        .agg(F.min(F.struct(session_datetime(), "session_id")).alias("debut"))
    )
    joined = lookup(conversions, first_touches, "user_id", spread_by="conv_id")
    return joined.filter(F.col("debut.session_datetime") < conversion_datetime())


def build_channel_probes(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Join each conversion to every distinct ``channel_name`` in its user's full session history."""
    channels = (
        _prune_non_buyers(sessions, conversions)
        .select("user_id", "channel_name")
        .distinct()
    )
    return lookup(conversions, channels, "user_id", spread_by="conv_id")


def count_channel_touches(
    sessions: DataFrame, conversions: DataFrame, probes: DataFrame, *columns: str
) -> DataFrame:
    """For each probe, count the user's ``touches`` on that channel before the probe's timestamp.

    Probes are rows from ``build_channel_probes``, optionally time-shifted. The result has ``conv_id``,
    ``channel_name``, ``touches`` and the probe's ``columns``.
    """
    hot_users = _find_hot_users(sessions, conversions)
    events = _union_events(
        _prune_non_buyers(sessions, conversions), probes, ("channel_name", *columns)
    )
    timelines = OrderedGroups.of(
        events, ["user_id", "channel_name"], _EVENT_ORDER, hot_users
    ).fold(touches=running_session_count())
    return select_conversions(timelines).select(
        "conv_id", "channel_name", "touches", *columns
    )
