"""Build journeys by joining each conversion to every session of its user that started strictly before it.

There is no lookback limit and no reset after an order, so a session belongs to all later conversions of its user.
Use this module when a result depends on individual conversion-session pairs. Other aggregates are cheaper to
compute with ``timelines``, which never generates the pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.events import (
    conversion_datetime,
    conversion_flag,
    session_datetime,
)
from touchledger.operators.ordered import OrderedGroups
from touchledger.operators.skew import HotKeys, lookup
from touchledger.sources.schemas import FLAG_COLUMNS

RECORD_INPUT_COLUMNS = ("channel_name", *FLAG_COLUMNS, "revenue", "conversion_datetime")

# With user_id in the key, windows over a journey reuse the partitioning of the join.
_JOURNEY_KEY = ("user_id", "conv_id")
_JOURNEY_ORDER = ("session_datetime", "session_id")


def _is_before_conversion() -> Column:
    return F.col("session_datetime") < F.col("conversion_datetime")


def _with_datetimes(
    sessions: DataFrame, conversions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return sessions.select("*", session_datetime()), conversions.select(
        "*", conversion_datetime()
    )


def _join_sessions_to_conversions(
    hot: HotKeys, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    return hot.pair_up(
        sessions, conversions, left_id="session_id", right_id="conv_id"
    ).filter(_is_before_conversion())


def find_hot_users(sessions: DataFrame, conversions: DataFrame) -> HotKeys:
    """Find users whose journeys are too large for one task. The result can be reused for any subset of these rows."""
    return HotKeys.of_pairs(sessions, conversions, "user_id")


def build_journey_rows(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per journey and session, unordered, with all columns of both inputs and their datetimes."""
    return _join_sessions_to_conversions(
        find_hot_users(sessions, conversions), *_with_datetimes(sessions, conversions)
    )


def build_journey_groups(
    sessions: DataFrame,
    conversions: DataFrame,
    *columns: str,
    hot: HotKeys | None = None
) -> OrderedGroups:
    """Build one group per journey, ordered by session time and ID, with the ID columns and the given ``columns``."""
    hot = find_hot_users(sessions, conversions) if hot is None else hot
    sessions, conversions = _with_datetimes(sessions, conversions)
    projection = list(dict.fromkeys([*_JOURNEY_KEY, *_JOURNEY_ORDER, *columns]))
    regular_df = (
        hot.others(sessions)
        .join(hot.others(conversions), "user_id")
        .filter(_is_before_conversion())
        .select(projection)
    )
    hot_df = (
        _join_sessions_to_conversions(
            hot, hot.only(sessions), hot.only(conversions)
        ).select(projection)
        if hot
        else None
    )
    return OrderedGroups.from_parts(regular_df, hot_df, _JOURNEY_KEY, _JOURNEY_ORDER)


def build_numbered_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    *columns: str,
    hot: HotKeys | None = None
) -> OrderedGroups:
    """Extend ``build_journey_groups`` with each session's 1-based ``position`` and the ``journey_length``."""
    return build_journey_groups(sessions, conversions, *columns, hot=hot).numbered(
        "position", "journey_length"
    )


def journey_record_columns() -> list[Column]:
    """Return the nine columns of a journey record for scoring, derived from ``RECORD_INPUT_COLUMNS``.

    ``timestamp`` is the conversion time on every row.
    """
    return [
        F.col("conv_id").alias("conversion_id"),
        F.col("session_id"),
        F.col("channel_name").alias("channel_label"),
        *map(F.col, FLAG_COLUMNS),
        conversion_flag(),
        F.col("session_datetime"),
        F.col("conversion_datetime").alias("timestamp"),
    ]


def with_journey_flag(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the user's ``first_seen`` time to each conversion, and the ``has_journey`` flag derived from it."""
    first_sessions = sessions.groupBy("user_id").agg(
        F.min(session_datetime()).alias("first_seen")
    )
    joined = lookup(conversions, first_sessions, "user_id", "left", spread_by="conv_id")
    has_journey = F.coalesce(F.col("first_seen") < conversion_datetime(), F.lit(False))
    return joined.select(
        *conversions.columns, "first_seen", has_journey.alias("has_journey")
    )


def conversions_with_journey(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    return (
        with_journey_flag(conversions, sessions)
        .filter("has_journey")
        .select(conversions.columns)
    )
