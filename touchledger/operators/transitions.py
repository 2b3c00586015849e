"""Compute channel-to-channel transitions along each user's path to a first conversion or exit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.ordered import Fold, Span
from touchledger.operators.timelines import (
    is_session,
    previous_event,
    running_session_count,
    build_user_timelines,
)

START = "start"
CONVERSION = "conversion"
EXIT = "exit"
CHANNEL_PREFIX = "channel:"


def count_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count ``transitions`` for each ``from_state`` and ``to_state`` pair.

    A user's path begins at ``START``, passes through the channel of each session before their first conversion, and
    ends at ``CONVERSION``, or at ``EXIT`` if they never convert. Users with no such sessions are excluded.
    """
    state = F.when(
        is_session(), F.concat(F.lit(CHANNEL_PREFIX), "channel_name")
    ).otherwise(CONVERSION)
    events = (
        build_user_timelines(sessions, conversions, "channel_name")
        .with_columns(state=state)
        .fold(
            visits=running_session_count(),
            earlier_orders=Fold(F.sum, (~is_session()).cast("int"), Span.BEFORE),
            previous=previous_event(is_session(), "state"),
            events=Fold(F.sum, F.lit(1)),
        )
    )
    path_events = events.rows().filter(
        (F.col("earlier_orders") == 0) & (F.col("visits") > 0)
    )

    def make_transition(source: Column, target: Column) -> Column:
        return F.struct(source.alias("from_state"), target.alias("to_state"))

    incoming = make_transition(
        F.coalesce("previous.state", F.lit(START)), F.col("state")
    )
    is_exit = F.col("visits") == F.col("events")
    exit_transition = make_transition(F.col("state"), F.lit(EXIT))
    edges = F.when(is_exit, F.array(incoming, exit_transition)).otherwise(
        F.array(incoming)
    )
    return (
        path_events.select(F.inline(edges))
        .groupBy("from_state", "to_state")
        .agg(F.count("*").alias("transitions"))
    )


def with_probability(transitions: DataFrame) -> DataFrame:
    """Add ``probability``: each transition count divided by the total for its ``from_state``."""
    totals = transitions.groupBy("from_state").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = F.col("transitions") / F.col("leaving")
    return transitions.join(totals, "from_state").select(
        *transitions.columns, probability.alias("probability")
    )
