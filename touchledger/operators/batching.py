"""Split journeys into numbered batches and build requests for an external scoring service."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.journeys import (
    RECORD_INPUT_COLUMNS,
    journey_record_columns,
    build_numbered_journeys,
)
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.phase_model import RedistributionRule
from touchledger.operators.timelines import compute_journey_lengths
from touchledger.scratch import materialize

DEFAULT_BATCH_SIZE = 100
# The body of a batch that overflows this many rows is stored in parts, so no single task has to collect it.
ROWS_PER_PART = 10_000


def batch_id_for_row(row_number: Column, batch_size: int) -> Column:
    """Return the 1-based batch ID for a 1-based row number. Given a row count, this is the number of batches."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    return F.call_function("div", row_number + (batch_size - 1), F.lit(batch_size))


def batch_journey_records(
    sessions: DataFrame,
    conversions: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    keep_journeys_whole: bool = False,
) -> DataFrame:
    """Return journey records with their ``row_number`` in send order, ``batch_id``, ``part`` and ``batch_goes_on``.

    Batches are split every ``batch_size`` rows, even mid-journey. With ``keep_journeys_whole``, a journey of any
    length stays in the batch where it starts. Only one row per journey is ranked; the rest are offset by position.
    """
    offsets = batch_whole_journeys(
        compute_journey_lengths(sessions, conversions), batch_size
    )
    with_offsets = conversions.join(
        offsets.select(F.col("conversion_id").alias("conv_id"), "first_row"), "conv_id"
    )
    rows = build_numbered_journeys(
        sessions, materialize(with_offsets), *RECORD_INPUT_COLUMNS, "first_row"
    ).rows()
    row_number = F.col("first_row") + F.col("position") - 1
    batch_id = batch_id_for_row(
        F.col("first_row") if keep_journeys_whole else row_number, batch_size
    )
    return rows.select(
        *journey_record_columns(),
        row_number.alias("row_number"),
        batch_id.alias("batch_id"),
        batch_id_for_row(
            row_number - (batch_id - 1) * batch_size, max(batch_size, ROWS_PER_PART)
        ).alias("part"),
        (
            F.lit(keep_journeys_whole) & (F.col("position") < F.col("journey_length"))
        ).alias("batch_goes_on"),
    )


def batch_whole_journeys(
    lengths: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return one row per journey, assigning the entire journey to the batch that contains its first row."""
    first_row = F.col("rows_before") + 1
    batch_id = batch_id_for_row(first_row, batch_size)
    offsets = OrderedGroups.single(lengths, ["conv_id"]).fold(
        rows_before=Fold(F.sum, "journey_length", Span.BEFORE)
    )
    return offsets.rows().select(
        F.col("conv_id").alias("conversion_id"),
        F.col("journey_length").alias("journey_rows"),
        first_row.alias("first_row"),
        batch_id.alias("batch_id"),
    )


def scoring_requests(
    batched: DataFrame, rules: Mapping[str, RedistributionRule], conversion_type: str
) -> DataFrame:
    """Build a JSON request per batch of ``batch_journey_records``, with its ordered rows and the redistribution rules.

    Returns one row per 1-based ``part``. Concatenate the bodies in part order to get a request; most have one part.
    """
    redistribution_params = {
        phase: {
            "direction": rule.direction,
            "receive_threshold": rule.receive_threshold,
            "redistribution_channel_labels": rule.channels,
        }
        for phase, rule in rules.items()
    }
    record = F.struct(
        *batched.drop("row_number", "batch_id", "part", "batch_goes_on").columns
    ).alias("record")
    batches = batched.groupBy("batch_id", "part").agg(
        F.sort_array(
            F.collect_list(F.struct("row_number", "batch_goes_on", record))
        ).alias("rows")
    )
    has_next_part = F.element_at("rows", -1)["batch_goes_on"]
    body = F.concat(
        F.when(F.col("part") == 1, '{"customer_journeys":[').otherwise(""),
        F.btrim(F.to_json("rows.record"), F.lit("[]")),
        F.when(has_next_part, ",").otherwise(
            f'],"redistribution_parameter":{json.dumps(redistribution_params)}}}'
        ),
    )
    first_record = F.get("rows", 0)["record"]
    return batches.select(
        "batch_id",
        F.lit(conversion_type).alias("conv_type_id"),
        F.size("rows").cast("long").alias("row_count"),
        first_record["conversion_id"].alias("first_conversion_id"),
        first_record["session_id"].alias("first_session_id"),
        body.alias("body"),
        "part",
    )
