"""Score journeys with user-defined attribution models."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.journeys import (
    RECORD_INPUT_COLUMNS,
    journey_record_columns,
    build_numbered_journeys,
)

Scorer = Callable[[DataFrame], DataFrame]

FIRST_LAST_SHARE = 0.4
MIDDLE_SHARE = 0.2
ROWS_PER_CALL = 100_000

_CREDIT_COLUMNS = {"conversion_id": "STRING", "session_id": "STRING", "ihc": "DOUBLE"}


def apply_scorer(
    sessions: DataFrame, conversions: DataFrame, scorer: Scorer
) -> DataFrame:
    """Apply ``scorer`` to all journeys and select ``conversion_id``, ``session_id`` and ``ihc`` from its output.

    The scorer receives every row of every journey: the nine journey fields, the row's ``position`` and the
    ``journey_length``. A scorer built from DataFrame operations can handle journeys too large for a single task.
    Use ``make_chunked_scorer`` to wrap a pandas function as a scorer.
    """
    journeys = build_numbered_journeys(
        sessions, conversions, *RECORD_INPUT_COLUMNS
    ).rows()
    return _select_credit_columns(
        scorer(journeys.select(*journey_record_columns(), "position", "journey_length"))
    )


def position_based(journeys: DataFrame) -> DataFrame:
    """Assign 40% each to the first and last sessions and 20% across the rest; split evenly for up to two sessions."""
    length = F.col("journey_length")
    is_endpoint = F.col("position").isin(F.lit(1), length)
    credit = (
        F.when(length <= 2, 1 / length)
        .when(is_endpoint, FIRST_LAST_SHARE)
        .otherwise(MIDDLE_SHARE / (length - 2))
    )
    return journeys.withColumn("ihc", credit)


def make_chunked_scorer(
    score_fn: Callable[[pd.DataFrame], pd.DataFrame], rows_per_call: int = ROWS_PER_CALL
) -> Scorer:
    """Build a scorer that passes ``score_fn`` sorted, contiguous chunks of one journey as pandas DataFrames.

    Long journeys are split across several calls and tasks. To score journeys of any length consistently,
    ``score_fn`` must use ``position`` and ``journey_length`` rather than the chunk size.
    """
    required_columns = list(_CREDIT_COLUMNS)

    def score_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        credit = score_fn(chunk.sort_values("position", ignore_index=True))
        missing = [name for name in required_columns if name not in credit.columns]
        if missing:
            raise ValueError(f"the scorer's output lacks {', '.join(missing)}")
        return credit[required_columns]

    def scorer(journeys: DataFrame) -> DataFrame:
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in _CREDIT_COLUMNS.items()
        )
        return journeys.groupBy(
            "conversion_id", F.ceil(F.col("position") / rows_per_call)
        ).applyInPandas(score_chunk, schema)

    return scorer


def _select_credit_columns(scored: DataFrame) -> DataFrame:
    missing = [name for name in _CREDIT_COLUMNS if name not in scored.columns]
    if missing:
        raise ValueError(f"the scorer's output lacks {', '.join(missing)}")
    return scored.select(
        *(F.col(name).cast(sql_type) for name, sql_type in _CREDIT_COLUMNS.items())
    )
