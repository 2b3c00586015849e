"""Standalone queries for each intermediate pipeline stage, for tracing a metric back to its source.

Stages are listed in data flow order and are built from the same operators as the pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions import calendar
from touchledger.functions.calendar import DateRange
from touchledger.operators import events
from touchledger.operators.batching import DEFAULT_BATCH_SIZE, batch_journey_records
from touchledger.operators.journeys import (
    conversions_with_journey,
    build_journey_rows,
    journey_record_columns,
)
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.replies import explode_responses, get_latest_entries
from touchledger.operators.report import CHANNEL_DAY_KEY, Ledger, omission_reason
from touchledger.operators.skew import lookup
from touchledger.operators.training import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    sample_journeys,
    exclude_training,
)
from touchledger.plans.reports import (
    attributed_sessions,
    channel_report,
    daily_channel_metrics,
)
from touchledger.plans.training import TRAINING_FILE_ORDER
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION, TRAINING


def scan_session_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input sessions as read by the jobs."""
    return Inputs(spark, data_dir).sessions


def scan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input conversions as read by the jobs."""
    return Inputs(spark, data_dir).conversions


def scan_session_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input session costs as read by the jobs."""
    return Inputs(spark, data_dir).costs


def session_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its datetime string."""
    return Inputs(spark, data_dir).sessions.select("*", events.session_datetime())


def conversion_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datetime string of each conversion."""
    return Inputs(spark, data_dir).conversions.select(
        "conv_id", "user_id", events.conversion_datetime()
    )


def conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag conversions with positive revenue."""
    return Inputs(spark, data_dir).conversions.select(
        "conv_id", "revenue", events.conversion_flag()
    )


def calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's date string, returning null for invalid dates."""
    parsed_date = calendar.calendar_date("event_date").alias("calendar_date")
    return Inputs(spark, data_dir).sessions.select(
        "session_id", "event_date", parsed_date
    )


def session_date_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: str | None = "2023-08-29",
    end_date: str | None = "2023-09-01"
) -> DataFrame:
    """Return the sessions eligible for journeys in a run over the given date range."""
    return events.filter_sessions_by_date(
        Inputs(spark, data_dir).sessions, DateRange(start_date, end_date)
    )


def conversion_date_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: str | None = "2023-08-29",
    end_date: str | None = "2023-09-01"
) -> DataFrame:
    """Return the conversions eligible for journeys in a run over the given date range."""
    return events.filter_conversions_by_date(
        Inputs(spark, data_dir).conversions, DateRange(start_date, end_date)
    )


def distinct_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of conversions that have a journey."""
    inputs = Inputs(spark, data_dir)
    return conversions_with_journey(inputs.conversions, inputs.sessions).select(
        F.col("conv_id").alias("conversion_id")
    )


def journey_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each conversion to all earlier sessions of the same user."""
    inputs = Inputs(spark, data_dir)
    journey_rows = build_journey_rows(inputs.sessions, inputs.conversions)
    return journey_rows.select(
        "conv_id", "session_id", "user_id", "session_datetime", "conversion_datetime"
    )


def journey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journey rows with the nine scorer input fields."""
    inputs = Inputs(spark, data_dir)
    return build_journey_rows(inputs.sessions, inputs.conversions).select(
        journey_record_columns()
    )


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journey rows in the training file schema, which omits the session timestamp."""
    return journey_records(spark, data_dir).select(*TRAINING.columns)


def sample_conversions(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the conversions that a training export would sample with the given fraction and seed."""
    inputs = Inputs(spark, data_dir)
    return sample_journeys(
        inputs.sessions, inputs.conversions, fraction, seed
    ).conversions


def select_sampled_journeys(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the complete journeys of the sampled conversions."""
    sampled_conversions = sample_conversions(
        spark, data_dir, fraction=fraction, seed=seed
    )
    return build_journey_rows(
        Inputs(spark, data_dir).sessions, sampled_conversions
    ).select(journey_record_columns())


def training_order(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the records of a training export, numbered in file order."""
    journeys = select_sampled_journeys(spark, data_dir, fraction=fraction, seed=seed)
    numbered = OrderedGroups.single(journeys, TRAINING_FILE_ORDER).fold(
        record_number=Fold(F.sum, F.lit(1), Span.SO_FAR)
    )
    return numbered.rows().select("record_number", *TRAINING.columns)


def exclude_training_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journey rows to score, excluding the training set."""
    inputs = Inputs(spark, data_dir)
    journey_rows = build_journey_rows(
        inputs.sessions, exclude_training(inputs.conversions, inputs.training)
    )
    return journey_rows.select(journey_record_columns())


def assign_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each journey row to a scoring request batch."""
    inputs = Inputs(spark, data_dir)
    batched = batch_journey_records(
        inputs.sessions,
        exclude_training(inputs.conversions, inputs.training),
        batch_size,
    )
    return batched.select("conversion_id", "session_id", "row_number", "batch_id")


def attribution_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest credit rows from the scorer's responses."""
    return get_latest_entries(
        explode_responses(Inputs(spark, data_dir).replies)
    ).select(*ATTRIBUTION.columns)


def sessions_with_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every session to its credit rows, with nulls for sessions that have none."""
    inputs = Inputs(spark, data_dir)
    session_credit = lookup(
        inputs.credit, inputs.sessions, "session_id", "right", spread_by="conv_id"
    )
    return session_credit.select(
        "session_id",
        "channel_name",
        F.col("event_date").alias("date"),
        "ihc",
        F.col("conv_id").alias("conversion_id"),
    )


def sessions_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows over which the report sums cost. A session's cost is repeated on each of its credit rows."""
    return attributed_sessions(spark, data_dir).drop("revenue")


def channel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel-day."""
    return daily_channel_metrics(spark, data_dir).select(*CHANNEL_DAY_KEY, "visits")


def channel_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct conversions attributed to each channel-day."""
    return (
        Ledger.of(Inputs(spark, data_dir))
        .entry_totals()
        .select(*CHANNEL_DAY_KEY, "conversions")
    )


def attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attribution credit per channel-day."""
    return (
        Ledger.of(Inputs(spark, data_dir))
        .per_channel_day()
        .select(*CHANNEL_DAY_KEY, "ihc")
    )


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credit-weighted revenue per channel-day."""
    return (
        Ledger.of(Inputs(spark, data_dir))
        .per_channel_day()
        .select(*CHANNEL_DAY_KEY, "ihc_revenue")
    )


def channel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost per channel-day, counting it once per credit row as the report does."""
    channel_days = Ledger.of(Inputs(spark, data_dir)).per_channel_day()
    return channel_days.select(*CHANNEL_DAY_KEY, F.col("journey_cost").alias("cost"))


def attribution_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel-days whose credit is within the report's thresholds, before rounding."""
    reported_days = (
        Ledger.of(Inputs(spark, data_dir))
        .per_channel_day()
        .filter(omission_reason().isNull())
    )
    return reported_days.select(
        *CHANNEL_DAY_KEY, F.col("journey_cost").alias("cost"), "ihc", "ihc_revenue"
    )


def rounded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that a refresh would publish."""
    return Ledger.of(Inputs(spark, data_dir)).report()


def cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's cost per order, with the cost and credit it is computed from."""
    return channel_report(spark, data_dir).select(
        *CHANNEL_DAY_KEY, "cost", "ihc", "cpo"
    )


def return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's ROAS, with the attributed revenue and cost it is computed from."""
    return channel_report(spark, data_dir).select(
        *CHANNEL_DAY_KEY, "ihc_revenue", "cost", "roas"
    )
