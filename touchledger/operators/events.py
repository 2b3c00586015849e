"""Prepare sessions and conversions for ordering by event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.calendar import (
    DateRange,
    concat_date_time,
    epoch_day,
    epoch_second,
    is_real_date,
    is_real_time,
)


def session_datetime() -> Column:
    return concat_date_time("event_date", "event_time").alias("session_datetime")


def conversion_datetime() -> Column:
    return concat_date_time("conv_date", "conv_time").alias("conversion_datetime")


def conversion_flag() -> Column:
    """Return 1 for orders with positive revenue, and 0 for free orders and refunds."""
    return (F.col("revenue") > 0).cast("int").alias("conversion")


def filter_sessions_by_date(sessions: DataFrame, date_range: DateRange) -> DataFrame:
    return sessions.filter(date_range.covers("event_date", "event_time"))


def filter_conversions_by_date(
    conversions: DataFrame, date_range: DateRange
) -> DataFrame:
    return conversions.filter(date_range.covers("conv_date", "conv_time"))


def with_session_second(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a valid date and time, and add their epoch second as ``session_second``."""
    valid_sessions = sessions.filter(
        is_real_date("event_date") & is_real_time("event_time")
    )
    return valid_sessions.withColumn(
        "session_second", epoch_second("event_date", "event_time")
    )


def with_conversion_second(conversions: DataFrame) -> DataFrame:
    """Keep conversions with a valid date and time, and add their epoch second as ``conversion_second``."""
    valid_conversions = conversions.filter(
        is_real_date("conv_date") & is_real_time("conv_time")
    )
    return valid_conversions.withColumn(
        "conversion_second", epoch_second("conv_date", "conv_time")
    )


def first_visit(condition: Column | None = None) -> Column:
    """Aggregate to the time, ID and channel of the earliest timestamped session that matches ``condition``."""
    visit = F.struct("session_second", "session_id", "channel_name")
    return F.min(visit if condition is None else F.when(condition, visit))


def with_epoch_day(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Keep rows with a valid date, and add its epoch day as ``day``."""
    return df.filter(is_real_date(date_column)).withColumn(
        "day", epoch_day(date_column)
    )
