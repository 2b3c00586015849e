"""Dates and times, which the tables store as text without a zone.

A *real* date is an existing, zero-padded ``YYYY-MM-DD``; a real time is a zero-padded ``HH:MM:SS``. Nothing
here depends on the session's time zone.
"""

from __future__ import annotations

import datetime
from calendar import monthrange
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_EPOCH = datetime.date(1970, 1, 1)


def concat_date_time(date: str, time: str) -> Column:
    """Date, a space and time. Journeys are ordered by this text, whether or not it is well formed."""
    return F.concat(date, F.lit(" "), time)


def calendar_date(date: str) -> Column:
    """The text as a DATE, or null unless it is a real date."""
    return F.when(F.col(date).rlike(_DATE_PATTERN), F.col(date).try_cast("date"))


def is_real_date(date: str) -> Column:
    return calendar_date(date).isNotNull()


def is_real_time(time: str) -> Column:
    return F.col(time).rlike(_TIME_PATTERN)


def epoch_day(date: str) -> Column:
    """Days since 1970-01-01 of a date that is known to be real."""
    return F.unix_date(F.col(date).try_cast("date"))


def epoch_second(date: str, time: str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a date and time that are known to be real."""
    hours, minutes, seconds = (
        F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return (
        epoch_day(date).cast("long") * SECONDS_PER_DAY
        + hours * 3600
        + minutes * 60
        + seconds
    )


def format_epoch_day(day: Column) -> Column:
    """An epoch day as ``YYYY-MM-DD``."""
    return F.date_from_unix_date(day).cast("string")


def weekday(day: Column) -> Column:
    """0 for an epoch day that is a Monday, up to 6 for a Sunday."""
    return F.weekday(F.date_from_unix_date(day))


def week_start(day: Column) -> Column:
    """The epoch day on which the week of an epoch day begins."""
    return day - weekday(day)


def parse_epoch_day(text: str) -> int:
    """The epoch day of a date argument. Anything but a real date is refused."""
    try:
        date = datetime.date.fromisoformat(text)
    except (TypeError, ValueError):
        date = None
    if date is None or date.isoformat() != text:
        raise ValueError(f"{text!r} is not an existing date written as YYYY-MM-DD")
    return (date - _EPOCH).days


@dataclass(frozen=True)
class DateRange:
    """Inclusive bounds, each of which may be left open."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        days = [
            parse_epoch_day(bound)
            for bound in (self.start, self.end)
            if bound is not None
        ]
        if days != sorted(days):
            raise ValueError(
                f"the start date {self.start} is after the end date {self.end}"
            )

    @classmethod
    def month(cls, month: str) -> DateRange:
        """All days of a ``YYYY-MM`` month."""
        _, days = monthrange(int(month[:4]), int(month[5:]))
        return cls(f"{month}-01", f"{month}-{days}")

    def covers_day(self, date: str) -> Column:
        """Whether the date text lies within the bounds: plain comparisons, which reach the scan."""
        inside = F.lit(True)
        if self.start:
            inside &= F.col(date) >= self.start
        if self.end:
            inside &= F.col(date) <= self.end
        return inside

    def covers(self, date: str, time: str) -> Column:
        """Whether a moment is real and within the bounds. Without bounds, malformed ones pass too."""
        if not (self.start or self.end):
            return F.lit(True)
        return self.covers_day(date) & is_real_date(date) & is_real_time(time)
