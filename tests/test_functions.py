"""Test the date, numeric and label column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.functions.calendar import (
    DateRange,
    calendar_date,
    format_epoch_day,
    epoch_day,
    epoch_second,
    is_real_time,
    week_start,
)
from touchledger.functions.labels import normal_form
from touchledger.functions.numeric import ratio_or_zero, round_cents
from touchledger.models.behaviour import log2_bucket


def evaluate(spark, expression, values, sql_type="STRING") -> dict:
    return dict(
        create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
        .select("x", expression)
        .collect()
    )


def test_calendar_date_parses_only_valid_zero_padded_dates(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_dates = [
        "2023-02-29",
        "2023-8-9",
        "2023/08/09",
        "0000-01-01",
        "",
        " 2023-08-09",
        "2023-08-09\n",
        "2023",
        None,
    ]
    assert evaluate(
        spark, calendar_date("x"), [*valid_dates, *invalid_dates]
    ) == valid_dates | dict.fromkeys(invalid_dates)


def test_time_validation_accepts_only_valid_zero_padded_times(spark):
    expected = {"00:00:00": True, "23:59:59": True}
    expected |= dict.fromkeys(
        ["24:00:00", "7:40:04", "12:60:00", "12:00:60", "12:00:00\n", "１２:00:00", ""],
        False,
    )
    assert evaluate(spark, is_real_time("x"), expected) == expected


def test_epoch_second_ignores_session_time_zone_dst_gap(spark):
    df = create_local_df(
        spark, [("2023-09-03", "00:30:05")], "date STRING, time STRING"
    )
    [seconds] = df.select(epoch_second("date", "time")).first()
    assert seconds == datetime(2023, 9, 3, 0, 30, 5, tzinfo=UTC).timestamp()


def test_weeks_begin_on_monday(spark):
    expected = {
        "2023-09-03": "2023-08-28",
        "2023-09-04": "2023-09-04",
        "1969-12-31": "1969-12-29",
    }
    assert (
        evaluate(spark, format_epoch_day(week_start(epoch_day("x"))), expected)
        == expected
    )


@pytest.mark.parametrize(
    "bounds",
    [
        ("2023-8-9", None),
        (None, "2023-02-30"),
        ("20230809", None),
        ("", None),
        ("2023-09-02", "2023-09-01"),
    ],
)
def test_invalid_date_range_raises(bounds):
    with pytest.raises(ValueError):
        DateRange(*bounds)


def test_month_range_ends_on_last_day_of_month():
    assert DateRange.month("2024-02") == DateRange("2024-02-01", "2024-02-29")


def test_round_cents_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.0049999999999: 0.01,
        0.004999: 0.0,
        1e30: 1e30,
    }
    assert evaluate(spark, round_cents("x"), expected, "DOUBLE") == expected


def test_ratio_or_zero_treats_near_zero_divisor_as_zero(spark):
    expected = {0.0: 0.0, 0.1 + 0.2 - 0.3: 0.0, -4.0: -0.25}
    assert (
        evaluate(spark, ratio_or_zero(F.lit(1.0), "x"), expected, "DOUBLE") == expected
    )


def test_normal_form_normalizes_case_unicode_and_whitespace(spark):
    expected = {
        " Organic\t Traffic\n": "organic traffic",
        "Coupon Ａ": "coupon a",
        "Süd": "süd",
        "": "",
    }
    assert evaluate(spark, normal_form("x"), expected) == expected


def test_log2_buckets_double_in_width(spark):
    expected = {None: 0, 0: 0, 1: 1, 2: 2, 3: 2, 4: 3, 7: 3, 8: 4, 5000: 4}
    assert evaluate(spark, log2_bucket("x", 4), expected, "BIGINT") == expected
