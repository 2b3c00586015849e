"""Numeric helpers whose results do not depend on floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STABLE_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_float_noise(value: Column | str) -> Column:
    """Round to nine decimals to remove floating-point noise. Apply before any threshold comparison."""
    return F.round(value, _STABLE_DECIMALS)


def round_cents(value: Column | str) -> Column:
    """Round to two decimals, with ties rounded away from zero."""
    return F.round(round_float_noise(value), 2)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if the denominator is 0 within floating-point tolerance."""
    return F.when(
        round_float_noise(denominator) != 0, F.try_divide(numerator, denominator)
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if an input is null or the denominator is 0 within floating-point tolerance."""
    return coalesce_zero(ratio_or_null(numerator, denominator))


def is_flag_set(flag: str) -> Column:
    """Return whether the flag equals 1. The 0/1 convention is not enforced; other values and null count as unset."""
    return F.col(flag).eqNullSafe(1)


def sum_columns(*names: str) -> list[Column]:
    """Apply ``sum_or_zero`` to each column, preserving its name."""
    return [sum_or_zero(name).alias(name) for name in names]
