"""Not-null, primary key and format checks, since Parquet does not enforce these constraints."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.calendar import is_real_date, is_real_time
from touchledger.sources.schemas import DATE_COLUMNS, TIME_COLUMNS, TableSpec

ViolationCounters = dict[tuple[str, str], Column]


class ConstraintViolation(ValueError):
    """Raised when rows to be published have duplicate keys or nulls in required columns."""


def _build_integrity_counters(spec: TableSpec) -> ViolationCounters:
    counters = {
        ("not_null", name): F.count_if(F.isnull(name)) for name in spec.required
    }
    if spec.key:
        non_null_key_count = F.call_function("count", *spec.key)
        counters["primary_key", ",".join(spec.key)] = (
            non_null_key_count - F.count_distinct(*spec.key)
        )
    return counters


def _build_format_counters(spec: TableSpec) -> ViolationCounters:
    format_rules = (
        ("date_format", DATE_COLUMNS, is_real_date),
        ("time_format", TIME_COLUMNS, is_real_time),
    )
    return {
        (rule, name): F.count_if(F.isnotnull(name) & ~is_valid(name))
        for rule, column_names, is_valid in format_rules
        for name in column_names
        if name in spec.columns
    }


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations of ``spec`` in a single scan, returning one row per rule and column."""
    counters = _build_integrity_counters(spec) | _build_format_counters(spec)
    findings = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            count.alias("violations"),
        )
        for (rule, column), count in counters.items()
    ]
    totals_df = df.agg(F.array(*findings).alias("findings"))
    return totals_df.select(F.lit(spec.name).alias("table_name"), F.inline("findings"))


def validate_integrity(df: DataFrame, spec: TableSpec) -> int:
    """Return the row count, raising ``ConstraintViolation`` on duplicate keys or nulls in required columns."""
    [(row_count, min_valid_count)] = df.agg(
        F.count("*"), _valid_row_count_lower_bound(spec)
    ).collect()
    if min_valid_count < row_count:
        counters = _build_integrity_counters(spec)
        [violations] = df.agg(*counters.values()).collect()
        if errors := [
            f"{rule}({column}): {count}"
            for (rule, column), count in zip(counters, violations)
            if count
        ]:
            raise ConstraintViolation(
                f"{spec.name} breaks its constraints: {', '.join(errors)}"
            )
    return row_count


def _valid_row_count_lower_bound(spec: TableSpec) -> Column:
    """Return a lower bound on complete rows with distinct keys. Hashing limits the shuffle to 12 bytes per row."""
    is_complete = reduce(and_, map(F.isnotnull, spec.required), F.lit(True))
    if not spec.key:
        return F.count_if(is_complete)
    return F.count_distinct(
        F.when(is_complete, F.xxhash64(*spec.key)), F.hash(*spec.key)
    )
