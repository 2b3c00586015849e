"""Aggregate attribution credit into a report of daily cost and revenue per channel.

Sessions are reported by session date rather than conversion date. Labels and dates are used as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.numeric import (
    coalesce_zero,
    ratio_or_zero,
    round_cents,
    round_float_noise,
    sum_columns,
)
from touchledger.operators.events import conversion_datetime, session_datetime
from touchledger.operators.sifting import apply_bloom_filter, bloom_semi_join
from touchledger.operators.skew import HotKeys, lookup
from touchledger.operators.timelines import compute_journey_lengths
from touchledger.scratch import materialize
from touchledger.session import run_concurrently
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION

CHANNEL_DAY_KEY = ["channel_name", "date"]
SESSION_CHANNEL_DAY_COLUMNS = ("channel_name", "event_date")
MEASURES = ("cost", "ihc", "ihc_revenue")

# Inclusive bounds on a channel-day's total credit for it to appear in the standard report.
CREDIT_RANGE = (0.0, 2.0)
CHANGE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ReportOptions:
    """Report overrides: ``all_days`` disables the credit filter; ``cost_once`` counts each session's cost once."""

    all_days: bool = False
    cost_once: bool = False


RECONCILED_REPORT_OPTIONS = ReportOptions(all_days=True, cost_once=True)


def with_cost(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``date`` and ``cost`` to sessions, reusing any existing ``cost`` column. Missing or null costs become 0."""
    joined = (
        sessions
        if "cost" in sessions.columns
        else sessions.join(costs, "session_id", "left")
    )
    return joined.withColumns(
        {"date": F.col("event_date"), "cost": coalesce_zero("cost")}
    )


def aggregate_daily_spend(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the ``sessions`` count and total ``cost`` for each channel-day with sessions."""
    return (
        with_cost(sessions, costs)
        .groupBy(CHANNEL_DAY_KEY)
        .agg(F.count("*").alias("sessions"), *sum_columns("cost"))
    )


def enrich_credit(
    credit: DataFrame, sessions: DataFrame, conversions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join credit rows to their conversions and sessions."""
    with_conversion = lookup(
        credit, conversions, "conv_id", how, spread_by="session_id"
    )
    return HotKeys.of(credit, "session_id").lookup(
        with_conversion, sessions, how, spread_by="conv_id"
    )


def compute_credit_coverage(
    credit: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return ``conv_id``, ``journey_length``, ``stored_rows`` and ``credited_rows`` for each journey.

    ``credited_rows`` counts the stored credit rows whose session belongs to the journey. Credit rows are unique,
    so these counts reveal missing credit without building the journeys.
    """
    buyers = conversions.withColumnRenamed("user_id", "buyer_id")
    in_journey = (F.col("user_id") == F.col("buyer_id")) & (
        session_datetime() < conversion_datetime()
    )
    credit_counts = (
        enrich_credit(credit, sessions, buyers, "left")
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(in_journey).alias("credited_rows"),
        )
    )
    return (
        compute_journey_lengths(sessions, conversions)
        .join(credit_counts, "conv_id", "left")
        .fillna(0)
    )


def credited_revenue() -> Column:
    return (F.col("ihc") * F.col("revenue")).alias("ihc_revenue")


@dataclass(frozen=True)
class Ledger:
    """Sessions, costs, conversions and attribution credit used to build reports.

    Credit and costs with no matching session are ignored. Credit with no matching conversion is counted but adds
    no revenue. The join to conversions is skipped if the credit already has a ``revenue`` column.
    """

    sessions: DataFrame
    costs: DataFrame
    conversions: DataFrame
    credit: DataFrame

    @classmethod
    def of(cls, inputs: Inputs, credit: DataFrame | None = None) -> Ledger:
        """Build a ledger from the input tables. ``credit`` overrides the stored credit if given."""
        return cls(
            inputs.sessions,
            inputs.costs,
            inputs.conversions,
            inputs.credit if credit is None else credit,
        )

    def entries(self) -> DataFrame:
        """Return one row per session and credit row. A session without credit gets one row with null credit."""
        sessions_with_cost = self.sessions.join(self.costs, "session_id", "left")
        hot_keys = HotKeys.of(self.credit, "session_id")
        return hot_keys.lookup(
            self._credit_with_revenue(),
            sessions_with_cost,
            "right",
            spread_by="conv_id",
        ).select(
            "session_id",
            "channel_name",
            F.col("event_date").alias("date"),
            "ihc",
            F.col("conv_id").alias("conversion_id"),
            "revenue",
            "cost",
        )

    def entry_totals(self) -> DataFrame:
        """Aggregate ``entries`` by channel-day into distinct ``conversions``, credit, revenue and cost."""
        entries = self.entries().select("*", credited_revenue())
        return entries.groupBy(CHANNEL_DAY_KEY).agg(
            F.count_distinct("conversion_id").alias("conversions"),
            *sum_columns("ihc", "ihc_revenue", "cost"),
        )

    def per_session(self) -> DataFrame:
        """Return each session with non-null ``date``, ``cost``, ``credit_rows``, ``ihc`` and ``ihc_revenue``.

        Credit is pre-aggregated, so the join is one-to-one regardless of how many credit rows a session has.
        """
        credit = self._credit_with_revenue().select(
            "session_id", "ihc", credited_revenue()
        )
        totals = credit.groupBy("session_id").agg(
            F.count("*").alias("credit_rows"), *sum_columns("ihc", "ihc_revenue")
        )
        joined = with_cost(self.sessions, self.costs).join(totals, "session_id", "left")
        return joined.withColumns(
            {
                name: coalesce_zero(name)
                for name in ("credit_rows", "ihc", "ihc_revenue")
            }
        )

    def per_channel_day(self) -> DataFrame:
        """Return unrounded totals for each channel-day.

        ``cost`` counts each session once. ``journey_cost`` counts it once for every journey that credits it,
        or once if it has no credit.
        """
        return (
            self.per_session()
            .groupBy(CHANNEL_DAY_KEY)
            .agg(
                F.count("*").alias("sessions"),
                F.sum(F.col("cost") * F.greatest("credit_rows", F.lit(1))).alias(
                    "journey_cost"
                ),
                *sum_columns("cost", "credit_rows", "ihc", "ihc_revenue"),
            )
        )

    def report(self, options: ReportOptions = ReportOptions()) -> DataFrame:
        return report_rows(self.per_channel_day(), options)

    def shown_part(self) -> Ledger:
        """Prune channel-days that the credit filter would exclude, leaving the standard report unchanged.

        The credit must include ``SESSION_CHANNEL_DAY_COLUMNS`` so it can be summed per channel-day before any join.
        """
        low, high = CREDIT_RANGE
        totals = self.credit.groupBy(*SESSION_CHANNEL_DAY_COLUMNS).agg(
            *sum_columns("ihc")
        )
        # Keep borderline totals for the report to filter, since it sums the floats in a different order.
        days = materialize(
            totals.filter(
                F.col("ihc").between(low - CHANGE_TOLERANCE, high + CHANGE_TOLERANCE)
            )
        )

        def filter_to_report_days(df: DataFrame) -> DataFrame:
            conditions = [
                df[name].eqNullSafe(days[name]) for name in SESSION_CHANNEL_DAY_COLUMNS
            ]
            return materialize(
                apply_bloom_filter(df, days, *SESSION_CHANNEL_DAY_COLUMNS).join(
                    days, conditions, "left_semi"
                )
            )

        session_days = self.sessions.select("session_id", *SESSION_CHANNEL_DAY_COLUMNS)
        jobs = (
            partial(filter_to_report_days, df) for df in (session_days, self.credit)
        )
        sessions, credit = run_concurrently(days.sparkSession, *jobs)
        return replace(
            self,
            sessions=sessions,
            costs=bloom_semi_join(self.costs, sessions, "session_id"),
            credit=credit,
        )

    def channel_days_after(
        self, channel_days: DataFrame, credit_versions: DataFrame
    ) -> DataFrame:
        """Incrementally update ``per_channel_day`` totals by applying credit deltas.

        ``credit_versions`` must contain every credit row of the affected sessions, with its ``old`` and ``new``
        values. When few sessions are affected, the rest are scanned but not shuffled.
        """
        ihc_delta = F.col("new.ihc") - coalesce_zero("old.ihc")
        changes = credit_versions.select(
            *ATTRIBUTION.key, F.isnull("old").alias("is_new"), ihc_delta.alias("ihc")
        )
        with_revenue = (
            replace(self, credit=changes)
            ._credit_with_revenue()
            .select("*", credited_revenue())
        )
        per_session = with_revenue.groupBy("session_id").agg(
            F.count("ihc").alias("changes"),
            F.count_if("is_new").alias("credit_rows"),
            F.bool_and("is_new").alias("had_no_credit"),
            *sum_columns("ihc", "ihc_revenue"),
        )
        affected_sessions = self.sessions.join(
            materialize(per_session.filter(F.col("changes") > 0)), "session_id"
        )
        # The cost of a previously uncredited session has already been counted once.
        extra_charges = F.col("credit_rows") - F.col("had_no_credit").cast("int")
        deltas = with_cost(affected_sessions, self.costs).select(
            *CHANNEL_DAY_KEY,
            (F.col("cost") * extra_charges).alias("journey_cost"),
            "credit_rows",
            "ihc",
            "ihc_revenue",
        )
        measures = channel_days.drop(*CHANNEL_DAY_KEY).columns
        return (
            union_all([channel_days, deltas])
            .groupBy(CHANNEL_DAY_KEY)
            .agg(*sum_columns(*measures))
        )

    def _credit_with_revenue(self) -> DataFrame:
        if "revenue" in self.credit.columns:
            return self.credit
        revenue = self.conversions.select("conv_id", "revenue")
        return lookup(self.credit, revenue, "conv_id", "left", spread_by="session_id")


def omission_reason() -> Column:
    """Return the reason a channel-day is excluded from the report, or null if it is included."""
    low, high = CREDIT_RANGE
    credit = round_float_noise("ihc")
    return (
        F.when(F.col("credit_rows") == 0, "no_credit")
        .when(credit < low, "under")
        .when(credit > high, "over")
    )


def report_rows(
    channel_days: DataFrame, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Build ``channel_reporting`` rows from channel-day totals."""
    included = (
        channel_days
        if options.all_days
        else channel_days.filter(omission_reason().isNull())
    )
    return included.select(
        *CHANNEL_DAY_KEY,
        F.col("cost" if options.cost_once else "journey_cost").alias("cost"),
        round_cents("ihc").alias("ihc"),
        round_cents("ihc_revenue").alias("ihc_revenue"),
    )


def has_measure_changes(old: Column, new: Column) -> Column:
    """Check whether any measure differs by more than ``CHANGE_TOLERANCE`` between two report row structs."""
    return (
        F.greatest(*(F.abs(new[name] - old[name]) for name in MEASURES))
        > CHANGE_TOLERANCE
    )


def unrounded_kpis() -> dict[str, Column]:
    """Compute cost per order and return on ad spend. A zero denominator gives 0, so a zero-cost channel has ROAS 0."""
    return {
        "cpo": ratio_or_zero("cost", "ihc"),
        "roas": ratio_or_zero("ihc_revenue", "cost"),
    }


def with_kpis(report: DataFrame) -> DataFrame:
    """Add ``cpo`` and ``roas``, computed from the reported values and rounded to two decimals."""
    return report.withColumns(
        {name: round_cents(kpi) for name, kpi in unrounded_kpis().items()}
    )
