"""Batch attribution pipeline, from sessions and orders to the exported channel report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df, union_all
from touchledger.functions.calendar import DateRange, is_real_date
from touchledger.operators.events import (
    filter_conversions_by_date,
    filter_sessions_by_date,
)
from touchledger.operators.journeys import find_hot_users
from touchledger.operators.phase_model import (
    DEFAULT_CONVERSION_TYPE,
    DEFAULT_RULE_SET,
    PhaseModel,
)
from touchledger.operators.replies import get_latest_entries
from touchledger.operators.report import Ledger, ReportOptions, with_cost, with_kpis
from touchledger.operators.training import exclude_training
from touchledger.plans.exchange import screen_replies
from touchledger.plans.reports import export_report
from touchledger.plans.training import load_model
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSIONS,
    COSTS,
    ATTRIBUTION,
    REPORT,
    REPORT_WITH_KPIS,
    SESSIONS,
    TRAINING,
)
from touchledger.sources.tables import Table

log = logging.getLogger(__name__)

# Denormalize order revenue into the attribution table so the report avoids a shuffle by order ID.
_SCORED_CREDIT = replace(
    ATTRIBUTION, columns={**ATTRIBUTION.columns, "revenue": "DOUBLE"}
)
_MAX_MONTHS_WITHOUT_STAGING = 4


def model_credit(
    inputs: Inputs,
    model: PhaseModel,
    dates: DateRange = DateRange(),
    columns: tuple[str, ...] = ("revenue",),
) -> DataFrame:
    """Return credit and ``columns`` for non-training journeys, filtering orders and sessions by ``dates``."""
    sessions = filter_sessions_by_date(inputs.sessions, dates)
    conversions = filter_conversions_by_date(inputs.conversions, dates)
    # Detect hot users before excluding the training set to avoid joining it twice.
    hot_users = find_hot_users(sessions, conversions)
    return model.score(
        sessions,
        exclude_training(conversions, inputs.training),
        *columns,
        hot=hot_users,
    )


@dataclass(frozen=True)
class RunSummary:
    """Output row counts for a run. The attribution table has one row per journey row."""

    journey_rows: int
    report_rows: int


class AttributionRun:
    """Publishes the attribution table and then the report under ``output_dir``.

    Each step overwrites its table atomically, so an interrupted run never leaves a partial table. Commits are
    labeled with ``run_id``: a restart with the same ID, dates, model and input tables skips completed steps.
    A report is only considered complete for the attribution snapshot it was built from. Without a run ID, every
    step is recomputed.
    """

    def __init__(
        self,
        inputs: Inputs,
        model: PhaseModel,
        output_dir: str,
        dates: DateRange = DateRange(),
        run_id: str | None = None,
        report_options: ReportOptions = ReportOptions(),
    ):
        self.inputs = inputs
        self.model = model
        self.dates = dates
        self.style = report_options
        self.credit = Table(inputs.spark, output_dir, _SCORED_CREDIT).create_if_absent()
        self.report = Table(inputs.spark, output_dir, REPORT).create_if_absent()
        self._label = run_id and (
            f"{run_id} over {dates.start or ''}..{dates.end or ''} with model {model.fingerprint} "
            f"on inputs {inputs.version(SESSIONS, CONVERSIONS, TRAINING)}"
        )

    @property
    def _report_label(self) -> str | None:
        credit_folders = ", ".join(self.credit.current().folders)
        return (
            self._label
            and f"{self._label} and costs {self.inputs.version(COSTS)} from {credit_folders} as {self.style}"
        )

    def publish_credit(self) -> None:
        if not self.credit.was_written_by(self._label):
            with scratch_scope(self.inputs.spark):
                self.credit.replace(
                    model_credit(self.inputs, self.model, self.dates), self._label
                )

    def publish_report(self) -> None:
        if not self.report.was_written_by(self._report_label):
            # Days outside the date range have no credit, so exclude them from the report.
            sessions = self.inputs.sessions.filter(self.dates.covers_day("event_date"))
            ledger = replace(
                Ledger.of(self.inputs, self.credit.read()), sessions=sessions
            )
            self.report.replace(ledger.report(self.style), self._report_label)

    def is_finished(self) -> bool:
        """Return whether the commit labels show that this run has published both tables."""
        return self.credit.was_written_by(self._label) and self.report.was_written_by(
            self._report_label
        )

    def execute(self) -> RunSummary:
        self.publish_credit()
        self.publish_report()
        summary = RunSummary(
            self.credit.current().row_count, self.report.current().row_count
        )
        log.info(
            "scored %d journey rows and wrote %d report rows",
            summary.journey_rows,
            summary.report_rows,
        )
        return summary


def attribution_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
    run_id: str | None = None,
    all_days: bool = False,
    cost_once: bool = False,
) -> DataFrame:
    """Score all journeys outside the training set, and publish and export the channel report.

    Overwrites the attribution table, the report table and the CSV file, and returns the exported rows: cost, orders,
    revenue, CPO and ROAS by channel and day. ``all_days`` includes days whose credit is outside the reporting
    thresholds, and ``cost_once`` counts a session's cost once rather than once per journey.
    """
    dates = DateRange(start_date, end_date)
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    model = load_model(inputs, rule_set, conversion_type)
    run = AttributionRun(
        inputs, model, output_dir, dates, run_id, ReportOptions(all_days, cost_once)
    )
    run.execute()
    return export_report(run.report.read(), output_dir)


def attribution_run_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start_date: str | None = "2023-08-29",
    end_date: str | None = "2023-09-01",
) -> DataFrame:
    """Run attribution for a date range, such as a campaign period.

    Earlier sessions are also filtered out, so orders are attributed only to sessions within the range.
    """
    return attribution_run(
        spark, data_dir, output_dir=output_dir, start_date=start_date, end_date=end_date
    )


def attribution_pipeline(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: str | None = None,
    end_date: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
) -> DataFrame:
    """Preview the report that a run would export, without publishing anything."""
    dates = DateRange(start_date, end_date)
    inputs = Inputs(spark, data_dir)
    credit = materialize(model_credit(inputs, load_model(inputs, rule_set), dates))
    return with_kpis(Ledger.of(inputs, credit).report())


def attribution_run_from_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish and export the channel report using only credit from external scoring responses.

    Failed responses are quarantined and affect only their own batches.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    latest_entries = get_latest_entries(screen_replies(inputs.replies, output_dir))
    credit = (
        Table(spark, output_dir, ATTRIBUTION)
        .create_if_absent()
        .replace(latest_entries.select(*ATTRIBUTION.columns))
    )
    report = (
        Table(spark, output_dir, REPORT)
        .create_if_absent()
        .replace(Ledger.of(inputs, credit).report())
    )
    return export_report(report, output_dir)


def score_journeys(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> DataFrame:
    """Attribute each order outside the training set to its sessions and overwrite the attribution table."""
    inputs = Inputs(spark, data_dir)
    model = load_model(inputs, rule_set, conversion_type)
    table = Table(
        spark, output_dir or new_scratch_path(spark), ATTRIBUTION
    ).create_if_absent()
    with scratch_scope(spark):
        return table.replace(model_credit(inputs, model).drop("revenue"))


def attribution_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
    run_id: str = "backfill",
    months_at_once: int = 3,
) -> DataFrame:
    """Run attribution for every month that has orders, and return all the monthly reports.

    Each month has its own tables under ``months/<YYYY-MM>``, whose commits track completion for this ``run_id``.
    Rerunning an interrupted backfill resumes the pending months. A new run ID or changed input reprocesses all months.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    months, model = run_concurrently(
        spark,
        partial(_list_order_months, inputs),
        partial(load_model, inputs, rule_set),
    )

    def create_monthly_run(month: str, tables: Inputs = inputs) -> AttributionRun:
        return AttributionRun(
            tables,
            model,
            f"{output_dir}/months/{month}",
            DateRange.month(month),
            run_id,
        )

    pending_months = [
        month for month in months if not create_monthly_run(month).is_finished()
    ]
    log.info("%d of %d months are still to do", len(pending_months), len(months))
    with scratch_scope(spark):
        runs = [
            create_monthly_run(month, tables)
            for month, tables in _split_inputs_by_month(inputs, pending_months).items()
        ]
        run_concurrently(spark, *(run.execute for run in runs), at_once=months_at_once)
    reports = [
        with_kpis(create_monthly_run(month).report.read()).withColumn(
            "month", F.lit(month)
        )
        for month in months
    ]
    return union_all(
        [create_local_df(spark, [], f"month STRING, {REPORT_WITH_KPIS.ddl}"), *reports]
    )


def _month_of(date: str) -> Column:
    return F.when(is_real_date(date), F.substring(date, 1, 7)).alias("month")


def _list_order_months(inputs: Inputs) -> list[str]:
    """Return the sorted, distinct months of valid order dates. Low cardinality makes them safe to collect."""
    months = inputs.conversions.select(_month_of("conv_date")).distinct()
    return sorted(month for (month,) in months.collect() if month)


def _split_inputs_by_month(inputs: Inputs, months: Sequence[str]) -> dict[str, Inputs]:
    """Return the input tables for each monthly run.

    Costs and training IDs have no date column, so every run would join the full tables. For long backfills,
    join them once and stage the results partitioned by month.
    """
    if len(months) <= _MAX_MONTHS_WITHOUT_STAGING:
        return dict.fromkeys(months, inputs)

    def stage_by_month(df: DataFrame, date: str) -> DataFrame:
        return materialize(
            df.select("*", _month_of(date)).filter(F.col("month").isin(months)),
            partition_by="month",
        )

    staged_tables = {
        SESSIONS.name: stage_by_month(
            with_cost(inputs.sessions, inputs.costs), "event_date"
        ),
        CONVERSIONS.name: stage_by_month(
            exclude_training(inputs.conversions, inputs.training), "conv_date"
        ),
    }

    def get_monthly_inputs(month: str) -> Inputs:
        tables = {
            name: df.filter(F.col("month") == month).drop("month")
            for name, df in staged_tables.items()
        }
        return inputs.with_tables({**tables, TRAINING.name: inputs.training.limit(0)})

    return {month: get_monthly_inputs(month) for month in months}
