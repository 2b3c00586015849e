"""Scheduled daily attribution runs, with a history of every published report."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.calendar import parse_epoch_day
from touchledger.operators.merge import get_latest_per_key
from touchledger.operators.phase_model import DEFAULT_RULE_SET
from touchledger.operators.report import (
    CHANNEL_DAY_KEY,
    Ledger,
    has_measure_changes,
    with_kpis,
)
from touchledger.operators.sifting import apply_bloom_filter
from touchledger.plans.attribution import model_credit
from touchledger.plans.ingest import SOURCE_TABLES, quarantine_incomplete
from touchledger.plans.reports import export_report
from touchledger.plans.rescoring import rescore_users
from touchledger.plans.training import load_model
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources import schemas
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table

log = logging.getLogger(__name__)

REPORT_HISTORY = TableSpec(
    "channel_reporting_history",
    {
        "run_date": "STRING",
        **schemas.REPORT_WITH_KPIS.columns,
        "inserted_date": "STRING",
        "updated_date": "STRING",
    },
    key=("run_date", *CHANNEL_DAY_KEY),
)

# Denormalized into the credit table so that reports avoid a full join back to sessions and conversions.
_DETAILS = {"channel_name": "STRING", "event_date": "STRING", "revenue": "DOUBLE"}
_DETAILED_CREDIT = replace(
    schemas.ATTRIBUTION,
    columns={**schemas.ATTRIBUTION.columns, **_DETAILS},
    nullable=tuple(_DETAILS),
)

_FEEDS = {
    schemas.SESSIONS.name: schemas.SESSION_FEED,
    schemas.CONVERSIONS.name: schemas.CONVERSION_FEED,
    schemas.COSTS.name: schemas.COST_FEED,
}
_LABEL = "daily run of "


def daily_run(
    spark: SparkSession,
    tables_dir: str,
    *,
    run_date: str,
    output_dir: str,
    rule_set: str = DEFAULT_RULE_SET,
) -> DataFrame:
    """Merge the feed records received up to ``run_date``, update the credit, then publish and export the report.

    Returns the report with each row's inserted and last updated dates. Runs are idempotent, and an interrupted
    run is completed first. Dates may be skipped, but cannot be backfilled.
    """
    parse_epoch_day(run_date)
    runs = DailyRuns(Inputs(spark, tables_dir), output_dir, rule_set)
    runs.advance_to(run_date)
    return runs.history.read().filter(F.col("run_date") == run_date)


def scheduled_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_date: str = "2023-09-30",
    rule_set: str = DEFAULT_RULE_SET,
) -> DataFrame:
    """Catch up on daily runs for ``first_date`` and every later delivery date, and return the report history."""
    parse_epoch_day(first_date)
    runs = DailyRuns(
        Inputs(spark, data_dir), output_dir or new_scratch_path(spark), rule_set
    )
    later_dates = {
        date
        for dates in runs.delivery_dates.values()
        for date in dates
        if date > first_date
    }
    runs.advance_to(first_date, *later_dates)
    return runs.history.read()


class DailyRuns:
    """Executes daily runs and maintains their tables under ``output_dir``.

    Each table commit is labeled with its run date, and the history table is committed last, so the remaining steps
    of an interrupted run can be determined from storage alone.
    """

    def __init__(self, inputs: Inputs, output_dir: str, rule_set: str):
        self.inputs = inputs
        self.output_dir = output_dir
        self.model = load_model(inputs, rule_set)
        # Runs look up rows by id and by user, so the copies skip clustering and preserve the input order.
        unclustered = [
            Table(inputs.spark, output_dir, replace(spec, clustered_by=None))
            for spec in SOURCE_TABLES
        ]
        copy_tasks = [
            partial(table.create_if_absent, inputs.find(table.spec))
            for table in unclustered
        ]
        self.delivery_dates, *_ = run_concurrently(
            inputs.spark, partial(_list_delivery_dates, inputs), *copy_tasks
        )
        self.merged = {
            spec.name: Table(inputs.spark, output_dir, spec) for spec in SOURCE_TABLES
        }
        self.credit, self.report, self.history = (
            Table(inputs.spark, output_dir, spec).create_if_absent()
            for spec in (_DETAILED_CREDIT, schemas.REPORT, REPORT_HISTORY)
        )
        self._basis = (
            f" with model {self.model.fingerprint} and training set {inputs.version(schemas.TRAINING)},"
            f" keeping {', '.join(_DETAILS)}"
        )

    def advance_to(self, *run_dates: str) -> None:
        """Resume any interrupted run, then run the later dates, preparing each while the previous one publishes."""
        spark = self.inputs.spark
        last_started = _get_last_run_date(self.credit)
        pending_dates = {
            date
            for date in (last_started, *run_dates)
            if date >= last_started and date > _get_last_run_date(self.history)
        }
        publish_tasks = []
        for date in sorted(pending_dates):
            with scratch_scope(spark):
                *_, commit = run_concurrently(
                    spark, *publish_tasks, partial(self._prepare, date)
                )
                commit()
            publish_tasks = [partial(self._publish, date)]
        for publish in publish_tasks:
            publish()

    def _prepare(self, date: str) -> Callable[[], None]:
        """Compute a run's changes without committing them, and return a callable that commits them."""
        spark, label = self.inputs.spark, _LABEL + date
        stale_tables = [
            name
            for name, table in self.merged.items()
            if any(
                _get_last_run_date(table) < received_date <= date
                for received_date in self.delivery_dates.get(name, [])
            )
        ]
        upserts = dict(
            zip(
                stale_tables,
                run_concurrently(
                    spark,
                    *(partial(self._new_winners, name, date) for name in stale_tables),
                ),
            )
        )
        current_dfs = {name: table.read() for name, table in self.merged.items()}
        updated_dfs = {
            name: current_dfs[name]
            .join(df, list(self.merged[name].spec.key), "left_anti")
            .unionByName(df)
            for name, df in upserts.items()
        }
        old_inputs = self.inputs.with_tables(current_dfs)
        new_inputs = self.inputs.with_tables(current_dfs | updated_dfs)
        commit_credit = self._prepare_credit(date, old_inputs, new_inputs, upserts)

        def commit() -> None:
            # Commit the credit first, while the source tables still hold the previous user of each corrected row.
            run_concurrently(
                spark,
                commit_credit,
                *(partial(self._quarantine, name, date) for name in stale_tables),
            )
            run_concurrently(
                spark,
                *(
                    partial(self.merged[name].merge, df, label)
                    for name, df in upserts.items()
                ),
            )
            for table in self.merged.values():
                if not _is_written_by_daily_run(table):
                    table.relabel(_LABEL)

        return commit

    def _received(self, table_name: str, date: str) -> DataFrame:
        return self.inputs.read(_FEEDS[table_name]).filter(_received_date() <= date)

    def _new_winners(self, table_name: str, date: str) -> DataFrame:
        """Return the new rows to upsert. The highest ``feed_id`` per key takes precedence, even if it arrived earlier."""
        table = self.merged[table_name]
        valid_records = self._received(table_name, date).dropna(
            subset=table.spec.required
        )
        is_new = _received_date() > _get_last_run_date(table)
        latest_records = get_latest_per_key(
            apply_bloom_filter(
                valid_records, valid_records.filter(is_new), *table.spec.key
            ),
            table.spec.key,
            ["feed_id"],
        )
        return materialize(latest_records.filter(is_new).select(*table.spec.columns))

    def _quarantine(self, table_name: str, date: str) -> None:
        quarantine_incomplete(
            self._received(table_name, date),
            self.merged[table_name].spec,
            _FEEDS[table_name],
            self.output_dir,
        )

    def _prepare_credit(
        self,
        date: str,
        old_inputs: Inputs,
        new_inputs: Inputs,
        upserts: Mapping[str, DataFrame],
    ) -> Callable[[], object]:
        """Prepare incremental scoring, or a full rescore on the first run or after a model change or external write."""
        label = _LABEL + date + self._basis
        sources = (schemas.SESSIONS, schemas.CONVERSIONS)
        no_external_writes = all(
            _is_written_by_daily_run(self.merged[spec.name]) for spec in sources
        )
        if not (
            no_external_writes
            and (self.credit.current().label or "").endswith(self._basis)
        ):
            sessions = materialize(
                apply_bloom_filter(
                    new_inputs.sessions, new_inputs.conversions, "user_id"
                )
            )
            filtered_inputs = new_inputs.with_tables({schemas.SESSIONS.name: sessions})
            return partial(
                self.credit.replace,
                model_credit(filtered_inputs, self.model, columns=tuple(_DETAILS)),
                label,
            )
        if _get_last_run_date(self.credit) < date and any(
            spec.name in upserts for spec in sources
        ):
            sessions, conversions = (
                upserts.get(spec.name, old_inputs.read(spec).limit(0))
                for spec in sources
            )
            return rescore_users(
                self.credit,
                old_inputs,
                self.model,
                sessions,
                conversions,
                label,
                credit_is_current=True,
            )
        return partial(self.credit.relabel, label)

    def _publish(self, date: str) -> None:
        label = _LABEL + date
        tables = self.inputs.with_tables(
            {name: table.read() for name, table in self.merged.items()}
        )
        with scratch_scope(tables.spark):
            report = self.report.replace(
                Ledger.of(tables, self.credit.read()).shown_part().report(), label
            )
        export_report(report, self.output_dir)
        self.history.append(self._edition(report, date), label)
        log.info("finished the run of %s", date)

    def _edition(self, report: DataFrame, date: str) -> DataFrame:
        """Build the report snapshot for the history table. Rows missing from the previous snapshot count as inserts."""
        previous_snapshot = self.history.read().filter(
            F.col("run_date") == _get_last_run_date(self.history)
        )
        joined = with_kpis(report).join(
            previous_snapshot.select(*CHANNEL_DAY_KEY, F.struct("*").alias("old")),
            CHANNEL_DAY_KEY,
            "left",
        )
        is_unchanged = ~has_measure_changes(
            F.col("old"), F.struct(*schemas.REPORT.columns)
        )
        audit_columns = {
            "run_date": F.lit(date),
            "inserted_date": F.coalesce("old.inserted_date", F.lit(date)),
            "updated_date": F.when(is_unchanged, F.col("old.updated_date")).otherwise(
                date
            ),
        }
        return joined.withColumns(audit_columns).drop("old")


def _list_delivery_dates(inputs: Inputs) -> dict[str, list[str]]:
    """Return the distinct feed delivery dates per table. Safe to collect, as each has at most one entry per day."""
    deliveries = [
        inputs.read(feed).select(F.lit(name).alias("table"), _received_date())
        for name, feed in _FEEDS.items()
    ]
    return dict(
        union_all(deliveries)
        .groupBy("table")
        .agg(F.collect_set("received_date"))
        .collect()
    )


def _received_date() -> Column:
    return F.col("received_at").cast("date").cast("string").alias("received_date")


def _is_written_by_daily_run(table: Table) -> bool:
    return (table.current().label or "").startswith(_LABEL)


def _get_last_run_date(table: Table) -> str:
    """Return the date of the last run committed to the table, or "" if there is none or another job has written since."""
    label = table.current().label or ""
    return (
        label.removeprefix(_LABEL).partition(" ")[0] if label.startswith(_LABEL) else ""
    )
