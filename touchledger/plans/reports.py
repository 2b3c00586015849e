"""Jobs that build, publish, export and drill into the channel report, based on the stored attribution credit."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.calendar import format_epoch_day, week_start
from touchledger.functions.numeric import sum_columns
from touchledger.operators.events import with_epoch_day
from touchledger.operators.merge import join_old_and_new
from touchledger.operators.ordered import Fold, OrderedGroups
from touchledger.operators.replies import explode_responses, get_latest_entries
from touchledger.operators.report import (
    CHANNEL_DAY_KEY,
    RECONCILED_REPORT_OPTIONS,
    MEASURES,
    Ledger,
    ReportOptions,
    enrich_credit,
    unrounded_kpis,
    has_measure_changes,
    omission_reason,
    report_rows,
    with_kpis,
)
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources.csv_files import read_csv, write_single_csv
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION, REPORT, REPORT_WITH_KPIS
from touchledger.sources.tables import Table

log = logging.getLogger(__name__)

EXPORT_FOLDER = "exports"
EXPORT_FILE = "channel_reporting.csv"


def export_report(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the report and its KPIs to a single CSV file, overwriting the previous export, and read it back."""
    path = write_single_csv(
        with_kpis(report_df),
        f"{output_dir}/{EXPORT_FOLDER}",
        EXPORT_FILE,
        CHANNEL_DAY_KEY,
    )
    log.info("exported the channel report to %s", path)
    return read_csv(report_df.sparkSession, path, REPORT_WITH_KPIS, line_end="\n")


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report with CPO and ROAS, without publishing it."""
    return with_kpis(Ledger.of(Inputs(spark, data_dir)).report())


def channel_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    all_days: bool = False,
    cost_once: bool = False,
) -> DataFrame:
    """Rebuild the ``channel_reporting`` table, dropping days that no longer qualify."""
    table = Table(
        spark, output_dir or new_scratch_path(spark), REPORT
    ).create_if_absent()
    return table.replace(
        Ledger.of(Inputs(spark, data_dir)).report(ReportOptions(all_days, cost_once))
    )


def channel_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    all_days: bool = False,
    cost_once: bool = False,
) -> DataFrame:
    """Build the channel report and export it as one CSV file, with cost per order and return on ad spend."""
    report_df = Ledger.of(Inputs(spark, data_dir)).report(
        ReportOptions(all_days, cost_once)
    )
    return export_report(report_df, output_dir or new_scratch_path(spark))


def export_published_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the ``channel_reporting`` table as published, with CPO and ROAS added.

    No other table is read, so the export matches the published table even if upstream data has changed since.
    """
    return export_report(
        Inputs(spark, tables_dir).read(REPORT), output_dir or new_scratch_path(spark)
    )


def channel_report_cost_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every channel-day with each session's cost counted once, so totals reconcile with actual spend."""
    return with_kpis(
        Ledger.of(Inputs(spark, data_dir)).report(RECONCILED_REPORT_OPTIONS)
    )


def channel_report_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every channel-day with the stored credit normalized, so each attributed order counts exactly once.

    Credit sums to more than 1 for a journey scored in chunks, and to less than 1 for a journey with missing rows.
    Positive credit for known orders and sessions is rescaled to sum to 1 per order. Session cost is counted once.
    """
    inputs = Inputs(spark, data_dir)
    enriched_df = enrich_credit(
        inputs.credit.filter(F.col("ihc") > 0),
        inputs.sessions.drop("user_id"),
        inputs.conversions,
    )
    valid_df = materialize(
        enriched_df.select("conv_id", "session_id", "ihc", "revenue")
    )
    with_totals_df = (
        OrderedGroups.of(valid_df, ["conv_id"], ["session_id"])
        .fold(total=Fold(F.sum, "ihc"))
        .rows()
    )
    normalized_df = with_totals_df.withColumn("ihc", F.col("ihc") / F.col("total"))
    return with_kpis(Ledger.of(inputs, normalized_df).report(RECONCILED_REPORT_OPTIONS))


def dropped_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel-days omitted from the report for missing or out-of-range credit, with reasons and measures."""
    totals_df = (
        Ledger.of(Inputs(spark, data_dir))
        .per_channel_day()
        .withColumn("reason", omission_reason())
    )
    return totals_df.filter(F.isnotnull("reason")).select(
        *CHANNEL_DAY_KEY, "reason", "sessions", *MEASURES
    )


def attributed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's detail rows: each session with its credit, order revenue and cost."""
    return Ledger.of(Inputs(spark, data_dir)).entries()


def daily_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, distinct conversions, credit, revenue and cost per channel-day, unfiltered and unrounded."""
    inputs = Inputs(spark, data_dir)
    visits_df = inputs.sessions.groupBy(
        "channel_name", F.col("event_date").alias("date")
    ).agg(F.count("*").alias("visits"))
    return visits_df.join(Ledger.of(inputs).entry_totals(), CHANNEL_DAY_KEY, "left")


def channel_report_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the report before and after merging the scorer's responses, and return the rows that differ."""
    inputs = Inputs(spark, data_dir)
    ledger = Ledger.of(inputs)
    table = Table(
        spark, output_dir or new_scratch_path(spark), REPORT
    ).create_if_absent()
    with scratch_scope(spark):
        totals_df, latest_entries_df = run_concurrently(
            spark,
            partial(materialize, ledger.per_channel_day()),
            partial(materialize, get_latest_entries(explode_responses(inputs.replies))),
        )
        session_ids_df = latest_entries_df.select("session_id").distinct()
        affected_credit_df = lookup(
            inputs.credit,
            session_ids_df,
            "session_id",
            "left_semi",
            spread_by="conv_id",
        )
        credit_changes_df = materialize(
            join_old_and_new(affected_credit_df, latest_entries_df, ATTRIBUTION.key)
        )
        before_df = table.replace(report_rows(totals_df))
        after_df = table.replace(
            report_rows(ledger.channel_days_after(totals_df, credit_changes_df))
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(has_measure_changes(old, new), "updated")
    )
    measure_cols = [
        F.col(f"{side}.{measure}").alias(f"{side}_{measure}")
        for measure in MEASURES
        for side in ("old", "new")
    ]
    diff_df = join_old_and_new(before_df, after_df, CHANNEL_DAY_KEY).select(
        *CHANNEL_DAY_KEY, change_type.alias("change"), *measure_cols
    )
    return diff_df.filter(F.isnotnull("change"))


def channel_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend, orders and revenue by week, month and all time, per channel and in total, with CPO and ROAS."""

    def build_period_struct(grain: str, period_label: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), period_label.alias("period"))

    periods = F.array(
        build_period_struct("week", format_epoch_day(week_start(F.col("day")))),
        build_period_struct("month", F.substring("date", 1, 7)),
        build_period_struct("all", F.lit("all")),
    )
    daily_df = with_epoch_day(
        Ledger.of(Inputs(spark, data_dir)).per_channel_day()
    ).select("*", F.inline(periods))
    group_cols = ["grain", "period", "channel_name"]
    totals_df = daily_df.groupingSets(
        [group_cols, ["grain", "period"]], *group_cols
    ).agg(
        (F.grouping("channel_name") == 1).alias("is_total"),
        *sum_columns("sessions", *MEASURES),
    )
    channel_label = F.coalesce("channel_name", F.lit("(all)")).alias("channel_name")
    return totals_df.select(
        "grain", "period", "is_total", channel_label, "sessions", *MEASURES
    ).withColumns(unrounded_kpis())


def rolling_channel_kpis(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Return each channel's rolling CPO and ROAS for every calendar day, with the previous period's ROAS.

    The windows run over daily totals, so partition size is bounded by the number of calendar days.
    """
    daily_df = with_epoch_day(Ledger.of(Inputs(spark, data_dir)).per_channel_day())
    channel_window = Window.partitionBy("channel_name").orderBy("day")
    gap_end_day = F.coalesce(F.lead("day").over(channel_window) - 1, "day")
    day_ranges_df = daily_df.select(
        "channel_name",
        F.col("day").alias("active_day"),
        gap_end_day.alias("until"),
        *MEASURES,
    )
    date_spine_df = day_ranges_df.withColumn(
        "day", F.explode(F.sequence("active_day", "until"))
    )

    def rolling_sum(measure: str) -> Column:
        daily_value = F.when(
            F.col("day") == F.col("active_day"), F.col(measure)
        ).otherwise(0.0)
        return F.sum(daily_value).over(channel_window.rowsBetween(1 - days, 0))

    rolling_df = date_spine_df.withColumns(
        {measure: rolling_sum(measure) for measure in MEASURES}
    ).withColumns(unrounded_kpis())
    previous_roas = F.lag("roas", days).over(channel_window).alias("previous_roas")
    return rolling_df.select(
        "channel_name",
        format_epoch_day(F.col("day")).alias("date"),
        *MEASURES,
        "cpo",
        "roas",
        previous_roas,
    )
