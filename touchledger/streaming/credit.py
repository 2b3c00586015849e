"""Streaming jobs that update attribution and the channel report from scoring responses and orders."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.journeys import build_journey_groups
from touchledger.operators.merge import (
    get_latest_per_key,
    select_updated_rows,
    compare_versions,
    lookup_rows,
    build_pushdown_filter,
)
from touchledger.operators.ordered import Fold
from touchledger.operators.replies import (
    ENTRY_VERSION_COLUMNS,
    QUARANTINE,
    select_rejected_items,
    explode_responses,
    get_latest_entries,
)
from touchledger.operators.report import (
    Ledger,
    credited_revenue,
    report_rows,
    with_cost,
    with_kpis,
)
from touchledger.scratch import materialize
from touchledger.session import run_concurrently
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COSTS,
    ATTRIBUTION,
    SCORING_RESPONSES,
    REPORT_WITH_KPIS,
    SESSIONS,
    TableSpec,
)
from touchledger.sources.tables import Table
from touchledger.streaming.runner import StreamJob

# Attribution table plus version columns identifying each row's source entry. Batch jobs read it with the base schema.
LIVE_CREDIT = TableSpec(
    ATTRIBUTION.name,
    {**ATTRIBUTION.columns, "response_id": "BIGINT", "entry_number": "INT"},
    ATTRIBUTION.key,
    nullable=ENTRY_VERSION_COLUMNS,
    clustered_by="session_id",
)
CHANNEL_DAY_TOTALS = TableSpec(
    "channel_day_totals",
    {
        "channel_name": "STRING",
        "date": "STRING",
        "journey_cost": "DOUBLE",
        "credit_rows": "BIGINT",
        "ihc": "DOUBLE",
        "ihc_revenue": "DOUBLE",
    },
    key=("channel_name", "date"),
)
ORDER_CREDIT = TableSpec(
    "live_order_credit",
    {**ATTRIBUTION.columns, "ihc_revenue": "DOUBLE"},
    ATTRIBUTION.key,
    replaced_by=("conv_id",),
)

# Copies of the input tables, clustered by the lookup key used in each micro-batch.
_PRICED_SESSIONS = TableSpec(
    "priced_sessions",
    {
        "session_id": "STRING",
        "channel_name": "STRING",
        "event_date": "STRING",
        "cost": "DOUBLE",
    },
    clustered_by="session_id",
)
_ORDER_REVENUE = TableSpec(
    "order_revenue", {"conv_id": "STRING", "revenue": "DOUBLE"}, clustered_by="conv_id"
)
_SESSIONS_BY_USER = TableSpec(
    "sessions_by_user",
    dict.fromkeys(("user_id", "session_id", "event_date", "event_time"), "STRING"),
    SESSIONS.key,
    clustered_by="user_id",
)


def _open_attribution_table(job: StreamJob) -> Table:
    """Open the attribution table with entry version columns, which are null for rows written without them."""
    job.table(
        replace(ATTRIBUTION, clustered_by=LIVE_CREDIT.clustered_by),
        job.inputs.find(ATTRIBUTION),
    )
    return job.table(LIVE_CREDIT)


def _build_attribution_updates(
    credit: Table, batch_df: DataFrame, *lookup_keys: str
) -> DataFrame:
    """Compare a batch's latest entries with the existing rows that match any entry on ``lookup_keys``."""
    return compare_versions(
        lookup_rows(credit, batch_df.select(*lookup_keys)),
        get_latest_entries(batch_df),
        ATTRIBUTION.key,
        ENTRY_VERSION_COLUMNS,
    )


def stream_attribution_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert streaming scoring responses into the attribution table and quarantine invalid records.

    Each row tracks its source response, so a late-arriving older response cannot overwrite newer data.
    """
    job = StreamJob(spark, "attribution_upsert", data_dir, output_dir, inbox_dir, every)
    credit, responses = run_concurrently(
        spark,
        partial(_open_attribution_table, job),
        partial(job.feed, SCORING_RESPONSES),
    )
    quarantine = job.table(QUARANTINE)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        updates = select_updated_rows(
            _build_attribution_updates(credit, batch_df, *ATTRIBUTION.key)
        ).drop("old")
        run_concurrently(
            spark,
            partial(credit.patch, updates, batch_label),
            partial(quarantine.patch, select_rejected_items(batch_df), batch_label),
        )

    job.run(explode_responses(responses), upsert_batch)
    return credit.read().drop("entry_number")


def stream_channel_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the attribution table and channel report, with CPO and ROAS, from streaming responses.

    The report is fully rebuilt at startup unless the tables are unchanged since the last batch. Each micro-batch
    then applies its deltas to the unrounded daily channel totals and republishes the report from them.
    Changes to sessions, costs and orders are picked up on the next restart.
    """
    job = StreamJob(spark, "channel_report", data_dir, output_dir, inbox_dir, every)
    inputs = job.inputs
    sessions, orders, credit, responses = run_concurrently(
        spark,
        partial(
            job.lookup_table,
            _PRICED_SESSIONS,
            with_cost(inputs.sessions, inputs.costs),
            SESSIONS,
            COSTS,
        ),
        partial(job.lookup_table, _ORDER_REVENUE, inputs.conversions, CONVERSIONS),
        partial(_open_attribution_table, job),
        partial(job.feed, SCORING_RESPONSES),
    )
    totals, report, quarantine = map(
        job.table, (CHANNEL_DAY_TOTALS, REPORT_WITH_KPIS, QUARANTINE)
    )
    ledger = Ledger(sessions, inputs.costs, orders, credit.read())

    def append_input_versions(batch_label: str | None) -> str | None:
        return (
            batch_label
            and f"{batch_label} on {inputs.version(SESSIONS, COSTS)} and {inputs.version(CONVERSIONS)}"
        )

    def build_report() -> DataFrame:
        return with_kpis(report_rows(totals.read()))

    last_batch_label = credit.current().label
    if not (
        totals.was_written_by(append_input_versions(last_batch_label))
        and report.was_written_by(last_batch_label)
    ):
        totals.replace(ledger.per_channel_day().select(*CHANNEL_DAY_TOTALS.columns))
        report.replace(build_report())

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        comparison_df = materialize(
            _build_attribution_updates(credit, batch_df, "session_id")
        )
        # Commit the totals first because the deltas depend on the attribution table's pre-batch state.
        if not totals.was_written_by(append_input_versions(batch_label)):
            changed_df = comparison_df.filter(F.isnotnull("new"))
            filtered_ledger = replace(
                ledger,
                sessions=sessions.filter(
                    build_pushdown_filter(sessions, changed_df, "session_id")
                ),
                conversions=orders.filter(
                    build_pushdown_filter(orders, changed_df, "conv_id")
                ),
            )
            totals.replace(
                filtered_ledger.channel_days_after(totals.read(), comparison_df),
                append_input_versions(batch_label),
            )
        run_concurrently(
            spark,
            partial(
                credit.patch,
                select_updated_rows(comparison_df).drop("old"),
                batch_label,
            ),
            partial(quarantine.patch, select_rejected_items(batch_df), batch_label),
            partial(report.replace, build_report(), batch_label),
        )

    job.run(explode_responses(responses), upsert_batch)
    return report.read()


def stream_conversion_journeys(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply linear attribution to streaming orders, splitting credit equally across the user's earlier stored sessions.

    Streaming state holds the latest record for each order. A correction replaces all of the order's attribution
    rows, or deletes them if it produces no new rows.
    """
    job = StreamJob(
        spark, "conversion_journeys", data_dir, output_dir, inbox_dir, every
    )
    credit = job.table(ORDER_CREDIT)
    sessions = job.lookup_table(_SESSIONS_BY_USER, job.inputs.sessions, SESSIONS)

    def attribute_batch(orders: DataFrame, batch_label: str) -> None:
        user_sessions = sessions.filter(
            build_pushdown_filter(sessions, orders, "user_id")
        )
        journeys = (
            build_journey_groups(user_sessions, orders, "revenue")
            .fold(length=Fold(F.sum, F.lit(1)))
            .rows()
        )
        attribution_df = journeys.withColumn("ihc", 1 / F.col("length")).select(
            *ATTRIBUTION.columns, credited_revenue()
        )
        credit.patch(attribution_df, batch_label, replacing=orders)

    conversion_stream = (
        job.feed(CONVERSION_FEED).select("feed_id", *CONVERSIONS.columns).dropna()
    )
    job.run(
        get_latest_per_key(conversion_stream, CONVERSIONS.key, ["feed_id"]),
        attribute_batch,
        "update",
    )
    return credit.read()
