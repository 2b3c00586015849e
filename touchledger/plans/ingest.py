"""Ingestion jobs: initial loads from CSV or SQLite, and incremental merges of late-arriving rows and corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.frames import create_local_df, union_all
from touchledger.functions.calendar import calendar_date
from touchledger.functions.numeric import coalesce_zero, sum_or_zero
from touchledger.operators.merge import (
    missing_values_reason,
    upsert,
    get_latest_valid_deliveries,
)
from touchledger.scratch import new_scratch_path
from touchledger.session import run_concurrently
from touchledger.sources.csv_files import read_csv
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    ATTRIBUTION,
    SESSION_FEED,
    SESSIONS,
    TableSpec,
)
from touchledger.sources.sqlite_files import read_sqlite, list_table_names
from touchledger.sources.tables import Table

SOURCE_TABLES = (SESSIONS, CONVERSIONS, COSTS)


def load_extracts(
    spark: SparkSession, extracts_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the session, conversion and cost tables from CSV extracts without modifying any values.

    Each extract is a file or directory named ``<table>.csv``. A duplicate key or a missing required value in any
    extract fails the entire load. Returns the row count per table.
    """
    extracts = [
        (spec, read_csv(spark, f"{extracts_dir}/{spec.name}.csv", spec))
        for spec in SOURCE_TABLES
    ]
    return _load_and_publish_tables(
        spark, extracts, output_dir or new_scratch_path(spark)
    )


def load_database(
    spark: SparkSession, database_file: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the session, conversion and cost tables from a SQLite file, plus the attribution table if present.

    The file must be available at the same path on every executor. It is never modified, and is validated in the
    same way as CSV extracts.
    """
    specs = [
        *SOURCE_TABLES,
        *([ATTRIBUTION] if ATTRIBUTION.name in list_table_names(database_file) else []),
    ]
    contents = [(spec, read_sqlite(spark, database_file, spec)) for spec in specs]
    return _load_and_publish_tables(
        spark, contents, output_dir or new_scratch_path(spark)
    )


def _load_and_publish_tables(
    spark: SparkSession,
    contents: Sequence[tuple[TableSpec, DataFrame]],
    output_dir: str,
) -> DataFrame:
    """Stage and validate all tables before committing any of them."""
    tables = [Table(spark, output_dir, spec) for spec, _ in contents]
    staged_versions = run_concurrently(
        spark, *(partial(table.stage, df) for table, (_, df) in zip(tables, contents))
    )
    for table, version in zip(tables, staged_versions):
        table.commit(version)
    row_counts = [(table.spec.name, table.current().row_count) for table in tables]
    return create_local_df(spark, row_counts, "table_name STRING, row_count BIGINT")


def quarantine_incomplete(
    deliveries: DataFrame, spec: TableSpec, feed: TableSpec, output_dir: str
) -> None:
    """Write deliveries with missing required values to the feed's quarantine table, with the rejection reason."""
    columns = {**feed.columns, "reason": "STRING"}
    quarantine_spec = TableSpec(
        f"{feed.name}_quarantine", columns, ("feed_id",), tuple(spec.columns)
    )
    rejected = deliveries.withColumn(
        "reason", missing_values_reason(spec.required)
    ).filter(F.isnotnull("reason"))
    Table(deliveries.sparkSession, output_dir, quarantine_spec).replace(
        rejected.distinct()
    )


def merge_feed(
    inputs: Inputs,
    spec: TableSpec,
    feed: TableSpec,
    output_dir: str | None,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest valid delivery per key into a table, initializing it from the input if it does not exist.

    Deliveries with missing required values go to ``<feed>_quarantine`` and are not merged. Returns the merged
    rows; see ``upsert`` for their schema.
    """
    spark = inputs.spark
    output_dir = output_dir or new_scratch_path(spark)
    table = Table(spark, output_dir, spec)
    deliveries = inputs.read(feed)
    run_concurrently(
        spark,
        partial(table.create_if_absent, inputs.find(spec)),
        partial(quarantine_incomplete, deliveries, spec, feed, output_dir),
    )
    return upsert(table, get_latest_valid_deliveries(deliveries, spec), remember)


def session_feed_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the session feed and upsert it into the session table, including late rows and corrections."""
    return merge_feed(Inputs(spark, data_dir), SESSIONS, SESSION_FEED, output_dir)


def conversion_feed_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and upsert the conversion feed, returning the merged rows with their previous revenue."""
    return merge_feed(
        Inputs(spark, data_dir),
        CONVERSIONS,
        CONVERSION_FEED,
        output_dir,
        remember=["revenue"],
    )


def cost_restatement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert restated ad costs into the cost table and list the channel-days where any session's cost changed."""
    inputs = Inputs(spark, data_dir)
    costs = merge_feed(inputs, COSTS, COST_FEED, output_dir, remember=["cost"])
    sessions_with_cost = inputs.sessions.join(costs, "session_id")
    channel_days = sessions_with_cost.groupBy(
        "channel_name", F.col("event_date").alias("date")
    ).agg(
        F.count_if(coalesce_zero("previous_cost") != coalesce_zero("cost")).alias(
            "changed_sessions"
        ),
        sum_or_zero("previous_cost").alias("cost_before"),
        sum_or_zero("cost").alias("cost_after"),
    )
    return channel_days.filter(F.col("changed_sessions") > 0)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of session and order arrival delays in days, to help size the backfill window."""
    inputs = Inputs(spark, data_dir)

    def compute_delays(feed: TableSpec, date_column: str) -> DataFrame:
        days_late = F.datediff(
            F.col("received_at").cast("date"), calendar_date(date_column)
        )
        return inputs.read(feed).select(
            F.lit(feed.name).alias("feed"), "feed_id", days_late.alias("days_late")
        )

    delays = union_all(
        [
            compute_delays(SESSION_FEED, "event_date"),
            compute_delays(CONVERSION_FEED, "conv_date"),
        ]
    ).dropna()
    histogram = delays.groupBy("feed", "days_late").agg(
        F.count_distinct("feed_id").alias("deliveries")
    )
    feed_window = Window.partitionBy("feed")
    running_total = F.sum("deliveries").over(feed_window.orderBy("days_late"))
    return histogram.withColumn(
        "cumulative_share", running_total / F.sum("deliveries").over(feed_window)
    )
