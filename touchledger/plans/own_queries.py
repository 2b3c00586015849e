"""Run user-defined SQL queries with named parameters against the shop's tables.

A query is a single SELECT. It can read all rows and columns of ``session_sources``, ``conversions``,
``session_costs``, ``attribution_customer_journey`` and ``channel_reporting``. It can also read ``journeys``, which
has the nine journey fields plus ``user_id``, ``event_date``, ``conv_date``, ``revenue`` and ``is_timed`` (true when
the session and conversion both have a valid date and time). Parameters use the ``:name`` syntax. Values may be
strings, numbers or null, and are never interpreted as SQL. Referencing an unbound parameter is an error.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.filesystem import HadoopPath
from touchledger.frames import union_all
from touchledger.functions.calendar import DateRange, is_real_date, is_real_time
from touchledger.operators.journeys import build_journey_rows, journey_record_columns
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSIONS,
    COSTS,
    ATTRIBUTION,
    REPORT,
    SESSIONS,
)
from touchledger.sources.stored_queries import run_query

# A session precedes its conversion, so each bound only needs to be checked against one of the two dates.
JOURNEYS_BETWEEN_DATES = """
SELECT conversion_id, session_id, channel_label, impression_interaction, holder_engagement, closer_engagement,
       conversion, session_datetime, timestamp
FROM journeys
WHERE coalesce(:start_date, :end_date) IS NULL
   OR is_timed AND event_date >= coalesce(:start_date, '0001-01-01') AND conv_date <= coalesce(:end_date, '9999-12-31')
"""


def run_sql_file(
    spark: SparkSession,
    tables_dir: str,
    *,
    query_file: str,
    parameters: Mapping[str, object] | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the SELECT in a SQL file against the five tables, with optional named parameters.

    Set ``report_dir`` if ``channel_reporting`` was published to a different directory than the other tables.
    """
    query_path = HadoopPath(spark, query_file)
    if not query_path.exists():
        raise FileNotFoundError(f"there is no query file {query_file}")
    query = query_path.read_text()
    return run_query(
        spark,
        query,
        _load_referenced_tables(query, Inputs(spark, tables_dir), report_dir),
        parameters or {},
    )


def channel_summary(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_revenue: float | None = None,
    skip_channel: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Summarize each channel's sessions, spend and attributed revenue alongside its published days and revenue.

    Runs ``channel_summary.sql``, which also serves as a template for custom query files.
    """
    query = (
        files(__package__).joinpath("channel_summary.sql").read_text(encoding="utf-8")
    )
    tables = _load_referenced_tables(query, Inputs(spark, tables_dir), report_dir)
    return run_query(
        spark, query, tables, {"min_revenue": min_revenue, "skip_channel": skip_channel}
    )


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = JOURNEYS_BETWEEN_DATES,
    start_date: str | None = None,
    end_date: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SELECT string with optional ``:start_date``, ``:end_date`` and other named parameters.

    The default query returns the journey rows in the date range. With no dates it returns all rows, even malformed ones.
    """
    query_params = {
        **_date_parameters(DateRange(start_date, end_date)),
        **(parameters or {}),
    }
    return run_query(
        spark,
        query,
        _load_referenced_tables(query, Inputs(spark, data_dir)),
        query_params,
    )


def journeys_by_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = JOURNEYS_BETWEEN_DATES,
    start_date: str = "2023-08-29",
    end_date: str = "2023-09-01",
) -> DataFrame:
    """Run a stored journey query with only the start date, only the end date and both, to compare the filters."""
    variants = {
        "from": DateRange(start_date, None),
        "until": DateRange(None, end_date),
        "between": DateRange(start_date, end_date),
    }
    tables = _load_referenced_tables(query, Inputs(spark, data_dir))
    return union_all(
        run_query(spark, query, tables, _date_parameters(date_range)).select(
            F.lit(variant).alias("variant"), "*"
        )
        for variant, date_range in variants.items()
    )


def _date_parameters(date_range: DateRange) -> dict[str, str | None]:
    return {"start_date": date_range.start, "end_date": date_range.end}


def _load_referenced_tables(
    query: str, inputs: Inputs, report_dir: str | None = None
) -> dict[str, DataFrame]:
    """Load only the tables named in the query, so the others do not need to exist."""
    tokens = set(re.findall(r"\w+", query.lower()))
    sources = [(spec, inputs) for spec in (SESSIONS, CONVERSIONS, COSTS, ATTRIBUTION)]
    sources.append((REPORT, Inputs(inputs.spark, report_dir or inputs.data_dir)))
    tables = {
        spec.name: source.find(spec) for spec, source in sources if spec.name in tokens
    }
    if "journeys" in tokens:
        has_valid_timestamps = F.lit(True)
        for date_col, time_col in (
            ("event_date", "event_time"),
            ("conv_date", "conv_time"),
        ):
            has_valid_timestamps &= is_real_date(date_col) & is_real_time(time_col)
        tables["journeys"] = build_journey_rows(
            inputs.sessions, inputs.conversions
        ).select(
            *journey_record_columns(),
            "user_id",
            "event_date",
            "conv_date",
            "revenue",
            has_valid_timestamps.alias("is_timed"),
        )
    return {name: df for name, df in tables.items() if df is not None}
