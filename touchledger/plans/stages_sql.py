"""DuckDB SQL equivalents of the intermediate pipeline stages."""

from touchledger.plans.common_sql import (
    IN_EXAMPLE_DATES,
    IN_TRAINING,
    JOURNEY_FIELDS,
    ORDERS,
    SESSIONS,
    TIMED_ORDERS,
    TIMED_SESSIONS,
    LATEST_ENTRIES,
    channel_day_totals,
    journeys,
    is_valid_date,
    report,
)
from touchledger.plans.reports_sql import ATTRIBUTED_SESSIONS_SQL, CHANNEL_REPORT_SQL


def _channel_day_aggregate_sql(aggregate: str) -> str:
    return f"SELECT channel_name, date, {aggregate} FROM ({ATTRIBUTED_SESSIONS_SQL}) GROUP BY channel_name, date"


SCAN_SESSION_SOURCES_SQL = "SELECT * FROM session_sources"

SCAN_CONVERSIONS_SQL = "SELECT * FROM conversions"

SCAN_SESSION_COSTS_SQL = "SELECT * FROM session_costs"

SESSION_DATETIME_SQL = f"SELECT * EXCLUDE (session_second) FROM {SESSIONS}"

CONVERSION_DATETIME_SQL = f"SELECT conv_id, user_id, conversion_datetime FROM {ORDERS}"

CONVERSION_FLAG_SQL = "SELECT conv_id, revenue, CAST(revenue > 0 AS INTEGER) AS conversion FROM conversions"

CALENDAR_DATE_SQL = f"""
SELECT session_id, event_date,
       CASE WHEN {is_valid_date("event_date")} THEN try_cast(event_date AS DATE) END AS calendar_date
FROM session_sources"""

SESSION_DATE_WINDOW_SQL = f"""
SELECT * EXCLUDE (session_datetime, session_second) FROM {TIMED_SESSIONS} WHERE event_date {IN_EXAMPLE_DATES}"""

CONVERSION_DATE_WINDOW_SQL = f"""
SELECT * EXCLUDE (conversion_datetime, conversion_second) FROM {TIMED_ORDERS} WHERE conv_date {IN_EXAMPLE_DATES}"""

DISTINCT_CONVERSIONS_SQL = f"SELECT DISTINCT conv_id AS conversion_id FROM {journeys()}"

JOURNEY_JOIN_SQL = f"SELECT conv_id, session_id, user_id, session_datetime, conversion_datetime FROM {journeys()}"

JOURNEY_RECORDS_SQL = f"SELECT {JOURNEY_FIELDS} FROM {journeys()}"

TRAINING_RECORDS_SQL = f"""
SELECT conversion_id, session_id, timestamp, channel_label, holder_engagement, closer_engagement, conversion,
       impression_interaction
FROM ({JOURNEY_RECORDS_SQL})"""

EXCLUDE_TRAINING_JOURNEYS_SQL = (
    f"SELECT {JOURNEY_FIELDS} FROM {journeys(f'NOT {IN_TRAINING}')}"
)

ASSIGN_BATCHES_SQL = f"""
SELECT conv_id AS conversion_id, session_id, row_number() OVER (ORDER BY conv_id, p) AS row_number,
       (row_number - 1) // 100 + 1 AS batch_id
FROM {journeys(f"NOT {IN_TRAINING}")}"""

ATTRIBUTION_RECORDS_SQL = f"SELECT conv_id, session_id, ihc FROM {LATEST_ENTRIES}"

SESSIONS_WITH_CREDIT_SQL = (
    f"SELECT * EXCLUDE (revenue, cost) FROM ({ATTRIBUTED_SESSIONS_SQL})"
)

SESSIONS_WITH_COST_SQL = f"SELECT * EXCLUDE (revenue) FROM ({ATTRIBUTED_SESSIONS_SQL})"

CHANNEL_VISITS_SQL = _channel_day_aggregate_sql("count(DISTINCT session_id) AS visits")

CHANNEL_CONVERSIONS_SQL = _channel_day_aggregate_sql(
    "count(DISTINCT conversion_id) AS conversions"
)

ATTRIBUTED_ORDERS_SQL = _channel_day_aggregate_sql("coalesce(sum(ihc), 0) AS ihc")

ATTRIBUTED_REVENUE_SQL = _channel_day_aggregate_sql(
    "coalesce(sum(ihc * revenue), 0) AS ihc_revenue"
)

CHANNEL_COST_SQL = _channel_day_aggregate_sql("coalesce(sum(cost), 0) AS cost")

ATTRIBUTION_BAND_FILTER_SQL = f"""
SELECT channel_name, date, journey_cost AS cost, ihc, ihc_revenue FROM {channel_day_totals()} WHERE shows"""

ROUNDED_REPORT_SQL = report()

COST_PER_ORDER_SQL = (
    f"SELECT channel_name, date, cost, ihc, cpo FROM ({CHANNEL_REPORT_SQL})"
)

RETURN_ON_AD_SPEND_SQL = (
    f"SELECT channel_name, date, ihc_revenue, cost, roas FROM ({CHANNEL_REPORT_SQL})"
)
