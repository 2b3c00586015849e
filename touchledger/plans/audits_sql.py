"""DuckDB reference queries for the audit jobs."""

from collections.abc import Iterator

from touchledger.plans.audits import VALIDATED_TABLES
from touchledger.plans.common_sql import (
    IN_TRAINING,
    STORED_CREDIT,
    channel_day_totals,
    journeys,
    is_valid_date,
    is_valid_time,
    to_decimal,
)
from touchledger.sources.schemas import TableSpec


def _violation_count_queries(spec: TableSpec) -> Iterator[str]:
    def build_count_query(
        rule: str, column: str, condition: str, expression: str = "count(*)"
    ) -> str:
        return f"SELECT '{spec.name}', '{rule}', '{column}', {expression} FROM {spec.name} WHERE {condition}"

    key_cols = ",".join(spec.key)
    key_not_null = " AND ".join(f"{col_name} IS NOT NULL" for col_name in spec.key)
    yield build_count_query(
        "primary_key",
        key_cols,
        key_not_null,
        f"count(*) - count(DISTINCT ({key_cols}))",
    )
    for col_name in spec.required:
        yield build_count_query("not_null", col_name, f"{col_name} IS NULL")
        if col_name.endswith("_date"):
            yield build_count_query(
                "date_format",
                col_name,
                f"{col_name} IS NOT NULL AND NOT {is_valid_date(col_name)}",
            )
        if col_name.endswith("_time"):
            yield build_count_query(
                "time_format", col_name, f"NOT {is_valid_time(col_name)}"
            )


VALIDATE_CONSTRAINTS_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(query for spec in VALIDATED_TABLES for query in _violation_count_queries(spec))})
AS counts (table_name, rule, column_name, violations)"""

ORPHAN_REFERENCES_SQL = f"""
SELECT 'cost_without_session' AS issue, NULL::VARCHAR AS conv_id, session_id
FROM session_costs ANTI JOIN session_sources USING (session_id)
UNION ALL SELECT 'credit_without_session', conv_id, session_id
FROM {STORED_CREDIT} ANTI JOIN session_sources USING (session_id)
UNION ALL SELECT 'credit_without_conversion', conv_id, session_id
FROM {STORED_CREDIT} ANTI JOIN conversions USING (conv_id)
UNION ALL SELECT 'credit_outside_journey', conv_id, session_id
FROM {STORED_CREDIT} SEMI JOIN session_sources USING (session_id) SEMI JOIN conversions USING (conv_id)
ANTI JOIN {journeys()} USING (conv_id, session_id)
UNION ALL SELECT DISTINCT 'training_without_conversion', conversion_id, NULL
FROM training_data WHERE conversion_id IS NOT NULL AND conversion_id NOT IN (SELECT conv_id FROM conversions)"""

DUPLICATE_SESSIONS_SQL = """
SELECT session_id, min(session_id) OVER twins AS original_id, user_id, channel_name, event_date AS date,
       coalesce(cost, 0) AS cost
FROM session_sources LEFT JOIN session_costs USING (session_id)
WINDOW twins AS (PARTITION BY user_id, event_date, event_time, channel_name, holder_engagement, closer_engagement,
                              impression_interaction)
QUALIFY session_id <> original_id"""

UNMATCHED_ORDERS_SQL = f"""
SELECT conv_id, user_id, revenue,
       CASE WHEN is_known THEN 'sessions_came_later' WHEN spelling IS NULL THEN 'no_sessions'
            ELSE 'id_spelt_differently' END AS reason,
       CASE WHEN NOT is_known THEN spelling END AS probable_user_id
FROM (SELECT *, user_id IN (SELECT user_id FROM session_sources) AS is_known,
             (SELECT min(s.user_id) FROM session_sources s
              WHERE lower(trim(s.user_id, ' ')) = lower(trim(c.user_id, ' '))) AS spelling
      FROM conversions c ANTI JOIN {journeys()} USING (conv_id))"""

RUN_COUNTS_SQL = f"""
WITH totals AS (
    SELECT count(DISTINCT conv_id) AS journeys, count(*) AS journey_rows,
           count(DISTINCT conv_id) FILTER (trained) AS training_journeys,
           count(DISTINCT conv_id) FILTER (NOT trained) AS scored_journeys, count(*) FILTER (NOT trained) AS scored_rows
    FROM (SELECT conv_id, {IN_TRAINING} AS trained FROM {journeys()}))
UNPIVOT (
    SELECT *, journeys // 4 AS sample_size, CAST(ceil(scored_rows / 100) AS BIGINT) AS batches,
           (SELECT count(*) FROM session_sources) AS sessions, (SELECT count(*) FROM conversions) AS conversions
    FROM totals)
ON COLUMNS(*) INTO NAME stage VALUE n"""

CREDIT_SUM_AUDIT_SQL = f"""
SELECT conv_id, count(*) AS credit_rows, sum(ihc) AS ihc_sum, count(*) FILTER (ihc < 0 OR ihc > 1) AS out_of_range_rows,
       CASE WHEN {to_decimal("ihc_sum")} < 0.99 THEN 'under' WHEN {to_decimal("ihc_sum")} > 1.01 THEN 'over' ELSE 'ok' END AS status
FROM {STORED_CREDIT} GROUP BY conv_id"""

REVENUE_RECONCILIATION_SQL = f"""
WITH shown AS (
    SELECT session_id FROM session_sources s
    JOIN {channel_day_totals()} d ON d.channel_name = s.channel_name AND d.date = s.event_date WHERE shows),
credited AS (
    SELECT conv_id, sum(ihc * revenue) AS credited,
           sum(CASE WHEN session_id IN (SELECT * FROM shown) THEN ihc * revenue END) AS reported
    FROM {STORED_CREDIT} JOIN conversions USING (conv_id) GROUP BY conv_id),
orders AS (
    SELECT *, CASE WHEN credited IS NOT NULL THEN 'credited'
                   WHEN conv_id NOT IN (SELECT conv_id FROM {journeys()}) THEN 'no_journey'
                   WHEN {IN_TRAINING} THEN 'training' ELSE 'unscored' END AS status
    FROM conversions LEFT JOIN credited USING (conv_id))
SELECT conv_date, status, count(*) AS conversions, sum(revenue) AS booked_revenue,
       coalesce(sum(credited), 0) AS credited_revenue, coalesce(sum(reported), 0) AS reported_revenue
FROM orders GROUP BY ALL"""
