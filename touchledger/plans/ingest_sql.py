"""DuckDB reference queries for the feed ingestion jobs."""

from touchledger.plans.common_sql import ORIGIN_TEMPLATE, is_valid_date
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS, TableSpec


def latest_deliveries(feed: str, spec: TableSpec) -> str:
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in spec.required)
    return f"""(
        SELECT * FROM {feed} WHERE {not_null_filter}
        QUALIFY row_number() OVER (PARTITION BY {spec.key[0]} ORDER BY feed_id DESC) = 1)"""


def _build_merge_query(feed: str, spec: TableSpec, *extra_columns: str) -> str:
    [key] = spec.key
    columns = [
        f"CASE WHEN w.{key} IS NULL THEN s.{name} ELSE w.{name} END AS {name}"
        for name in spec.columns
    ]
    return f"""
        SELECT {", ".join([*columns, *extra_columns, ORIGIN_TEMPLATE.format(key)])}
        FROM {spec.name} s FULL JOIN {latest_deliveries(feed, spec)} w ON s.{key} = w.{key}"""


SESSION_FEED_MERGE_SQL = _build_merge_query("session_feed", SESSIONS)

CONVERSION_FEED_MERGE_SQL = _build_merge_query(
    "conversion_feed", CONVERSIONS, "s.revenue AS previous_revenue"
)

COST_RESTATEMENT_SQL = f"""
SELECT channel_name, event_date AS date, count(*) FILTER (coalesce(old, 0) <> coalesce(cost, 0)) AS changed_sessions,
       coalesce(sum(old), 0) AS cost_before, coalesce(sum(cost), 0) AS cost_after
FROM session_sources LEFT JOIN ({_build_merge_query("cost_feed", COSTS, "s.cost AS old")}) USING (session_id)
GROUP BY ALL HAVING changed_sessions > 0"""

FEED_LATENESS_SQL = f"""
WITH delivered AS (
    SELECT 'session_feed' AS feed, feed_id, received_at, event_date AS happened FROM session_feed
    UNION SELECT 'conversion_feed', feed_id, received_at, conv_date FROM conversion_feed),
delays AS (
    SELECT feed, CAST(received_at::DATE - try_cast(happened AS DATE) AS INTEGER) AS days_late
    FROM delivered WHERE {is_valid_date("happened")})
SELECT feed, days_late, count(*) AS deliveries, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS share FROM delays)
GROUP BY ALL"""
