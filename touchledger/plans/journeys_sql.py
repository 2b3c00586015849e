"""DuckDB reference queries for the journey jobs."""

from touchledger.plans.common_sql import (
    IS_TIMED,
    JOURNEY_FIELDS,
    ORDERS,
    SESSIONS,
    TIMED_ORDERS,
    journeys,
)

CUSTOMER_JOURNEYS_SQL = f"SELECT {JOURNEY_FIELDS}, p AS position FROM {journeys()}"

JOURNEY_LENGTH_PROFILE_SQL = f"""
SELECT coalesce(n, 0) AS journey_length, count(*) AS conversions, sum(revenue) AS revenue,
       avg(seconds) AS mean_seconds, median(seconds::DOUBLE) AS median_seconds
FROM {TIMED_ORDERS}
LEFT JOIN (SELECT conv_id, n, conversion_second - session_second AS seconds FROM {journeys(IS_TIMED)} WHERE p = 1)
USING (conv_id)
GROUP BY ALL"""

TOP_CONVERSION_PATHS_SQL = f"""
WITH debuts AS (SELECT conv_id, revenue, n, channel_name, min(p) AS debut FROM {journeys()} GROUP BY ALL),
paths AS (SELECT conv_id, revenue, n, string_agg(channel_name, ' > ' ORDER BY debut) AS path FROM debuts GROUP BY ALL)
SELECT path, CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS path_rank, count(*) AS journeys,
       sum(revenue) AS revenue, avg(n) AS mean_sessions
FROM paths GROUP BY path QUALIFY path_rank <= 100"""

CHANNEL_TRANSITIONS_SQL = f"""
WITH paths AS (
    SELECT ['start'] || list('channel:' || channel_name ORDER BY session_datetime, session_id)
           || [CASE WHEN first_order IS NULL THEN 'exit' ELSE 'conversion' END] AS states
    FROM {SESSIONS} LEFT JOIN (SELECT user_id, min(conversion_datetime) AS first_order FROM {ORDERS} GROUP BY user_id)
    USING (user_id)
    WHERE first_order IS NULL OR session_datetime < first_order
    GROUP BY user_id, first_order)
SELECT from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM paths)
GROUP BY from_state, to_state"""

CHANNEL_PAIR_LIFT_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name) AS journeys
    FROM (SELECT DISTINCT conv_id, revenue, channel_name FROM {journeys()}))
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS journeys_both,
       a.journeys AS journeys_a, b.journeys AS journeys_b, sum(a.revenue) AS revenue,
       count(*) * (SELECT count(DISTINCT conv_id) FROM members) / (a.journeys * b.journeys) AS lift
FROM members a JOIN members b ON a.conv_id = b.conv_id AND a.channel_name < b.channel_name
GROUP BY a.channel_name, b.channel_name, a.journeys, b.journeys"""
