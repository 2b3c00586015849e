"""DuckDB reference queries for the customer analytics jobs."""

from touchledger.plans.common_sql import (
    ORDERS,
    STORED_CREDIT,
    TIMED_ORDERS,
    TIMED_SESSIONS,
)

_FIRST_SESSIONS = f"""(
    SELECT user_id, channel_name, session_second AS arrived,
           date_trunc('week', try_cast(event_date AS DATE))::DATE AS cohort_week
    FROM {TIMED_SESSIONS} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_second, session_id) = 1)"""

NEW_VS_REPEAT_CREDIT_SQL = f"""
WITH orders AS (
    SELECT *, CASE row_number() OVER (PARTITION BY user_id ORDER BY conversion_datetime, conv_id)
              WHEN 1 THEN 'new' ELSE 'repeat' END AS customer_type
    FROM {ORDERS})
SELECT channel_name, customer_type, count(DISTINCT conv_id) AS conversions, count(DISTINCT orders.user_id) AS customers,
       sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
FROM {STORED_CREDIT} JOIN orders USING (conv_id) JOIN session_sources USING (session_id)
GROUP BY ALL"""

VIEW_THROUGH_CREDIT_SQL = f"""
SELECT channel_name,
       CASE WHEN impression_interaction <> 1 THEN 'click'
            WHEN conversion_second - session_second BETWEEN 1 AND 86400 THEN 'recent_view'
            ELSE 'other_view' END AS interaction,
       count(DISTINCT session_id) AS sessions, count(DISTINCT conv_id) AS conversions,
       sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
FROM {STORED_CREDIT} JOIN {TIMED_ORDERS} USING (conv_id) JOIN {TIMED_SESSIONS} USING (session_id)
GROUP BY ALL"""

ACQUISITION_COHORT_VALUE_SQL = f"""
WITH users AS (SELECT *, count(*) OVER (PARTITION BY channel_name, cohort_week) AS cohort_users FROM {_FIRST_SESSIONS}),
events AS (
    SELECT user_id, event_date AS date, 0 AS orders, 0 AS revenue, coalesce(cost, 0) AS cost
    FROM {TIMED_SESSIONS} LEFT JOIN session_costs USING (session_id)
    UNION ALL SELECT user_id, conv_date, 1, revenue, 0
    FROM {TIMED_ORDERS} JOIN users USING (user_id) WHERE conversion_second > arrived),
weeks AS (
    SELECT channel_name, cohort_week, CAST((try_cast(date AS DATE) - cohort_week) // 7 AS INTEGER) AS week_number,
           cohort_users, sum(orders)::BIGINT AS orders, sum(revenue) AS revenue, sum(cost) AS cost
    FROM events JOIN users USING (user_id) GROUP BY ALL)
SELECT channel_name, cohort_week::VARCHAR AS cohort_week, week_number, cohort_users, orders,
       sum(revenue) OVER so_far AS cumulative_revenue, sum(cost) OVER so_far AS cumulative_cost
FROM weeks WINDOW so_far AS (PARTITION BY channel_name, cohort_week ORDER BY week_number)"""

ENGAGEMENT_FUNNEL_SQL = f"""
WITH held AS (
    SELECT user_id, min(session_second) AS held_at FROM {TIMED_SESSIONS} WHERE holder_engagement = 1 GROUP BY ALL),
closing AS (
    SELECT user_id, min(session_second) AS closing_at FROM {TIMED_SESSIONS} JOIN held USING (user_id)
    WHERE closer_engagement = 1 AND session_second >= held_at GROUP BY ALL),
buying AS (
    SELECT user_id, min(conversion_second) AS bought_at FROM {TIMED_ORDERS} JOIN closing USING (user_id)
    WHERE revenue > 0 AND conversion_second > closing_at GROUP BY ALL)
SELECT channel_name, count(*) AS users, count(held_at) AS held, count(closing_at) AS closing, count(bought_at) AS buyers
FROM {_FIRST_SESSIONS} LEFT JOIN held USING (user_id) LEFT JOIN closing USING (user_id) LEFT JOIN buying USING (user_id)
GROUP BY channel_name"""
