"""DuckDB SQL equivalents of the spend analyses that have exact results."""

from touchledger.plans.common_sql import (
    VALID_CHANNEL_DAYS,
    STORED_CREDIT,
    journeys,
    is_valid_date,
    to_decimal,
    session_totals,
)

UNCONVERTED_SPEND_SQL = f"""
SELECT *, CASE WHEN {to_decimal("cost")} <> 0 THEN unconverted_cost / cost END AS unconverted_share
FROM (SELECT channel_name, event_date AS date, count(*) AS sessions, coalesce(sum(cost), 0) AS cost,
             count(*) FILTER (unconverted) AS unconverted_sessions,
             coalesce(sum(cost) FILTER (unconverted), 0) AS unconverted_cost
      FROM (SELECT *, session_id NOT IN (SELECT session_id FROM {journeys()}) AS unconverted FROM session_sources)
      LEFT JOIN session_costs USING (session_id) GROUP BY ALL)"""

REVENUE_MATURITY_SQL = f"""
WITH delays AS (
    SELECT channel_name, (try_cast(conv_date AS DATE) - try_cast(event_date AS DATE))::INTEGER AS days_later,
           sum(ihc * revenue) AS ihc_revenue
    FROM {STORED_CREDIT} JOIN conversions USING (conv_id) JOIN session_sources USING (session_id)
    WHERE {is_valid_date("event_date")} AND {is_valid_date("conv_date")} AND conv_date >= event_date GROUP BY ALL)
SELECT *, CASE WHEN {to_decimal("sum(ihc_revenue) OVER channel")} <> 0
               THEN sum(ihc_revenue) OVER (channel ORDER BY days_later) / sum(ihc_revenue) OVER channel
          END AS cumulative_share
FROM delays WINDOW channel AS (PARTITION BY channel_name)"""

SPEND_ANOMALIES_SQL = f"""
WITH days AS {VALID_CHANNEL_DAYS},
judged AS (
    SELECT d.channel_name, d.date, d.cost, median(p.cost) AS usual_cost
    FROM days d JOIN days p ON p.channel_name = d.channel_name AND p.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL HAVING count(*) >= 7 AND {to_decimal("usual_cost")} > 0)
SELECT *, cost / nullif(usual_cost, 0) AS ratio,
       CASE WHEN {to_decimal("ratio")} > 2 THEN 'spike' WHEN {to_decimal("ratio")} < 0.5 THEN 'drop' END AS kind
FROM judged WHERE kind IS NOT NULL"""

SPEND_RESPONSE_CURVES_SQL = f"""
WITH points AS (
    SELECT channel_name, ln({to_decimal("cost")}) AS x, ln({to_decimal("ihc_revenue")}) AS y FROM {VALID_CHANNEL_DAYS}
    WHERE {to_decimal("cost")} > 0 AND {to_decimal("ihc_revenue")} > 0)
SELECT channel_name, count(*) AS days, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS elasticity,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY channel_name HAVING count(*) >= 10 AND min(x) < max(x)"""

ROAS_CONFIDENCE_INTERVALS_SQL = f"""
WITH sessions AS (
    SELECT *, sum(ihc_revenue) OVER channel / sum(cost) OVER channel AS roas FROM {session_totals()}
    WINDOW channel AS (PARTITION BY channel_name) QUALIFY {to_decimal("sum(cost) OVER channel")} > 0)
SELECT channel_name, sessions, roas, roas - margin AS roas_low, roas + margin AS roas_high
FROM (SELECT channel_name, count(*) AS sessions, any_value(roas) AS roas,
             1.959963984540054 * sqrt(sum(pow(ihc_revenue - roas * cost, 2))) / sum(cost) AS margin
      FROM sessions GROUP BY channel_name)"""
