"""DuckDB reference queries for the rule-based attribution jobs."""

from touchledger.plans.common_sql import IS_TIMED, journeys, to_decimal

_POSITION_CREDIT = (
    "CASE WHEN n <= 2 THEN 1 / n WHEN p IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END"
)

CUSTOM_SCORER_SQL = f"SELECT conv_id AS conversion_id, session_id, {_POSITION_CREDIT} AS ihc FROM {journeys()}"

TIME_DECAY_ATTRIBUTION_SQL = f"""
SELECT conv_id, session_id, seconds_before, weight / sum(weight) OVER (PARTITION BY conv_id) AS ihc,
       ihc * revenue AS ihc_revenue
FROM (SELECT *, conversion_second - session_second AS seconds_before,
             pow(0.5, (seconds_before - min(seconds_before) OVER (PARTITION BY conv_id)) / 604800) AS weight
      FROM {journeys(IS_TIMED)})"""

LAST_NON_DIRECT_ATTRIBUTION_SQL = f"""
WITH chosen AS (
    SELECT conv_id, session_id, channel_name,
           channel_name <> 'Direct Traffic' AND impression_interaction <> 1 AS is_click
    FROM {journeys()} QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY is_click DESC, p DESC) = 1)
SELECT conv_id, session_id, channel_name,
       CASE is_click WHEN TRUE THEN 'non_direct_click' WHEN FALSE THEN 'fallback' ELSE 'no_journey' END AS basis,
       revenue
FROM conversions LEFT JOIN chosen USING (conv_id)"""

JOURNEYS_SINCE_LAST_ORDER_SQL = f"""
SELECT session_id, conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY p) AS position,
       count(*) OVER (PARTITION BY conv_id) AS journey_length, 1 / journey_length AS ihc, ihc * revenue AS ihc_revenue
FROM (SELECT * FROM {journeys()}
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY conversion_datetime, conv_id) = 1)"""

ATTRIBUTION_MODEL_COMPARISON_SQL = f"""
WITH credit AS (
    SELECT channel_name, revenue, unnest(['first_touch', 'last_touch', 'linear', 'position']) AS model,
           unnest([(p = 1)::DOUBLE, (p = n)::DOUBLE, 1 / n, {_POSITION_CREDIT}]) AS ihc
    FROM {journeys()}),
channels AS (
    SELECT channel_name, coalesce(sum(cost), 0) AS cost,
           unnest(['first_touch', 'last_touch', 'linear', 'position']) AS model
    FROM session_sources LEFT JOIN session_costs USING (session_id) GROUP BY channel_name)
SELECT *, CASE WHEN {to_decimal("cost")} <> 0 THEN revenue / cost END AS roas
FROM (SELECT model, channel_name, coalesce(sum(ihc), 0) AS orders, coalesce(sum(ihc * revenue), 0) AS revenue, cost
      FROM channels LEFT JOIN credit USING (model, channel_name) GROUP BY ALL)"""

LOOKBACK_WINDOW_SENSITIVITY_SQL = f"""
SELECT lookback_days, channel_name, count(DISTINCT conv_id) AS journeys, sum(ihc) AS orders,
       sum(ihc * revenue) AS revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY lookback_days, conv_id) AS ihc
      FROM (SELECT *, unnest([1, 7, 30, 90]) AS lookback_days FROM {journeys(IS_TIMED)})
      WHERE conversion_second - session_second <= lookback_days * 86400)
GROUP BY ALL"""
