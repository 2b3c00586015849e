"""DuckDB reference SQL for the report jobs."""

from touchledger.plans.common_sql import (
    MERGED_CREDIT,
    VALID_CHANNEL_DAYS,
    STORED_CREDIT,
    round_to_cents,
    channel_day_totals,
    ratio_or_zero,
    report,
    to_decimal,
    with_kpis,
)

_EXACT_KPIS = f"{ratio_or_zero('cost', 'ihc')} AS cpo, {ratio_or_zero('ihc_revenue', 'cost')} AS roas"
_COST_ONCE_COLUMNS = f"channel_name, date, cost, {round_to_cents('ihc')} AS ihc, {round_to_cents('ihc_revenue')} AS ihc_revenue"

CHANNEL_REPORT_REFRESH_SQL = report()

CHANNEL_REPORT_SQL = with_kpis(report())

CHANNEL_REPORT_EXPORT_SQL = CHANNEL_REPORT_SQL

CHANNEL_REPORT_COST_ONCE_SQL = with_kpis(
    f"SELECT {_COST_ONCE_COLUMNS} FROM {channel_day_totals()}"
)

_NORMALISED_CREDIT = f"""(
    SELECT conv_id, session_id, ihc / sum(ihc) OVER (PARTITION BY conv_id) AS ihc
    FROM {STORED_CREDIT} SEMI JOIN session_sources USING (session_id) SEMI JOIN conversions USING (conv_id)
    WHERE ihc > 0)"""

CHANNEL_REPORT_WHOLE_ORDERS_SQL = with_kpis(
    f"SELECT {_COST_ONCE_COLUMNS} FROM {channel_day_totals(_NORMALISED_CREDIT)}"
)

DROPPED_CHANNEL_DAYS_SQL = f"""
SELECT channel_name, date,
       CASE WHEN NOT has_credit THEN 'no_credit' WHEN {to_decimal("ihc")} < 0 THEN 'under' ELSE 'over' END AS reason,
       sessions, cost, ihc, ihc_revenue
FROM {channel_day_totals()} WHERE NOT shows"""

ATTRIBUTED_SESSIONS_SQL = f"""
SELECT session_id, channel_name, event_date AS date, ihc, conv_id AS conversion_id,
       (SELECT revenue FROM conversions WHERE conv_id = credit.conv_id) AS revenue, cost
FROM session_sources LEFT JOIN session_costs USING (session_id) LEFT JOIN {STORED_CREDIT} credit USING (session_id)"""

DAILY_CHANNEL_METRICS_SQL = f"""
SELECT channel_name, date, sessions AS visits, conversions, ihc, ihc_revenue, journey_cost AS cost
FROM {channel_day_totals()}
JOIN (SELECT channel_name, date, count(DISTINCT conversion_id) AS conversions
      FROM ({ATTRIBUTED_SESSIONS_SQL}) GROUP BY ALL)
USING (channel_name, date)"""

CHANNEL_REPORT_CHANGES_SQL = f"""
SELECT channel_name, date,
       CASE WHEN o.cost IS NULL THEN 'inserted' WHEN n.cost IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       o.cost AS old_cost, n.cost AS new_cost, o.ihc AS old_ihc, n.ihc AS new_ihc,
       o.ihc_revenue AS old_ihc_revenue, n.ihc_revenue AS new_ihc_revenue
FROM ({report()}) o FULL JOIN ({report(MERGED_CREDIT)}) n USING (channel_name, date)
WHERE change <> 'updated'
   OR greatest(abs(o.cost - n.cost), abs(o.ihc - n.ihc), abs(o.ihc_revenue - n.ihc_revenue)) > 1e-6"""

CHANNEL_PERIOD_ROLLUP_SQL = f"""
WITH periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
           unnest([date_trunc('week', day)::DATE::VARCHAR, left(date, 7), 'all']) AS period
    FROM {VALID_CHANNEL_DAYS}),
levels AS (SELECT *, unnest([FALSE, TRUE]) AS is_total, unnest([channel_name, '(all)']) AS label FROM periods)
SELECT *, {_EXACT_KPIS}
FROM (SELECT grain, period, is_total, label AS channel_name, sum(sessions)::BIGINT AS sessions, sum(cost) AS cost,
             sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
      FROM levels GROUP BY ALL)"""

ROLLING_CHANNEL_KPIS_SQL = f"""
WITH active AS {VALID_CHANNEL_DAYS},
calendar AS (
    SELECT channel_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY channel_name),
rolled AS (
    SELECT *, {_EXACT_KPIS}
    FROM (SELECT c.channel_name, c.day, coalesce(sum(cost), 0) AS cost, coalesce(sum(ihc), 0) AS ihc,
                 coalesce(sum(ihc_revenue), 0) AS ihc_revenue
          FROM calendar c LEFT JOIN active a ON a.channel_name = c.channel_name AND a.day BETWEEN c.day - 6 AND c.day
          GROUP BY ALL))
SELECT r.channel_name, r.day::VARCHAR AS date, r.cost, r.ihc, r.ihc_revenue, r.cpo, r.roas, p.roas AS previous_roas
FROM rolled r LEFT JOIN rolled p ON p.channel_name = r.channel_name AND p.day = r.day - 7"""
