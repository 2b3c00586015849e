"""DuckDB SQL equivalent of the scheduled daily runs.

Every run is fully recomputed. Ids and dates are prefixed with the run date to isolate the runs within a single pass.
"""

from touchledger.plans.common_sql import model_credit, report, with_kpis
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS, TableSpec


def _build_snapshot_cte(table: TableSpec, feed: str) -> str:
    column_list, [key] = ", ".join(table.columns), table.key
    select_exprs = [
        f"run_date || {name} AS {name}" if name.endswith(("_id", "_date")) else name
        for name in table.columns
    ]
    return f"""{table.name} AS (
        SELECT {", ".join(select_exprs)}
        FROM (SELECT * FROM runs JOIN (
                  SELECT NULL AS feed_id, '' AS received, {column_list} FROM main.{table.name}
                  UNION ALL SELECT feed_id, received_at::DATE::VARCHAR, {column_list} FROM {feed}
                  WHERE {" AND ".join(f"{name} IS NOT NULL" for name in table.required)}) ON received <= run_date
              QUALIFY row_number() OVER (PARTITION BY run_date, {key} ORDER BY feed_id DESC NULLS LAST) = 1))"""


_METRICS_CHANGED = " OR ".join(
    f"abs({name} - lag({name}) OVER one_row) > 1e-6"
    for name in ("cost", "ihc", "ihc_revenue")
)

SCHEDULED_DAILY_RUNS_SQL = f"""
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run
    FROM (SELECT DISTINCT greatest(received_at::DATE::VARCHAR, '2023-09-30') AS run_date
          FROM (SELECT received_at FROM session_feed UNION SELECT received_at FROM conversion_feed
                UNION SELECT received_at FROM cost_feed UNION SELECT TIMESTAMP '2023-09-30'))),
{_build_snapshot_cte(SESSIONS, "session_feed")},
{_build_snapshot_cte(CONVERSIONS, "conversion_feed")},
{_build_snapshot_cte(COSTS, "cost_feed")},
training_data AS (
    SELECT * REPLACE (unnest((SELECT list(run_date) FROM runs)) || conversion_id AS conversion_id)
    FROM main.training_data),
reports AS (
    SELECT left(date, 10) AS run_date, * REPLACE (substr(date, 11) AS date) FROM ({with_kpis(report(model_credit()))})),
compared AS (
    SELECT *, lag(run) OVER one_row IS DISTINCT FROM run - 1 AS inserted, {_METRICS_CHANGED} AS moved
    FROM reports JOIN runs USING (run_date) WINDOW one_row AS (PARTITION BY channel_name, date ORDER BY run))
SELECT run_date, channel_name, date, cost, ihc, ihc_revenue, cpo, roas,
       max(run_date) FILTER (inserted) OVER so_far AS inserted_date,
       max(run_date) FILTER (inserted OR moved) OVER so_far AS updated_date
FROM compared WINDOW so_far AS (PARTITION BY channel_name, date ORDER BY run)"""
