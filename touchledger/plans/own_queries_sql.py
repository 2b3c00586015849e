"""DuckDB reference SQL for the stored query jobs."""

from touchledger.plans.common_sql import IS_TIMED, JOURNEY_FIELDS, journeys

PARAMETERIZED_QUERY_SQL = f"SELECT {JOURNEY_FIELDS} FROM {journeys()}"

JOURNEYS_BY_PARAMETERS_SQL = f"""
SELECT variant, {JOURNEY_FIELDS}
FROM (SELECT *, unnest(['from', 'until', 'between']) AS variant FROM {journeys(IS_TIMED)})
WHERE (variant = 'until' OR least(event_date, conv_date) >= '2023-08-29')
  AND (variant = 'from' OR greatest(event_date, conv_date) <= '2023-09-01')"""
