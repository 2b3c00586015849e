"""DuckDB reference queries for the attribution jobs."""

from touchledger.plans.common_sql import (
    IN_EXAMPLE_DATES,
    IS_TIMED,
    LATEST_ENTRIES,
    model_credit,
    report,
    with_kpis,
)

SCORE_JOURNEYS_SQL = f"SELECT * FROM {model_credit()}"

ATTRIBUTION_RUN_SQL = with_kpis(report(model_credit()))

ATTRIBUTION_PIPELINE_SQL = ATTRIBUTION_RUN_SQL

ATTRIBUTION_RUN_DATE_RANGE_SQL = with_kpis(
    report(
        model_credit(
            f"{IS_TIMED} AND event_date {IN_EXAMPLE_DATES} AND conv_date {IN_EXAMPLE_DATES}"
        )
    )
)

ATTRIBUTION_RUN_FROM_RESPONSES_SQL = with_kpis(report(LATEST_ENTRIES))

ATTRIBUTION_BACKFILL_SQL = f"""
SELECT left(date, 7) AS month, *
FROM ({with_kpis(report(model_credit(f"{IS_TIMED} AND left(event_date, 7) = left(conv_date, 7)")))})"""
