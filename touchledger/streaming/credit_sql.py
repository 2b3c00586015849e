"""DuckDB SQL that computes the final state of the attribution streams from the complete feeds."""

from touchledger.plans.common_sql import MERGED_CREDIT, SESSIONS, report, with_kpis
from touchledger.plans.ingest_sql import latest_deliveries
from touchledger.sources.schemas import CONVERSIONS

STREAM_ATTRIBUTION_UPSERT_SQL = (
    f"SELECT conv_id, session_id, ihc, response_id FROM {MERGED_CREDIT}"
)

STREAM_CHANNEL_REPORT_SQL = with_kpis(report(MERGED_CREDIT))

STREAM_CONVERSION_JOURNEYS_SQL = f"""
SELECT conv_id, session_id, 1 / count(*) OVER (PARTITION BY conv_id) AS ihc, ihc * revenue AS ihc_revenue
FROM {latest_deliveries("conversion_feed", CONVERSIONS)} JOIN {SESSIONS} USING (user_id)
WHERE session_datetime < conv_date || ' ' || conv_time"""
