"""DuckDB reference SQL for the rescoring and scorer comparison jobs."""

from touchledger.plans.common_sql import STORED_CREDIT, model_credit, to_decimal
from touchledger.plans.ingest_sql import (
    CONVERSION_FEED_MERGE_SQL,
    SESSION_FEED_MERGE_SQL,
)

RESCORE_STALE_JOURNEYS_SQL = f"""
WITH fresh AS {model_credit()},
origins AS (
    SELECT conv_id, CASE WHEN s.ids IS NULL THEN 'new' WHEN s.ids = f.ids THEN 'kept' ELSE 'rescored' END AS origin
    FROM (SELECT conv_id, list(session_id ORDER BY session_id) AS ids FROM fresh GROUP BY conv_id) f
    LEFT JOIN (SELECT conv_id, list(session_id ORDER BY session_id) AS ids FROM {STORED_CREDIT} GROUP BY conv_id) s
    USING (conv_id))
SELECT conv_id, session_id, CASE WHEN origin = 'kept' THEN s.ihc ELSE fresh.ihc END AS ihc, origin
FROM fresh JOIN origins USING (conv_id) LEFT JOIN {STORED_CREDIT} s USING (conv_id, session_id)"""

RESCORE_AFTER_FEEDS_SQL = f"""
WITH merged_sessions AS MATERIALIZED ({SESSION_FEED_MERGE_SQL}),
merged_orders AS MATERIALIZED ({CONVERSION_FEED_MERGE_SQL}),
concerned AS MATERIALIZED (
    SELECT unnest([m.user_id, s.user_id]) AS user_id
    FROM merged_sessions m LEFT JOIN session_sources s USING (session_id) WHERE origin <> 'kept'
    UNION SELECT unnest([m.user_id, s.user_id])
    FROM merged_orders m LEFT JOIN conversions s USING (conv_id) WHERE origin <> 'kept'),
redone AS MATERIALIZED (SELECT * EXCLUDE (origin) FROM merged_orders SEMI JOIN concerned USING (user_id))
SELECT * FROM {STORED_CREDIT} ANTI JOIN redone USING (conv_id)
UNION ALL SELECT * FROM (
    WITH session_sources AS (SELECT * FROM merged_sessions), conversions AS (SELECT * FROM redone)
    SELECT * FROM {model_credit()})"""

SCORER_AGREEMENT_SQL = f"""
SELECT channel_name, count(*) AS touches, sum(coalesce(s.ihc, 0)) AS stored_orders, sum(m.ihc) AS model_orders,
       avg(abs(m.ihc - coalesce(s.ihc, 0))) AS mean_gap
FROM {model_credit()} m JOIN session_sources USING (session_id) LEFT JOIN {STORED_CREDIT} s USING (conv_id, session_id)
WHERE conv_id IN (SELECT conv_id FROM {STORED_CREDIT} GROUP BY conv_id HAVING {to_decimal("sum(ihc)")} BETWEEN 0.99 AND 1.01)
GROUP BY channel_name"""
