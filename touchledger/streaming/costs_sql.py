"""DuckDB SQL that computes the final session-cost matches from the complete feeds."""

STREAM_SESSION_COST_MATCH_SQL = """
SELECT s.feed_id AS session_feed_id, s.session_id, s.channel_name, c.feed_id AS cost_feed_id, c.cost
FROM session_feed s
LEFT JOIN cost_feed c ON c.session_id = s.session_id
 AND c.received_at BETWEEN s.received_at - INTERVAL 48 HOUR AND s.received_at + INTERVAL 48 HOUR
WHERE s.session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.feed_id ORDER BY c.feed_id DESC) = 1"""
