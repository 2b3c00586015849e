"""DuckDB SQL that computes the final state of the session streams from the complete feed."""

from touchledger.plans.common_sql import is_valid_date, is_valid_time

_TIMED_DELIVERIES = f"""(
    SELECT *, event_date || ' ' || event_time AS seen FROM session_feed
    WHERE session_id IS NOT NULL AND {is_valid_date("event_date")} AND {is_valid_time("event_time")})"""

STREAM_CHANNEL_TRAFFIC_SQL = f"""
SELECT channel_name, left(seen, 13) || ':00:00' AS hour_start, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (holder_engagement = 1) AS holder_sessions,
       count(DISTINCT session_id) FILTER (closer_engagement = 1) AS closer_sessions,
       count(DISTINCT session_id) FILTER (impression_interaction = 1) AS impressions
FROM {_TIMED_DELIVERIES} WHERE channel_name IS NOT NULL GROUP BY ALL"""

STREAM_USER_TOUCH_STATE_SQL = f"""
SELECT user_id, count(*) AS sessions, count(*) FILTER (closer_engagement = 1) AS closer_sessions,
       min(seen) AS first_seen, first(channel_name ORDER BY seen, session_id) AS first_channel,
       max(seen) AS last_seen, last(channel_name ORDER BY seen, session_id) AS last_channel
FROM (SELECT * FROM {_TIMED_DELIVERIES} WHERE user_id IS NOT NULL AND channel_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY feed_id DESC) = 1)
GROUP BY user_id"""

STREAM_VISIT_BURSTS_SQL = f"""
WITH moments AS (
    SELECT user_id, seen, epoch(try_cast(seen AS TIMESTAMP)) AS second, count(DISTINCT session_id) AS touches
    FROM {_TIMED_DELIVERIES} WHERE user_id IS NOT NULL GROUP BY ALL),
pauses AS (SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) AS pause FROM moments),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY second) AS burst FROM pauses)
SELECT user_id, min(seen) AS burst_start, max(seen) AS burst_end, sum(touches)::BIGINT AS touches
FROM numbered GROUP BY user_id, burst"""
