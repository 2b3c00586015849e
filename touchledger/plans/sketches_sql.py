"""DuckDB SQL equivalent of ``approx_heavy_users``, the only sketch-based job with an exact result."""

APPROX_HEAVY_USERS_SQL = """
SELECT user_id, count(*) AS sessions, CAST(sum(count(*)) OVER () AS BIGINT) AS total_sessions
FROM session_sources GROUP BY user_id QUALIFY sessions >= total_sessions / 1000"""
