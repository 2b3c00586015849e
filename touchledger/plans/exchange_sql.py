"""DuckDB reference queries for the external scorer jobs."""

from touchledger.plans.common_sql import (
    IN_TRAINING,
    MERGED_CREDIT,
    PARSED_RESPONSES,
    RESPONSE_ENTRIES,
    journeys,
)

WHOLE_JOURNEY_BATCHES_SQL = f"""
SELECT conv_id AS conversion_id, count(*) AS journey_rows, min(number) AS first_row,
       CAST(ceil(min(number) / 100) AS BIGINT) AS batch_id
FROM (SELECT conv_id, row_number() OVER (ORDER BY conv_id, p) AS number FROM {journeys(f"NOT {IN_TRAINING}")})
GROUP BY conv_id"""

SPLIT_JOURNEYS_SQL = f"""
SELECT conv_id AS conversion_id, count(*) AS journey_rows, min(batch_id) AS first_batch_id,
       count(DISTINCT batch_id) AS pieces, (pieces - 1) * any_value(revenue) AS excess_revenue
FROM (SELECT conv_id, revenue, (row_number() OVER (ORDER BY conv_id, p) + 99) // 100 AS batch_id
      FROM {journeys(f"NOT {IN_TRAINING}")})
GROUP BY conv_id HAVING pieces > 1"""

CLASSIFY_SCORING_RESPONSES_SQL = f"""
SELECT response_id, batch_id, status_code,
       CASE WHEN accepted THEN 'ok' ELSE CASE status_code
           WHEN 200 THEN 'malformed' WHEN 206 THEN 'partial' WHEN 400 THEN 'invalid_input'
           WHEN 406 THEN 'parse_error' WHEN 500 THEN 'no_value' ELSE 'unexpected' END END AS outcome,
       CAST(CASE WHEN accepted THEN json_array_length(document, '$.value') ELSE 0 END AS BIGINT) AS entries
FROM {PARSED_RESPONSES}"""

FLATTEN_SCORING_RESPONSES_SQL = f"SELECT * FROM {RESPONSE_ENTRIES}"

BATCHES_TO_RETRY_SQL = f"""
SELECT batch_id, count(*) AS attempts, max(response_id) AS last_response_id,
       last(status_code ORDER BY response_id) AS last_status_code
FROM {PARSED_RESPONSES} GROUP BY batch_id HAVING NOT bool_or(accepted)"""

ATTRIBUTION_UPSERT_SQL = f"SELECT conv_id, session_id, ihc, origin FROM {MERGED_CREDIT}"

JOURNEYS_TO_RESEND_SQL = f"""
SELECT conv_id AS conversion_id, count(*) AS journey_rows, count(*) - count(ihc) AS missing_rows
FROM {journeys(f"NOT {IN_TRAINING}")} LEFT JOIN {MERGED_CREDIT} USING (conv_id, session_id)
GROUP BY conv_id HAVING missing_rows > 0"""
