"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries expand every journey into rows and use none of the optimizations that the Spark jobs need at scale,
so they serve as an independent cross-check. They read the input tables as views of the same names.
"""


def to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 9))"


def round_to_cents(expr: str) -> str:
    return f"CAST(round({to_decimal(expr)}, 2) AS DOUBLE)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {to_decimal(denominator)} = 0 THEN 0 ELSE {numerator} / {denominator} END"


def is_valid_date(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"({matches_format} AND {expr} >= '0001' AND try_cast({expr} AS DATE) IS NOT NULL)"


def is_valid_time(expr: str) -> str:
    return f"regexp_full_match({expr}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"


def _events_subquery(table: str, date_col: str, time_col: str, prefix: str) -> str:
    return f"""(
        SELECT *, {date_col} || ' ' || {time_col} AS {prefix}_datetime,
               CASE WHEN {is_valid_date(date_col)} AND {is_valid_time(time_col)}
                    THEN CAST(epoch(try_cast({prefix}_datetime AS TIMESTAMP)) AS BIGINT) END AS {prefix}_second
        FROM {table})"""


SESSIONS = _events_subquery("session_sources", "event_date", "event_time", "session")
ORDERS = _events_subquery("conversions", "conv_date", "conv_time", "conversion")
TIMED_SESSIONS = f"(SELECT * FROM {SESSIONS} WHERE session_second IS NOT NULL)"
TIMED_ORDERS = f"(SELECT * FROM {ORDERS} WHERE conversion_second IS NOT NULL)"

IS_TIMED = "session_second IS NOT NULL AND conversion_second IS NOT NULL"
IN_TRAINING = "conv_id IN (SELECT conversion_id FROM training_data WHERE conversion_id IS NOT NULL)"
IN_EXAMPLE_DATES = "BETWEEN '2023-08-29' AND '2023-09-01'"

JOURNEY_FIELDS = """
    conv_id AS conversion_id, session_id, channel_name AS channel_label, impression_interaction, holder_engagement,
    closer_engagement, CAST(revenue > 0 AS INTEGER) AS conversion, session_datetime, conversion_datetime AS timestamp"""


def journeys(condition: str = "TRUE") -> str:
    """Build a subquery of journey rows matching ``condition``, with position ``p`` and journey length ``n``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY session_datetime, session_id) AS p,
               count(*) OVER (PARTITION BY conv_id) AS n
        FROM {ORDERS} JOIN {SESSIONS} USING (user_id)
        WHERE session_datetime < conversion_datetime AND {condition})"""


def phase_shares(condition: str = "TRUE") -> str:
    """Build a subquery with one row per journey row and phase, with its ``share`` and the phase's ``total`` score."""
    return f"""(
        SELECT *, sum(score) OVER (PARTITION BY conv_id, phase) AS total, coalesce(score / nullif(total, 0), 0) AS share
        FROM (
            SELECT *, CASE WHEN impression_interaction = 1 THEN 0.5 ELSE 1 END::DOUBLE * CASE phase
                       WHEN 'initializer' THEN 1 / p
                       WHEN 'holder' THEN (holder_engagement = 1)::INTEGER
                       ELSE (closer_engagement = 1)::INTEGER / (n - p + 1) END AS score
            FROM (SELECT *, unnest(['initializer', 'holder', 'closer']) AS phase FROM {journeys(condition)})))"""


def _sum_of_others(
    expr: str, preceding_direction: str, following_direction: str
) -> str:
    partition_clause = "PARTITION BY conv_id, phase"
    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""coalesce(CASE direction
        WHEN '{preceding_direction}_sessions_only' THEN sum({expr}) OVER ({partition_clause} ORDER BY p {frame_clause})
        WHEN '{following_direction}_sessions_only' THEN sum({expr}) OVER ({partition_clause} ORDER BY p DESC {frame_clause})
        ELSE sum({expr}) OVER ({partition_clause}) END, 0)"""


def redistributed_shares(rule_set: str, condition: str = "TRUE") -> str:
    """Build a subquery that applies the redistribution rules to ``phase_shares``, adding ``share_after``."""
    return f"""(
        WITH roles AS (
            SELECT conv_id, session_id, phase, p, share, total, direction,
                   list_contains(redistribution_channel_labels, channel_name) AS gives,
                   NOT gives AND {to_decimal("share")} >= {to_decimal("receive_threshold")} AS receives
            FROM {phase_shares(condition)} JOIN redistribution_rules USING (phase)
            WHERE rule_set = '{rule_set}'),
        counted AS (SELECT *, {_sum_of_others("receives::INTEGER", "earlier", "later")} AS receivers FROM roles),
        portions AS (SELECT *, CASE WHEN gives AND receivers > 0 THEN share / receivers END AS portion FROM counted)
        SELECT *, CASE WHEN receives THEN share + {_sum_of_others("portion", "later", "earlier")}
                       WHEN portion IS NULL THEN share ELSE 0 END AS share_after
        FROM portions)"""


PHASE_WEIGHTS = """(
    SELECT phase, journeys, coalesce(journeys / nullif(sum(journeys) OVER (), 0), 1 / 3) AS weight
    FROM (
        SELECT unnest(['initializer', 'holder', 'closer']) AS phase,
               unnest([count(DISTINCT conversion_id),
                       count(DISTINCT conversion_id) FILTER (holder_engagement = 1),
                       count(DISTINCT conversion_id) FILTER (closer_engagement = 1)]) AS journeys
        FROM training_data WHERE conversion = 1))"""


def model_credit(condition: str = "TRUE") -> str:
    """Build a subquery of three-phase credit for non-training journey rows matching ``condition``."""
    return f"""(
        SELECT conv_id, session_id, sum(weight * share_after) / sum(weight) AS ihc
        FROM {redistributed_shares("default", f"NOT {IN_TRAINING} AND {condition}")} JOIN {PHASE_WEIGHTS} USING (phase)
        WHERE total > 0
        GROUP BY conv_id, session_id)"""


STORED_CREDIT = "attribution_customer_journey"

PARSED_RESPONSES = """(
    SELECT *, coalesce(status_code = 200 AND json_type(document, '$.value') = 'ARRAY', FALSE) AS accepted
    FROM (SELECT DISTINCT response_id, batch_id, status_code, CASE WHEN json_valid(body) THEN body END AS document
          FROM scoring_responses))"""

RESPONSE_ENTRIES = f"""(
    SELECT response_id, entry_number::INTEGER AS entry_number, batch_id,
           json_extract_string(entry, '$.conversion_id') AS conv_id,
           json_extract_string(entry, '$.session_id') AS session_id,
           try_cast(json_extract_string(entry, '$.ihc') AS DOUBLE) AS ihc
    FROM (SELECT response_id, batch_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
          FROM (SELECT *, json_extract(document, '$.value[*]') AS entries FROM {PARSED_RESPONSES} WHERE accepted))
    WHERE json_type(entry, '$.conversion_id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(entry, '$.session_id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(entry, '$.ihc') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"""

LATEST_ENTRIES = f"""(
    SELECT * FROM {RESPONSE_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id DESC, entry_number DESC) = 1)"""

ORIGIN_TEMPLATE = "CASE WHEN s.{0} IS NULL THEN 'inserted' WHEN w.{0} IS NULL THEN 'kept' ELSE 'replaced' END AS origin"

MERGED_CREDIT = f"""(
    SELECT conv_id, session_id, coalesce(w.ihc, s.ihc) AS ihc, w.response_id, {ORIGIN_TEMPLATE.format("ihc")}
    FROM {STORED_CREDIT} s FULL JOIN {LATEST_ENTRIES} w USING (conv_id, session_id))"""


def session_totals(credit_source: str = STORED_CREDIT) -> str:
    """Build a subquery of every session with its cost and aggregated credit."""
    return f"""(
        SELECT session_id, channel_name, event_date AS date, coalesce(any_value(cost), 0) AS cost,
               count(ihc) AS credit_rows, coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc * revenue), 0) AS ihc_revenue
        FROM (SELECT session_id, ihc, revenue FROM {credit_source} LEFT JOIN conversions USING (conv_id))
        RIGHT JOIN session_sources USING (session_id) LEFT JOIN session_costs USING (session_id)
        GROUP BY ALL)"""


def channel_day_totals(credit_source: str = STORED_CREDIT) -> str:
    """Build a subquery of totals per channel and day, where ``shows`` flags the rows included in the report."""
    return f"""(
        SELECT channel_name, date, count(*) AS sessions, sum(cost) AS cost, sum(ihc) AS ihc,
               sum(ihc_revenue) AS ihc_revenue, sum(cost * greatest(credit_rows, 1)) AS journey_cost,
               sum(credit_rows) > 0 AS has_credit, has_credit AND {to_decimal("sum(ihc)")} BETWEEN 0 AND 2 AS shows
        FROM {session_totals(credit_source)} GROUP BY channel_name, date)"""


def report(credit_source: str = STORED_CREDIT) -> str:
    return f"""
        SELECT channel_name, date, journey_cost AS cost, {round_to_cents("ihc")} AS ihc, {round_to_cents("ihc_revenue")} AS ihc_revenue
        FROM {channel_day_totals(credit_source)} WHERE shows"""


def with_kpis(query: str) -> str:
    return f"""
        SELECT *, {round_to_cents(ratio_or_zero("cost", "ihc"))} AS cpo, {round_to_cents(ratio_or_zero("ihc_revenue", "cost"))} AS roas
        FROM ({query})"""


VALID_CHANNEL_DAYS = f"(SELECT *, try_cast(date AS DATE) AS day FROM {channel_day_totals()} WHERE {is_valid_date('date')})"
