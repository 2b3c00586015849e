"""DuckDB reference SQL for the three-phase model breakdowns."""

from touchledger.plans.common_sql import phase_shares, redistributed_shares


def _shares_by_phase(suffix: str) -> str:
    return ", ".join(
        f"sum(share) FILTER (phase = '{phase}') AS {phase}_{suffix}"
        for phase in ("initializer", "holder", "closer")
    )


def _build_redistribution_query(phase: str, rule_set: str) -> str:
    return f"""
        SELECT conv_id AS conversion_id, session_id, share AS share_before, share_after
        FROM {redistributed_shares(rule_set)} WHERE phase = '{phase}'"""


PHASE_CREDIT_SQL = f"""
SELECT conv_id AS conversion_id, session_id, p AS position, {_shares_by_phase("share")}
FROM {phase_shares()} GROUP BY ALL"""

REDISTRIBUTE_INITIALIZER_SQL = _build_redistribution_query("initializer", "unpaid")

REDISTRIBUTE_HOLDER_SQL = _build_redistribution_query("holder", "unpaid")

REDISTRIBUTE_CLOSER_SQL = _build_redistribution_query("closer", "default")

CHANNEL_ROLES_SQL = f"""
SELECT channel_name, count(DISTINCT conv_id) AS journeys, count(DISTINCT conv_id) FILTER (p = 1) AS first_touches,
       count(DISTINCT conv_id) FILTER (p = n) AS last_touches, count(DISTINCT conv_id) FILTER (p < n) AS assists,
       {_shares_by_phase("orders")}
FROM {phase_shares()} GROUP BY channel_name"""
