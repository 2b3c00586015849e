"""Schemas and constraints for the input tables and the two output tables that a run publishes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their SQL types, and its constraints.

    Columns not listed in ``nullable`` are required. ``replaced_by`` lists the columns that a patch matches on when
    it replaces rows by a subset of the primary key. Rows are stored sorted by ``clustered_by``, which enables data
    skipping for filters on that column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    replaced_by: tuple[str, ...] = ()
    clustered_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.nullable]


def _build_feed_spec(target: TableSpec, name: str) -> TableSpec:
    """Build the spec for a raw feed into ``target``. Feeds are unvalidated; the constraints are the target's."""
    metadata_cols = {"feed_id": "BIGINT", "received_at": "TIMESTAMP_NTZ"}
    return TableSpec(
        name,
        {**metadata_cols, **target.columns},
        target.key,
        (*metadata_cols, *target.nullable),
    )


FLAG_COLUMNS = ("impression_interaction", "holder_engagement", "closer_engagement")
DATE_COLUMNS = ("event_date", "conv_date")
TIME_COLUMNS = ("event_time", "conv_time")

SESSIONS = TableSpec(
    "session_sources",
    {
        "session_id": "STRING",
        "user_id": "STRING",
        "event_date": "STRING",
        "event_time": "STRING",
        "channel_name": "STRING",
        "holder_engagement": "INT",
        "closer_engagement": "INT",
        "impression_interaction": "INT",
    },
    key=("session_id",),
    clustered_by="event_date",
)

CONVERSIONS = TableSpec(
    "conversions",
    {
        "conv_id": "STRING",
        "user_id": "STRING",
        "conv_date": "STRING",
        "conv_time": "STRING",
        "revenue": "DOUBLE",
    },
    key=("conv_id",),
    clustered_by="conv_date",
)

COSTS = TableSpec(
    "session_costs",
    {"session_id": "STRING", "cost": "DOUBLE"},
    key=("session_id",),
    nullable=("cost",),
)

ATTRIBUTION = TableSpec(
    "attribution_customer_journey",
    {"conv_id": "STRING", "session_id": "STRING", "ihc": "DOUBLE"},
    key=("conv_id", "session_id"),
)

REPORT = TableSpec(
    "channel_reporting",
    {
        "channel_name": "STRING",
        "date": "STRING",
        "cost": "DOUBLE",
        "ihc": "DOUBLE",
        "ihc_revenue": "DOUBLE",
    },
    key=("channel_name", "date"),
)

REPORT_WITH_KPIS = TableSpec(
    REPORT.name, {**REPORT.columns, "cpo": "DOUBLE", "roas": "DOUBLE"}, REPORT.key
)

_TRAINING_COLUMNS = {
    "conversion_id": "STRING",
    "session_id": "STRING",
    "timestamp": "STRING",
    "channel_label": "STRING",
    "holder_engagement": "INT",
    "closer_engagement": "INT",
    "conversion": "INT",
    "impression_interaction": "INT",
}
TRAINING = TableSpec(
    "training_data", _TRAINING_COLUMNS, nullable=tuple(_TRAINING_COLUMNS)
)

SCORING_RESPONSES = TableSpec(
    "scoring_responses",
    {
        "response_id": "BIGINT",
        "batch_id": "BIGINT",
        "received_at": "TIMESTAMP_NTZ",
        "status_code": "INT",
        "body": "STRING",
    },
    nullable=("status_code", "body"),
)

REDISTRIBUTION_RULES = TableSpec(
    "redistribution_rules",
    {
        "rule_set": "STRING",
        "phase": "STRING",
        "direction": "STRING",
        "receive_threshold": "DOUBLE",
        "redistribution_channel_labels": "ARRAY<STRING>",
    },
    key=("rule_set", "phase"),
)

MARKET_SPEND = TableSpec(
    "market_spend",
    {
        "spend_id": "BIGINT",
        "market_id": "BIGINT",
        "spend_date": "STRING",
        "channel_name": "STRING",
        "cost": "DOUBLE",
    },
    key=("spend_id",),
    nullable=("cost",),
)

MARKET_REVENUE = TableSpec(
    "market_revenue",
    {
        "revenue_id": "BIGINT",
        "market_id": "BIGINT",
        "revenue_date": "STRING",
        "revenue": "DOUBLE",
    },
    key=("revenue_id",),
)

SESSION_FEED = _build_feed_spec(SESSIONS, "session_feed")
CONVERSION_FEED = _build_feed_spec(CONVERSIONS, "conversion_feed")
COST_FEED = _build_feed_spec(COSTS, "cost_feed")
