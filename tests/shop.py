"""Small test datasets. All IDs, labels and responses are synthetic, including the malformed ones."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    ATTRIBUTION,
    MARKET_REVENUE,
    MARKET_SPEND,
    SCORING_RESPONSES,
    REDISTRIBUTION_RULES,
    SESSION_FEED,
    SESSIONS,
    TRAINING,
    TableSpec,
)

TABLES = (
    *(
        SESSIONS,
        CONVERSIONS,
        COSTS,
        ATTRIBUTION,
        TRAINING,
        SCORING_RESPONSES,
        REDISTRIBUTION_RULES,
    ),
    *(SESSION_FEED, CONVERSION_FEED, COST_FEED, MARKET_SPEND, MARKET_REVENUE),
)

UNPAID_CHANNELS = ["Direct Traffic", "Organic Traffic"]
CHANNELS = [
    *UNPAID_CHANNELS,
    "Paid Search Brand",
    "Social Ads",
    "Video Ads",
    "Referral",
    "Display Ads",
]
FEED_START = datetime(2023, 9, 2)

_RULES = [
    ("default", "initializer", "earlier_sessions_only", 0.0, CHANNELS),
    ("default", "holder", "any_session", 0.0, CHANNELS),
    ("default", "closer", "later_sessions_only", 0.1, ["Paid Search Brand"]),
    ("unpaid", "initializer", "earlier_sessions_only", 0.0, UNPAID_CHANNELS),
    ("unpaid", "holder", "any_session", 0.0, UNPAID_CHANNELS),
    ("unpaid", "closer", "later_sessions_only", 0.1, UNPAID_CHANNELS),
]
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def write_parquet(spec: TableSpec, rows: list[tuple], path: Path) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in spec.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def build_response_body(*entries: tuple) -> str:
    return json.dumps(
        {
            "value": [
                dict(zip(("conversion_id", "session_id", "ihc"), entry))
                for entry in entries
            ]
        }
    )


class ShopDataset:
    """Builder for the input tables. All tables start empty except the redistribution rules."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {spec.name: [] for spec in TABLES} | {
            REDISTRIBUTION_RULES.name: list(_RULES)
        }

    def add(self, spec: TableSpec, *rows: tuple) -> ShopDataset:
        self.rows[spec.name].extend(rows)
        return self

    def session(
        self,
        session_id: str,
        user_id: str,
        timestamp: str,
        channel: str = "Referral",
        flags: str = "",
        cost: float | None = None,
    ) -> ShopDataset:
        """Add a session. ``flags`` may contain ``h`` (holder engagement), ``c`` (closer engagement) and ``i`` (impression)."""
        self.add(
            SESSIONS,
            (
                session_id,
                user_id,
                *timestamp.split(" "),
                channel,
                *(int(flag in flags) for flag in "hci"),
            ),
        )
        return self if cost is None else self.add(COSTS, (session_id, cost))

    def order(
        self,
        conv_id: str,
        user_id: str,
        timestamp: str,
        revenue: float = 10.0,
        **credit: float,
    ) -> ShopDataset:
        self.add(CONVERSIONS, (conv_id, user_id, *timestamp.split(" "), revenue))
        return self.add(
            ATTRIBUTION,
            *((conv_id, session_id, share) for session_id, share in credit.items()),
        )

    def trained(
        self, conv_id: str | None, holder: int = 0, closer: int = 0, conversion: int = 1
    ) -> ShopDataset:
        return self.add(
            TRAINING,
            (
                conv_id,
                "s",
                "2023-08-01 00:00:00",
                "Referral",
                holder,
                closer,
                conversion,
                0,
            ),
        )

    def reply(
        self,
        response_id: int,
        body: str | None,
        status: int | None = 200,
        batch_id: int = 1,
    ) -> ShopDataset:
        return self.add(
            SCORING_RESPONSES,
            (
                response_id,
                batch_id,
                FEED_START + timedelta(minutes=response_id),
                status,
                body,
            ),
        )

    def write(self, folder: Path) -> str:
        for spec in TABLES:
            write_parquet(spec, self.rows[spec.name], folder / f"{spec.name}.parquet")
        return str(folder)


def build_golden_shop() -> ShopDataset:
    """Build a dataset of eight sessions and eight orders whose journeys and report can be verified by hand."""
    return (
        ShopDataset()
        .session("s1", "u1", "2023-08-29 09:00:00", "Social Ads", "i", cost=2.0)
        .session("s2", "u1", "2023-08-30 10:00:00", "Organic Traffic", "h")
        .session("s3", "u1", "2023-08-31 12:00:00", "Paid Search Brand", "hc", cost=4.0)
        .session("s4", "u1", "2023-09-01 08:00:00", "Direct Traffic", "c")
        .session("s5", "u2", "2023-08-29 11:00:00", "Social Ads", cost=1.0)
        .session("s6", "u2", "2023-08-30 11:00:00", "Video Ads", cost=9.0)
        .session("s7", "u3", "2023-08-30 07:00:00", "Referral", "h", cost=1.0)
        .session("s8", "u4", "2023-08-31 07:00:00", "Display Ads", cost=3.0)
        .add(COSTS, ("s2", None))
        .order("c1", "u1", "2023-08-31 12:00:00", 100.0, s1=0.5, s2=0.5)
        .order(
            "c2",
            "u1",
            "2023-09-01 09:00:00",
            200.0,
            s1=0.25,
            s2=0.25,
            s3=0.004,
            s4=0.496,
        )
        .order("c3", "u3", "2023-08-30 08:00:00", s7=1.0)
        .order("c4", "u3", "2023-08-30 09:00:00", s7=1.0)
        .order("c5", "u3", "2023-08-30 10:00:00", s7=1.0)
        .order("c6", "u4", "2023-08-31 08:00:00", 0.0, s8=1.0)
        .order("c7", "u4", "2023-08-31 09:00:00", 60.0, s8=1.0)
        .order("c8", "u5", "2023-09-01 10:00:00", 50.0)
    )


EDGE_CASE_LABELS = [
    *(
        "",
        "null",
        "(all)",
        "start",
        "a > b",
        "direct traffic",
        " Organic  Traffic",
        "Video Ads",
    ),
    *(
        'Flyer, "May"',
        "Radio\r\nSpot",
        "Print\\Insert",
        "Coupon Ａ",
        "Coupon \U0001f39f",
        "Süd",
    ),
]
_MALFORMED_DATES = [
    "",
    "2023-8-9",
    "09.08.2023",
    "2023-02-30",
    "0000-00-00",
    "2023-08-30\n",
    "2023-08",
    "2023-08-30 ",
]
_MALFORMED_TIMES = ["", "7:40:04", "24:00:00", "12:00:60", "unknown", "12:00:00.5"]
_EDGE_CASE_USER_IDS = ["", "U1", "u1 ", "\U0001f600", "ｕ" * 300]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "{}",
    '{"value": null}',
    '{"value": {}}',
    '[{"value": []}]',
]


class _DirtyRowGenerator:
    """Generate random rows with frequent ties and occasional edge-case values of every kind the tables accept."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(
        self, default: object, alternatives: list, probability: float = 0.06
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def user(self, device_share: float) -> str:
        return self.mostly(
            self.mostly(f"u{self.random.randrange(45)}", _EDGE_CASE_USER_IDS),
            ["device"],
            device_share,
        )

    def moment(self) -> tuple[str, str]:
        day_offset = self.mostly(
            self.random.randrange(-45, 33), [0, 1, 2, 3, 4, 5], 0.3
        )
        date = f"{datetime(2023, 8, 29) + timedelta(days=day_offset):%Y-%m-%d}"
        time = self.random.choice(
            ["00:00:00", "00:30:00", "01:00:01", "12:00:00", "12:10:00", "23:59:59"]
        )
        return self.mostly(date, _MALFORMED_DATES), self.mostly(time, _MALFORMED_TIMES)

    def session(self, session_id: str) -> tuple:
        channel = self.mostly(
            self.mostly(self.random.choice(CHANNELS), ["Social Ads"], 0.3),
            EDGE_CASE_LABELS,
            0.2,
        )
        flags = (self.mostly(self.random.randrange(2), [-1, 2, 3]) for _ in range(3))
        return session_id, self.user(1 / 3), *self.moment(), channel, *flags

    def order(self, conv_id: str) -> tuple:
        revenue = self.mostly(
            round(self.random.uniform(5, 200), 2), [0.0, -20.5, 98765.43], 0.15
        )
        return conv_id, self.user(0.15), *self.moment(), revenue

    def cost(self, session_id: str) -> tuple:
        return session_id, self.mostly(
            round(self.random.uniform(0.1, 3), 4), [None, 0.0, -1.0, 500.0], 0.12
        )

    def with_nulls(self, row: tuple) -> tuple:
        return tuple(self.mostly(value, [None], 0.03) for value in row)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 15
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def feed(self, rows: list[tuple]) -> list[tuple]:
        def generate_received_at() -> datetime:
            return FEED_START + timedelta(
                hours=12 * self.random.randrange(16),
                microseconds=self.mostly(0, [1], 0.3),
            )

        return self.with_copies(
            [
                (i, generate_received_at(), *self.with_nulls(row))
                for i, row in enumerate(rows)
            ]
        )

    def reply(self, response_id: int, id_pairs: list[tuple]) -> tuple:
        entries = [
            self.with_nulls((*pair, round(self.random.random(), 3)))
            for pair in self.random.choices(id_pairs, k=6)
        ]
        valid_body = build_response_body(*entries[: self.mostly(6, [0])])
        body = self.mostly(
            valid_body,
            [*_MALFORMED_BODIES, valid_body[:-9], valid_body + " and more"],
            0.25,
        )
        status = self.mostly(200, [206, 400, 406, 429, 500, None], 0.25)
        return response_id, self.random.randrange(30), FEED_START, status, body


def build_dirty_shop(seed: int) -> ShopDataset:
    """Build a skewed dataset (one device has a third of the sessions) with all the dirty data each table accepts."""
    generator = _DirtyRowGenerator(seed)
    sessions = [generator.session(f"s{i}") for i in range(420)]
    orders = [
        generator.order(generator.mostly(f"c{i}", [f"{i:05}"], 0.2)) for i in range(90)
    ]
    orders.append(("c-stranger", "stranger", "2023-08-30", "12:00:00", 5.0))
    orders.append(("c-shouted", " U7", "2023-08-30", "12:00:00", 5.0))
    sessions += [
        (f"twin{i}", *row[1:]) for i, row in enumerate(sessions[:4] + sessions[:1] * 16)
    ]

    attribution = [
        ("c-unknown", "s1", 0.5),
        ("c-unknown", "s-unknown", 0.5),
        (orders[0][0], "s-unknown", 0.1),
    ]
    attribution.append(("c-stranger", "s2", 1.0))
    training = []
    for conv_id, user_id, date, time, revenue in orders:
        journey = [
            row
            for row in sessions
            if row[1] == user_id and f"{row[2]} {row[3]}" < f"{date} {time}"
        ]
        scenario = generator.random.choice(
            ["whole", "whole", "partly", "trained", "lost"]
        )
        if scenario == "trained":
            labelled = [
                (conv_id, row[0], f"{date} {time}", *row[4:7], int(revenue > 0), row[7])
                for row in journey
            ]
            training += map(generator.with_nulls, labelled)
        elif scenario != "lost":
            attributed = journey if scenario == "whole" else journey[1:]
            attribution += [
                (
                    conv_id,
                    row[0],
                    generator.mostly(round(1 / len(attributed), 4), [0.0, -0.7, 1.5]),
                )
                for row in attributed
            ]

    def generate_feed_id(prefix: str, start: int) -> str:
        return generator.mostly(
            f"{prefix}{start + generator.random.randrange(70)}",
            [f"{prefix}{start}"],
            0.2,
        )

    id_pairs = [row[:2] for row in generator.random.sample(attribution, 40)] + [
        (f"c{n}", f"s{n * 3}") for n in range(40)
    ]
    return (
        ShopDataset()
        .add(SESSIONS, *sessions)
        .add(CONVERSIONS, *orders)
        .add(
            COSTS,
            *(
                generator.cost(f"s{i}")
                for i in generator.random.sample(range(430), 330)
            ),
        )
        .add(ATTRIBUTION, *attribution)
        .add(TRAINING, *generator.with_copies(training))
        .trained("c-unknown")
        .add(
            SCORING_RESPONSES,
            *generator.with_copies([generator.reply(i, id_pairs) for i in range(60)]),
        )
        .add(
            SESSION_FEED,
            *generator.feed(
                [generator.session(generate_feed_id("s", 390)) for _ in range(220)]
            ),
        )
        .add(
            CONVERSION_FEED,
            *generator.feed(
                [generator.order(generate_feed_id("c", 60)) for _ in range(70)]
            ),
        )
        .add(
            COST_FEED,
            *generator.feed(
                [generator.cost(generate_feed_id("s", 390)) for _ in range(120)]
            ),
        )
    )
