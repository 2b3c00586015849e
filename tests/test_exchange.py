"""Test request export and response handling for the external scoring service."""

import json

import pytest

from tests.shop import (
    UNPAID_CHANNELS,
    ShopDataset,
    build_golden_shop,
    build_response_body,
)
from tests.support import assert_rows_equal, fetch_sql_rows
from touchledger.operators.batching import ROWS_PER_PART
from touchledger.operators.replies import QUARANTINE
from touchledger.plans.exchange import (
    FAILED_REPLIES,
    REQUESTS,
    attribution_upsert,
    classify_scoring_responses,
    flatten_scoring_responses,
    journeys_to_resend,
    scoring_request_export,
    send_scoring_requests,
)
from touchledger.plans.stages_sql import EXCLUDE_TRAINING_JOURNEYS_SQL
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION
from touchledger.sources.tables import Table

REQUEST_FIELDS = [
    *(
        "conversion_id",
        "session_id",
        "channel_label",
        "impression_interaction",
        "holder_engagement",
    ),
    *("closer_engagement", "conversion", "session_datetime", "timestamp"),
]

# Synthetic response bodies that a lenient JSON parser would accept.
INVALID_RESPONSE_BODIES = [
    *(
        '{"value": []} x',
        '{"value": []}{}',
        '{"value": []},{}',
        '{"value": []}]',
        '{"value": []',
        '[{"value": []}]',
    ),
    *(
        '{"value": {}}',
        '{"value": "[]"}',
        '{"value": ""}',
        "{'value': []}",
        '{"Value": []}',
        '{"value": [1,]}',
    ),
    *(
        '{"value": [NaN]}',
        '{"value": {"value": []}}',
        '{"reply": {"value": []}}',
        "null",
        "3",
        "",
        None,
    ),
]


def test_requests_include_all_rows_in_order_and_redistribution_rules(
    spark, awkward_dir, output_dir, eager_splitting
):
    options = {"batch_size": 7, "rule_set": "unpaid", "conversion_type": "signup"}
    requests = sorted(
        scoring_request_export(
            spark, awkward_dir, output_dir=output_dir, **options
        ).collect()
    )
    rows = fetch_sql_rows(
        awkward_dir, f"{EXCLUDE_TRAINING_JOURNEYS_SQL} ORDER BY conv_id, p"
    )
    rules = {
        phase: {
            "direction": direction,
            "receive_threshold": threshold,
            "redistribution_channel_labels": UNPAID_CHANNELS,
        }
        for phase, direction, threshold in [
            ("initializer", "earlier_sessions_only", 0),
            ("holder", "any_session", 0),
            ("closer", "later_sessions_only", 0.1),
        ]
    }
    batches = [rows[start : start + 7] for start in range(0, len(rows), 7)]
    for batch_id, (request, batch) in enumerate(
        zip(requests, batches, strict=True), start=1
    ):
        assert request[:5] == (batch_id, "signup", len(batch), *batch[0][:2])
        journeys = [dict(zip(REQUEST_FIELDS, row)) for row in batch]
        assert json.loads(request.body) == {
            "customer_journeys": journeys,
            "redistribution_parameter": rules,
        }


def test_export_overwrites_previous_requests(spark, golden_dir, output_dir):
    for batch_size in (2, 10):
        scoring_request_export(
            spark, golden_dir, output_dir=output_dir, batch_size=batch_size
        )
    with pytest.raises(ValueError):
        scoring_request_export(spark, golden_dir, output_dir=output_dir, batch_size=0)
    assert_rows_equal(
        Table(spark, output_dir, REQUESTS).read().select("batch_id", "row_count"),
        [(1, 10), (2, 1)],
    )


def test_oversized_journey_is_sent_in_single_request(spark, tmp_path, output_dir):
    shop = build_golden_shop().order("c15", "device", "2023-09-01 00:00:00")
    for i in range(60_000):
        shop.session(f"d{i:05}", "device", "2023-08-01 00:00:00")
    parts_df = scoring_request_export(
        spark, shop.write(tmp_path), output_dir=output_dir, keep_journeys_whole=True
    )
    full_parts = [(1, part, ROWS_PER_PART) for part in range(1, 7)]
    assert_rows_equal(
        parts_df.select("batch_id", "part", "row_count"),
        [*full_parts, (1, 7, 2), (601, 1, 9)],
    )

    def echo_session_ids(conversion_type: str, body: str) -> tuple[int, str]:
        return 200, " ".join(
            row["session_id"] for row in json.loads(body)["customer_journeys"]
        )

    send_scoring_requests(
        spark, output_dir, endpoint=echo_session_ids, batches_per_commit=100
    )
    responses = dict(
        Inputs(spark, output_dir).replies.select("batch_id", "body").collect()
    )
    assert responses.keys() == {1, 601}
    assert responses[1].split() == ["s1", "s2", *(f"d{i:05}" for i in range(60_000))]


def test_resends_only_journeys_with_missing_attribution(spark, tmp_path, output_dir):
    shop = (
        build_golden_shop()
        .session("late", "u4", "2023-08-31 08:30:00")
        .trained("c11")
        .trained(None)
    )
    for conv_id in ("c9", "c10", "c11"):
        shop.order(conv_id, "u2", "2023-09-01 00:00:00", s1=1.0)
    shop.reply(
        1,
        build_response_body(("c9", "s5", 0.0), ("c9", "s6", 1.0), ("c10", "s5", None)),
        batch_id=7,
    )
    data_dir = shop.reply(
        2, build_response_body(("c7", "late", 0.5)), status=206, batch_id=40
    ).write(tmp_path)
    assert_rows_equal(
        journeys_to_resend(spark, data_dir, output_dir=output_dir, batch_size=1),
        [("c10", 2, 2), ("c7", 2, 1)],
    )
    session_ids_by_batch = {
        request.batch_id: [
            row["session_id"] for row in json.loads(request.body)["customer_journeys"]
        ]
        for request in Table(spark, output_dir, REQUESTS).read().collect()
    }
    assert session_ids_by_batch == {41: ["s5", "s6"], 43: ["s8", "late"]}


def test_entries_must_be_objects_with_scalar_ids(spark, tmp_path, output_dir):
    def build_entry(conversion_id: object, session_id: object = "s") -> dict:
        return {"conversion_id": conversion_id, "session_id": session_id, "ihc": 1}

    object_entries = [build_entry({"a": 1}), build_entry("c", [1]), build_entry("c")]
    mixed_entries = [
        json.dumps(build_entry("c")),
        "\n" + json.dumps(build_entry("c")),
        *object_entries,
        build_entry('{"a":1}', '[\\":'),
    ]
    data_dir = (
        ShopDataset()
        .reply(1, json.dumps({"value": object_entries}))
        .reply(2, json.dumps({"value": mixed_entries}))
        .write(tmp_path)
    )
    assert_rows_equal(
        flatten_scoring_responses(spark, data_dir, output_dir=output_dir).drop(
            "batch_id", "ihc"
        ),
        [(1, 3, "c", "s"), (2, 5, "c", "s"), (2, 6, '{"a":1}', '[\\":')],
    )
    assert Table(spark, output_dir, QUARANTINE).read().count() == 6


def test_response_body_must_be_single_json_object_with_value_array(
    spark, tmp_path, output_dir
):
    shop = ShopDataset().reply(100, ' {"end_of_body": {"a": 1}, "value" : [null, 1]}\n')
    for response_id, body in enumerate(INVALID_RESPONSE_BODIES):
        shop.reply(response_id, body).reply(response_id, body)
    outcomes_df = classify_scoring_responses(
        spark, shop.write(tmp_path), output_dir=output_dir
    )
    malformed_rows = [
        (response_id, "malformed", body)
        for response_id, body in enumerate(INVALID_RESPONSE_BODIES)
    ]
    assert_rows_equal(
        outcomes_df.select("response_id", "outcome", "entries"),
        [(100, "ok", 2), *((*row[:2], 0) for row in malformed_rows)],
    )
    assert_rows_equal(
        Table(spark, output_dir, FAILED_REPLIES)
        .read()
        .select("response_id", "outcome", "body"),
        malformed_rows,
    )


def test_invalid_entries_are_quarantined_without_affecting_valid_entries(
    spark, tmp_path, output_dir
):
    def build_entry(ihc: object) -> dict:
        return {
            "detail": {"ihc": 9},
            "ihc": ihc,
            "session_id": "s",
            "conversion_id": "007",
        }

    entries = [
        1,
        None,
        [build_entry(1)],
        build_entry("0.5"),
        build_entry(True),
        build_entry({"ihc": 3}),
        {"ihc": 1},
        build_entry(1),
        build_entry(1e-30),
    ]
    data_dir = (
        ShopDataset()
        .reply(5, json.dumps({"value": entries}))
        .reply(6, "busy", status=429)
        .write(tmp_path)
    )
    assert_rows_equal(
        flatten_scoring_responses(spark, data_dir, output_dir=output_dir),
        [(5, 8, 1, "007", "s", 1.0), (5, 9, 1, "007", "s", 1e-30)],
    )
    missing_ids_reason = "missing conversion_id, session_id"
    reasons = (
        [f"{missing_ids_reason}, ihc"] * 3 + ["missing ihc"] * 3 + [missing_ids_reason]
    )
    assert_rows_equal(
        Table(spark, output_dir, QUARANTINE)
        .read()
        .select("response_id", "entry_number", "reason"),
        [
            (6, 0, "unexpected"),
            *(
                (5, entry_number, reason)
                for entry_number, reason in enumerate(reasons, start=1)
            ),
        ],
    )


def test_attribution_upsert_is_incremental_and_idempotent(spark, tmp_path, output_dir):
    initial_shop = build_golden_shop().reply(
        2, build_response_body(("c1", "s1", 0.1), ("c1", "s1", 0.2))
    )
    initial_shop.reply(1, build_response_body(("c1", "s1", 0.9)))
    incremental_dir = (
        ShopDataset()
        .reply(3, build_response_body(("new", "s1", 7.0)))
        .write(tmp_path / "tuesday")
    )
    for data_dir in (
        initial_shop.write(tmp_path / "monday"),
        incremental_dir,
        incremental_dir,
    ):
        attribution_upsert(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(
        Table(spark, output_dir, ATTRIBUTION).read(),
        [
            ("c1", "s1", 0.2),
            *initial_shop.rows[ATTRIBUTION.name][1:],
            ("new", "s1", 7.0),
        ],
    )
