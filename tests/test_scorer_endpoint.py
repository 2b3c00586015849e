"""Tests for sending scoring requests. No test opens a network connection, and the URL and API key are fake."""

import json
from io import BytesIO
from urllib import error, request, response

import pytest

from tests.shop import build_golden_shop
from tests.support import assert_rows_equal
from touchledger.plans.attribution import attribution_run_from_responses
from touchledger.plans.audits import credit_sum_audit
from touchledger.plans.exchange import (
    batches_to_retry,
    scoring_request_export,
    send_scoring_requests,
)
from touchledger.sources.inputs import Inputs
from touchledger.sources.scorer_endpoint import Endpoint, http_endpoint, with_retries

URL = "https://scorer.invalid/score"


def make_equal_credit_endpoint(refusing: str | None = None) -> Endpoint:
    """Return a fake endpoint that splits each conversion's credit equally across its rows in the request.

    Requests containing the conversion ID ``refusing`` are rejected with HTTP 400.
    """

    def score(_: str, body: str) -> tuple[int, str]:
        rows = json.loads(body)["customer_journeys"]
        conv_ids = [row["conversion_id"] for row in rows]
        if refusing in conv_ids:
            return 400, "refused"
        return 200, json.dumps(
            {
                "value": [
                    row | {"ihc": 1 / conv_ids.count(row["conversion_id"])}
                    for row in rows
                ]
            }
        )

    return score


def test_resends_only_failed_batches_and_new_export_resets_responses(spark, tmp_path):
    data_dir = build_golden_shop().write(tmp_path)
    scoring_request_export(
        spark, data_dir, output_dir=data_dir, batch_size=3, keep_journeys_whole=True
    )
    outcomes_df = send_scoring_requests(
        spark, data_dir, endpoint=make_equal_credit_endpoint(refusing="c4")
    )
    assert_rows_equal(outcomes_df, [("ok", 2), ("invalid_input", 1)])
    assert_rows_equal(batches_to_retry(spark, data_dir).select("batch_id"), [(3,)])

    assert_rows_equal(
        send_scoring_requests(spark, data_dir, endpoint=make_equal_credit_endpoint()),
        [("ok", 1)],
    )
    assert send_scoring_requests(
        spark, data_dir, endpoint=make_equal_credit_endpoint()
    ).isEmpty()
    previous_ids = {
        row.response_id for row in Inputs(spark, data_dir).replies.collect()
    }
    assert len(previous_ids) == 4
    attribution_run_from_responses(spark, data_dir, output_dir=data_dir)
    assert_rows_equal(
        credit_sum_audit(spark, data_dir).groupBy("status").count(), [("ok", 7)]
    )

    scoring_request_export(spark, data_dir, output_dir=data_dir)
    assert_rows_equal(
        send_scoring_requests(spark, data_dir, endpoint=make_equal_credit_endpoint()),
        [("ok", 1)],
    )
    [new_response] = Inputs(spark, data_dir).replies.collect()
    assert new_response.response_id > max(previous_ids)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"url": "file:///etc"},
        {"url": URL, "endpoint": make_equal_credit_endpoint()},
    ],
)
def test_requires_exactly_one_of_http_url_or_endpoint(spark, output_dir, options):
    with pytest.raises(ValueError):
        send_scoring_requests(spark, output_dir, **options)


@pytest.mark.parametrize(
    ("statuses", "calls"),
    [
        ([200, 500], 1),
        ([400, 200], 1),
        ([None, 429, 200], 3),
        ([503, 503, 503, 200], 3),
    ],
)
def test_retries_only_transient_failures(statuses, calls):
    responses = iter(
        (status, str(attempt)) for attempt, status in enumerate(statuses, start=1)
    )
    retrying_endpoint = with_retries(
        lambda *_: next(responses), attempts=3, pause_seconds=0
    )
    assert retrying_endpoint("order", "{}") == (statuses[calls - 1], str(calls))


def test_request_includes_body_conversion_type_and_api_key(monkeypatch):
    sent_requests = []

    def fake_urlopen(req, timeout):
        sent_requests.append(req)
        return response.addinfourl(BytesIO("Süd".encode()), {}, req.full_url, 206)

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    monkeypatch.setenv("SCORER_KEY", "made-up-key")
    assert http_endpoint(URL, "SCORER_KEY")("new & returning", '{"a": "é"}') == (
        206,
        "Süd",
    )
    [req] = sent_requests
    assert (req.get_method(), req.full_url) == (
        "POST",
        f"{URL}?conv_type_id=new+%26+returning",
    )
    assert req.data.decode() == '{"a": "é"}'
    assert dict(req.header_items()) == {
        "Content-type": "application/json",
        "X-api-key": "made-up-key",
    }


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            error.HTTPError(URL, 406, "Not Acceptable", {}, BytesIO(b"unreadable")),
            (406, "unreadable"),
        ),
        (error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_failed_request_returns_response_instead_of_raising(
    monkeypatch, failure, reply
):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(request, "urlopen", failing_urlopen)
    assert http_endpoint(URL)("order", "{}") == reply
