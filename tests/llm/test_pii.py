"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    assert_keeps_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from touchledger.llm.corpus import read_table
from touchledger.llm.pii import STRIDE, WINDOW, resolve_overlapping_spans
from touchledger.llm.pii_patterns import PII_KINDS, base_spans
from touchledger.llm.pii_training import fit_tagger, label_with_patterns, train_tagger
from touchledger.llm.queries import personal_data
from touchledger.llm.spans import Span, redact

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    ")",
    "_",
    "é",
    "٣",
    "0",
    "25",
    "256",
    "0007",
    "4111111111111111",
    "b.c",
]


def generate_pii_value(kind: str, seed: int) -> str:
    rng = random.Random(seed)
    return {
        "email": f"{'name' * rng.randint(1, 3)}.{seed}@mail{seed % 9}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": "4111111111111111",
        "phone": f"+1 ({rng.randint(200, 999)}) 555-01{seed % 100:02}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {generate_pii_value(PII_KINDS[n % 4], n) * (n < 80)} {generate_text(-n - 500, 50)}",
        )
        for n in range(160)
    ]
    return fit_tagger(label_with_patterns(documents(spark, rows + edge_case_rows())))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in base_spans(text)] == brute_force.find_pii_spans(text)


def test_adjacent_emails_and_long_inputs_are_scanned_in_linear_time():
    assert [span[1:3] for span in base_spans("a@b.c_d@e.f")] == [(0, 5), (5, 11)]
    assert (
        base_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1 +1" + " " * 300_000)
        == []
    )


def test_model_alone_detects_held_out_values_across_window_boundaries(tagger):
    texts, expected = [], []
    for start in range(STRIDE - 30, WINDOW + 10):
        kind = PII_KINDS[start % 4]
        value = generate_pii_value(kind, start)
        texts.append(
            f"{generate_text(start, 90)[: start - 1]} {value} {generate_text(start + 1000, 60)}"
        )
        expected.append([Span(kind, start, start + len(value))])
    assert sum(
        predicted == target for predicted, target in zip(tagger.tag(texts), expected)
    ) >= 0.9 * len(texts)


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "someone [at] example [dot] org"),
        ("ip", "192[.]0[.]2[.]44"),
        ("card", "3782 822463 10005"),
        ("phone", "(202) 555-0147"),
        ("phone", "202-555-0147"),
    ],
)
def test_tagger_detects_formats_missed_by_regexes(tagger, kind, value):
    text = f"{generate_text(1, 400)} {value} {generate_text(2, 30)}"
    assert tagger.spans([text]) == [
        [Span(kind, text.index(value), text.index(value) + len(value))]
    ]


def test_ignores_non_pii_numbers(tagger):
    numbers = [
        "4111111111111112",
        "1.2.3",
        "999.1.1.1",
        "2023-08-29",
        "12:30",
        "1,250,000",
        "3.14159",
    ]
    numbers += ["378282246310005f", "37828224b6310005"]
    assert not any(
        tagger.spans(
            [
                f"{generate_text(3, 20)} {number} {generate_text(4, 20)}"
                for number in numbers
            ]
        )
    )


def test_overlap_resolution_maximises_character_coverage():
    candidates = [
        Span("card", 0, 6),
        Span("card", 4, 9),
        Span("phone", 7, 20),
        Span("ip", 18, 25),
        Span("ip", 25, 30),
    ]
    assert resolve_overlapping_spans(candidates) == [
        Span("card", 0, 9),
        Span("ip", 18, 25),
        Span("ip", 25, 30),
    ]


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    docs = documents(
        spark, [(1, "\U0001f600 to a@b.example or 192.0.2.1"), *edge_case_rows()]
    )
    redacted_df = redact(tagger.scan(docs))
    assert_keeps_columns(redacted_df, docs)
    expected = [(1, "\U0001f600 to [EMAIL] or [IP]"), *edge_case_rows()]
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_untrained_tagger_returns_only_base_spans():
    assert train_tagger([], steps=5, seed=0).spans(["a@b.c 202-555-0147"]) == [
        [Span("email", 0, 5, True)]
    ]


def test_summary_counts_and_hashes_base_spans(spark, small_dir):
    rows = (
        personal_data(spark, small_dir)
        .join(read_table(spark, small_dir, "documents"), "doc_id", "right")
        .collect()
    )
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in brute_force.find_pii_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.startswith(kind) for span in expected) for kind in PII_KINDS
        ]
        assert set(expected) <= set(row.spans.split(","))
