"""Tests for secret scanning. All credentials are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import assert_keeps_columns, documents, edge_case_rows
from touchledger.llm.corpus import read_table
from touchledger.llm.queries import secrets
from touchledger.llm.secret_scan import score_literals, scan_secrets, secret_spans
from touchledger.llm.spans import redact

FRAGMENTS = [
    "TOKEN",
    "api_key",
    "to\u212aen",
    "AKIA",
    "0123456789abcdef",
    "X7",
    ": ",
    "${",
    *"= \"'\n+}",
]


def literals(text: str) -> list[str]:
    return [
        text[start:end]
        for (start, end), score in sorted(score_literals(text).items())
        if score >= 0.5
    ]


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd = "k9!vQ2zr"',
        "const signingKey: string = `k9!vQ2zr`;",
        'passphrase := "k9!vQ2zr"',
        "$config['auth_token'] => 'k9!vQ2zr',",
        '{"user": "someone", "clientSecret": "k9!vQ2zr"}',
        "database:\n  pwd: k9!vQ2zr\n  host: db1.example",
        "- name: DB_PASSWORD\n  value: k9!vQ2zr",
        "<server><passphrase>k9!vQ2zr</passphrase></server>",
        '<add key="ApiKey" value="k9!vQ2zr"/>',
        '#define WIFI_PASS "k9!vQ2zr"',
        "ENV ACCESS_KEY k9!vQ2zr",
        'System.setProperty("db.password", "k9!vQ2zr");',
        'link = "Server=db;Pwd=k9!vQ2zr;Pool=5"',
        'link = "Server=db;Pwd=k9!vQ2zr"',
        "client --password=k9!vQ2zr --verbose",
        'pwd = ${later}\nlater = "k9!vQ2zr"',
    ],
)
def test_detects_secrets_across_assignment_syntaxes(text):
    assert literals(text) == ["k9!vQ2zr"]


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    code = 'a = "stale"\na = "x7Gq"\nother = "not a secret"\nb = a + "2LmP"\nself.db_password = f"{b}-9"'
    assert literals(code) == ["x7Gq", "2LmP", "-9"]


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/etc/app/pass1.txt"',
        'pwd = os.environ["DB_PWD"]',
        "pwd = read_password(prompt2)",
        'pwd = "${FROM_VAULT}"',
        'pwd = "your-password-here"',
        'if pwd == "":',
        'tokenizer = "wordpiece-30k"',
        "The secret: patience, mostly.",
    ],
)
def test_ignores_identifiers_placeholders_and_prose(text):
    assert literals(text) == []


@pytest.mark.parametrize("length", [150, 300, 30_000])
@pytest.mark.parametrize(
    "outer", ["url=https://host.example/db.json?auth=", "JAVA_OPTS=-Ddb.credentials="]
)
def test_detects_secret_of_any_length_in_unquoted_value(outer, length):
    # Synthetic credential.
    text = outer + "k9vQ2z" * (length // 6)
    assert secret_spans(text) == [("literal", len(outer), len(text), False)]


@pytest.mark.parametrize("unit", ["a=", "a=$part/", "name=value="])
def test_detects_secret_in_deeply_nested_assignments(unit):
    # Synthetic credential.
    assert literals(f'part = "x7Gq"\n{unit * 30_000}pwd=2LmP$part/9') == [
        "x7Gq",
        "2LmP",
        "/9",
    ]


def test_adversarial_input_takes_linear_time_and_memory():
    exponential_concat = (
        'v0 = "aB3$"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(3000))
        + "pwd = v3000"
    )
    assert literals(exponential_concat) == ["aB3$"]
    for fragment in ("a=", "a='", 'a:"\\', "a ", "<a>", "a=${", "( ", "a=b("):
        assert secret_spans(fragment * 30_000 + "(") == []


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in secret_spans(text) if span.base
    ] == brute_force.find_secret_spans(text)


def test_scans_and_redacts_edge_case_rows(spark):
    docs = documents(
        spark, [(1, f"é token={'0f' * 16}; pwd = 'k9!vQ2zr'"), *edge_case_rows()]
    )
    redacted_df = redact(scan_secrets(docs))
    assert_keeps_columns(redacted_df, docs)
    expected = [
        (1, "é [ASSIGN]; pwd = '[LITERAL]'"),
        (-1, "[HEX]"),
        *(row for row in edge_case_rows() if row[0] != -1),
    ]
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_scan_handles_invalid_utf8(spark):
    # The leading 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT concat(string(X'FF'), ' pwd=k9!vQ2zr') AS text")
    assert scan_secrets(docs).select("spans").first().spans == [
        ("literal", 6, 14, False)
    ]


def test_summary_counts_and_hashes_base_spans(spark, medium_dir):
    rows = (
        secrets(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id", "right")
        .collect()
    )
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in brute_force.find_secret_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected
        ) <= set(row.spans.split(","))
