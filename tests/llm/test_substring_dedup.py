"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force window lookup."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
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
from tests.support import assert_rows_equal
from touchledger.llm.corpus import read_table
from touchledger.llm.queries import repeated_passages
from touchledger.llm.substring_dedup import remove_duplicate_substrings
from touchledger.llm.suffix_array import permuted_lcp, suffix_array


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 6),
    st.sampled_from([1, 300, 70_000]),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats, scale):
    symbols = [symbol * scale for symbol in pattern * repeats] + [0]
    text = np.array(symbols, np.min_scalar_type(3 * scale))
    order = suffix_array(text)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(order, order[1:])
    ]
    assert permuted_lcp(text, order, np.arange(len(text))[::-1])[order].tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_handles_deep_recursion():
    previous, word = b"b", b"a"
    while len(word) < 6000:
        previous, word = word, word + previous
    word += b"\0"
    assert suffix_array(np.frombuffer(word, np.uint8)).tolist() == sorted(
        range(len(word)), key=lambda start: word[start:]
    )


@pytest.mark.parametrize(
    ("length", "pieces_per_shard"), [(50, 16_384), (50, 12), (7, 200)]
)
def test_remove_duplicate_substrings_matches_brute_force(
    spark, length, pieces_per_shard
):
    rng = random.Random(length)
    source = generate_text(1, 150)
    rows = [
        (
            doc_id,
            "".join(
                source[start : start + rng.randint(40, 70)]
                for start in rng.sample(range(800), 4)
            ),
        )
        for doc_id in rng.sample(range(100), 60)
    ]
    rows += [
        (200, "é" * 25),
        (201, "é" * 25),
        (202, "é" * 24 + "e"),
        (203, "é" * 24 + "è"),
        (204, "a" * 300),
    ]
    rows += [
        (205, generate_text(2, 30) * 2),
        (None, source),
        (2000, edge_case_rows()[3][1][20_000:40_000]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    result_df = remove_duplicate_substrings(docs_df, length, pieces_per_shard)
    assert_keeps_columns(result_df, docs_df, "removed", "kept")
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    ranges_per_doc = brute_force.find_duplicate_ranges(rows, length)
    assert_rows_equal(
        actual,
        [
            (doc_id, ranges, brute_force.remove_byte_ranges(text, ranges))
            for (doc_id, text), ranges in zip(rows, ranges_per_doc)
        ],
    )


def test_rows_sharing_doc_id_do_not_share_removed_ranges(spark):
    long_text = generate_text(1, 400)
    short_text = generate_text(2, 20)
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, long_text), (2, long_text), (2, short_text)])
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(kept)"),
        [(1, long_text), (2, ""), (2, short_text)],
    )


def test_repeated_passages_summary_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for (doc_id, text), ranges in zip(
        rows, brute_force.find_duplicate_ranges(rows, 50)
    ):
        size = len(text.encode())
        kept_bytes = brute_force.remove_byte_ranges(text, ranges)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(ranges),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, small_dir), expected)
