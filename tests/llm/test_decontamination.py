"""Tests for detecting benchmark items injected into synthetic documents."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    assert_keeps_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from touchledger.frames import create_local_df
from touchledger.llm.corpus import read_table
from touchledger.llm.decontamination import (
    HammingIndex,
    decontaminate,
    find_leaks,
    window_fingerprints,
)
from touchledger.llm.queries import benchmark_leaks
from touchledger.llm.words import hash_ngrams

BENCHMARK_ITEMS = {
    size: generate_text(5000 + size, size) for size in (4, 9, 23, 61, 300)
} | {1: "unparalleled"}


@pytest.fixture
def benchmark(spark):
    edge_case_items = [(70, None), (71, ""), (72, "?!"), (9, BENCHMARK_ITEMS[9])]
    return create_local_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items], "item_id long, text string"
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 11])
def test_hamming_index_returns_exactly_the_values_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64).repeat(2)
    bit_flips = rng.permuted(
        np.arange(64) < rng.integers(radius + 3, size=(2000, 1)), axis=1
    )
    queries = rng.choice(fingerprints, 2000) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("sizes", [[2, 7, 224], [5, 640, 900]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(0).integers(3, size=700, dtype=np.uint64)
    bits = np.unpackbits(hash_ngrams(hashes, 2).view(np.uint8)).reshape(-1, 64)
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
        votes = np.array(
            [
                2 * bits[start : start + size - 1].sum(axis=0) >= size
                for start in range(701 - size)
            ],
            bool,
        )
        assert actual.tolist() == np.packbits(votes).view(np.uint64).tolist()


@pytest.mark.parametrize(
    "limits", [{}, {"index_bytes": 10_000}], ids=["broadcast", "joined"]
)
def test_detects_exact_and_edited_copies_but_not_fragments(spark, benchmark, limits):
    edited = BENCHMARK_ITEMS[61].split()
    edited[30] = "changed"
    rows = [
        (size, f"{generate_text(size, 16_380)} {text.upper()}!! {generate_text(0, 9)}")
        for size, text in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (400, " ".join(edited)),
        (401, " ".join(edited[:30])),
        (402, " ".join(edited[30:])),
    ]
    rows += [
        (403, " ".join(reversed(edited))),
        (404, f"{BENCHMARK_ITEMS[23]}\n{BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[9]}"),
    ]
    leaks_by_doc = dict(
        find_leaks(documents(spark, rows, 1), benchmark, **limits)
        .select("doc_id", "leaks")
        .collect()
    )
    [(item_id, similarity, word_offset)] = leaks_by_doc.pop(400)
    assert (item_id, word_offset) == (61, 0) and 0.85 < similarity < 0.95
    expected = {size: [(size, 1.0, 16_380)] for size in BENCHMARK_ITEMS} | {
        404: [(9, 1.0, 23), (23, 1.0, 0)]
    }
    assert leaks_by_doc == expected | {401: [], 402: [], 403: []}


def assert_matches_brute_force(
    spark, texts: list[str], items: list[str], **limits
) -> list[list[tuple]]:
    item_rows = list(enumerate(items))
    benchmark = create_local_df(spark, item_rows, "item_id long, text string")
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark, **limits
    ).select("doc_id", "leaks")
    expected = [brute_force.leaks(text, item_rows) for text in texts]
    assert [leaks for _, leaks in sorted(leaks_df.collect())] == expected
    return expected


def test_detects_all_copies_just_above_threshold(spark):
    items = [generate_text(7000 + size, size) for size in range(32, 60, 4)]
    texts = []
    for words in map(str.split, items):
        copies = [
            copy for trim in range(4, 12) for copy in (words[trim:], words[:-trim])
        ]
        copies += [
            [*words[:pos], "changed", *words[pos + num_removed :]]
            for pos in (9, 20)
            for num_removed in (0, 1, 2)
        ]
        texts += [
            " ".join([generate_text(seed, 12), *copy, generate_text(seed + 50, 12)])
            for seed, copy in enumerate(copies)
        ]
    expected = assert_matches_brute_force(spark, texts, items)
    assert (
        sum(similarity < 0.9 for leaks in expected for _, similarity, _ in leaks) > 50
        and [] in expected
    )


def test_repeated_shingle_count_is_capped_at_item_frequency(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "bcd"], size, p=[0.7, 0.3]))
        for size in [*range(1, 21), *range(0, 90, 2)]
    ]
    assert_matches_brute_force(spark, texts[20:], texts[:20])


def test_detects_leaks_in_documents_shorter_than_item(spark):
    items = [generate_text(8000 + size, size) for size in (40, 50)]
    words_40, words_50 = map(str.split, items)
    texts = [
        " ".join(words)
        for words in (
            words_40[1:],
            words_40[:-1],
            words_50[:47],
            words_40[:20],
            words_40[20:],
        )
    ]
    assert list(map(len, assert_matches_brute_force(spark, texts, items))) == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_large_benchmark_is_joined_without_collecting_to_driver(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_with_size_check(df):
        table = original_to_arrow(df)
        assert table.nbytes <= 1000
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_with_size_check)
    monkeypatch.setattr(
        df_class, "toLocalIterator", lambda df: pytest.fail("the benchmark was fetched")
    )
    rng = np.random.default_rng(1)
    texts = [
        " ".join(rng.choice(["a", "bcd"], size, p=[0.7, 0.3]))
        for size in [*range(1, 21), *range(0, 90, 2)]
    ]
    assert_matches_brute_force(spark, texts[20:], texts[:20], index_bytes=1000)


def test_join_and_broadcast_agree_on_null_and_duplicate_ids(spark, benchmark):
    benchmark = benchmark.union(
        create_local_df(
            spark,
            [(None, BENCHMARK_ITEMS[4]), (9, BENCHMARK_ITEMS[23])],
            "item_id long, text string",
        )
    )
    docs = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[9]),
            (1, BENCHMARK_ITEMS[9]),
            (1, BENCHMARK_ITEMS[4]),
            (None, BENCHMARK_ITEMS[23]),
            *edge_case_rows(),
        ],
    )
    joined_df = find_leaks(docs, benchmark, index_bytes=10_000)
    broadcast_df = find_leaks(docs, benchmark)
    assert_keeps_columns(joined_df, docs, "leaks")
    rows = sorted(joined_df.collect(), key=repr)
    assert (
        rows == sorted(broadcast_df.collect(), key=repr)
        and sum(len(row.leaks) for row in rows) == 6
    )


def test_edge_case_rows_are_kept_and_empty_benchmark_removes_nothing(spark, benchmark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[9]), *edge_case_rows()]
    ).withColumnRenamed("head", "leaks")
    decontaminated_df = decontaminate(docs, benchmark)
    assert_keeps_columns(decontaminated_df, docs)
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), edge_case_rows())
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()


def test_flags_corpus_documents_that_quote_benchmark_items(spark, medium_dir):
    items = read_table(spark, medium_dir, "benchmark").collect()
    rows = (
        benchmark_leaks(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    quoted = {
        (row.doc_id, item_id)
        for row in rows
        for item_id, text in items
        if text.lower() in row.text.lower()
    }
    flagged = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert quoted and quoted <= flagged and len(flagged) <= 1.1 * len(quoted)
