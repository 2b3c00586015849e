"""Test SimHash grouping and connected components against a brute-force pairwise comparison."""

import random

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
from touchledger.llm.components import connected_components
from touchledger.llm.corpus import read_table
from touchledger.llm.queries import near_duplicate_groups
from touchledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    simhash_groups,
    unary_popcounts,
)


@pytest.mark.parametrize(
    "text", ["", " \x0b", "One", "ÉA b", "a b c d", "a b\x1cc \x0c d e", "x y z " * 9]
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) % 2**64 == brute_force.simhash(text)


def test_popcount_manhattan_distance_is_lower_bound_on_hamming_distance():
    pairs = np.random.default_rng(0).integers(2**64, size=(2, 500), dtype=np.uint64)
    left, right = (
        np.unpackbits(pairs.view(np.uint8))
        .reshape(2, 500, 32, 2)
        .sum(axis=3, dtype=int)
    )
    manhattan = np.bitwise_count(unary_popcounts(pairs[0]) ^ unary_popcounts(pairs[1]))
    assert (manhattan == np.abs(left - right).sum(axis=1)).all()
    assert (manhattan <= np.bitwise_count(pairs[0] ^ pairs[1])).all()


@pytest.mark.parametrize(("distance", "block"), [(3, 512), (3, 4), (6, 16), (1, 512)])
def test_grid_join_components_match_brute_force(spark, distance, block):
    rng, fingerprints = random.Random(distance), {0, 2**63, 2**64 - 1}
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    fingerprints |= {rng.getrandbits(14) << 40 for _ in range(60)}
    signed = [value - 2**64 * (value >= 2**63) for value in fingerprints]
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(signed), "fingerprint long"), distance, block
    ).collect()
    expected = brute_force.hamming_groups(dict(zip(signed, signed)), distance)
    assert brute_force.smallest_reachable(signed, edges) == expected


def test_finds_connected_components_with_few_edges_per_task(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-5, node) for node in range(400, 500)]
        + [(600, 600)] * 2
    )
    edges_df = create_local_df(
        spark, random.Random(0).sample(edges, len(edges)), "a long, b long"
    )
    actual = dict(connected_components(edges_df, links_per_task=40).collect())
    expected = brute_force.smallest_reachable(
        [node for edge in edges for node in edge], edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_text(1, 3000)
    duplicates = [
        (7, original),
        (8, original.replace("a", "A")),
        (9, original + " more"),
        (None, original),
    ]
    docs_df = documents(spark, duplicates + edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_keeps_columns(deduplicated_df, docs_df)
    blank_rows = [(1001, ""), (1002, " \t\n"), (None, None)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {duplicates[0], *edge_case_rows()} - set(blank_rows),
    )


def test_salting_preserves_groups_on_skewed_data(spark, eager_splitting):
    original = generate_text(1, 1000)
    rows = [
        (doc_id, f"{original} {generate_text(doc_id, doc_id % 8)}")
        for doc_id in range(100)
    ]
    rows += [(doc_id, generate_text(doc_id, 20)) for doc_id in range(100, 300)]
    groups = brute_force.hamming_groups(
        {doc_id: fingerprint(text) for doc_id, text in rows}, 3
    )
    assert_rows_equal(
        simhash_groups(documents(spark, rows)).select("doc_id", "component_id"),
        groups.items(),
    )


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    groups = brute_force.hamming_groups(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(near_duplicate_groups(spark, small_dir), expected)
