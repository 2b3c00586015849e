"""Tests for source mixing: Poisson resampling and the global shuffle."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import assert_keeps_columns, documents, edge_case_rows
from tests.support import assert_rows_equal
from touchledger.llm.mixing import (
    COPIES_PER_RUN,
    mix_sources,
    poisson_quantiles,
    compute_sampling_rates,
)

SOURCES = ["big"] * 3600 + ["small"] * 400 + [None] * 100
ROWS = [(doc_id, "nine byte", "en", source) for doc_id, source in enumerate(SOURCES)]


@pytest.mark.parametrize("mean", [0.01, 1, 7.5, 2000])
def test_poisson_quantiles_invert_cdf(mean):
    draws = np.linspace(0.0005, 0.9995, 1000)
    pmf = [
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(3000)
    ]
    assert (
        poisson_quantiles(draws, mean).tolist()
        == np.searchsorted(np.cumsum(pmf), draws, "right").tolist()
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    assert_rows_equal(
        compute_sampling_rates(documents(spark, ROWS)),
        [
            ("big", 36_000, 6 / 9, 41 / 54),
            ("small", 4000, 2 / 9, 41 / 18),
            (None, 1000, 1 / 9, 41 / 9),
        ],
    )


def test_mix_meets_targets_and_order_is_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    rates = compute_sampling_rates(docs, {"big": 1, None: 3, "absent": 9}, epochs=2)
    mixed_rows = (
        mix_sources(docs, rates)
        .select("doc_id", "source", "copy", "shuffle_key")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"big": 2050, None: 6150}, rel=0.07
    )
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy) for row in mixed_rows} == {
        (doc_id, copy) for doc_id in counts for copy in range(counts[doc_id])
    }
    assert np.var([counts[doc_id] for doc_id in range(3600)]) == pytest.approx(
        2050 / 3600, rel=0.15
    )

    def get_shuffled_ids(seed: int) -> list[int]:
        return [
            row.doc_id
            for row in mix_sources(
                documents(spark, ROWS[::-1], 7), rates, seed
            ).collect()
        ]

    assert (
        get_shuffled_ids(0) == [row.doc_id for row in mixed_rows] != get_shuffled_ids(1)
    )


def test_single_document_can_be_heavily_upsampled(spark):
    docs = documents(spark, [*ROWS, (-1, "nine byte", "en", "lone")])
    copies = sorted(
        row.copy
        for row in mix_sources(docs, compute_sampling_rates(docs, {"lone": 1}))
        .select("copy")
        .collect()
    )
    assert copies == list(range(len(copies))) and 3 * COPIES_PER_RUN < len(
        copies
    ) == pytest.approx(4101, rel=0.06)


def test_mix_handles_edge_case_rows_and_weights(spark):
    docs = documents(spark, edge_case_rows())
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=12))
    assert_keeps_columns(mixed_df, docs, "copy", "shuffle_key")
    assert_rows_equal(
        mixed_df.select("doc_id", "text").distinct(), set(edge_case_rows())
    )
    assert mix_sources(docs, compute_sampling_rates(docs, {})).isEmpty()
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"big": -1})
