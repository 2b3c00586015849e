"""Tests for Hilbert curve indexing, shard assignment and file pruning."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import assert_keeps_columns, documents, edge_case_rows
from tests.support import assert_rows_equal
from touchledger.llm.sharding import (
    hilbert_index,
    read_shards,
    shard_by_curve,
    prune_shards,
    write_shards,
)


def assert_balanced_shards(rows: list, num_shards: int) -> None:
    counts = Counter({shard: 0 for shard in range(num_shards)})
    counts.update(row.shard for row in rows)
    assert (
        len(counts) == num_shards and max(counts.values()) - min(counts.values()) <= 1
    )
    assignments = sorted((row.shard, row.slot, row.curve_index) for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert [assignment[2] for assignment in assignments] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, output_dir):
    rng = random.Random(0)
    dimensions = ["source", "n_chars"]
    rows = [
        (n, "", "en", f"s{rng.randrange(100):02}", int(rng.lognormvariate(7, 2)))
        for n in range(3001)
    ]
    docs = documents(spark, rows)
    sharded_df = shard_by_curve(docs, 16, dimensions)
    assert_balanced_shards(sharded_df.collect(), 16)
    assert_rows_equal(
        shard_by_curve(documents(spark, rows[::-1], 5), 16, dimensions), sharded_df
    )
    manifest = write_shards(sharded_df, output_dir, dimensions)
    for column, bounds in {
        "source": ("s05", "s15"),
        "n_chars": (20_000, 10**9),
    }.items():
        assert len(prune_shards(manifest, {column: bounds})) <= 7
        expected_df = docs.filter(F.col(column).between(*bounds))
        assert_rows_equal(
            read_shards(spark, output_dir, {column: bounds}).select(docs.columns),
            expected_df,
        )


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = documents(
        spark,
        [*edge_case_rows(), (1, "", "", "\U0001f600", -5), (2, "", "de", "￿", 2**62)],
    )
    docs = docs.withColumn(
        "rate", F.when(F.col("doc_id") > 1002, float("nan")).otherwise(float("inf"))
    )
    sharded_df = shard_by_curve(
        docs.withColumn("shard", F.lit("old")),
        20,
        ["lang", "source", "n_chars", "rate"],
    )
    assert_keeps_columns(sharded_df, docs, "curve_index", "shard", "slot")
    assert_balanced_shards(sharded_df.collect(), 20)
    assert_rows_equal(
        sharded_df.select("doc_id", "text"), docs.select("doc_id", "text")
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    sharded_df = shard_by_curve(
        documents(spark, [(7, "same", "en", "web", 4)] * 4000), 3
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced_shards(rows, 3)
    assert max(Counter(row.task for row in rows).values()) < 1000
