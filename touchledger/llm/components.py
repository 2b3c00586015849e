"""Distributed connected components using iterative star contraction.

In each round, every task contracts a bounded number of edges into stars. A node that belongs to several stars adds
edges between their centres, and only those edges pass to the next round. Centres are chosen by a hash salted per
round, so even a long chain shrinks by a steady fraction each round. No step collects an entire component or all
edges of a node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import rebatch, configure_workers
from touchledger.llm.words import mix
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the integer columns ``a`` and ``b`` to its ``component``, identified by a representative node."""
    configure_workers(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b"))
    labels_by_round: list[DataFrame] = []
    while num_edges := edges_df.count():
        contract = partial(
            _contract_to_stars, size=links_per_task, salt=len(labels_by_round)
        )
        stars_df = edges_df.coalesce(-(-num_edges // links_per_task)).mapInArrow(
            contract, "node long, centre long"
        )
        # A node has at most one centre per batch of edges, which bounds the collected set.
        centres_df = materialize(
            stars_df.groupBy("node").agg(F.collect_set("centre").alias("centres"))
        )
        labels_by_round.append(
            centres_df.select("node", F.array_min("centres").alias("component"))
        )
        edges_df = centres_df.select(
            F.array_min("centres").alias("a"), F.explode("centres").alias("b")
        ).filter("a != b")

    labels_df = (
        labels_by_round.pop() if labels_by_round else edges_df.toDF("node", "component")
    )
    for round_df in reversed(labels_by_round):
        joined_df = lookup(
            round_df,
            labels_df.toDF("component", "final"),
            "component",
            "left",
            spread_by="node",
        )
        labels_df = materialize(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return labels_df


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each index pair in place (union-find). ``roots`` maps each index to its set's smallest member."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], size: int, salt: int
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, size):
        endpoints = np.concatenate([edges["a"], edges["b"]], dtype=np.int64)
        _, first_indices, inverse = np.unique(
            mix(mix(endpoints.view(np.uint64)) + salt),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        union_sets(roots, *np.split(inverse, 2))
        yield pa.record_batch({"node": nodes, "centre": nodes[roots]})
