"""Removal effects in a first-order Markov chain of channels.

Removing a channel loses exactly the converting walks that pass through it. Their probability is the channel's
hitting probability times the probability of converting from it. All three follow from the fundamental matrix (the
expected number of visits between states), so a single matrix inversion covers every channel.

Channel labels are free text, so the number of states is unbounded and most are rare. Spark eliminates the rare
states by summing the walks among them with sparse joins, which yields direct transitions between the most frequent
states (the hubs). Only this bounded hub matrix is inverted; rare-state statistics are derived from it exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.functions.numeric import coalesce_zero, sum_or_zero, sum_columns
from touchledger.operators.transitions import (
    CHANNEL_PREFIX,
    CONVERSION,
    START,
    with_probability,
)
from touchledger.scratch import materialize

# At this size, the dense hub matrix takes 32 MB.
HUB_CHANNELS = 2_000

_NEGLIGIBLE = 1e-9
_UNFINISHED_WALKS = 1e-13
_ENDS = ["from_state", "to_state"]
_FIGURES_DDL = "from_start DOUBLE, from_itself DOUBLE, converts DOUBLE"


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute ``removal_effect`` and attributed ``orders`` per ``channel_name`` from ``count_transitions`` output."""
    steps = materialize(with_probability(transitions))
    conversion_count = F.when(F.col("to_state") == CONVERSION, F.col("transitions"))
    [(orders,)] = steps.agg(sum_or_zero(conversion_count)).collect()
    state_stats = _compute_state_stats(steps)

    base_conversion_rate = (
        state_stats.where(F.col("state") == START).agg(F.max("converts")).scalar()
    )
    effect = F.try_divide(
        F.col("from_start") / F.col("from_itself") * F.col("converts"),
        base_conversion_rate,
    )
    channels = state_stats.where(F.col("state").startswith(CHANNEL_PREFIX)).select(
        F.substr("state", F.lit(len(CHANNEL_PREFIX) + 1)).alias("channel_name"),
        F.when(effect > _NEGLIGIBLE, effect).otherwise(0.0).alias("removal_effect"),
    )
    total_effect = channels.agg(F.sum("removal_effect")).scalar()
    return channels.withColumn(
        "orders",
        coalesce_zero(F.try_divide(F.col("removal_effect") * orders, total_effect)),
    )


def _compute_state_stats(steps: DataFrame) -> DataFrame:
    """Compute the expected visits to each ``state`` from the start and from itself, and its conversion probability."""
    spark = steps.sparkSession
    is_to_channel = F.col("to_state").startswith(CHANNEL_PREFIX)
    traffic = (
        steps.where(is_to_channel).groupBy("to_state").agg(*sum_columns("transitions"))
    )
    top_states = [
        row.to_state
        for row in traffic.orderBy(F.desc("transitions"), "to_state").take(
            HUB_CHANNELS + 1
        )
    ]
    hubs = [START, CONVERSION, *top_states[:HUB_CHANNELS]]
    edges = steps.where(is_to_channel | (F.col("to_state") == CONVERSION))
    for endpoint in ("from", "to"):
        hub_indices = create_local_df(
            spark, enumerate(hubs), f"{endpoint}_hub INT, {endpoint}_state STRING"
        )
        edges = edges.join(F.broadcast(hub_indices), f"{endpoint}_state", "left")

    def select_edges(source: str, target: str) -> DataFrame:
        """Select edges by endpoint type: ``"hub"`` (identified by index) or ``"state"`` (rare, identified by name)."""
        condition = (F.isnotnull("from_hub") == (source == "hub")) & (
            F.isnotnull("to_hub") == (target == "hub")
        )
        return (
            edges.where(condition)
            .select(f"from_{source}", f"to_{target}", "probability")
            .toDF(*_ENDS, "probability")
        )

    if len(top_states) <= HUB_CHANNELS:
        return _compute_hub_state_stats(
            spark,
            hubs,
            _compute_fundamental_matrix(select_edges("hub", "hub"), len(hubs)),
        )
    rare_states = edges.where(F.isnull("to_hub")).select("to_state").distinct()
    walks = _sum_walk_probabilities(rare_states, select_edges("state", "state"))
    hub_to_rare = materialize(_multiply_matrices(select_edges("hub", "state"), walks))
    indirect_edges = _multiply_matrices(hub_to_rare, select_edges("state", "hub"))
    visits = _compute_fundamental_matrix(
        select_edges("hub", "hub").union(indirect_edges), len(hubs)
    )
    rare_to_hub = _multiply_matrices(walks, select_edges("state", "hub"))
    return materialize(
        _compute_hub_state_stats(spark, hubs, visits).union(
            _compute_rare_state_stats(walks, hub_to_rare, rare_to_hub, visits)
        )
    )


def _compute_fundamental_matrix(steps: DataFrame, hubs: int) -> np.ndarray:
    sources, targets, probabilities = (
        column.to_numpy() for column in steps.toArrow().columns
    )
    matrix = np.eye(hubs)
    np.subtract.at(matrix, (sources, targets), probabilities)
    return np.linalg.inv(matrix)


def _compute_hub_state_stats(
    spark: SparkSession, hubs: list[str], visits: np.ndarray
) -> DataFrame:
    return create_local_df(
        spark,
        zip(hubs, visits[0], visits.diagonal(), visits[:, 1]),
        f"state STRING, {_FIGURES_DDL}",
    )


def _compute_rare_state_stats(
    walks: DataFrame, hub_to_rare: DataFrame, rare_to_hub: DataFrame, visits: np.ndarray
) -> DataFrame:
    """Derive rare-state statistics from the fundamental matrix of the hubs.

    Each walk through a rare state is split at the preceding and following hubs, so a state's group has at most one
    inbound and one outbound row per hub.
    """

    def compute_stats(key: tuple[str], edges: pd.DataFrame) -> pd.DataFrame:
        inbound, outbound, self_loop = (
            edges[edges["kind"] == kind] for kind in ("into", "out of", "loop")
        )
        sources = inbound["hub"].to_numpy()
        targets = outbound["hub"].to_numpy()
        in_probs = inbound["probability"].to_numpy()
        out_probs = outbound["probability"].to_numpy()
        self_visits = (
            self_loop["probability"].sum()
            + out_probs @ visits[np.ix_(targets, sources)] @ in_probs
        )
        return pd.DataFrame(
            [
                (
                    *key,
                    visits[0, sources] @ in_probs,
                    self_visits,
                    out_probs @ visits[targets, 1],
                )
            ]
        )

    edges = (
        hub_to_rare.selectExpr(
            "to_state AS state", "from_state AS hub", "probability", "'into' AS kind"
        )
        .union(rare_to_hub.withColumn("kind", F.lit("out of")))
        .union(
            walks.where("from_state = to_state").selectExpr(
                "from_state", "0", "probability", "'loop'"
            )
        )
    )
    return edges.groupBy("state").applyInPandas(
        compute_stats, f"state STRING, {_FIGURES_DDL}"
    )


def _sum_walk_probabilities(states: DataFrame, steps: DataFrame) -> DataFrame:
    """Sum walk probabilities over all lengths, including 0. Repeated squaring doubles the maximum length each pass."""
    walks = materialize(states.select("*", "*", F.lit(1.0)).toDF(*_ENDS, "probability"))
    matrix_power = materialize(steps)
    while matrix_power.agg(sum_or_zero("probability")).first()[0] > _UNFINISHED_WALKS:
        walks = materialize(
            walks.union(_multiply_matrices(walks, matrix_power))
            .groupBy(_ENDS)
            .agg(*sum_columns("probability"))
        )
        matrix_power = materialize(_multiply_matrices(matrix_power, matrix_power))
    return walks


def _multiply_matrices(first: DataFrame, second: DataFrame) -> DataFrame:
    joined = first.toDF("from_state", "via", "first").join(
        second.toDF("via", "to_state", "second"), "via"
    )
    return joined.groupBy(_ENDS).agg(
        F.sum(F.col("first") * F.col("second")).alias("probability")
    )
