"""Shapley values of channels, where a coalition's value is the conversion rate that its channels achieve."""

from collections.abc import Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.functions.numeric import sum_columns
from touchledger.operators.events import conversion_datetime, session_datetime
from touchledger.session import get_parallelism

# Each task evaluates a block of 2^18 coalitions that differ only in this many players.
PLAYERS_PER_TASK = 18

_VALUES_DDL = "channel_name STRING, users BIGINT, shapley_value DOUBLE"


def count_channel_sets(
    sessions: DataFrame, conversions: DataFrame, players: Sequence[str]
) -> DataFrame:
    """Count ``users`` and ``buyers`` per ``members`` bitmask of the players seen before a user's first order."""
    player = F.array_position(
        F.lit(list(players)).cast("array<string>"), F.col("channel_name")
    ).cast("int")
    touches = sessions.select(
        "user_id", player.alias("player"), session_datetime()
    ).where(F.col("player") > 0)
    first_touches = touches.groupBy("user_id", "player").agg(
        F.min("session_datetime").alias("debut")
    )
    first_orders = conversions.groupBy("user_id").agg(
        F.min(conversion_datetime()).alias("first_order")
    )
    eligible_touches = first_touches.join(first_orders, "user_id", "left").where(
        F.isnull("first_order") | (F.col("debut") < F.col("first_order"))
    )
    users = eligible_touches.groupBy("user_id").agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.col("player") - 1)
        ).alias("members"),
        F.bool_or(F.isnotnull("first_order")).alias("bought"),
    )
    return users.groupBy("members").agg(
        F.count("*").alias("users"), F.count_if("bought").alias("buyers")
    )


def compute_shapley_values(
    sessions: DataFrame, conversions: DataFrame, players: Sequence[str]
) -> DataFrame:
    """Return ``channel_name``, ``users`` and the exact ``shapley_value`` for each player.

    A coalition's value is the conversion rate of the users who saw no player outside it. It contributes positively to
    each member and negatively to each non-member, so the 2^players coalitions can be evaluated in independent blocks.
    """
    n = len(players)
    low_bits = min(n, PLAYERS_PER_TASK)
    # Shapley weights by coalition size: the probability that a given player joins exactly that coalition.
    weights = np.array([1 / (n * comb(n - 1, k)) for k in range(n)] + [0.0])

    def compute_contributions(key: tuple[int], counts: pd.DataFrame) -> pd.DataFrame:
        block = int(key[0])
        masks = counts["members"].to_numpy()
        totals = np.stack(
            [
                np.bincount(masks % 2**low_bits, counts[name], 2**low_bits)
                for name in ("users", "buyers")
            ]
        )
        for player in range(low_bits):
            halves = totals.reshape(-1, 2, 2**player)
            halves[:, 1] += halves[:, 0]
        coalitions = (block << low_bits) + np.arange(2**low_bits)
        conversion_rates = totals[1] / np.maximum(totals[0], 1)
        sizes = np.bitwise_count(coalitions).astype(int)
        gain = conversion_rates * weights[sizes - 1]
        loss = conversion_rates * weights[sizes]
        block_users = counts["users"].to_numpy() * (masks >> low_bits == block)
        return pd.DataFrame(
            (
                channel,
                block_users @ (masks >> player & 1),
                np.where(coalitions >> player & 1, gain, -loss).sum(),
            )
            for player, channel in enumerate(players)
        )

    # Replicate each channel set to every block whose high bits are a superset of its own.
    counts = count_channel_sets(sessions, conversions, players).withColumn(
        "block", F.shiftright("members", low_bits)
    )
    for bit in range(n - low_bits):
        target_blocks = F.array_distinct(
            F.array("block", F.col("block").bitwiseOR(1 << bit))
        )
        counts = counts.withColumn("block", F.explode(target_blocks))
    blocks = counts.repartition(
        min(2 ** (n - low_bits), get_parallelism(sessions.sparkSession)), "block"
    ).groupBy("block")
    zero_rows = create_local_df(
        sessions.sparkSession, [(channel, 0, 0.0) for channel in players], _VALUES_DDL
    )
    contributions = blocks.applyInPandas(compute_contributions, _VALUES_DDL).union(
        zero_rows
    )
    return contributions.groupBy("channel_name").agg(
        *sum_columns("users", "shapley_value")
    )
