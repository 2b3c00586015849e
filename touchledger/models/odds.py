"""Additive log-odds model of a binary outcome over categorical features.

The model starts from the base rate. Each layer then adjusts its levels towards their observed rates, with shrinkage
based on sample size, so rare and unseen levels fall back on the previous layers. Fitting is deterministic, takes
one aggregation of the input rows, and produces a plain table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.functions.numeric import coalesce_zero, round_float_noise, sum_columns
from touchledger.scratch import materialize
from touchledger.sources.schemas import TableSpec

MAX_BROADCAST_LEVELS = 10_000

_OVERALL = "overall"
# Keeps every probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


def _logit(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
        )
    )


@dataclass(frozen=True)
class OddsModel:
    """Layered log-odds model with smoothed categorical effects.

    ``layers`` maps each layer to the non-null columns that define its levels; only the last may be free text.
    A level with ``prior_trials`` rows gives equal weight to the previous layers' prediction and its observed rate.
    """

    name: str
    layers: Mapping[str, Sequence[str]]
    prior_trials: float

    @property
    def spec(self) -> TableSpec:
        """Spec of the table that stores this model's fitted effects for any number of conversion types."""
        columns = {
            "conv_type_id": "STRING",
            "layer": "STRING",
            "level": "STRING",
            "trials": "BIGINT",
            "effect": "DOUBLE",
        }
        return TableSpec(self.name, columns, key=("conv_type_id", "layer", "level"))

    def fit(self, df: DataFrame, outcome: Column) -> DataFrame:
        """Fit the model and return the number of ``trials`` and log-odds ``effect`` per ``layer`` and ``level``."""
        levels = [self._level(layer).alias(layer) for layer in self.layers]
        stats = materialize(
            df.groupBy(levels).agg(
                F.count("*").alias("trials"), F.count_if(outcome).alias("hits")
            )
        )
        [(total_trials, total_successes)] = stats.agg(
            *sum_columns("trials", "hits")
        ).collect()
        intercept = math.log(
            (total_successes + 1) / (total_trials - total_successes + 1)
        )

        stats = stats.withColumn("log_odds", F.lit(intercept))
        for layer in self.layers:
            window = Window.partitionBy(layer)
            trials = F.sum("trials").over(window)
            prior_rate = (
                F.sum(F.col("trials") * _sigmoid(F.col("log_odds"))).over(window)
                / trials
            )
            smoothed_rate = (
                F.sum("hits").over(window) + self.prior_trials * prior_rate
            ) / (trials + self.prior_trials)
            stats = stats.withColumn(
                f"{layer}_effect", _logit(smoothed_rate) - _logit(prior_rate)
            )
            stats = stats.withColumn(
                "log_odds", F.col("log_odds") + F.col(f"{layer}_effect")
            )

        effect_structs = [
            F.struct(
                F.lit(layer).alias("layer"),
                F.col(layer).alias("level"),
                F.col(f"{layer}_effect").alias("effect"),
            )
            for layer in self.layers
        ]
        effects = (
            stats.select("trials", F.inline(F.array(effect_structs)))
            .groupBy("layer", "level")
            .agg(
                F.sum("trials").alias("trials"),
                round_float_noise(F.max("effect")).alias("effect"),
            )
        )
        return effects.union(
            create_local_df(
                df.sparkSession,
                [(_OVERALL, "", total_trials, intercept)],
                effects.schema.toDDL(),
            )
        )

    def predict(self, df: DataFrame, effects: DataFrame, output_col: str) -> DataFrame:
        """Add the probability predicted by the fitted ``effects`` to ``df`` as ``output_col``.

        Each layer's most frequent levels are broadcast to avoid shuffling on a low-cardinality key. Any remaining
        levels use a second join, in which already matched rows get a row hash as their join key to avoid skew.
        """
        log_odds = (
            effects.filter(F.col("layer") == _OVERALL).agg(F.max("effect")).scalar()
        )
        scored = df
        level_counts = dict(effects.groupBy("layer").count().collect())
        for layer in self.layers:
            layer_effects = effects.filter(F.col("layer") == layer)
            common_col = f"{layer}_common"
            rare_col = f"{layer}_rare"
            top_levels = layer_effects.orderBy(F.desc("trials"), "level").limit(
                MAX_BROADCAST_LEVELS
            )
            top_levels = F.broadcast(
                top_levels.select("level", F.col("effect").alias(common_col))
            )
            scored = scored.withColumn("level", self._level(layer)).join(
                top_levels, "level", "left"
            )
            effect = common_col
            if level_counts.get(layer, 0) > MAX_BROADCAST_LEVELS:
                join_key = F.when(F.isnull(common_col), F.col("level")).otherwise(
                    F.hex(F.xxhash64(*df.columns))
                )
                all_levels = layer_effects.select(
                    "level", F.col("effect").alias(rare_col)
                )
                scored = scored.withColumn("level", join_key).join(
                    all_levels, "level", "left"
                )
                effect = F.coalesce(common_col, rare_col)
            log_odds += coalesce_zero(effect)
        return scored.select(*df.columns, _sigmoid(log_odds).alias(output_col))

    def _level(self, layer: str) -> Column:
        return F.concat_ws(
            "|", *(F.col(name).cast("string") for name in self.layers[layer])
        )
