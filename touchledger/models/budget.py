"""Optimal allocation of a fixed budget, assuming a channel's revenue grows with the square root of its spend.

At the optimum, marginal return is equal across all channels that are not at a bound. A channel's budget is then
its cost times ``multiplier * roas**2``, clipped to the bounds, with the multiplier chosen to preserve total spend.
"""

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.scratch import materialize

_CANDIDATES_PER_PASS = 512
_PRECISION = 1e-12


def optimize_budgets(channels: DataFrame, max_factor: float) -> DataFrame:
    """Add ``new_cost`` and ``expected_revenue`` to channels with a positive ``cost`` and ``ihc_revenue``."""
    if max_factor < 1:
        raise ValueError(f"max_factor must be at least 1, not {max_factor}")
    channels = materialize(channels)
    factor = _budget_factor(F.lit(_solve_multiplier(channels, max_factor)), max_factor)
    return channels.withColumns(
        {
            "new_cost": F.col("cost") * factor,
            "expected_revenue": F.col("ihc_revenue") * F.sqrt(factor),
        }
    )


def _squared_roas() -> Column:
    return (F.col("ihc_revenue") / F.col("cost")) ** 2


def _budget_factor(multiplier: Column, max_factor: float) -> Column:
    return F.least(
        F.greatest(multiplier * _squared_roas(), F.lit(1 / max_factor)),
        F.lit(max_factor),
    )


def _solve_multiplier(channels: DataFrame, max_factor: float) -> float:
    """Find the multiplier by grid search, narrowing the bracket until no channel reaches a bound inside it.

    Total spend is linear within that bracket, so interpolation gives the exact multiplier.
    """
    [(budget, max_roas_sq, min_roas_sq)] = channels.agg(
        F.sum("cost"), F.max(_squared_roas()), F.min(_squared_roas())
    ).collect()
    if budget is None:
        return 1.0
    low, high = 1 / max_roas_sq, 1 / min_roas_sq
    while high > low * (1 + _PRECISION):
        multiplier = low * F.pow(
            F.lit(high / low), F.col("step") / _CANDIDATES_PER_PASS
        )
        grid = channels.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(_CANDIDATES_PER_PASS)))
        )
        factor = _budget_factor(multiplier, max_factor)
        candidates = sorted(
            grid.groupBy("step", multiplier.alias("level"))
            .agg(
                F.sum(F.col("cost") * factor).alias("total"),
                (
                    F.count_if(factor > 1 / max_factor)
                    + F.count_if(factor >= max_factor)
                ).alias("limits_passed"),
            )
            .collect()
        )
        upper_index = bisect_left(
            candidates, budget, 1, _CANDIDATES_PER_PASS, key=lambda row: row.total
        )
        lower = candidates[upper_index - 1]
        upper = candidates[upper_index]
        low, high = lower.level, upper.level
        if lower.limits_passed == upper.limits_passed:
            return float(np.interp(budget, [lower.total, upper.total], [low, high]))
    return low
