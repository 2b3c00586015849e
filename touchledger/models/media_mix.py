"""Media mix model that regresses daily revenue on the spend of all channels, without user-level tracking.

Revenue is a baseline (level, trend and weekday) plus, for each channel, its ROAS times its *effective spend*: spend
after adstock (carry-over) and saturation, rescaled to its original total. A few months of data cannot identify
dozens of separate effects, so the ROAS coefficients share a wide normal prior. Estimates for small channels shrink
towards the pooled ROAS, and their intervals reflect that uncertainty.

Channels enter the fit only through summary statistics with at most one column per day, so it scales to any number
of channels. Each candidate shape (a pair of carry-over and saturation parameters) is scored by cross-validation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, product
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.frames import create_local_df, union_all
from touchledger.functions.numeric import round_float_noise, sum_columns
from touchledger.scratch import materialize
from touchledger.session import get_parallelism, configure_worker_pythonpath

MIN_DAYS = 21
CARRY_OVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
# Adstock at which a channel reaches half its maximum effect, in multiples of its mean adstock.
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
SHAPES = list(product(CARRY_OVERS, HALF_SATURATIONS))

RESULT_DDL = (
    "channel_name STRING, cost DOUBLE, revenue DOUBLE, roas DOUBLE, roas_low DOUBLE, roas_high DOUBLE, "
    "marginal_roas DOUBLE, carry_over DOUBLE, half_saturation DOUBLE, holdout_error DOUBLE, baseline_error DOUBLE"
)

_SUMMARY_DDL = "shape INT, factor ARRAY<DOUBLE>, total ARRAY<DOUBLE>"
_STRETCHES = 5
_TINY = 1e-100
_NOISE_SHARES = np.geomspace(1e-8, 2, 120)
_Z_95 = NormalDist().inv_cdf(0.975)


def fit_media_mix(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Fit the model and return the attributed revenue, average ROAS and marginal ROAS of each paid channel.

    ``spend`` has ``channel_name``, ``day`` and ``cost``; ``revenue`` has ``day`` and ``revenue``. Every day in either
    input is used. ROAS is clipped at 0, and its interval is conditional on the selected shape. ``holdout_error`` is
    the absolute error on the held-out days as a fraction of their revenue. Unless it is below ``baseline_error``,
    the error of a model without spend, the data says little about any channel.
    """
    spark = spend.sparkSession
    spend = materialize(spend)
    configure_worker_pythonpath(spark)
    channels = materialize(_aggregate_channel_spend(spend))
    [(total_cost,)] = channels.agg(F.sum("cost")).collect()
    if total_cost is None:
        return create_local_df(spark, [], RESULT_DDL)
    daily_revenue = (
        union_all([spend.select("day"), revenue])
        .groupBy("day")
        .agg(*sum_columns("revenue"))
    )
    sales = DailySales(
        *map(np.array, zip(*sorted(daily_revenue.collect()))), total_cost
    )
    if len(sales.days) < MIN_DAYS:
        raise ValueError(
            f"a media mix takes at least {MIN_DAYS} days of data, not {len(sales.days)}"
        )

    partitioned = channels.repartition(get_parallelism(spark), "channel_name")
    summaries = partitioned.mapInPandas(
        partial(_compute_partition_stats, sales), _SUMMARY_DDL
    ).repartitionById(len(SHAPES), "shape")
    scored_shapes = summaries.mapInPandas(
        partial(_try_shape, sales), f"error DOUBLE, {_SUMMARY_DDL}"
    )
    error, shape, factor, total = scored_shapes.orderBy("error", "shape").first()
    best_stats = SpendStats(
        sales, shape, np.reshape(factor, (len(total), -1)), np.array(total)
    )
    return channels.mapInPandas(partial(best_stats.estimates, error), RESULT_DDL)


def fit_media_mix_by_market(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Fit the ``fit_media_mix`` model per ``market_id``, in a task that receives only that market's daily totals.

    Only days with a revenue row are used, but spend on the days between them still carries over. Channels in a
    market with fewer than ``MIN_DAYS`` such days are returned with their cost and null estimates.
    """
    configure_worker_pythonpath(spend.sparkSession)
    columns = ["market_id", *StructType.fromDDL(RESULT_DDL).names]

    def fit_market(
        key: tuple[int], channels: pd.DataFrame, daily_revenue: pd.DataFrame
    ) -> pd.DataFrame:
        if channels.empty or len(daily_revenue) < MIN_DAYS:
            return channels.reindex(columns=columns)
        daily_revenue = daily_revenue.sort_values("day")
        sales = DailySales(
            daily_revenue["day"].to_numpy(),
            daily_revenue["revenue"].to_numpy(),
            channels["cost"].sum(),
        )
        stats_by_shape = [
            SpendStats.of(sales, shape, [channels]) for shape in range(len(SHAPES))
        ]
        error, shape = min(
            (sales.holdout_error(stats.effects), stats.shape)
            for stats in stats_by_shape
        )
        [estimates] = stats_by_shape[shape].estimates(error, [channels])
        return estimates.set_axis(columns[1:], axis=1).assign(market_id=key[0])

    markets = (
        _aggregate_channel_spend(spend, "market_id")
        .groupBy("market_id")
        .cogroup(revenue.groupBy("market_id"))
    )
    return markets.applyInPandas(fit_market, f"market_id BIGINT, {RESULT_DDL}")


def _aggregate_channel_spend(spend: DataFrame, *keys: str) -> DataFrame:
    """Return each paid channel's total ``cost`` and its ``days`` and ``amounts`` arrays, bounded by the date range."""
    channels = spend.groupBy(*keys, "channel_name").agg(
        F.collect_list(F.struct("day", "cost")).alias("series"), *sum_columns("cost")
    )
    series_columns = {"days": F.col("series.day"), "amounts": F.col("series.cost")}
    return (
        channels.where(round_float_noise("cost") > 0)
        .withColumns(series_columns)
        .drop("series")
    )


@dataclass(frozen=True)
class DailySales:
    """Daily ``revenue`` over sorted epoch ``days``, with the ``total_cost`` of all channels."""

    days: np.ndarray
    revenue: np.ndarray
    total_cost: float

    @property
    def prior_variance(self) -> float:
        """Prior variance of the pooled ROAS and of each channel's deviation from it.

        The prior is wide enough for spend to explain all revenue.
        """
        return (np.abs(self.revenue).sum() / self.total_cost) ** 2

    def baseline(self) -> np.ndarray:
        return np.column_stack([np.eye(7)[self.days % 7], self.days - self.days.mean()])

    def pressure(self, channels: pd.DataFrame, shape: int) -> np.ndarray:
        """Return saturated adstock by day and channel, as a fraction (0 to 1) of the channel's maximum effect."""
        carry_over, half_saturation = SHAPES[shape]
        adstock = np.zeros((len(self.days), len(channels)))
        for column, (days, amounts) in enumerate(
            zip(channels["days"], channels["amounts"])
        ):
            # Assign spend to the first observed day on or after it, and drop spend after the last observed day.
            in_range = days <= self.days[-1]
            rows = np.searchsorted(self.days, days[in_range])
            decayed_spend = np.maximum(amounts[in_range], 0) * carry_over ** (
                self.days[rows] - days[in_range]
            )
            adstock[:, column] = np.bincount(rows, decayed_spend, len(self.days))
        for row, gap in enumerate(np.diff(self.days), start=1):
            adstock[row] += carry_over**gap * adstock[row - 1]
        return adstock / np.maximum(
            adstock + half_saturation * adstock.mean(axis=0), _TINY
        )

    def precision(
        self, effects: np.ndarray, train_mask: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the inverse covariance of training revenue with the baseline projected out.

        The noise variance is chosen by maximum likelihood. The covariance due to spend is ``effects @ effects.T``.
        """
        baseline = self.baseline()[train_mask]
        baseline_pinv = np.linalg.pinv(baseline)

        def remove_baseline(values: np.ndarray) -> np.ndarray:
            return values - baseline @ (baseline_pinv @ values)

        dof = len(baseline) - np.linalg.matrix_rank(baseline)
        revenue = remove_baseline(self.revenue[train_mask])
        basis, singular_values, _ = np.linalg.svd(
            remove_baseline(effects[train_mask]), full_matrices=False
        )
        basis, variances = remove_baseline(basis[:, :dof]), singular_values[:dof] ** 2
        noise_vars = _NOISE_SHARES * max(revenue @ revenue / dof, 1e-6)
        explained = variances / (variances + noise_vars[:, None])
        mahalanobis_sq = (
            revenue @ revenue - explained @ (revenue @ basis) ** 2
        ) / noise_vars
        best = np.argmin(
            mahalanobis_sq
            + dof * np.log(noise_vars)
            + np.log1p(variances / noise_vars[:, None]).sum(axis=1)
        )
        return (
            lambda x: (remove_baseline(x) - (basis * explained[best]) @ (basis.T @ x))
            / noise_vars[best]
        )

    def holdout_error(self, effects: np.ndarray) -> float:
        """Return the cross-validated absolute error as a fraction of total absolute revenue.

        Carry-over correlates adjacent days, so each fold holds out a contiguous block rather than individual days.
        """
        baseline = self.baseline()
        fold_ids = np.arange(len(self.days)) * _STRETCHES // len(self.days)
        error = 0.0
        for train in (fold_ids != fold for fold in range(_STRETCHES)):
            residuals = self.revenue - effects @ (
                self.precision(effects, train)(self.revenue[train]) @ effects[train]
            )
            error += np.abs(
                residuals
                - baseline @ np.linalg.lstsq(baseline[train], residuals[train])[0]
            )[~train].sum()
        return round(float(error / (np.abs(self.revenue).sum() or 1.0)), 9)


@dataclass(frozen=True)
class SpendStats:
    """Summary statistics of effective spend for one shape.

    ``total`` is the daily sum over channels, and ``factor @ factor.T`` is the sum of the channels' outer products.
    """

    sales: DailySales
    shape: int
    factor: np.ndarray
    total: np.ndarray

    @classmethod
    def of(
        cls, sales: DailySales, shape: int, batches: Iterable[pd.DataFrame]
    ) -> SpendStats:
        empty = cls(
            sales, shape, np.zeros((len(sales.days), 0)), np.zeros(len(sales.days))
        )
        return reduce(cls.with_channels, batches, empty)

    def with_channels(self, channels: pd.DataFrame) -> SpendStats:
        effective_spend = _effective_spend(
            channels, self.sales.pressure(channels, self.shape)
        )
        return self.with_summary(effective_spend, effective_spend.sum(axis=1))

    def with_summary(self, factor: np.ndarray, total: np.ndarray) -> SpendStats:
        return SpendStats(
            self.sales,
            self.shape,
            np.linalg.qr(np.hstack([self.factor, factor]).T, "r").T,
            self.total + total,
        )

    @property
    def effects(self) -> np.ndarray:
        return np.sqrt(self.sales.prior_variance) * np.column_stack(
            [self.factor, self.total]
        )

    def estimates(
        self, error: float, batches: Iterable[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        sales = self.sales
        apply_precision = sales.precision(self.effects, np.ones(len(sales.days), bool))
        fit_summary = (
            *SHAPES[self.shape],
            error,
            sales.holdout_error(np.zeros((len(sales.days), 1))),
        )
        for channels in batches:
            saturation = sales.pressure(channels, self.shape)
            cross_cov = sales.prior_variance * (
                _effective_spend(channels, saturation) + self.total[:, None]
            )
            mean = apply_precision(sales.revenue) @ cross_cov
            variance = 2 * sales.prior_variance - (
                cross_cov * apply_precision(cross_cov)
            ).sum(axis=0)
            roas, low, high = np.maximum(
                mean + np.outer([0, -_Z_95, _Z_95], np.sqrt(np.maximum(variance, 0))), 0
            )
            # Marginal ROAS: incremental revenue per euro if the channel's spend is scaled up slightly on every day.
            marginal = (
                roas
                * (saturation * (1 - saturation)).sum(axis=0)
                / np.maximum(saturation.sum(axis=0), _TINY)
            )
            rows = zip(
                channels["channel_name"],
                channels["cost"],
                roas * channels["cost"],
                roas,
                low,
                high,
                marginal,
            )
            yield pd.DataFrame((*row, *fit_summary) for row in rows)


def _effective_spend(channels: pd.DataFrame, saturation: np.ndarray) -> np.ndarray:
    return saturation * (
        channels["cost"].to_numpy() / np.maximum(saturation.sum(axis=0), _TINY)
    )


def _compute_partition_stats(
    sales: DailySales, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the factor and total of a partition's channels for each shape. Their size is bounded by the date range."""
    stats_by_shape = [SpendStats.of(sales, shape, []) for shape in range(len(SHAPES))]
    for channels in batches:
        stats_by_shape = [stats.with_channels(channels) for stats in stats_by_shape]
    if stats_by_shape[0].factor.size:
        yield pd.DataFrame(
            (stats.shape, stats.factor.ravel(), stats.total) for stats in stats_by_shape
        )


def _try_shape(
    sales: DailySales, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    first_batch = next(batches)
    stats = SpendStats.of(sales, int(first_batch["shape"][0]), [])
    for summaries in chain([first_batch], batches):
        for factor, total in zip(summaries["factor"], summaries["total"]):
            stats = stats.with_summary(factor.reshape(len(total), -1), total)
    yield pd.DataFrame(
        [
            (
                sales.holdout_error(stats.effects),
                stats.shape,
                stats.factor.ravel(),
                stats.total,
            )
        ]
    )
