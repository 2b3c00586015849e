"""Skew-tolerant window aggregates over ordered groups of any size.

A Spark window sorts an entire group in one task. Regular groups use such a window, while the rows of hot keys are
range-partitioned into slices: each slice is windowed independently and then merged with the partial aggregates of
the group's other slices. This gives the same result for sums, minima and maxima, which are enough to express row
numbers, totals, running totals and the nearest preceding or following row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.functions.numeric import coalesce_zero
from touchledger.operators.skew import HotKeys
from touchledger.scratch import materialize
from touchledger.session import get_hot_key_row_threshold, get_parallelism
from touchledger.slices import RANGE_BUCKET_COLUMN, assign_range_buckets

_GLOBAL_KEY = "_all"
_SLICES_PER_HOT_KEY = 8
_MAX_SLICES_PER_TASK = 32

Aggregate = Callable[[Column | str], Column]

_MERGE_FUNCTIONS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda local, carry: local + carry,
    F.min: F.least,
    F.max: F.greatest,
}


class Span(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    ALL = auto()
    BEFORE = auto()
    SO_FAR = auto()
    AFTER = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row; reversing the sort order makes it linear.
        spec = Window.partitionBy(*keys).orderBy(
            *(map(F.desc, order) if self is Span.AFTER else order)
        )
        frame_end = {
            Span.ALL: Window.unboundedFollowing,
            Span.SO_FAR: Window.currentRow,
        }.get(self, -1)
        return spec.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class Fold:
    """``F.sum``, ``F.min`` or ``F.max`` over a window frame. An empty frame gives 0 for sum and null for min or max."""

    aggregate: Aggregate
    value: Column | str
    span: Span = Span.ALL

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        result = self.aggregate(self.value).over(self.span.window(keys, order))
        return coalesce_zero(result) if self.aggregate is F.sum else result


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be non-null string or integer columns.

    ``whole`` holds the groups that fit in one task and ``sliced`` the rest, if any. The first ``fold`` that needs
    sorted slices repartitions them and sets ``dealt_out``. Slices are sorted by ``position`` if it is materialized.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    dealt_out: bool = False
    position: str | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group ``df``. Unless ``hot`` is given, sample it to detect hot values of the first key."""
        hot = HotKeys.of(df, keys[0]) if hot is None else hot
        return cls.from_parts(
            hot.others(df), hot.only(df) if hot else None, keys, order
        )

    @classmethod
    def from_parts(
        cls,
        regular_df: DataFrame,
        hot_df: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> OrderedGroups:
        """Group rows that the caller has already split into regular and hot keys."""
        if hot_df is None:
            return cls(keys, order, regular_df)
        materialized = materialize(hot_df)
        count = materialized.count()
        return cls(
            keys,
            order,
            regular_df,
            _split_into_slices(materialized, count, [*keys, *order]) if count else None,
        )

    @classmethod
    def single(cls, df: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Treat all rows as one group, for global ranks and running totals."""
        materialized = materialize(df.withColumn(_GLOBAL_KEY, F.lit(0)))
        count = materialized.count()
        if count <= get_hot_key_row_threshold(df.sparkSession):
            return cls([_GLOBAL_KEY], order, materialized)
        return cls(
            [_GLOBAL_KEY],
            order,
            materialized.limit(0),
            _split_into_slices(materialized, count, order),
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns using row-wise expressions."""
        return self.transform(lambda df: df.withColumns(columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation that preserves existing columns, such as a filter or a lookup."""
        return replace(
            self,
            whole=func(self.whole),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def fold(self, **aggregates: Fold) -> OrderedGroups:
        """Add one column per window aggregate. Aggregates in the same call share one pass over the hot rows."""
        # Group totals need no ordering, but use it alongside running aggregates to share one window operator.
        order = (
            self.order
            if any(agg.span is not Span.ALL for agg in aggregates.values())
            else ()
        )
        whole = self.whole.withColumns(
            {name: agg.over(self.keys, order) for name, agg in aggregates.items()}
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        sliced = self.sliced
        if order and not self.dealt_out:
            # One key's rows compress so well that AQE would coalesce hash-partitioned slices back into one task.
            sliced = sliced.repartitionById(
                get_parallelism(sliced.sparkSession), RANGE_BUCKET_COLUMN
            )
        aggregated = self._fold_slices(sliced, aggregates)
        return replace(
            self,
            whole=whole,
            sliced=aggregated,
            dealt_out=self.dealt_out or bool(order),
        )

    def numbered(self, position: str, size: str) -> OrderedGroups:
        """Add each row's 1-based position in its group, and the group size."""
        return self.fold(
            **{
                position: Fold(F.sum, F.lit(1), Span.SO_FAR),
                size: Fold(F.sum, F.lit(1)),
            }
        )

    def stored(self, position: str | None = None) -> OrderedGroups:
        """Materialize the hot rows so that later ``fold`` calls do not re-sort them to recompute earlier aggregates.

        Given the ``position`` column of numbered rows, those calls avoid shuffling and comparing the ``order`` columns.
        """
        if self.sliced is None:
            return self
        return replace(
            self, sliced=materialize(self.sliced), dealt_out=False, position=position
        )

    def rows(self) -> DataFrame:
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(RANGE_BUCKET_COLUMN))
        )
        return df.drop(_GLOBAL_KEY)

    def _fold_slices(self, sliced: DataFrame, aggregates: dict[str, Fold]) -> DataFrame:
        slice_keys = [RANGE_BUCKET_COLUMN, *self.keys]
        order = [self.position] if self.position else self.order
        partial_aggs, carry_columns, results = [], {}, {}
        for name, agg in aggregates.items():
            carry = f"_carried_{name}"
            carry_frame = Span.BEFORE if agg.span is Span.SO_FAR else agg.span
            partial_aggs.append(agg.aggregate(agg.value).alias(carry))
            carry_columns[carry] = Fold(agg.aggregate, carry, carry_frame).over(
                self.keys, [RANGE_BUCKET_COLUMN]
            )
            if agg.span is Span.ALL:
                results[name] = F.col(carry)
            else:
                results[name] = _MERGE_FUNCTIONS[agg.aggregate](
                    agg.over(slice_keys, order), F.col(carry)
                )
        # Materialize to truncate the lineage; otherwise each later fold would include this plan twice.
        carry_df = materialize(
            self.sliced.groupBy(slice_keys)
            .agg(*partial_aggs)
            .withColumns(carry_columns)
        )
        return (
            sliced.join(carry_df, slice_keys).withColumns(results).drop(*carry_columns)
        )


def _split_into_slices(
    df: DataFrame, row_count: int, order: Sequence[str]
) -> DataFrame:
    """Split the rows so that every task gets the same number of slices, each far smaller than a hot key."""
    num_tasks = get_parallelism(df.sparkSession)
    slices_per_task = math.ceil(
        row_count
        * _SLICES_PER_HOT_KEY
        / (get_hot_key_row_threshold(df.sparkSession) * num_tasks)
    )
    return assign_range_buckets(
        df, row_count, order, num_tasks * min(slices_per_task, _MAX_SLICES_PER_TASK)
    )
