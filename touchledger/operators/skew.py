"""Detect hot keys and salt skewed joins.

A single shared device or bot can account for a third of all sessions, and its orders for a third of all credit.
Adaptive query execution (AQE) splits some skewed joins, but not joins against an aggregate, the nullable side of an
outer join, or joins with small inputs and a huge output. Hot keys are therefore detected by sampling and salted.
Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import (
    estimate_size_bytes,
    create_local_df,
    union_all,
    is_broadcastable,
)
from touchledger.session import (
    get_hot_key_row_threshold,
    get_hot_key_share_threshold,
    get_parallelism,
)

# Caps the number of keys collected and broadcast. Any key beyond the cap accounts for under 1/10,000 of the work
# and is processed without salting.
MAX_HOT_KEYS = 10_000
MAX_PARTS = 16_384

# Salt buckets are hash-partitioned, so the load is balanced only if each task gets many of them.
_PARTS_PER_TASK = 32
_PARTS_PER_HOT_KEY = 32
# Expected sample size for a key at the threshold. Many-to-many joins need more, as the sampled side may be small.
_ROW_SAMPLES = 128
_PAIR_SAMPLES = 8_192
# Skip sampling for inputs below the hot key threshold. Joining two such inputs can still produce a huge output,
# unless one side has only a few rows per key.
_TYPICAL_ROW_BYTES = 24
_MODERATE_FAN_OUT = 32
# A broadcast join keeps a hot key's rows spread across the scan tasks, which can handle this many matches per row.
_NEGLIGIBLE_FAN_OUT = 4


def _estimate_num_parts(spark: SparkSession, num_rows: float) -> int:
    """Estimate the number of salt buckets needed for ``num_rows`` hot key rows."""
    target_buckets = math.ceil(
        num_rows * _PARTS_PER_HOT_KEY / get_hot_key_row_threshold(spark)
    )
    return max(
        1, min(target_buckets, _PARTS_PER_TASK * get_parallelism(spark), MAX_PARTS)
    )


def _is_small(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        < get_hot_key_row_threshold(df.sparkSession) * _TYPICAL_ROW_BYTES
    )


def _is_small_join(left: DataFrame, right: DataFrame, key: str) -> bool:
    """Check for small inputs and bounded fan-out in a single task, which is far cheaper than sampling both sides."""
    if not (_is_small(left) and _is_small(right)):
        return False
    return (
        right.coalesce(1)
        .groupBy(key)
        .count()
        .filter(F.col("count") > _MODERATE_FAN_OUT)
        .isEmpty()
    )


def _find_hot_keys(
    key: str, sides: Sequence[DataFrame], samples_per_key: int
) -> list[Row]:
    """Return hot keys with their estimated row count per side. A key's work is the product of those counts.

    Only the first side is sampled. Sampling the second would miss the few rows that double or triple the work.
    """
    spark = sides[0].sparkSession
    threshold = get_hot_key_row_threshold(spark)
    fraction = min(1.0, samples_per_key / threshold)
    first, *others = (
        side.select(key, F.lit(i).alias("side")) for i, side in enumerate(sides)
    )
    sample = union_all([first.sample(fraction, seed=0), *others])
    count_columns = [f"rows_{i}" for i in range(len(sides))]
    # A single sampled row shows that the key exists, not that it is frequent.
    estimates = [
        (
            F.greatest(F.count_if(F.col("side") == i) - 1, F.lit(0))
            / (1 if i else fraction)
            + 1
        ).alias(name)
        for i, name in enumerate(count_columns)
    ]
    work = math.prod(map(F.col, count_columns))
    key_counts = (
        sample.filter(F.isnotnull(key))
        .rollup(key)
        .agg(*estimates)
        .filter(work > threshold)
    )
    top_rows = (
        key_counts.orderBy(F.isnotnull(key), work.desc())
        .limit(1 + MAX_HOT_KEYS)
        .collect()
    )
    if not top_rows:
        return []
    (_, *total_counts), *candidates = top_rows
    total_work = max(
        sum(total_counts), sum(math.prod(counts) for _, *counts in candidates)
    )
    work_threshold = total_work * get_hot_key_share_threshold(spark)
    return [row for row in candidates if math.prod(row[1:]) > work_threshold]


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of one column, each with its number of salt buckets for the left and right sides of a join.

    ``fan_out`` is the maximum number of right-side rows for any hot key.
    """

    spark: SparkSession
    key: str
    key_type: str
    grid: dict[object, tuple[int, int]]
    fan_out: float = 1

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect keys with very high row counts. This scans ``key``, so ``df`` should be cheap to read."""
        spark = df.sparkSession
        key_counts = [] if _is_small(df) else _find_hot_keys(key, [df], _ROW_SAMPLES)
        grid = {
            value: (_estimate_num_parts(spark, count), 1) for value, count in key_counts
        }
        return cls(spark, key, dict(df.dtypes)[key], grid)

    @classmethod
    def of_pairs(cls, left: DataFrame, right: DataFrame, key: str) -> HotKeys:
        """Detect keys with very large many-to-many join output, choosing bucket counts that minimize replication."""
        spark = left.sparkSession
        grid, fan_out = {}, 1
        key_counts = (
            []
            if _is_small_join(left, right, key)
            else _find_hot_keys(key, [left, right], _PAIR_SAMPLES)
        )
        for value, left_count, right_count in key_counts:
            num_cells = _estimate_num_parts(spark, left_count * right_count)
            left_buckets = min(
                num_cells, math.ceil(math.sqrt(num_cells * left_count / right_count))
            )
            grid[value] = (left_buckets, math.ceil(num_cells / left_buckets))
            fan_out = max(fan_out, right_count)
        return cls(spark, key, dict(left.dtypes)[key], grid, fan_out)

    def __bool__(self) -> bool:
        return bool(self.grid)

    def only(self, df: DataFrame) -> DataFrame:
        """Return rows with a hot key. The filter is pushed down through joins and aggregations on the key."""
        return df.filter(self._is_hot)

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is null or not hot."""
        return df.filter(F.isnull(self.key) | ~self._is_hot) if self else df

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner", *, spread_by: str
    ) -> DataFrame:
        """Join ``df`` to a lookup table with one or a few rows per key.

        Hot key rows are salted by hashing ``spread_by``, a non-null column that distinguishes them. Matching
        ``lookup_df`` rows are replicated to every salt bucket. ``how`` can be any join type except full outer.
        """
        if not self:
            return df.join(lookup_df, self.key, how)
        salted = self._with_parts(df).withColumn(
            "_piece", _hash_salt(spread_by, "_left_parts")
        )
        replicated = self._with_parts(lookup_df).withColumn(
            "_piece", _explode_salts("_left_parts")
        )
        joined = salted.drop("_left_parts", "_right_parts").join(
            replicated, [self.key, "_piece"], how
        )
        if how == "right":
            # Hot keys always have matches, so unmatched replicas come from empty salt buckets and can be dropped.
            joined = joined.filter((F.col("_left_parts") == 1) | F.isnotnull(spread_by))
        return joined.drop("_piece", "_left_parts", "_right_parts")

    def pair_up(
        self, left: DataFrame, right: DataFrame, *, left_id: str, right_id: str
    ) -> DataFrame:
        """Run a many-to-many inner join, salting both sides to distribute each hot key over a grid of buckets."""
        if not self or (
            self.fan_out <= _NEGLIGIBLE_FAN_OUT and is_broadcastable(right)
        ):
            return left.join(right, self.key)
        keys = [self.key, "_left_piece", "_right_piece"]
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        num_tasks = get_parallelism(self.spark)
        left_salted = self._with_parts(left).select(
            *left.columns,
            _hash_salt(left_id, "_left_parts").alias("_left_piece"),
            _explode_salts("_right_parts").alias("_right_piece"),
        )
        right_salted = self._with_parts(right).select(
            *right.columns,
            _explode_salts("_left_parts").alias("_left_piece"),
            _hash_salt(right_id, "_right_parts").alias("_right_piece"),
        )
        # Prevent an automatic broadcast, since the optimizer's size estimate ignores the replicated rows.
        strategy = "shuffle_hash" if is_broadcastable(right) else "merge"
        joined = left_salted.repartition(num_tasks, *keys).join(
            right_salted.repartition(num_tasks, *keys).hint(strategy), keys
        )
        return joined.drop("_left_piece", "_right_piece")

    @cached_property
    def _is_hot(self) -> Column:
        return F.col(self.key).isin(list(self.grid))

    @cached_property
    def _table(self) -> DataFrame:
        ddl = f"{self.key} {self.key_type}, _left_parts INT, _right_parts INT"
        return F.broadcast(
            create_local_df(
                self.spark,
                [(value, *counts) for value, counts in self.grid.items()],
                ddl,
            )
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(self._table, self.key, "left").fillna(
            1, ["_left_parts", "_right_parts"]
        )


def _hash_salt(column: str, bucket_count_column: str) -> Column:
    """Derive a deterministic salt from a hash, so retried tasks send each row to the same partition."""
    return F.pmod(F.xxhash64(column), F.col(bucket_count_column)).cast("int")


def _explode_salts(bucket_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(bucket_count_column) - 1))


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Run ``HotKeys.lookup`` with the hot keys of ``df``. Broadcast joins do not shuffle, so they skip salting."""
    if how != "right" and is_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    return HotKeys.of(df, key).lookup(df, lookup_df, how, spread_by=spread_by)
