"""Split documents into shards with equal row counts along a Hilbert curve over their metadata.

Each dimension is quantised by rank, so skewed numeric columns and string columns both spread across their axis. Rows
that are close on the curve are close in every dimension. A contiguous curve segment therefore covers a narrow range
in each dimension, and a filter on any one of them can skip most files.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from touchledger.frames import create_local_df
from touchledger.llm.batches import configure_workers
from touchledger.scratch import materialize
from touchledger.session import get_parallelism
from touchledger.slices import (
    MAX_RANGE_BUCKETS,
    RANGE_BUCKET_COLUMN,
    assign_range_buckets,
)

DIMENSIONS = ("lang", "source", "n_chars")

_ADDED_COLUMNS = ("curve_index", "shard", "slot")
_MAX_BITS = 12
_SKEW_FACTOR = 3


def shard_by_curve(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 10,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and ``slot``, its zero-based position within the shard.

    Shards are consecutive ranges of the curve, and their row counts differ by at most one. Null and NaN sort first on
    their axis. Ties are broken by ``doc_id``, nulls first; rows that still tie are all kept, in arbitrary order. The
    input must be deterministic because it is scanned several times. All but the last scan read only metadata.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= min(_MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"need a shard, a dimension, and 1 to {_MAX_BITS} bits for each, 63 at most in all"
        )
    n_rows = docs.count()
    keyed = docs.select(
        F.struct(
            *(docs[f"`{name}`"] for name in docs.drop(*_ADDED_COLUMNS).columns)
        ).alias("row"),
        _curve_index(docs, dimensions, bits).alias("curve_index"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
    )
    ranked = _with_cumulative_weight(keyed, n_rows, ["curve_index", "id"], F.lit(1))
    ranked = ranked.withColumn(
        "shard", F.expr(f"before * {n_shards} DIV {max(n_rows, 1)}")
    )
    slot = F.expr(f"before - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    return ranked.select(
        "row.*", "curve_index", F.col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(
    sharded: DataFrame, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Write one partition directory per shard and a manifest under a new ``path``, and return the manifest.

    The manifest holds each shard's row count as ``rows`` and its range per dimension as ``min_<name>`` and ``max_<name>``.
    """
    spark = sharded.sparkSession
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        f"{path}/shards", partitionBy="shard"
    )
    sharded.limit(0).write.parquet(f"{path}/schema")
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    manifest = (
        _read_all_shards(spark, path)
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), *min_max_aggs)
    )
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def prune_shards(manifest: DataFrame, ranges: Mapping[str, tuple]) -> list[int]:
    """Return the shards that may contain rows within the given inclusive ranges."""
    for name, (low, high) in ranges.items():
        manifest = manifest.where(
            (F.col(f"max_{name}") >= low) & (F.col(f"min_{name}") <= high)
        )
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the given inclusive ranges, skipping shards that cannot contain a match."""
    shards = prune_shards(spark.read.parquet(f"{path}/manifest"), ranges)
    df = _read_all_shards(spark, path).where(F.col("shard").isin(shards))
    for name, (low, high) in ranges.items():
        df = df.where(F.col(name).between(low, high))
    return df


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute Hilbert indices for cell coordinates of shape (axes, rows), using the transpose method of Skilling (2004)."""
    axes = cells.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1
            exchange = (axes[0] ^ axis) & low_mask * (1 - reflect)
            axes[0] ^= low_mask * reflect | exchange
            axis ^= exchange
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Interleave the axes and decode the Gray code in one step.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _read_all_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/shards"
    )


def _curve_index(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    configure_workers(docs.sparkSession)
    numeric_flags = [
        isinstance(docs.schema[name].dataType, NumericType) for name in dimensions
    ]
    values = [
        (
            F.nanvl(F.col(name).cast("double"), F.lit(None))
            if is_numeric
            else F.col(name).cast("string")
        )
        for name, is_numeric in zip(dimensions, numeric_flags)
    ]
    bins = _compute_quantile_bins(docs, values, numeric_flags, bits)

    def compute_index(*columns: pa.Array) -> pa.Array:
        cells = []
        for column, (lower_bounds, bin_ids) in zip(columns, bins):
            codes, uniques = pd.factorize(column.to_numpy(zero_copy_only=False))
            cells.append(
                np.append(
                    bin_ids[np.searchsorted(lower_bounds, uniques, "right") - 1], 0
                )[codes]
            )
        return pa.array(hilbert_index(np.stack(cells), bits))

    return F.arrow_udf(compute_index, "long").asNondeterministic()(*values)


def _compute_quantile_bins(
    docs: DataFrame, values: list[Column], numeric_flags: list[bool], bits: int
) -> list[tuple]:
    """Return the lower bounds and IDs of the non-empty bins on each axis, using exact counts over all rows.

    Values are binned by their midrank. Bin 0 is reserved for null.
    """
    entries = [
        F.struct(
            F.lit(axis).alias("axis"),
            (value if is_numeric else F.lit(0.0)).alias("number"),
            (F.lit("") if is_numeric else value).alias("word"),
        )
        for axis, (value, is_numeric) in enumerate(zip(values, numeric_flags))
    ]
    sort_keys = ["axis", "number", "word"]
    counts = materialize(
        docs.select(F.inline(F.array(*entries))).dropna().groupBy(sort_keys).count()
    )
    totals = dict(counts.groupBy("axis").sum("count").collect())
    axis_sizes = [totals.get(axis, 0) for axis in range(len(values))]
    axis_offset, axis_size = (
        F.get(F.lit(list(table)), "axis")
        for table in (accumulate(axis_sizes, initial=0), axis_sizes)
    )
    bin_id = 1 + F.floor(
        (F.col("before") - axis_offset + F.col("count") / 2) / axis_size * (2**bits - 1)
    )
    ranked = _with_cumulative_weight(counts, counts.count(), sort_keys, F.col("count"))
    boundaries = sorted(
        ranked.groupBy("axis", bin_id.alias("cell"))
        .agg(F.min("number"), F.min("word"))
        .collect()
    )
    bins = []
    for axis, is_numeric in enumerate(numeric_flags):
        lower_bounds = {
            bin_id: number if is_numeric else string
            for bin_axis, bin_id, number, string in boundaries
            if bin_axis == axis
        }
        bins.append(
            (
                np.array(list(lower_bounds.values()), float if is_numeric else object),
                np.array(list(lower_bounds), np.int64),
            )
        )
    return bins


def _with_cumulative_weight(
    df: DataFrame, n_rows: int, sort_keys: list[str], weight: Column
) -> DataFrame:
    """Add ``before``, the total weight of all preceding rows. Each task sorts one range bucket."""
    n_tasks = get_parallelism(df.sparkSession)
    bucketed = assign_range_buckets(df, n_rows, sort_keys, n_tasks if n_rows else 1)
    totals = sorted(
        bucketed.groupBy(RANGE_BUCKET_COLUMN)
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("rows"))
        .collect()
    )
    if "serial" not in sort_keys and any(
        total.rows > _SKEW_FACTOR * (n_rows / min(n_tasks, MAX_RANGE_BUCKETS) + 1)
        for total in totals
    ):
        # The sort key is skewed. Materialize unique row IDs as a tie-breaker so tied rows can be split across buckets.
        numbered = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
        return _with_cumulative_weight(numbered, n_rows, [*sort_keys, "serial"], weight)
    offsets = zip(
        (total[RANGE_BUCKET_COLUMN] for total in totals),
        accumulate((total.weight for total in totals), initial=0),
    )
    offsets_df = F.broadcast(
        create_local_df(
            df.sparkSession, offsets, f"{RANGE_BUCKET_COLUMN} int, carried long"
        )
    )
    running_window = (
        Window.partitionBy(RANGE_BUCKET_COLUMN)
        .orderBy(sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = bucketed.repartitionById(n_tasks, RANGE_BUCKET_COLUMN).join(
        offsets_df, RANGE_BUCKET_COLUMN
    )
    return partitioned.withColumn(
        "before", F.col("carried") + F.sum(weight).over(running_window) - weight
    )
