"""Range bucketing by sort key, used to parallelize order-dependent operations."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGE_BUCKET_COLUMN = "_slice"
MAX_RANGE_BUCKETS = 16_384

_SAMPLES_PER_BUCKET = 64
_MAX_SAMPLES = 8 * MAX_RANGE_BUCKETS


def assign_range_buckets(
    df: DataFrame, row_count: int, sort_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add a zero-based ``RANGE_BUCKET_COLUMN`` that splits ``df`` into ``num_buckets`` ranges of similar size.

    ``df`` must be materialized and have ``row_count`` rows. ``sort_cols`` must be non-null string or integer columns.
    Boundaries come from a bounded sample and are embedded in the plan as literals, so, unlike with
    ``repartitionByRange``, a row's bucket is stable across evaluations and retries.
    """
    keys_df = df.select(*sort_cols)
    boundaries = _compute_range_boundaries(
        keys_df, row_count, min(num_buckets, MAX_RANGE_BUCKETS)
    )
    bucketed_df = df.withColumn(RANGE_BUCKET_COLUMN, F.lit(0))
    # Binary search with one projection per level so Spark can use codegen; a lambda would be interpreted.
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints_json = json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])
        midpoint = F.get(
            F.from_json(F.lit(midpoints_json), ArrayType(keys_df.schema)),
            RANGE_BUCKET_COLUMN,
        )
        bucketed_df = bucketed_df.withColumn(
            RANGE_BUCKET_COLUMN,
            2 * F.col(RANGE_BUCKET_COLUMN)
            + F.when(midpoint < F.struct(*sort_cols), 1).otherwise(0),
        )
    return bucketed_df


def _compute_range_boundaries(
    keys_df: DataFrame, row_count: int, num_buckets: int
) -> list[dict]:
    """Sample the sort keys and return the inclusive upper bound of every bucket except the last."""
    if num_buckets < 2:
        return []
    target_sample_size = min(num_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES)
    sample = sorted(
        keys_df.sample(min(1.0, target_sample_size / row_count), seed=0).collect()
    )
    return [
        sample[len(sample) * i // num_buckets].asDict()
        for i in range(1, num_buckets)
        if sample
    ]
