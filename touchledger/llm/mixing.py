"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size in the mix divided by its input size. Each document's copy count follows
a Poisson distribution with that mean. The count comes from evaluating the inverse CDF at a hash of the document,
so task retries and runs on other clusters produce the same mix in the same order.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.llm.batches import configure_workers
from touchledger.llm.corpus import text_or_empty, unique_column_name
from touchledger.scratch import materialize
from touchledger.session import get_parallelism

COPIES_PER_RUN = 1024

# The tail probability beyond this many standard deviations is below the resolution of a 53-bit uniform sample.
_TAIL_STDDEVS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``weight`` and required sampling ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one, and the mix is ``epochs`` times the input size. ``weights``
    are normalised over the sources present, and sources without a weight get a rate of 0. By default, weights are
    proportional to ``size ** smoothing``, which upsamples small sources. Null is treated as a regular source.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", smoothing))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            docs.sparkSession, weight_rows, "name string, given double"
        )
        sizes = sizes.join(weights_df, sizes.source.eqNullSafe(weights_df.name), "left")
        sizes = sizes.select(
            "source", "size", F.coalesce("given", F.lit(0.0)).alias("weight")
        )
    sizes = materialize(sizes)
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    sizes = sizes.withColumn("weight", F.col("weight") / (total_weight or 1))
    return sizes.withColumn(
        "rate", F.col("weight") * (epochs * (total_size or 0)) / F.col("size")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at its source's ``rate`` and shuffle the result into a global random order.

    Adds a zero-based ``copy`` index and the sort key ``shuffle_key``. Sampling depends on ``doc_id`` and ``text``,
    which may be null, so duplicate rows get the same copy count. Rows whose source has no rate are dropped.
    """
    configure_workers(docs.sparkSession)
    source_col, rate_col, hash_col, count_col, offset_col = (
        unique_column_name(docs, name)
        for name in ("name", "rate", "draw", "count", "run")
    )
    num_partitions = get_parallelism(docs.sparkSession)
    # Materialize the rates so Spark knows their size: it broadcasts a small table, or splits skewed sources otherwise.
    rates = materialize(
        rates.groupBy(F.col("source").alias(source_col)).agg(
            F.max("rate").alias(rate_col)
        )
    )
    df = docs.join(rates, F.col("source").eqNullSafe(F.col(source_col)))
    df = df.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))
    quantile_udf = F.arrow_udf(_poisson_counts, "long").asNondeterministic()
    df = df.withColumn(
        count_col, quantile_udf(F.shiftrightunsigned(hash_col, 11) / 2.0**53, rate_col)
    ).where(F.col(count_col) > 0)

    df = df.withColumn(
        offset_col,
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_RUN))),
    )
    if not rates.where(F.col(rate_col) > COPIES_PER_RUN).isEmpty():
        # A few documents dominate the mix, so repartition before exploding their copies to avoid skew.
        df = df.repartition(num_partitions, hash_col, offset_col)
    df = df.withColumn(
        "copy",
        F.explode(
            F.sequence(
                offset_col, F.least(F.col(offset_col) + COPIES_PER_RUN, count_col) - 1
            )
        ),
    )
    df = df.withColumn(
        "shuffle_key", F.shiftrightunsigned(F.xxhash64(hash_col, "copy"), 1)
    )
    # The keys are uniform, so equal-width ranges balance the partitions without a sampling pass.
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 32) * num_partitions, 31
    ).cast("int")
    return (
        df.drop(source_col, rate_col, hash_col, count_col, offset_col)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each probability. Works for means of any size."""
    if not mean > 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = _TAIL_STDDEVS * (math.sqrt(mean) + 2)
    min_count = max(int(mean - half_width), 0)
    log_weights = np.cumsum(
        np.log(
            np.concatenate(
                [[1], mean / np.arange(min_count + 1, int(mean + half_width))]
            )
        )
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count + np.searchsorted(
        cumulative / cumulative[-1], probabilities, "right"
    )


def _poisson_counts(probabilities: pa.Array, means: pa.Array) -> pa.Array:
    counts = np.zeros(len(means), np.int64)
    samples = probabilities.to_numpy()
    for mean, indices in pd.Series(samples).groupby(np.asarray(means)).indices.items():
        counts[indices] = poisson_quantiles(samples[indices], mean)
    return pa.array(counts)
