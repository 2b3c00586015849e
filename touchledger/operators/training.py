"""Sample the training set and exclude its journeys from scoring."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.journeys import conversions_with_journey
from touchledger.scratch import materialize

DEFAULT_FRACTION = 0.25
DEFAULT_SEED = 42

_BUCKET_BITS = 14


@dataclass(frozen=True)
class JourneySample:
    """The sampled conversions, the sample size and the total number of eligible journeys."""

    conversions: DataFrame
    size: int
    population: int


def sample_size(population: int, fraction: float) -> int:
    """Return ``floor(population * fraction)`` using exact arithmetic, so that 0.29 of 100 is 29."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return math.floor(population * Fraction(str(fraction)))


def sample_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> JourneySample:
    """Sample an exact fraction of the conversions that have a journey, uniformly and without replacement.

    Each conversion id is hashed with the seed and the lowest hashes are selected, so the sample is independent of
    row order and partitioning. Hashes are bucketed by their leading bits and counted, and only the bucket that
    contains the cutoff is sorted.
    """
    candidates = conversions_with_journey(conversions, sessions)
    hashed = candidates.withColumn(
        "ticket", F.xxhash64(F.lit(seed).cast("long"), "conv_id")
    )
    hashed = materialize(hashed)
    bucket = F.shiftright("ticket", 64 - _BUCKET_BITS)
    bucket_counts = sorted(hashed.groupBy(bucket).count().collect())
    population = sum(count for _, count in bucket_counts)
    size = remaining = sample_size(population, fraction)
    cutoff_bucket = 0
    for cutoff_bucket, count in bucket_counts:
        if count >= remaining:
            break
        remaining -= count
    cutoff_sample = (
        hashed.filter(bucket == cutoff_bucket)
        .orderBy("ticket", "conv_id")
        .limit(remaining)
    )
    return JourneySample(
        hashed.filter(bucket < cutoff_bucket).union(cutoff_sample).drop("ticket"),
        size,
        population,
    )


def get_training_ids(training: DataFrame) -> DataFrame:
    """Return the distinct non-null ``conv_id`` values in a training set."""
    return (
        training.select(F.col("conversion_id").alias("conv_id"))
        .filter(F.isnotnull("conv_id"))
        .distinct()
    )


def exclude_training(conversions: DataFrame, training: DataFrame) -> DataFrame:
    """Drop conversions in the training set. Filtering first avoids building journeys that will not be scored."""
    return conversions.join(get_training_ids(training), "conv_id", "left_anti")


def with_training_flag(conversions: DataFrame, training: DataFrame) -> DataFrame:
    """Add a boolean ``in_training`` column to the conversions."""
    training_ids = get_training_ids(training).withColumn("in_training", F.lit(True))
    return conversions.join(training_ids, "conv_id", "left").fillna(
        False, ["in_training"]
    )
