"""K-means clustering of journeys by channel mix.

Clusters are initialised by main channel and every iteration can only improve them, so the result needs no random
seed and does not depend on partitioning. Mixes stay sparse because labels are free text with unbounded cardinality.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numeric import array_sum, sum_or_zero
from touchledger.models.mixes import ChannelValues
from touchledger.scratch import materialize

# Convergence threshold: stop once at most this fraction of journeys would be reassigned.
UNSETTLED_SHARE = 0.02


@dataclass(frozen=True)
class Segmentation:
    """``members`` maps each ``mix_id`` to its ``segment``; ``profiles`` holds each segment's size and mean mix."""

    members: DataFrame
    profiles: DataFrame


@dataclass(frozen=True)
class _Assignment:
    """A cluster assignment and its summary statistics.

    ``members`` holds the mixes with their ``segment``, ``sizes`` the journey count per segment, ``divisible`` the
    segments with more than one mix, and ``moved`` the number of reassigned journeys.
    """

    members: DataFrame
    sizes: list[int]
    divisible: list[int]
    moved: int


def cluster_mixes(mixes: DataFrame, num_segments: int) -> Segmentation:
    """Cluster ``count_journeys_by_mix`` output into ``num_segments`` segments, none empty if there are enough mixes."""
    if num_segments < 1:
        raise ValueError(f"at least one segment is needed, not {num_segments}")
    proposed = _summarise_assignment(
        _assign_by_main_channel(materialize(mixes), num_segments), num_segments
    )
    # Every reassignment lowers the total distance to the centroids, so no assignment repeats and the loop terminates.
    while True:
        current = _fill_empty_segments(proposed)
        centroids = ChannelValues.of(_compute_centroids(current))
        proposed = _summarise_assignment(
            materialize(_assign_to_nearest_centroid(current, centroids)), num_segments
        )
        if proposed.moved <= UNSETTLED_SHARE * sum(current.sizes):
            break
    shares = centroids.table.select(
        "channel_name", F.posexplode("value").alias("segment", "share")
    )
    profiles = shares.filter(F.col("share") > 0).withColumn(
        "journeys", F.get(F.lit(current.sizes), "segment")
    )
    return Segmentation(current.members.select("mix_id", "segment"), profiles)


def _summarise_assignment(members: DataFrame, num_segments: int) -> _Assignment:
    moved_journeys = sum_or_zero(F.when(F.col("moved"), F.col("journeys")))
    segment_stats = (
        members.groupBy("segment")
        .agg(F.sum("journeys"), F.count("*"), moved_journeys)
        .collect()
    )
    sizes = {segment: journey_count for segment, journey_count, _, _ in segment_stats}
    return _Assignment(
        members,
        sizes=[sizes.get(segment, 0) for segment in range(num_segments)],
        divisible=[
            segment for segment, _, mix_count, _ in segment_stats if mix_count > 1
        ],
        moved=sum(moved_count for *_, moved_count in segment_stats),
    )


def _assign_by_main_channel(mixes: DataFrame, num_segments: int) -> DataFrame:
    """Assign one segment to each of the most common main channels, and the last segment to all others."""

    def sort_key(entry: Column) -> Column:
        return F.struct(
            (1 - entry["share"]).alias("rest"), entry["channel_name"].alias("name")
        )

    main = F.array_min(F.transform("mix", sort_key))
    labelled = mixes.withColumns(
        {"main_channel": main["name"], "distance": main["rest"], "moved": F.lit(False)}
    )
    channel_counts = labelled.groupBy("main_channel").agg(
        F.sum("journeys").alias("journeys")
    )
    segment = F.lit(num_segments - 1)
    for index, row in enumerate(
        channel_counts.orderBy(F.desc("journeys"), "main_channel").take(
            num_segments - 1
        )
    ):
        segment = F.when(F.col("main_channel") == row.main_channel, index).otherwise(
            segment
        )
    return labelled.withColumn("segment", segment)


def _fill_empty_segments(assignment: _Assignment) -> _Assignment:
    """Reseed each empty segment with the worst-fitting mix from the segments that have more than one."""
    while 0 in assignment.sizes and assignment.divisible:
        candidates = assignment.members.filter(
            F.col("segment").isin(assignment.divisible)
        )
        [outlier_id] = (
            candidates.orderBy(F.desc("distance"), "mix_id").select("mix_id").first()
        )
        segment = F.when(
            F.col("mix_id") == outlier_id, assignment.sizes.index(0)
        ).otherwise(F.col("segment"))
        assignment = _summarise_assignment(
            assignment.members.withColumn("segment", segment), len(assignment.sizes)
        )
    return assignment


def _compute_centroids(assignment: _Assignment) -> DataFrame:
    """Compute each channel's mean share in every segment, weighted by journey count."""
    weighted_share = F.col("share") * F.col("journeys")
    means = [
        sum_or_zero(F.when(F.col("segment") == segment, weighted_share)) / max(size, 1)
        for segment, size in enumerate(assignment.sizes)
    ]
    exploded = assignment.members.select("segment", "journeys", F.inline("mix"))
    return exploded.groupBy("channel_name").agg(F.array(means).alias("value"))


def _assign_to_nearest_centroid(
    assignment: _Assignment, centroids: ChannelValues
) -> DataFrame:
    """Reassign each mix to its nearest centroid, recording the ``distance`` and whether it ``moved``."""
    segments = range(len(assignment.sizes))
    squared_norms = centroids.table.agg(
        *(sum_or_zero(F.get("value", segment) ** 2) for segment in segments)
    ).first()

    def build_candidate(segment: int) -> Column:
        terms = F.transform(
            "parts",
            lambda entry: entry["share"]
            * (entry["share"] - 2 * entry["value"][segment]),
        )
        # Round so that floating-point noise cannot break ties; on a tie, the mix stays in its current segment.
        return F.struct(
            F.rint((squared_norms[segment] + array_sum(terms)) * 1e12).alias(
                "distance"
            ),
            (F.col("segment") != segment).alias("moved"),
            F.lit(segment).alias("segment"),
        )

    candidates = [
        build_candidate(segment) for segment in segments if assignment.sizes[segment]
    ] or [build_candidate(0)]
    with_nearest = centroids.attach(assignment.members).withColumn(
        "nearest", F.array_min(F.array(candidates))
    )
    return with_nearest.select("mix_id", "journeys", "mix", "nearest.*")
