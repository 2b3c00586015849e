"""Journeys grouped by channel mix. Many journeys share a mix, so iterative models process each distinct mix once."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from touchledger.frames import create_local_df
from touchledger.operators.timelines import build_channel_probes, count_channel_touches
from touchledger.scratch import materialize

MAX_INLINED_CHANNELS = 500


def compute_journey_mixes(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``journey_length``, ``mix`` and ``mix_id`` for each journey.

    A mix is an array of each ``channel_name`` in the journey with its ``share`` of the sessions, sorted by name.
    """
    touch_counts = count_channel_touches(
        sessions, conversions, build_channel_probes(sessions, conversions)
    ).filter(F.col("touches") > 0)
    journeys = touch_counts.groupBy("conv_id").agg(
        F.sum("touches").alias("journey_length"),
        F.sort_array(F.collect_list(F.struct("channel_name", "touches"))).alias(
            "counts"
        ),
    )

    def to_share(entry: Column) -> Column:
        share = entry["touches"] / F.col("journey_length")
        return F.struct(
            entry["channel_name"].alias("channel_name"), share.alias("share")
        )

    journey_mixes = journeys.select(
        "conv_id", "journey_length", F.transform("counts", to_share).alias("mix")
    )
    return journey_mixes.withColumn("mix_id", F.md5(F.to_json("mix")))


def count_journeys_by_mix(journeys: DataFrame) -> DataFrame:
    """Count the ``journeys`` for each ``mix_id`` and ``mix``."""
    return journeys.groupBy("mix_id", "mix").agg(F.count("*").alias("journeys"))


@dataclass(frozen=True)
class ChannelValues:
    """Model state between iterations: a materialised ``table`` of ``channel_name`` and ``value``.

    With the usual few dozen channels it is also ``inlined`` in the query plan as a map literal, so an iteration is
    a single scan of the mixes. Above ``MAX_INLINED_CHANNELS`` it stays on shared storage and is joined.
    """

    table: DataFrame
    inlined: Column | None

    @classmethod
    def of(cls, values: DataFrame) -> ChannelValues:
        rows = values.take(MAX_INLINED_CHANNELS + 1)
        if len(rows) > MAX_INLINED_CHANNELS:
            return cls(materialize(values), None)
        inlined = F.from_json(
            F.lit(json.dumps(dict(rows))),
            MapType(StringType(), values.schema["value"].dataType),
        )
        return cls(
            create_local_df(values.sparkSession, rows, values.schema.toDDL()), inlined
        )

    def attach(self, mixes: DataFrame) -> DataFrame:
        """Add a ``parts`` array with the ``channel_name``, ``share`` and ``value`` of each channel in the mix."""

        def add_value(entry: Column) -> Column:
            return entry.withField("value", self.inlined[entry["channel_name"]])

        if self.inlined is not None:
            return mixes.withColumn("parts", F.transform("mix", add_value))
        joined = mixes.select("mix_id", F.inline("mix")).join(
            self.table, "channel_name"
        )
        parts = joined.groupBy("mix_id").agg(
            F.collect_list(F.struct("channel_name", "share", "value")).alias("parts")
        )
        return mixes.join(parts, "mix_id")
