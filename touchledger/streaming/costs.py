"""Streaming join of the session feed with the cost feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.operators.merge import lookup_rows
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.skew import HotKeys
from touchledger.scratch import materialize
from touchledger.session import run_concurrently
from touchledger.sources.schemas import COST_FEED, SESSION_FEED, TableSpec
from touchledger.streaming.runner import StreamJob

MATCH_MICROS = 48 * 3600 * 1_000_000

DELIVERIES = TableSpec(
    "session_and_cost_deliveries",
    {
        "is_session": "BOOLEAN",
        "feed_id": "BIGINT",
        "session_id": "STRING",
        "received_micros": "BIGINT",
        "channel_name": "STRING",
        "cost": "DOUBLE",
    },
    key=("session_id", "is_session", "feed_id"),
    nullable=("channel_name", "cost"),
    clustered_by="session_id",
)
MATCHES = TableSpec(
    "session_cost_matches",
    {
        "session_feed_id": "BIGINT",
        "session_id": "STRING",
        "channel_name": "STRING",
        "cost_feed_id": "BIGINT",
        "cost": "DOUBLE",
    },
    key=("session_feed_id",),
    nullable=("channel_name", "cost_feed_id", "cost"),
)


def stream_session_cost_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Left join each session record to its latest cost received within 48 hours, keeping unmatched sessions.

    A stream-stream outer join requires a watermark and never updates an emitted row. Instead, both feeds are
    written to a log table, and each batch recomputes the matches for the session IDs it contains.
    """
    job = StreamJob(spark, "session_cost_match", data_dir, output_dir, inbox_dir, every)
    log_table = job.table(DELIVERIES)
    matches_table = job.table(MATCHES)

    def read_feed(spec: TableSpec) -> DataFrame:
        since_epoch = F.col("received_at") - F.lit("1970-01-01").cast("timestamp_ntz")
        micros = (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("long")
        return job.feed(spec).withColumns(
            {"is_session": F.lit(spec is SESSION_FEED), "received_micros": micros}
        )

    def upsert_matches(batch_df: DataFrame, label: str) -> None:
        log_table.patch(batch_df.distinct(), label)
        affected_df = materialize(lookup_rows(log_table, batch_df.select("session_id")))
        matches_table.patch(match_latest_cost(affected_df), label)

    feeds_df = union_all(
        run_concurrently(
            spark, partial(read_feed, SESSION_FEED), partial(read_feed, COST_FEED)
        )
    )
    job.run(
        feeds_df.filter(F.isnotnull("session_id")).select(*DELIVERIES.columns),
        upsert_matches,
    )
    return matches_table.read()


def match_latest_cost(deliveries_df: DataFrame) -> DataFrame:
    """Match each session record to that session's cost record with the highest feed ID in the match window.

    This avoids a many-to-many join, since a session ID can be redelivered any number of times. Time is bucketed
    into blocks as wide as the full match window, so each window spans a suffix of one block and a prefix of the
    next. A forward running maximum within each block covers the prefixes, and a backward one covers the suffixes.
    """
    offset_micros = F.when(F.col("is_session"), MATCH_MICROS).otherwise(0)

    def build_scan_key(direction: int) -> Column:
        bound = F.col("received_micros") + direction * offset_micros
        block = bound - F.pmod(bound, F.lit(2 * MATCH_MICROS))
        return F.struct(
            F.lit(direction).alias("direction"),
            block.alias("block"),
            (direction * bound).alias("step"),
        )

    scan_groups = OrderedGroups.of(
        deliveries_df.select(
            "*", F.inline(F.array(build_scan_key(1), build_scan_key(-1)))
        ),
        ["session_id", "direction", "block"],
        ["step", "is_session", "feed_id"],
        HotKeys.of(deliveries_df, "session_id"),
    )
    candidate = F.when(~F.col("is_session"), F.struct("feed_id", "cost"))
    partial_df = (
        scan_groups.fold(best=Fold(F.max, candidate, Span.SO_FAR))
        .rows()
        .filter("is_session")
    )
    matched_df = partial_df.groupBy("feed_id", "session_id", "channel_name").agg(
        F.max("best").alias("best")
    )
    return matched_df.select("feed_id", "session_id", "channel_name", "best.*").toDF(
        *MATCHES.columns
    )
