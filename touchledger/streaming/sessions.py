"""Streaming aggregations of the session feed: channel traffic, per-user touchpoints and activity bursts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.numeric import is_flag_set, coalesce_zero, sum_columns
from touchledger.operators.events import session_datetime, with_session_second
from touchledger.operators.merge import (
    get_latest_per_key,
    select_updated_rows,
    compare_versions,
    lookup_rows,
)
from touchledger.scratch import materialize
from touchledger.sources.schemas import SESSION_FEED, TableSpec
from touchledger.sources.tables import Table
from touchledger.streaming.runner import StreamJob, deduplicate_stream

BURST_GAP_SECONDS = 1800

_TRAFFIC_FLAGS = {
    "holder_sessions": "holder_engagement",
    "closer_sessions": "closer_engagement",
    "impressions": "impression_interaction",
}

HOURLY_TRAFFIC = TableSpec(
    "hourly_channel_traffic",
    {
        "channel_name": "STRING",
        "hour_start": "STRING",
        "sessions": "BIGINT",
        **dict.fromkeys(_TRAFFIC_FLAGS, "BIGINT"),
    },
    key=("channel_name", "hour_start"),
    clustered_by="hour_start",
)

_TOUCH = "STRUCT<seen: STRING, session_id: STRING, channel: STRING>"
USER_SESSIONS = TableSpec(
    "user_sessions",
    {
        "user_id": "STRING",
        "session_id": "STRING",
        "feed_id": "BIGINT",
        "touch": _TOUCH,
        "closer": "INT",
    },
    key=("user_id", "session_id"),
    clustered_by="user_id",
)
USER_TOUCHES = TableSpec(
    "user_touch_state",
    {
        "user_id": "STRING",
        "sessions": "BIGINT",
        "closer_sessions": "BIGINT",
        "first": _TOUCH,
        "last": _TOUCH,
    },
    key=("user_id",),
    clustered_by="user_id",
)

BURSTS = TableSpec(
    "visit_bursts",
    {
        "user_id": "STRING",
        "burst_start": "STRING",
        "burst_end": "STRING",
        "touches": "BIGINT",
        "start_second": "BIGINT",
        "end_second": "BIGINT",
    },
    key=("user_id", "burst_start"),
    replaced_by=("user_id",),
    clustered_by="user_id",
)


def stream_channel_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly session, engagement and impression counts per channel, deduplicating redelivered records.

    The streaming state tracks which measures each session has been counted in. Its key includes the session ID,
    which avoids skew by spreading a high-volume channel across all state partitions.
    """
    job = StreamJob(spark, "channel_traffic", data_dir, output_dir, inbox_dir, every)
    traffic_table = job.table(HOURLY_TRAFFIC)
    sessions_df = with_session_second(job.feed(SESSION_FEED)).dropna(
        subset=["session_id", "channel_name"]
    )
    hour_start = F.concat(
        "event_date", F.lit(" "), F.substring("event_time", 1, 2), F.lit(":00:00")
    )
    measures = F.array(
        F.lit("sessions"),
        *(F.when(is_flag_set(flag), name) for name, flag in _TRAFFIC_FLAGS.items()),
    )
    measures_df = sessions_df.select(
        "channel_name",
        hour_start.alias("hour_start"),
        "session_id",
        F.explode(measures).alias("measure"),
    )

    def increment_counts(batch_df: DataFrame, label: str) -> None:
        keys = list(HOURLY_TRAFFIC.key)
        counters = ("sessions", *_TRAFFIC_FLAGS)
        deltas_df = batch_df.groupBy(keys).agg(
            *(F.count_if(F.col("measure") == name).alias(name) for name in counters)
        )
        existing_df = lookup_rows(traffic_table, batch_df.select(keys))
        traffic_table.patch(
            existing_df.unionByName(deltas_df)
            .groupBy(keys)
            .agg(*sum_columns(*counters)),
            label,
        )

    job.run(deduplicate_stream(measures_df.dropna()), increment_counts, "update")
    return traffic_table.read()


def stream_user_touch_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's first touch, last touch and session counts, applying corrections as they arrive."""
    job = StreamJob(spark, "user_touch_state", data_dir, output_dir, inbox_dir, every)
    sessions_table = job.table(USER_SESSIONS)
    users_table = job.table(USER_TOUCHES)

    def upsert_user_state(batch_df: DataFrame, label: str) -> None:
        latest_df = get_latest_per_key(batch_df, USER_SESSIONS.key, ["feed_id"])
        existing_df = lookup_rows(sessions_table, batch_df.select(*USER_SESSIONS.key))
        changes_df = materialize(
            select_updated_rows(
                compare_versions(existing_df, latest_df, USER_SESSIONS.key, ["feed_id"])
            )
        )
        # Commit the user state first, because it is computed from the pre-batch sessions.
        users_table.patch(
            _compute_user_state_updates(users_table, sessions_table, changes_df), label
        )
        sessions_table.patch(changes_df.drop("old"), label)

    valid_df = with_session_second(job.feed(SESSION_FEED)).dropna(
        subset=["session_id", "user_id", "channel_name"]
    )
    touch = F.struct(
        session_datetime().alias("seen"),
        "session_id",
        F.col("channel_name").alias("channel"),
    )
    closer = is_flag_set("closer_engagement").cast("int")
    job.run(
        valid_df.select(
            "user_id",
            "session_id",
            "feed_id",
            touch.alias("touch"),
            closer.alias("closer"),
        ),
        upsert_user_state,
    )
    touch_columns = [
        F.col(f"{name}.{field}").alias(f"{name}_{field}")
        for name in ("first", "last")
        for field in ("seen", "channel")
    ]
    return users_table.read().select(
        "user_id", "sessions", "closer_sessions", *touch_columns
    )


def _compute_user_state_updates(
    users: Table, sessions: Table, changes_df: DataFrame
) -> DataFrame:
    """Return updated state rows for users whose sessions changed.

    A user's row is normally updated incrementally from the changes. Their stored sessions are read only when the
    first or last touch is corrected, since its replacement cannot be derived from the aggregated row.
    """

    def to_user_state(
        df: DataFrame, session_count: Column, closer_count: Column, touch: Column
    ) -> DataFrame:
        return df.select("user_id", session_count, closer_count, touch, touch).toDF(
            *USER_TOUCHES.columns
        )

    old_bounds_df = changes_df.groupBy("user_id").agg(
        F.min("old.touch").alias("earliest"), F.max("old.touch").alias("latest")
    )
    existing_df = materialize(
        lookup_rows(users, changes_df.select("user_id")).join(old_bounds_df, "user_id")
    )
    needs_recompute = F.col("earliest").eqNullSafe(F.col("first")) | F.col(
        "latest"
    ).eqNullSafe(F.col("last"))
    recompute_keys_df = existing_df.filter(needs_recompute).select("user_id")
    history_df = lookup_rows(sessions, recompute_keys_df).join(
        changes_df.select(*USER_SESSIONS.key, F.lit(True).alias("changes")),
        list(USER_SESSIONS.key),
        "left",
    )
    partial_states = [
        existing_df.filter(~needs_recompute).select(*USER_TOUCHES.columns),
        to_user_state(
            history_df,
            F.lit(1),
            F.col("closer"),
            F.when(F.isnull("changes"), F.col("touch")),
        ),
        to_user_state(
            changes_df,
            F.isnull("old").cast("int"),
            F.col("closer") - coalesce_zero("old.closer"),
            F.col("touch"),
        ),
    ]
    return (
        union_all(partial_states)
        .groupBy("user_id")
        .agg(
            *sum_columns("sessions", "closer_sessions"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def stream_visit_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize user activity into bursts with a 30-minute inactivity gap, to distinguish visits from repeat touches.

    Spark's session windows emit results only after the watermark passes. Here a late touch can update any burst
    or merge two of them.
    """
    job = StreamJob(spark, "visit_bursts", data_dir, output_dir, inbox_dir, every)
    bursts_table = job.table(BURSTS)

    def update_bursts(batch_df: DataFrame, label: str) -> None:
        timestamp = F.col("session_datetime")
        second = F.col("session_second")
        new_bursts_df = batch_df.select(
            "user_id", timestamp, timestamp, F.lit(1), second, second
        ).toDF(*BURSTS.columns)
        existing_df = lookup_rows(bursts_table, batch_df.select("user_id"))
        bursts_table.patch(merge_bursts(new_bursts_df.unionByName(existing_df)), label)

    touches_df = with_session_second(job.feed(SESSION_FEED)).select(
        "user_id", "session_id", session_datetime(), "session_second"
    )
    job.run(deduplicate_stream(touches_df.dropna()), update_bursts, "update")
    return bursts_table.read().drop("start_second", "end_second")


def merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge each user's bursts that overlap or are at most ``BURST_GAP_SECONDS`` apart.

    Bursts that start in the same gap-sized time bucket always merge. Pre-aggregating them limits the window input
    to one row per bucket, regardless of how many touches a user has.
    """

    def aggregate_bursts(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .groupBy("user_id", "group")
            .agg(
                *(F.min(name).alias(name) for name in ("burst_start", "start_second")),
                *(F.max(name).alias(name) for name in ("burst_end", "end_second")),
                *sum_columns("touches"),
            )
        )

    buckets_df = aggregate_bursts(
        bursts_df, F.floor(F.col("start_second") / BURST_GAP_SECONDS)
    )
    user_window = Window.partitionBy("user_id").orderBy("start_second")
    max_previous_end = F.max("end_second").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "after_pause", F.col("start_second") - max_previous_end > BURST_GAP_SECONDS
    )
    return aggregate_bursts(
        flagged_df, F.count_if("after_pause").over(user_window)
    ).select(*BURSTS.columns)
