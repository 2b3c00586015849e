"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import (
    FEED_START,
    ShopDataset,
    build_dirty_shop,
    build_golden_shop,
    build_response_body,
    write_parquet,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_reference_sql
from touchledger.operators.replies import QUARANTINE
from touchledger.plans.attribution import score_journeys
from touchledger.plans.reports import channel_report
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    COST_FEED,
    SCORING_RESPONSES,
    SESSION_FEED,
)
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder
from touchledger.streaming.costs import stream_session_cost_match
from touchledger.streaming.credit import (
    stream_attribution_upsert,
    stream_channel_report,
    stream_conversion_journeys,
)
from touchledger.streaming.sessions import (
    HOURLY_TRAFFIC,
    stream_channel_traffic,
    stream_user_touch_state,
    stream_visit_bursts,
)

FEEDS = (SCORING_RESPONSES, SESSION_FEED, CONVERSION_FEED, COST_FEED)
STREAMS = [
    stream_attribution_upsert,
    stream_channel_report,
    stream_conversion_journeys,
    stream_channel_traffic,
    stream_user_touch_state,
    stream_visit_bursts,
    stream_session_cost_match,
]


class StreamHarness:
    """Writes input files for a streaming job and restarts the job on each ``catch_up`` call to process them."""

    def __init__(self, spark, job, data_dir: str, folder: Path):
        self.folder = folder / "inbox"
        self.output_dir = str(folder / "output")
        self.catch_up = lambda: job(
            spark, data_dir, output_dir=self.output_dir, inbox_dir=str(self.folder)
        )
        self._numbers = count()

    def deliver(self, feed, *rows):
        write_parquet(
            feed, list(rows), self.folder / feed.name / f"{next(self._numbers)}.parquet"
        )
        return self


def make_session_feed_row(
    feed_id: int, session_id: str, time: str, channel: str = "Referral", closer: int = 0
) -> tuple:
    return (
        feed_id,
        FEED_START,
        session_id,
        "u",
        "2023-09-01",
        time,
        channel,
        0,
        closer,
        0,
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_tolerates_out_of_order_input_and_crashes_after_commit(
    spark, tmp_path, monkeypatch, job
):
    shop = build_dirty_shop(seed=2)
    data_dir = shop.write(tmp_path / "data")
    harness = StreamHarness(spark, job, data_dir, tmp_path)
    shuffled = {
        feed.name: random.Random(0).sample(
            shop.rows[feed.name], len(shop.rows[feed.name])
        )
        for feed in FEEDS
    }

    def write_input_chunk(chunk_index: int) -> None:
        for feed in FEEDS:
            harness.deliver(feed, *shuffled[feed.name][chunk_index::3])

    write_input_chunk(0)
    harness.catch_up()

    original_commit = VersionedFolder.commit
    committed_paths = set()

    def commit_and_crash(folder, version):
        original_commit(folder, version)
        if folder.path not in committed_paths:
            committed_paths.add(folder.path)
            raise RuntimeError("the cluster is gone")

    write_input_chunk(1)
    with monkeypatch.context() as patched:
        patched.setattr(VersionedFolder, "commit", commit_and_crash)
        while True:
            try:
                harness.catch_up()
                break
            except (RuntimeError, StreamingQueryException) as error:
                assert "the cluster is gone" in str(error)
    assert committed_paths

    write_input_chunk(2)
    write_input_chunk(0)
    assert_matches_sql(harness.catch_up(), data_dir, get_reference_sql(job))


def test_late_arriving_response_does_not_overwrite_newer_response(spark, tmp_path):
    harness = StreamHarness(
        spark, stream_attribution_upsert, build_golden_shop().write(tmp_path), tmp_path
    )
    failed_response = (3, 1, FEED_START, 500, None)
    harness.deliver(
        SCORING_RESPONSES,
        (2, 1, FEED_START, 200, build_response_body(("c1", "s1", 0.2))),
        failed_response,
    ).catch_up()
    attribution_df = harness.deliver(
        SCORING_RESPONSES,
        (1, 1, FEED_START, 200, build_response_body(("c1", "s1", 0.9))),
        failed_response,
    ).catch_up()
    assert_rows_equal(
        attribution_df.filter("conv_id = 'c1'"),
        [("c1", "s1", 0.2, 2), ("c1", "s2", 0.5, None)],
    )
    assert_rows_equal(
        Inputs(spark, harness.output_dir).credit, attribution_df.drop("response_id")
    )
    assert_rows_equal(
        Table(spark, harness.output_dir, QUARANTINE).read(),
        [(3, 0, 1, "no_value", None)],
    )


def test_streaming_report_is_rebuilt_after_batch_job_overwrites_attribution(
    spark, tmp_path
):
    data_dir = build_golden_shop().write(tmp_path / "output")
    harness = StreamHarness(spark, stream_channel_report, data_dir, tmp_path)
    harness.deliver(
        SCORING_RESPONSES,
        (1, 1, FEED_START, 200, build_response_body(("c1", "s1", 0.2))),
    ).catch_up()
    score_journeys(spark, data_dir, output_dir=data_dir)
    report_df = harness.deliver(
        SCORING_RESPONSES,
        (2, 1, FEED_START, 200, build_response_body(("c2", "s6", 0.3))),
    ).catch_up()
    assert_rows_equal(report_df, channel_report(spark, data_dir))


def test_replay_uses_multiple_micro_batches_and_can_continue_from_inbox(
    spark, tmp_path
):
    history = [make_session_feed_row(i, f"s{i}", "10:00:00") for i in range(6)]
    data_dir = ShopDataset().add(SESSION_FEED, *history).write(tmp_path)
    harness = StreamHarness(spark, stream_channel_traffic, data_dir, tmp_path)
    stream_channel_traffic(spark, data_dir, output_dir=harness.output_dir)
    assert Table(spark, harness.output_dir, HOURLY_TRAFFIC).was_written_by(
        "channel_traffic batch 2"
    )
    assert any(Path(harness.output_dir).rglob("*.changelog"))

    traffic_df = harness.deliver(
        SESSION_FEED, history[0], make_session_feed_row(7, "s7", "10:59:59", closer=1)
    ).catch_up()
    assert_rows_equal(traffic_df, [("Referral", "2023-09-01 10:00:00", 7, 0, 1, 0)])


def test_running_stream_processes_new_files_without_existing_attribution(
    spark, tmp_path
):
    harness = StreamHarness(
        spark,
        partial(stream_attribution_upsert, every="1 second"),
        str(tmp_path),
        tmp_path,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(harness.catch_up)
        while not spark.streams.active and not future.done():
            sleep(0.1)
        for query in spark.streams.active:
            write_parquet(
                SCORING_RESPONSES,
                [(1, 1, FEED_START, 200, build_response_body(("c", "s", 1.0)))],
                tmp_path / "new" / "1.parquet",
            )
            harness.folder.mkdir()
            (tmp_path / "new").rename(harness.folder / SCORING_RESPONSES.name)
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(future.result(), [("c", "s", 1.0, 1)])


def test_late_arriving_touch_merges_adjacent_bursts(spark, empty_dir, tmp_path):
    harness = StreamHarness(spark, stream_visit_bursts, empty_dir, tmp_path)
    times = ["10:00:00", "11:00:00", "11:30:01"]
    harness.deliver(
        SESSION_FEED,
        *(make_session_feed_row(i, f"s{i}", time) for i, time in enumerate(times)),
    )
    assert harness.catch_up().count() == 3
    assert_rows_equal(
        harness.deliver(
            SESSION_FEED, make_session_feed_row(9, "late", "10:30:00")
        ).catch_up(),
        [
            ("u", "2023-09-01 10:00:00", "2023-09-01 11:00:00", 3),
            ("u", "2023-09-01 11:30:01", "2023-09-01 11:30:01", 1),
        ],
    )


def test_first_touch_is_recomputed_after_timestamp_correction(
    spark, empty_dir, tmp_path
):
    harness = StreamHarness(spark, stream_user_touch_state, empty_dir, tmp_path)
    harness.deliver(
        SESSION_FEED,
        make_session_feed_row(1, "s1", "08:00:00", "A", closer=1),
        make_session_feed_row(2, "s2", "09:00:00", "B", closer=1),
        make_session_feed_row(3, "s3", "11:00:00", "C"),
    ).catch_up()
    user_state_df = harness.deliver(
        SESSION_FEED, make_session_feed_row(4, "s1", "10:00:00", "A")
    ).catch_up()
    assert_rows_equal(
        user_state_df,
        [("u", 3, 1, "2023-09-01 09:00:00", "B", "2023-09-01 11:00:00", "C")],
    )


def test_cost_join_window_is_plus_or_minus_48_hours_inclusive(spark, tmp_path):
    limit = timedelta(hours=48)
    epsilon = timedelta(microseconds=1)
    delays = {
        "early": -limit,
        "late": limit,
        "too early": -limit - epsilon,
        "too late": limit + epsilon,
    }
    shop = ShopDataset()
    for feed_id, (session_id, delay) in enumerate(delays.items()):
        shop.add(SESSION_FEED, make_session_feed_row(feed_id, session_id, "10:00:00"))
        shop.add(COST_FEED, (feed_id, FEED_START + delay, session_id, 1.5))
    matches_df = stream_session_cost_match(spark, shop.write(tmp_path)).select(
        "session_id", "cost"
    )
    assert_rows_equal(
        matches_df,
        [("early", 1.5), ("late", 1.5), ("too early", None), ("too late", None)],
    )
