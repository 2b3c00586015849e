"""Spark session setup and configuration helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_SETTING = "spark.touchledger.hotKeyRows"
# Up to roughly this size, processing a key in one task is faster than running the extra stages to split it.
DEFAULT_HOT_KEY_ROWS = 1_000_000
HOT_KEY_SHARE_SETTING = "spark.touchledger.hotKeyShare"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat the same plans; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("touchledger").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Set the workers' ``PYTHONPATH`` to this package's location on the driver, unless it is already configured."""
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).parents[1])
    )


def get_hot_key_row_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_hot_key_share_threshold(spark: SparkSession) -> float:
    """Return the share of total work up to which a key is never split. Defaults to one task's even share."""
    return float(spark.conf.get(HOT_KEY_SHARE_SETTING, str(1 / get_parallelism(spark))))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int = 4
) -> list:
    """Run independent steps in a thread pool, so straggler tasks do not leave the cluster idle.

    Returns the results in submission order. Raises the first failure and cancels steps that have not started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
