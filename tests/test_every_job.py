"""Test that all jobs match their reference SQL, with and without hot-key splitting, and handle empty input.

A job on a few hundred rows uses only one core, so the selected cases run concurrently, each in its own SparkSession.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.shop import CHANNELS
from tests.support import (
    FORCE_HOT_KEY_SPLIT_CONF,
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    get_reference_sql,
)
from touchledger.catalog import discover_jobs

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in job.__annotations__
}
CASES = [
    (dataset, name)
    for dataset in ("shop", "awkward", "empty")
    for name in JOBS
    if get_reference_sql(JOBS[name]) or dataset == "empty"
]
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "shapley_attribution": [(channel, 0, 0.0) for channel in CHANNELS]
}


def check(
    spark: SparkSession, name: str, data_dir: str, settings: dict[str, str]
) -> None:
    job = JOBS[name]
    with session_settings(spark, settings):
        result_df = job(spark, data_dir)
        if get_reference_sql(job):
            assert_matches_sql(result_df, data_dir, get_reference_sql(job))
        else:
            assert_rows_equal(result_df, EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, []))


@pytest.fixture(scope="module")
def checks(
    request, spark, small_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    dataset_configs = {
        "shop": (small_dir, {}),
        "awkward": (awkward_dir, FORCE_HOT_KEY_SPLIT_CONF),
        "empty": (empty_dir, {}),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            check, spark.newSession(), name, *dataset_configs[dataset]
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_returns_expected_rows(checks, case):
    checks[case].result()
