"""Test helpers for comparing results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.shop import TABLES
from touchledger.catalog import Job
from touchledger.session import HOT_KEY_ROWS_SETTING, HOT_KEY_SHARE_SETTING

# Simulate large-cluster query plans: lower the hot key threshold to 12 rows and disable automatic broadcast joins.
FORCE_HOT_KEY_SPLIT_CONF = {
    HOT_KEY_ROWS_SETTING: "12",
    HOT_KEY_SHARE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Execute the query and count the rows read by file scans under ``directory``."""
    df.collect()

    def count_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_rows(node.plan())
        if (
            node_type == "FileSourceScanExec"
            and directory in node.relation().location().rootPaths().toString()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and count the rows written by its shuffle exchanges."""
    df.collect()

    def count_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return rows_written + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """Record ``count_shuffled_rows`` for each DataFrame written to Parquet inside the ``with`` block."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer, *args, **kwargs):
        counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [
        round(value, 6) for value in row if isinstance(value, int | float)
    ]


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _execute_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for spec in TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _execute_sql(data_dir, sql)[1]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = _execute_sql(data_dir, sql)
    assert result_df.columns == columns, f"{result_df.columns} instead of {columns}"
    assert_rows_equal(result_df, rows)


def get_reference_sql(job: Job) -> str | None:
    """Return the job's ``<JOB_NAME>_SQL`` query from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )
