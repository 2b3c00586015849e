"""Tests for published tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shop import build_golden_shop
from tests.support import assert_rows_equal
from touchledger.frames import create_local_df
from touchledger.plans.maintenance import ensure_tables, purge_table, table_status
from touchledger.plans.reports import channel_report_refresh
from touchledger.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_scratch_root,
)
from touchledger.session import run_concurrently
from touchledger.sources import tables
from touchledger.sources.constraints import ConstraintViolation
from touchledger.sources.schemas import ATTRIBUTION, REPORT, TableSpec
from touchledger.sources.tables import Table

STOCK = TableSpec(
    "stock",
    {"shop": "STRING", "item": "STRING", "count": "INT", "note": "STRING"},
    ("shop", "item"),
    ("note",),
)
EXISTING_ROWS = [("a", "x", 1, None), ("a", "y", 2, "last ones"), ("b", "x", 3, None)]


@pytest.fixture
def stock(spark):
    return lambda *rows: create_local_df(spark, rows, STOCK.ddl)


@pytest.fixture
def table(spark, output_dir, stock):
    return Table(spark, output_dir, STOCK).create_if_absent(stock(*EXISTING_ROWS))


def test_create_if_absent_creates_empty_table_with_schema(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir, STOCK).read()
    Table(spark, output_dir, STOCK).create_if_absent()
    df = Table(spark, output_dir, STOCK).read()
    assert df.columns == list(STOCK.columns) and df.isEmpty()


def test_create_if_absent_preserves_existing_rows(spark, output_dir, table, stock):
    assert_rows_equal(
        Table(spark, output_dir, STOCK)
        .create_if_absent(stock(("c", "z", 9, None)))
        .read(),
        EXISTING_ROWS,
    )


def test_purge_empties_table_but_preserves_reader_snapshot(spark, output_dir, table):
    snapshot_df = table.read()
    table.purge()
    assert Table(spark, output_dir, STOCK).read().isEmpty()
    assert_rows_equal(snapshot_df, EXISTING_ROWS)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("a", "x", 1, None), ("a", "x", 2, None)], r"primary_key\(shop,item\): 1"),
        ([("a", "x", None, None)], r"not_null\(count\): 1"),
    ],
)
def test_constraint_violation_prevents_commit(
    spark, output_dir, table, stock, rows, complaint
):
    with pytest.raises(ConstraintViolation, match=complaint):
        table.replace(stock(*rows))
    assert_rows_equal(Table(spark, output_dir, STOCK).read(), EXISTING_ROWS)
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, output_dir, table):
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("count", F.raise_error("out of luck")))
    assert_rows_equal(Table(spark, output_dir, STOCK).read(), EXISTING_ROWS)


def test_stale_writer_fails_on_commit_conflict(spark, output_dir, table, stock):
    Table(spark, output_dir, STOCK).replace(stock(("c", "z", 9, None)))
    with pytest.raises(FileExistsError):
        table.replace(table.read().limit(1))
    assert_rows_equal(Table(spark, output_dir, STOCK).read(), [("c", "z", 9, None)])


def test_patches_upsert_idempotently_and_are_compacted(
    spark, output_dir, table, stock, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table.patch(stock(("a", "x", 10, None), ("c", "x", 1, None)), "first")
    table.patch(stock(("c", "x", 2, None)), "second")
    table.patch(stock(("c", "x", 99, None)), "second")
    assert_rows_equal(
        Table(spark, output_dir, STOCK).read(),
        [("a", "x", 10, None), *EXISTING_ROWS[1:], ("c", "x", 2, None)],
    )

    table.patch(stock(("a", "x", 11, None)), "third")
    assert len(table.current().folders) == 1 and table.was_written_by("third")
    assert_rows_equal(
        table.read(), [("a", "x", 11, None), *EXISTING_ROWS[1:], ("c", "x", 2, None)]
    )


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, output_dir, stock, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    bulk_rows = [("bulk", str(i), i, None) for i in range(5000)]
    table = Table(spark, output_dir, STOCK).create_if_absent(
        stock(*EXISTING_ROWS, *bulk_rows)
    )
    [base_folder] = table.current().folders
    table.patch(stock(("a", "x", 10, None), ("c", "x", 1, None)), "first")
    table.patch(
        stock(), "second", replacing=stock(EXISTING_ROWS[1], ("c", "x", 1, None))
    )
    table.patch(stock(("a", "x", 11, None)), "third")
    assert (
        table.current().folders[0] == base_folder and len(table.current().folders) == 2
    )
    assert_rows_equal(
        Table(spark, output_dir, STOCK).read(),
        [("a", "x", 11, None), EXISTING_ROWS[2], *bulk_rows],
    )


def test_patch_can_shrink_or_delete_a_group(spark, output_dir, table, stock):
    table_by_shop = Table(
        spark,
        output_dir,
        TableSpec(STOCK.name, STOCK.columns, STOCK.key, STOCK.nullable, ("shop",)),
    )
    table_by_shop.patch(
        stock(("a", "z", 5, None)),
        "restock",
        replacing=create_local_df(spark, [("a",), ("b",)], "shop STRING"),
    )
    assert_rows_equal(table_by_shop.read(), [("a", "z", 5, None)])


def test_scratch_scope_deletes_only_data_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(5)))
        files = [Path(uri.removeprefix("file:")) for uri in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    expected_root = spark.conf.get("spark.checkpoint.dir", None) or get_scratch_root(
        spark
    )
    assert new_scratch_path(spark).startswith(expected_root)


def test_maintenance_creates_purges_and_lists_tables(spark, tmp_path):
    def collect_table_stats(status_df):
        return {
            row.table_name: (row.row_count, len(row.folders), len(row.unused))
            for row in status_df.collect()
        }

    data_dir = build_golden_shop().write(tmp_path)
    channel_report_refresh(spark, data_dir, output_dir=data_dir)
    assert collect_table_stats(ensure_tables(spark, data_dir)) == {
        REPORT.name: (5, 1, 0)
    }
    assert Table(spark, data_dir, ATTRIBUTION).read().count() == 11
    assert collect_table_stats(ensure_tables(spark, f"{data_dir}/new")) == {
        ATTRIBUTION.name: (0, 0, 0),
        REPORT.name: (0, 0, 0),
    }
    assert collect_table_stats(purge_table(spark, data_dir, table=REPORT.name))[
        REPORT.name
    ] == (0, 0, 1)
    with pytest.raises(ValueError):
        purge_table(spark, data_dir, table="session_sources")


def test_table_status_reports_null_row_count_when_not_recorded(
    spark, output_dir, table
):
    assert_rows_equal(
        table_status(spark, output_dir).select("table_name", "row_count"),
        [(STOCK.name, None)],
    )
