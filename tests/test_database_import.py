"""Test loading tables from a SQLite database."""

import sqlite3
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.shop import ShopDataset, build_dirty_shop, build_golden_shop
from tests.support import assert_rows_equal
from touchledger.plans.ingest import SOURCE_TABLES, load_database
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION, SESSIONS, TableSpec

SQLITE_TYPES = {"STRING": "TEXT", "INT": "INTEGER", "DOUBLE": "REAL"}


def write_database(
    shop: ShopDataset, path: Path, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> str:
    """Write the dataset to SQLite. Row IDs start below zero and have gaps, as they may after deletions."""
    with closing(sqlite3.connect(path)) as connection, connection:
        for spec in specs:
            columns = ", ".join(
                f"{name} {SQLITE_TYPES[sql_type]}"
                for name, sql_type in spec.columns.items()
            )
            connection.execute(f"CREATE TABLE {spec.name} ({columns})")
            connection.executemany(
                f"INSERT INTO {spec.name} (rowid, {', '.join(spec.columns)}) VALUES (?{', ?' * len(spec.columns)})",
                [(i**2 - 50, *row) for i, row in enumerate(shop.rows[spec.name])],
            )
    return str(path)


def test_load_preserves_all_rows_and_does_not_modify_source_file(
    spark, tmp_path, output_dir
):
    shop = build_dirty_shop(seed=1)
    specs = [*SOURCE_TABLES, ATTRIBUTION]
    path = write_database(shop, tmp_path / "shop #1?.db", specs)
    original_bytes = Path(path).read_bytes()
    load_database(spark, path, output_dir=output_dir)
    for spec in specs:
        assert_rows_equal(Inputs(spark, output_dir).read(spec), shop.rows[spec.name])
    assert Path(path).read_bytes() == original_bytes


def test_load_allows_empty_tables_and_missing_attribution_table(spark, tmp_path):
    path = write_database(
        ShopDataset().session("007", "u", "2023-08-01 10:00:00"), tmp_path / "shop.db"
    )
    assert_rows_equal(
        load_database(spark, path),
        [("session_sources", 1), ("conversions", 0), ("session_costs", 0)],
    )


@pytest.mark.parametrize("flag", ["yes", 0.5])
def test_type_mismatch_aborts_entire_load(spark, tmp_path, output_dir, flag):
    shop = build_golden_shop().add(
        SESSIONS, ("s9", "u", "2023-08-01", "10:00:00", "Mail", flag, 0, 0)
    )
    with pytest.raises(PySparkException):
        load_database(
            spark, write_database(shop, tmp_path / "shop.db"), output_dir=output_dir
        )
    assert all(Inputs(spark, output_dir).find(spec) is None for spec in SOURCE_TABLES)


def test_missing_file_or_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_database(spark, str(tmp_path / "absent.db"))
    with pytest.raises(FileNotFoundError, match="conversions"):
        load_database(
            spark, write_database(build_golden_shop(), tmp_path / "shop.db", [SESSIONS])
        )
