"""Parallel reader for SQLite tables.

The file must be at the same path on every executor, such as on a shared mount, and must not change during the read.
"""

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.frames import create_local_df
from touchledger.session import get_parallelism
from touchledger.sources.schemas import TableSpec

_ROWS_PER_FETCH = 10_000


def list_table_names(path: str) -> set[str]:
    return {
        name
        for (name,) in _fetch_all(
            path, "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    }


def read_sqlite(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table with the declared schema, partitioned by rowid range. Fails on values of an incompatible type."""
    if spec.name not in list_table_names(path):
        raise FileNotFoundError(f"there is no table {spec.name} in {path}")
    # Query min and max separately so SQLite can avoid a table scan.
    [(min_rowid,)], [(max_rowid,)] = (
        _fetch_all(path, f"SELECT {agg}(rowid) FROM `{spec.name}`")
        for agg in ("min", "max")
    )
    if min_rowid is None:
        return create_local_df(spark, [], spec.ddl)

    num_partitions = get_parallelism(spark)
    stride = math.ceil((max_rowid - min_rowid + 1) / num_partitions)
    db_uri = _read_only_uri(path)
    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    query = f"SELECT `{'`, `'.join(spec.columns)}` FROM `{spec.name}` WHERE rowid BETWEEN ? AND ?"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as connection:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = connection.execute(query, (start, start + stride - 1))
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    yield pa.record_batch(
                        [pa.array(column) for column in zip(*rows)], schema.names
                    ).cast(schema)

    return spark.range(min_rowid, max_rowid + 1, stride, num_partitions).mapInArrow(
        read_partition, spec.ddl
    )


def _read_only_uri(path: str) -> str:
    return f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"


def _fetch_all(path: str, query: str) -> list[tuple]:
    with closing(sqlite3.connect(_read_only_uri(path), uri=True)) as connection:
        return connection.execute(query).fetchall()
