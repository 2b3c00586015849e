"""Load input tables from a data directory or catalog using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.filesystem import HadoopPath
from touchledger.frames import union_all
from touchledger.sources import schemas
from touchledger.sources.csv_files import read_csv
from touchledger.sources.json_files import read_json_arrays
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder

TRAINING_SET_FOLDER = "training_set"
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``data_dir``, which is a directory or ``catalog:<database>``.

    In a directory, published tables take precedence, so jobs can be chained by passing the data directory as
    ``output_dir``. The fallbacks are ``<name>.parquet``, ``<name>.csv`` and the JSON arrays in ``<name>.json``.
    Catalog tables retain their partitioning and bucketing, which can avoid a job's largest shuffles. DataFrames in
    ``given``, keyed by table name, override the stored tables.
    """

    spark: SparkSession
    data_dir: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    _versions: dict[tuple[str, ...], str] = field(
        default_factory=dict, repr=False, compare=False
    )

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Inputs:
        """Return a copy with additional table overrides, sharing the data directory and cached versions."""
        return replace(self, given={**self.given, **overrides})

    def version(self, *specs: TableSpec) -> str:
        """Return a fingerprint for detecting changes to these stored tables. Lists files without scanning data."""
        table_names = tuple(spec.name for spec in specs)
        if table_names not in self._versions:
            metadata = (
                self._catalog_files(table_names)
                if self._database
                else self._folder_marks(table_names)
            )
            self._versions[table_names] = sha256(repr(metadata).encode()).hexdigest()[
                :16
            ]
        return self._versions[table_names]

    def find(self, spec: TableSpec) -> DataFrame | None:
        """Return the table, or ``None`` if it does not exist."""
        if spec.name in self.given:
            return self.given[spec.name]
        if self._database:
            table_name = f"{self._database}.{spec.name}"
            cast_cols = [
                F.col(column).cast(sql_type)
                for column, sql_type in spec.columns.items()
            ]
            return (
                self.spark.table(table_name).select(cast_cols)
                if self.spark.catalog.tableExists(table_name)
                else None
            )
        table = Table(self.spark, self.data_dir, spec)
        if table.version:
            return table.read()
        for suffix, reader in ((".csv", read_csv), (".json", read_json_arrays)):
            if HadoopPath(self.spark, table.path + suffix).exists():
                return reader(self.spark, table.path + suffix, spec)
        return None

    def read(self, spec: TableSpec) -> DataFrame:
        df = self.find(spec)
        if df is None:
            raise FileNotFoundError(f"there is no table {spec.name} in {self.data_dir}")
        return df

    def _catalog_files(self, table_names: tuple[str, ...]) -> list:
        return [
            sorted(self.spark.table(f"{self._database}.{name}").inputFiles())
            for name in table_names
        ]

    def _folder_marks(self, table_names: tuple[str, ...]) -> list:
        """Fingerprint published directories by name, as they are immutable, and plain files by path, size and mtime."""
        fingerprints, listing_dfs = [], []
        for name in (
            (*table_names, TRAINING_SET_FOLDER)
            if schemas.TRAINING.name in table_names
            else table_names
        ):
            folder = VersionedFolder(self.spark, f"{self.data_dir}/{name}")
            fingerprints.append(folder.version and folder.version.folders)
            for path in (
                folder.path + suffix for suffix in (".parquet", ".csv", ".json")
            ):
                if HadoopPath(self.spark, path).exists():
                    listing_dfs.append(
                        self.spark.read.load(
                            path, "binaryFile", recursiveFileLookup=True
                        )
                    )
        if listing_dfs:
            fingerprints += (
                union_all(listing_dfs)
                .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
                .first()
            )
        return fingerprints

    @property
    def _database(self) -> str | None:
        location = str(self.data_dir)
        return (
            location.removeprefix(CATALOG_PREFIX)
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read(schemas.SESSIONS)

    @cached_property
    def conversions(self) -> DataFrame:
        return self.read(schemas.CONVERSIONS)

    @cached_property
    def costs(self) -> DataFrame:
        return self.read(schemas.COSTS)

    @cached_property
    def credit(self) -> DataFrame:
        return self.read(schemas.ATTRIBUTION)

    @cached_property
    def replies(self) -> DataFrame:
        return self.read(schemas.SCORING_RESPONSES)

    @cached_property
    def rules(self) -> DataFrame:
        return self.read(schemas.REDISTRIBUTION_RULES)

    @cached_property
    def training(self) -> DataFrame:
        """The latest training set exported to the data directory, falling back to the ``training_data`` table."""
        if not self._database:
            export_folder = VersionedFolder(
                self.spark, f"{self.data_dir}/{TRAINING_SET_FOLDER}"
            )
            if export_folder.version:
                return read_json_arrays(
                    self.spark, export_folder.current_path(), schemas.TRAINING
                )
        return self.read(schemas.TRAINING)
