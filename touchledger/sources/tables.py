"""Versioned Parquet tables with primary keys and pre-commit validation."""

import dataclasses
import logging
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.filesystem import HadoopPath
from touchledger.frames import estimate_size_bytes, create_local_df
from touchledger.functions.numeric import coalesce_zero
from touchledger.sources.constraints import validate_integrity
from touchledger.sources.schemas import TableSpec
from touchledger.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

MAX_PATCHES = 16

# Commit number of incrementally written rows and delete keys. Rows in the base directory do not have this column.
_COMMIT = "_commit"

DataFrameFilter = Callable[[DataFrame], DataFrame]


class Table(VersionedFolder):
    """A table defined by ``spec`` and stored under ``root``. Supports a single writer and concurrent readers.

    Until the first commit, a plain ``<name>.parquet`` in the same directory serves as the initial version.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, f"{root}/{spec.name}")
        self.spec = spec
        self._patch_key = list(spec.replaced_by or spec.key)
        if self.version is None and HadoopPath(spark, f"{self.path}.parquet").exists():
            self.version = Version([f"../{spec.name}.parquet"])

    def create_if_absent(self, initial_df: DataFrame | None = None) -> Self:
        """Create the table if it does not exist, either empty or as an unvalidated copy of ``initial_df``."""
        if self.version is None:
            if initial_df is None:
                self.purge()
            else:
                self.copy_from(initial_df)
        return self

    def copy_from(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table from a trusted source, skipping validation."""
        self.commit(Version([self._write_rows(df, whole=True)], label=label))

    def purge(self) -> None:
        """Truncate the table by committing an empty version."""
        self.commit(Version(row_count=0))

    def read(self, row_filter: DataFrameFilter | None = None) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits.

        ``row_filter`` is applied before the join with the patches, because Spark would not push it down itself.
        """
        return self._rows_of(self.current(), row_filter)

    def was_written_by(self, label: str | None) -> bool:
        """Return whether the current version was committed with ``label``."""
        return (
            label is not None
            and self.version is not None
            and self.version.label == label
        )

    def stage(self, df: DataFrame, label: str | None = None) -> Version:
        """Write ``df`` and validate its key and required columns. The data is not visible until committed."""
        folder = self._write_rows(df, whole=True)
        return Version(
            [folder],
            label=label,
            row_count=validate_integrity(self._scan([folder]), self.spec),
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` if it passes validation. ``df`` may be derived from this table.

        Returns the written rows, including any audit columns outside the declared schema.
        """
        self.commit(self.stage(df, label))
        log.info("published %d rows to %s", self.current().row_count, self.path)
        return self.spark.read.schema(self._conform(df).schema).parquet(
            self.current_path()
        )

    def replace_part(self, column: str, value: str, df: DataFrame) -> DataFrame:
        """Overwrite only the rows where ``column`` equals ``value``, and return the new rows."""
        unchanged_df = self.read().filter(F.col(column) != value)
        return self.replace(
            unchanged_df.unionByName(df.withColumn(column, F.lit(value)))
        ).filter(F.col(column) == value)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to a table without a primary key, such as a log, and return the written rows."""
        previous_version = self.current()
        folder = self._write_rows(df)
        self.commit(
            Version(
                [*previous_version.folders, folder], previous_version.removals, label
            )
        )
        return self._scan([folder])

    def patch(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, deleting existing rows that match its keys, or the keys in ``replacing`` if provided.

        Only the changes are written, and the caller must ensure keys are unique. Replaying the latest patch, as
        identified by ``label``, is a no-op.
        """
        if not self.was_written_by(label):
            self._commit_patch(self._write_rows(df), label, replacing)

    def merge(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Validate ``df``, upsert it as a patch and return the written rows."""
        folder = self._write_rows(df)
        row_count = validate_integrity(self._scan([folder]), self.spec)
        if row_count:
            self._commit_patch(folder, label)
        else:
            self.relabel(label)
        log.info("merged %d rows into %s", row_count, self.path)
        return self._scan([folder])

    def relabel(self, label: str | None) -> None:
        """Commit the current data under ``label`` to record a step that made no changes."""
        self.commit(dataclasses.replace(self.current(), label=label))

    def _commit_patch(
        self, folder: str, label: str | None, replacing: DataFrame | None = None
    ) -> None:
        previous_version = self.current()
        removals = dict(previous_version.removals)
        if previous_version.folders:
            removals[folder] = (
                folder if replacing is None else self._write_keys(replacing)
            )
        self.commit(Version([*previous_version.folders, folder], removals, label))
        if len(removals) >= MAX_PATCHES:
            self._compact()

    def _compact(self) -> None:
        """Compact the patches into one, rewriting the base data only once the patches are at least as large."""
        version = self.current()
        base_folder, *patch_folders = version.folders
        if estimate_size_bytes(self._scan(patch_folders)) >= estimate_size_bytes(
            self._scan([base_folder])
        ):
            self.replace(self.read(), version.label)
            return
        compacted_folder = self._write_rows(
            self._rows_of(Version(patch_folders, version.removals))
        )
        keys_folder = self._write_keys(
            self._scan(list(version.removals.values()))
            .select(self._patch_key)
            .distinct()
        )
        self.commit(
            Version(
                [base_folder, compacted_folder],
                {compacted_folder: keys_folder},
                version.label,
            )
        )

    def _rows_of(
        self, version: Version, row_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        row_filter = row_filter or (lambda df: df)
        if not version.removals:
            return row_filter(self._scan(version.folders))
        df = row_filter(self._scan(version.folders, numbered=True))
        deletes_df = self._scan(list(version.removals.values()), numbered=True)
        key_conditions = [df[name] == deletes_df[name] for name in self._patch_key]
        return df.join(
            deletes_df,
            [*key_conditions, coalesce_zero(df[_COMMIT]) < deletes_df[_COMMIT]],
            "left_anti",
        ).drop(_COMMIT)

    def _conform(self, df: DataFrame) -> DataFrame:
        cast_cols = [
            F.col(name).cast(sql_type) for name, sql_type in self.spec.columns.items()
        ]
        return df.select(
            *cast_cols, *(name for name in df.columns if name not in self.spec.columns)
        )

    def _write_rows(self, df: DataFrame, whole: bool = False) -> str:
        """Write ``df``. Clustered tables are sorted for Parquet page skipping, and range-partitioned if ``whole``."""
        df = self._conform(df)
        if self.spec.clustered_by:
            sort_cols = list(dict.fromkeys([self.spec.clustered_by, *self.spec.key]))
            df = (
                df.repartitionByRange(*sort_cols) if whole else df
            ).sortWithinPartitions(sort_cols)
        return self._write(df if whole else self._numbered(df))

    def _write_keys(self, df: DataFrame) -> str:
        return self._write(self._numbered(df.select(self._patch_key)))

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_COMMIT, F.lit(self._number + 1).cast("long"))

    def _write(self, df: DataFrame) -> str:
        folder = self.new_folder()
        df.write.parquet(self.path_of(folder))
        return folder

    def _scan(self, folders: Sequence[str], numbered: bool = False) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.spec.ddl)
        ddl = f"{self.spec.ddl}, {_COMMIT} BIGINT" if numbered else self.spec.ddl
        return self.spark.read.schema(ddl).parquet(*map(self.path_of, folders))
