"""Maintenance jobs for the tables published in an output directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.filesystem import HadoopPath
from touchledger.frames import create_local_df
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION, REPORT, REDISTRIBUTION_RULES
from touchledger.sources.standard_rules import STANDARD_RULES
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder

_STATUS_DDL = "table_name STRING, written_by STRING, row_count BIGINT, folders ARRAY<STRING>, unused ARRAY<STRING>"


def table_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each published table with its writer, row count, active folders and unused folders.

    An unused folder may belong to a write that is still in progress, so expire only old ones.
    """
    rows = []
    for table_name in HadoopPath(spark, output_dir).names():
        table_folder = VersionedFolder(spark, f"{output_dir}/{table_name}")
        if version := table_folder.version:
            folders = [table_folder.path_of(folder) for folder in version.folders]
            rows.append(
                (
                    table_name,
                    version.label,
                    version.row_count,
                    folders,
                    table_folder.unused_folders(),
                )
            )
    return create_local_df(spark, rows, _STATUS_DDL)


def ensure_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Create the attribution and report tables if missing, so they can be queried before the first run."""
    for spec in (ATTRIBUTION, REPORT):
        Table(spark, output_dir, spec).create_if_absent()
    return table_status(spark, output_dir)


def install_standard_rules(spark: SparkSession, output_dir: str) -> DataFrame:
    """Publish the standard redistribution rules to a directory that has none. Check that they match your channels."""
    if Inputs(spark, output_dir).find(REDISTRIBUTION_RULES) is not None:
        raise ValueError(
            f"{output_dir} already has a table {REDISTRIBUTION_RULES.name}"
        )
    return Table(spark, output_dir, REDISTRIBUTION_RULES).replace(
        create_local_df(spark, STANDARD_RULES, REDISTRIBUTION_RULES.ddl)
    )


def purge_table(
    spark: SparkSession, output_dir: str, *, table: str = ATTRIBUTION.name
) -> DataFrame:
    """Truncate the attribution or report table. Its data files remain until they are expired."""
    specs = {spec.name: spec for spec in (ATTRIBUTION, REPORT)}
    if table not in specs:
        raise ValueError(
            f"only {' and '.join(specs)} can be purged, as a run can rebuild them; not {table!r}"
        )
    Table(spark, output_dir, specs[table]).purge()
    return table_status(spark, output_dir)
