"""CSV readers and writers that round-trip values losslessly.

The dialect is RFC 4180 in UTF-8 with a header. An empty field is null; a quoted empty field is an empty string.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.filesystem import HadoopPath, TemporaryFolder
from touchledger.sources.schemas import TableSpec

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, one per partition."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, line_end: str | None = None
) -> DataFrame:
    """Read a CSV file or directory with the declared schema, failing on a header mismatch or malformed value.

    ``line_end`` defaults to the line ending of the first header. Spark's own detection is avoided because it also
    rewrites line breaks inside values.
    """
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that cannot match real data.
    reader = spark.read.schema(spec.ddl).options(
        **_CSV_OPTIONS, lineSep=line_end, nullValue=uuid4().hex
    )
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )


def write_single_csv(
    df: DataFrame, output_dir: str, file_name: str, sort_cols: Sequence[str]
) -> str:
    """Write a small DataFrame to a single sorted CSV file, overwriting any existing file, and return its path."""
    spark = df.sparkSession
    formatted_cols = {
        name: _format_plain_decimal(name)
        for name, sql_type in df.dtypes
        if sql_type == "double"
    }
    sorted_df = (
        df.withColumns(formatted_cols).repartition(1).sortWithinPartitions(*sort_cols)
    )
    target = HadoopPath(spark, output_dir) / file_name
    staging_dir = TemporaryFolder(spark, output_dir)
    try:
        csv_dir = staging_dir / "csv"
        sorted_df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=0).csv(
            csv_dir.path
        )
        [part_file] = [name for name in csv_dir.names() if name.startswith("part-")]
        (csv_dir / part_file).publish_as(target)
    finally:
        staging_dir.discard()
    return target.path


def _format_plain_decimal(column_name: str) -> Column:
    """Format a double without scientific notation (``12345678.9``, not ``1.23456789E7``) when that is lossless."""
    value = F.col(column_name)
    decimal = value.try_cast("decimal(38,18)")
    plain_str = F.regexp_replace(decimal.cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(decimal.cast("double") == value, plain_str).otherwise(
        value.cast("string")
    )
