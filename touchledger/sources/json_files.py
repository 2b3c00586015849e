"""Read and write JSON files containing one array of records each, the interchange format for training sets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.frames import create_local_df
from touchledger.scratch import materialize
from touchledger.session import get_parallelism
from touchledger.slices import RANGE_BUCKET_COLUMN, assign_range_buckets
from touchledger.sources.schemas import TableSpec

# Readers parse a whole array at once, so its length must stay bounded as the data grows.
RECORDS_PER_FILE = 100_000

_MIN_RECORDS_PER_TASK = 5_000
_ARRIVAL_ORDER_COLUMN = "_arrival"


def write_json_arrays(
    df: DataFrame,
    path: str,
    fields: Sequence[str],
    sort_cols: Sequence[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write JSON arrays to a new directory, one record per line, sorted by ``sort_cols`` within and across files.

    Each task sorts one range bucket and streams it to its output files. Empty input produces a single empty array.
    """
    if not sort_cols:
        df = df.withColumn(_ARRIVAL_ORDER_COLUMN, F.monotonically_increasing_id())
        sort_cols = [_ARRIVAL_ORDER_COLUMN]
    materialized_df = materialize(df)
    if row_count := materialized_df.count():
        num_partitions = min(
            get_parallelism(df.sparkSession),
            math.ceil(row_count / _MIN_RECORDS_PER_TASK),
        )
        bucketed_df = assign_range_buckets(
            materialized_df, row_count, sort_cols, num_partitions
        ).repartitionById(num_partitions, RANGE_BUCKET_COLUMN)
        lines_df = bucketed_df.select(
            _format_array_line(fields, sort_cols, records_per_file)
        )
    else:
        lines_df = create_local_df(df.sparkSession, [("[]",)], "line STRING")
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(path)


def _format_array_line(
    fields: Sequence[str], sort_cols: Sequence[str], records_per_file: int
) -> Column:
    """Serialize a record to JSON, adding array brackets or a comma based on its position in the file."""
    window = Window.partitionBy(RANGE_BUCKET_COLUMN).orderBy(*sort_cols)
    position = (F.row_number().over(window) - 1) % records_per_file
    is_last = (position == records_per_file - 1) | F.lead(sort_cols[0]).over(
        window
    ).isNull()
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.concat(
        F.when(position == 0, "[\n").otherwise(""),
        record,
        F.when(is_last, "\n]").otherwise(","),
    )


def read_json_arrays(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a JSON file or directory with the declared schema, failing on missing or malformed files."""
    return (
        spark.read.schema(spec.ddl).options(multiLine=True, mode="FAILFAST").json(path)
    )
