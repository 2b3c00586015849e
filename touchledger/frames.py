"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can scan without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], schema.names), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses to choose a join strategy, without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)
