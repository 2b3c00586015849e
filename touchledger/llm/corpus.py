"""Corpus table readers and helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import estimate_size_bytes
from touchledger.scratch import new_scratch_path, scratch_scope

_SMALL_TABLE_BYTES = 64 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small and has too few files to use all cores."""
    docs_df = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs_df) <= _SMALL_TABLE_BYTES
        and len(docs_df.inputFiles()) < parallelism
    ):
        return docs_df.repartition(parallelism)
    return docs_df


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` to shared storage and eagerly delete its scratch tables and shuffle files.

    These would otherwise remain until the application exits or JVM garbage collection runs.
    """
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            df = build_df()
            df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a zero-based fold index that is deterministic across runs and platforms."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids and values other than 0 and 1. Conflicts resolve to 1."""
    valid_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_join_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
