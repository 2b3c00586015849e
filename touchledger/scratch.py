"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchledger.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchledger-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` (or, without one, the application) exits."""
    folder = _scope.get() or _get_application_folder(spark, get_scratch_root(spark))
    return f"{folder.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate during long runs."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if provided.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
