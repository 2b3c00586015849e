"""Shared source, table and checkpoint management for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.filesystem import HadoopPath
from touchledger.frames import estimate_size_bytes
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import get_parallelism
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder

MIN_REPLAY_BATCHES = 3

# Approximate input size per task in each batch when processing a backlog.
_BYTES_PER_TASK = 32 * 2**20
# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


class StreamJob:
    """A streaming job that updates tables under ``output_dir`` and resumes from the checkpoint stored there.

    It reads Parquet files as they land in ``<inbox_dir>/<feed>``. Without an inbox, it backfills the tables by
    replaying the feeds stored in ``data_dir``. It stops after processing all available data, unless ``every``
    sets a trigger interval such as ``"1 minute"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None = None,
        inbox_dir: str | None = None,
        every: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.inputs = Inputs(spark, data_dir)
        self.output_dir = output_dir or new_scratch_path(spark)
        self._inbox_dir = inbox_dir
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._state_dir = f"{self.output_dir}/streams/{name}"

    def table(self, spec: TableSpec, initial_df: DataFrame | None = None) -> Table:
        return Table(self.spark, self.output_dir, spec).create_if_absent(initial_df)

    def lookup_table(
        self, spec: TableSpec, df: DataFrame, *sources: TableSpec
    ) -> DataFrame:
        """Return a stored copy of ``df``, clustered according to ``spec`` and rebuilt only when a source changes."""
        table = Table(self.spark, self._state_dir, spec)
        label = f"inputs {self.inputs.version(*sources)}"
        if not table.was_written_by(label):
            table.copy_from(df.select(*spec.columns), label)
        return table.read()

    def feed(self, spec: TableSpec) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.schema(spec.ddl)
        num_tasks = get_parallelism(self.spark)
        # By default, Spark skips files that are a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self._inbox_dir:
            # Unlike a directory path, a glob allows resuming from a replay's checkpoint and may match no files yet.
            inbox_glob = f"{self._inbox_dir}/{spec.name}/*.parquet"
            return reader.option(
                "maxBytesPerTrigger", num_tasks * _BYTES_PER_TASK
            ).parquet(inbox_glob)
        path = self._replay_files(spec)
        num_files = sum(
            name.endswith(".parquet") for name in HadoopPath(self.spark, path).names()
        )
        return reader.option(
            "maxFilesPerTrigger",
            max(1, min(num_tasks, num_files // MIN_REPLAY_BATCHES)),
        ).parquet(path)

    def run(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call ``handler`` with each micro-batch of ``stream_df`` and a label that is stable across retries.

        Tables skip a patch whose label is already committed, so each batch is applied exactly once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Materialize so that state is updated only once, and read back in the outer session to use AQE.
                handler(
                    materialize(batch_df, self.spark), f"{self.name} batch {batch_id}"
                )

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**self._trigger)
        )
        with _apply_state_store_defaults(self.spark):
            query = writer.option(
                "checkpointLocation", f"{self._state_dir}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _replay_files(self, spec: TableSpec) -> str:
        """Return the path of an evenly repartitioned copy of the feed, written once so restarts see the same files."""
        replay_folder = VersionedFolder(
            self.spark, f"{self._state_dir}/replay/{spec.name}"
        )
        if replay_folder.version is None:
            df = self.inputs.read(spec)
            num_files = MIN_REPLAY_BATCHES * (
                1 + estimate_size_bytes(df) // (MIN_REPLAY_BATCHES * _BYTES_PER_TASK)
            )
            with replay_folder.replacing() as path:
                df.repartition(num_files).write.parquet(path)
        return replay_folder.current_path()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation reduces them
    before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies the session config when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
