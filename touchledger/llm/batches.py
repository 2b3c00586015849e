"""Helpers for running NumPy code over Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchledger.llm.corpus import text_or_empty
from touchledger.session import configure_worker_pythonpath

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts and make this package importable on workers, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    configure_worker_pythonpath(spark)


def map_texts(
    docs_df: DataFrame,
    func: Callable[[list[str]], Sequence],
    return_type: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning one result per document.

    ``func`` receives complete texts in chunks of about ``chunk_bytes``. Nulls become empty strings, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    configure_workers(docs_df.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
        return pa.concat_arrays(
            [pa.array(func(texts[chunk].to_pylist()), arrow_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty())
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int, key: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``batch_size`` rows. If sorted by an integer ``key``, rows with equal keys share a batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.num_rows for chunk in buffer) <= batch_size:
            continue
        rest = pa.concat_batches(buffer)
        while rest.num_rows > batch_size:
            end = (
                batch_size
                if key is None
                else np.searchsorted(
                    rest[key].to_numpy(), rest[key][batch_size - 1].as_py(), "right"
                )
            )
            if end == rest.num_rows:
                break
            yield rest.slice(0, end)
            rest = rest.slice(end)
        buffer = [rest]
    if any(chunk.num_rows for chunk in buffer):
        yield pa.concat_batches(buffer)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` for keys of up to 32 bits. NumPy's stable sort is only fast up to 16 bits."""
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def sliding_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index, start offset and length of each sliding window over concatenated sequences.

    Every sequence has at least one window. The last is aligned to the end of its sequence, so a window is shorter
    than ``size`` only if the whole sequence is.
    """
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - size, 0)
    counts = -(-last_start // stride) + 1
    sequence_ids = np.repeat(np.arange(len(lengths)), counts)
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_start[sequence_ids]
    )
    return (
        sequence_ids,
        offsets[sequence_ids] + relative_starts,
        np.minimum(lengths[sequence_ids], size),
    )


def window_values(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return the values of each window as a zero-padded array of shape ``(size, num_windows)``."""
    positions = np.arange(size)[:, None]
    if not len(values):
        return np.zeros((size, len(starts)), values.dtype)
    return values.take(starts + positions, mode="clip") * (positions < lengths)
