"""Remove substrings that already occur in an earlier document, using suffix arrays over shards of the corpus.

Shards are partitioned by content, so no match is lost across shards. The minimizer (``anchor``) of a window of
``min_length`` bytes is the smallest hash among its substrings of half that length, so equal windows have equal
minimizers. Adjacent windows usually share a minimizer, and a run of such windows forms a segment (``piece``).

1. Shuffle only the minimizers to find those that occur in multiple documents. Only their segments can match.
2. Partition these candidate segments by minimizer and build a suffix array per shard by induced sorting. Runs of
   suffixes with long common prefixes identify the first document that contains each window.
3. Handle skewed minimizers, which have more segments than fit in a shard, with exact partial aggregation instead.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.llm.batches import (
    chunk_by_size,
    rebatch,
    sizes_to_offsets,
    configure_workers,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from touchledger.llm.corpus import (
    document_join_key,
    materialize_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from touchledger.llm.suffix_array import permuted_lcp, suffix_array
from touchledger.llm.words import mix
from touchledger.scratch import materialize
from touchledger.session import get_parallelism

SEGMENTS_PER_SHARD = 1 << 14

_MAX_WINDOWS_PER_SEGMENT = 64
# Segments overlap, so their total size exceeds the source text. Shuffling in rounds reduces peak disk usage.
_ROUNDS = 3
_TEXT_BYTES_PER_BUCKET = 8 << 20
_WINDOWS_PER_BATCH = 1 << 15
_BYTES_PER_BATCH = 1 << 19
# UTF-8 never uses the highest byte values, so shifting bytes up by one leaves room for a 0 terminator and a separator.
_SEPARATOR = 0xFF
_SENTINEL_DOC_ID = np.iinfo(np.int64).max
_SPAN_DDL = "doc_id long, text_hash long, start int, end int"


class Segments(NamedTuple):
    """Runs of windows that share a minimizer, each with its row index, byte offset in that row and byte length."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, pieces_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``removed``, the maximal removed spans as UTF-8 offsets ``start`` and ``end``, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span boundary can fall inside a character. All rows are preserved, and null
    text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    configure_workers(docs.sparkSession)
    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("row", "found", "result")
    )
    spans = materialize_and_cleanup(
        docs.sparkSession,
        partial(_find_duplicate_spans, docs, min_length, pieces_per_shard),
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "struct<removed:array<struct<start:int,end:int>>,kept:binary>"
    ).asNondeterministic()
    joined = docs.withColumn(key_col, document_join_key()).join(
        spans.toDF(key_col, spans_col), key_col, "left"
    )
    joined = joined.withColumn(
        result_col, remove_spans_udf(text_or_empty().cast("binary"), spans_col)
    )
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in ("removed", "kept")}
    ).drop(key_col, spans_col, result_col)


def _find_duplicate_spans(
    docs: DataFrame, min_length: int, pieces_per_shard: int
) -> DataFrame:
    """Return the duplicate spans of each affected document, packed as ``start * 2^32 + end``.

    Each window belongs to at most one span, so the number of spans is bounded by the text length.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_join_key().alias("row"), F.col("text").cast("binary")
    ).select("row.*", "text")
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= min_length))
    candidates = texts.join(
        materialize_and_cleanup(
            spark, partial(_find_candidate_starts, texts, min_length)
        ),
        "doc_id",
    )
    segments = candidates.mapInArrow(
        partial(_extract_segments, min_length),
        f"{_SPAN_DDL}, anchor long, piece binary",
    )
    segments = materialize(
        segments.withColumn("round", F.pmod("anchor", F.lit(_ROUNDS)))
    )
    skewed_keys = materialize(
        segments.groupBy("anchor").count().filter(F.col("count") > pieces_per_shard)
    )

    spans = (
        []
        if skewed_keys.isEmpty()
        else _find_skewed_spans(
            segments.join(skewed_keys, "anchor", "left_semi"), min_length
        )
    )
    for round_index in range(_ROUNDS):
        unskewed = (
            segments.filter(F.col("round") == round_index)
            .drop("round")
            .join(skewed_keys, "anchor", "left_anti")
        )
        shards = unskewed.repartition("anchor").sortWithinPartitions("anchor")
        spans.append(
            materialize(
                shards.mapInArrow(
                    partial(_find_duplicates_in_shards, min_length, pieces_per_shard),
                    _SPAN_DDL,
                )
            )
        )
    packed_spans = F.collect_set(
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    ).alias("spans")
    spans_by_doc = union_all(spans).groupBy("doc_id", "text_hash").agg(packed_spans)
    return spans_by_doc.select(F.struct("doc_id", "text_hash").alias("row"), "spans")


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Segments:
    """Split concatenated texts, each at least one window long, so that every window is in exactly one segment."""
    stops = offsets[1:] - min_length + 1
    boundaries = np.concatenate([offsets[:-1], stops])
    starts, minimizers = [], []
    for batch_start in range(0, stops[-1], _WINDOWS_PER_BATCH):
        batch_minimizers = _compute_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_length - 1],
            min_length,
        )
        is_start = run_start_mask(batch_minimizers)
        is_start[0] = (
            not batch_start
            or batch_minimizers[0]
            != _compute_minimizers(
                data[batch_start - 1 : batch_start + min_length - 1], min_length
            )[0]
        )
        is_start[
            boundaries[
                (boundaries >= batch_start)
                & (boundaries < batch_start + len(batch_minimizers))
            ]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(run_starts + batch_start)
        minimizers.append(batch_minimizers.take(run_starts))
    starts = np.concatenate(starts)
    minimizers = mix(np.concatenate(minimizers))
    rows = np.repeat(np.arange(len(stops)), np.diff(np.searchsorted(starts, offsets)))
    window_counts = np.diff(starts, append=stops[-1]) * (starts < stops[rows])
    # Split long runs, since periodic text can keep the same minimizer indefinitely.
    segment_counts = -(-window_counts // _MAX_WINDOWS_PER_SEGMENT)
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    offsets_in_run = (
        np.arange(len(run_ids)) - sizes_to_offsets(segment_counts)[run_ids]
    ) * _MAX_WINDOWS_PER_SEGMENT
    lengths = (
        np.minimum(window_counts[run_ids] - offsets_in_run, _MAX_WINDOWS_PER_SEGMENT)
        + min_length
        - 1
    )
    return Segments(
        rows[run_ids],
        (starts - offsets[rows])[run_ids] + offsets_in_run,
        lengths,
        minimizers[run_ids],
    )


def _compute_minimizers(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the smallest hash among each window's half-length substrings. Hashes and minima both use doubling."""
    size = (min_length + 1) // 2
    hashes, width = data.astype(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        hashes = (hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)) ^ hashes[
            step:
        ]
        width += step
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    while width < min_length:
        step = min(width - size + 1, min_length - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _find_candidate_starts(texts: DataFrame, min_length: int) -> DataFrame:
    """Return, per ``doc_id``, the ``starts`` of segments whose minimizer may occur in another document."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = get_parallelism(texts.sparkSession)
    buckets = num_partitions * (
        total_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )
    schema = "bucket int, tags array<int>, doc_ids array<long>, starts array<int>"
    # Bucket assignment depends on batch contents, so sort to ensure that a retried task forms the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    occurrences = sorted_texts.mapInArrow(
        partial(_bucket_minimizers, min_length, buckets), schema
    )
    grouped = occurrences.repartitionById(num_partitions, "bucket").groupBy("bucket")
    candidates = grouped.applyInArrow(
        _filter_shared_minimizers, "doc_id long, start int"
    )
    return candidates.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def _bucket_minimizers(
    min_length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the low 31 bits of each minimizer as a tag, bucketed by the minimizer's high bits.

    A tag's lowest bit flags a minimizer that occurs in multiple rows of the batch. Only one representative then
    needs to reach that bucket. The other occurrences are bucketed by row, so frequent minimizers do not cause skew.
    """
    for batch in batches:
        segments = split_into_segments(*_binary_to_numpy(batch["text"]), min_length)
        doc_ids = batch["doc_id"].to_numpy()[segments.rows]
        order = stable_argsort(segments.anchors.astype(np.uint32))
        is_shared, is_representative = np.empty((2, len(order)), bool)
        is_shared[order] = _has_multiple_documents(
            segments.anchors[order], segments.rows[order]
        )
        is_representative[order] = run_start_mask(segments.anchors[order])
        bucket_keys = np.where(
            is_shared & ~is_representative,
            mix(doc_ids.view(np.uint64) + segments.rows.view(np.uint64)),
            segments.anchors,
        )
        bucket = ((bucket_keys >> 32) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        order = stable_argsort(bucket)
        tags = (segments.anchors << 1 | is_shared).astype(np.uint32).view(np.int32)
        columns = {
            "tags": tags[order],
            "doc_ids": doc_ids[order],
            "starts": segments.starts[order].astype(np.int32),
        }
        offsets = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **list_columns}
        )


def _filter_shared_minimizers(bucket: pa.Table) -> pa.Table:
    tags, doc_ids, starts = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("tags", "doc_ids", "starts")
    )
    order = stable_argsort(tags.view(np.uint32))
    tags = tags[order]
    is_shared = (tags & 1 == 1) | _has_multiple_documents(tags >> 1, doc_ids[order])
    shared_indices = np.sort(order[is_shared])
    return pa.table(
        {"doc_id": doc_ids[shared_indices], "start": starts[shared_indices]}
    )


def _has_multiple_documents(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    is_group_start = run_start_mask(sorted_keys)
    group_ids = np.cumsum(is_group_start)
    is_shared = np.zeros(len(group_ids) + 1, bool)
    is_shared[group_ids[run_start_mask(doc_ids) & ~is_group_start]] = True
    return is_shared[group_ids]


def _extract_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span, minimizer and bytes of the segments that begin at each row's ``starts``."""
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(
            np.diff(_binary_to_numpy(batch["text"])[1]), _BYTES_PER_BATCH
        )
    )
    for texts in chunks:
        data, offsets = _binary_to_numpy(texts["text"])
        is_candidate = np.zeros(len(data), bool)
        row_offsets = np.repeat(offsets[:-1], texts["starts"].value_lengths())
        # Texts with the same id share their starts, which at worst shuffles some unnecessary segments.
        is_candidate.put(
            row_offsets + texts["starts"].flatten().to_numpy(), True, mode="clip"
        )
        segments = split_into_segments(data, offsets, min_length)
        selected = np.flatnonzero(
            is_candidate[offsets[segments.rows] + segments.starts]
        )
        for batch_start in range(0, len(selected), SEGMENTS_PER_SHARD):
            rows, starts, lengths, minimizers = (
                column[selected[batch_start : batch_start + SEGMENTS_PER_SHARD]]
                for column in segments
            )
            spans = _build_span_batch(
                texts, rows, starts, starts + lengths
            ).append_column("anchor", pa.array(minimizers.view("i8")))
            yield spans.append_column(
                "piece",
                _numpy_to_binary(
                    data.take(concat_ranges(offsets[rows] + starts, lengths)), lengths
                ),
            )


def _find_duplicates_in_shards(
    min_length: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of consecutive windows that also occur under a smaller ``doc_id`` in the same shard."""
    for shard in rebatch(batches, size, "anchor"):
        segments = shard["piece"].dictionary_encode()
        doc_ids = shard["doc_id"].to_numpy()
        segment_ids = segments.indices.to_numpy()
        segment_doc_ids = np.full(len(segments.dictionary), _SENTINEL_DOC_ID)
        np.minimum.at(segment_doc_ids, segment_ids, doc_ids)
        min_doc_ids, offsets = _min_doc_id_per_window(
            segments.dictionary, segment_doc_ids, min_length
        )
        # The position after a segment's last window holds the sentinel id, so no run crosses a segment boundary.
        counts = pc.binary_length(shard["piece"]).to_numpy() - min_length + 2
        is_duplicate = min_doc_ids.take(
            concat_ranges(offsets[segment_ids], counts)
        ) < np.repeat(doc_ids, counts)
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(sizes_to_offsets(counts), starts, "right") - 1
        shift = (shard["start"].to_numpy() - sizes_to_offsets(counts)[:-1])[rows]
        yield _build_span_batch(
            shard, rows, starts + shift, stops + shift + min_length - 1
        )


def _min_doc_id_per_window(
    segments: pa.Array, doc_ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest document id containing each window of the distinct segments, and the segment offsets."""
    data, offsets = _binary_to_numpy(segments)
    text = np.insert(data + 1, offsets[1:], _SEPARATOR)
    text[-1] = 0
    offsets = (offsets + np.arange(len(offsets))).astype(np.int32)
    rows = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff(offsets))
    remaining_lengths = offsets[1:].take(rows) - np.arange(
        1, len(text) + 1, dtype=np.int32
    )
    suffixes = suffix_array(text)
    windows = suffixes.compress((remaining_lengths >= min_length).take(suffixes))
    group_starts = np.flatnonzero(
        permuted_lcp(text, suffixes, remaining_lengths).take(windows) < min_length
    )
    group_minima = np.minimum.reduceat(doc_ids.take(rows.take(windows)), group_starts)
    min_doc_ids = np.full(len(text), _SENTINEL_DOC_ID)
    min_doc_ids[windows] = np.repeat(
        group_minima, np.diff(group_starts, append=len(windows))
    )
    return min_doc_ids, offsets


def _find_skewed_spans(segments: DataFrame, min_length: int) -> list[DataFrame]:
    """Find duplicate spans by matching whole segments first, then individual windows of the remaining segments."""
    duplicate_spans, first_doc_segments = _split_at_first_document(
        materialize(segments)
    )
    last_offset = F.length("piece") - min_length
    windows = first_doc_segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset))
    ).withColumns(
        {
            "start": F.col("start") + F.col("offset"),
            "end": F.col("start") + F.col("offset") + min_length,
            "piece": F.substr("piece", F.col("offset") + 1, F.lit(min_length)),
        }
    )
    return [duplicate_spans, _split_at_first_document(materialize(windows))[0]]


def _split_at_first_document(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicates in later documents, and the rows from each segment's first document.

    Materializing the minimum ids lets adaptive query execution split skewed join partitions.
    """
    joined = segments.join(
        materialize(segments.groupBy("piece").agg(F.min("doc_id").alias("first"))),
        "piece",
    )
    duplicate_spans = joined.filter("doc_id > first").select(
        "doc_id", "text_hash", "start", "end"
    )
    return duplicate_spans, joined.filter("doc_id = first").drop("first")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = _binary_to_numpy(texts)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    # Sorting starts and ends independently preserves the boundaries of the merged intervals.
    starts, ends = (
        np.sort(offsets[rows] + bound)
        for bound in np.divmod(spans.flatten().to_numpy(), 1 << 32)
    )
    is_start = run_start_mask(rows)
    is_start[1:] |= starts[1:] > ends[:-1]
    rows, starts, ends = rows[is_start], starts[is_start], ends[np.roll(is_start, -1)]
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    sizes = np.diff(offsets) - np.bincount(rows, ends - starts, len(texts)).astype(
        np.int64
    )
    bounds = [(bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)]
    merged_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))), merged_spans
    )
    return pa.StructArray.from_arrays(
        [removed_spans, _numpy_to_binary(kept_bytes, sizes)], ["removed", "kept"]
    )


def _build_span_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: source[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        {**key_columns, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _binary_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _numpy_to_binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
