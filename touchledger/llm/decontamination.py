"""Detect benchmark contamination in documents using an inverted index of word shingles.

A passage no longer than a benchmark item matches if it contains enough of the item's word shingles, each weighted by
its length. Case and punctuation are ignored throughout.

Every document shingle is looked up, and a single sweep over the shingles shared with an item scores all passages.
This finds every passage that reaches the threshold, which a SimHash radius search cannot guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import (
    chunk_by_size,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from touchledger.llm.corpus import document_join_key, unique_column_name
from touchledger.llm.words import Words, hash_ngrams
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize

MAX_INDEX_BYTES = 64 << 20
LEAKS_TYPE = "array<struct<item_id:long,similarity:double,first_word:long>>"

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_MATCHES_PER_BATCH = 1 << 18
_TEXT_BYTES_PER_BATCH = 1 << 19
# An index entry is one distinct shingle of an item. Its fields are the shingle's hash, word count, character count and
# frequency in the item, then the word position of the item's last shingle and the total weight of the item's shingles.
_ENTRY_FIELDS = ("shingle", "size", "weight", "repeats", "reach", "total")
_ENTRIES_TYPE = f"array<struct<{','.join(f'{name}:long' for name in _ENTRY_FIELDS)}>>"
# Rounded up from 104 bytes: the fields above, the item number, a Bloom filter slot and the item ID as a Python object.
_ENTRY_BYTES = 128
_SHINGLES_TYPE = "array<struct<shingle:long,positions:array<long>>>"
_PAIRS_DDL = "row struct<doc_id:long,text_hash:long>, item_id long, similarity double, first_word long"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to an item. An item shorter than ``shingle_words`` forms a single shingle."""

    shingle_words: int = 5
    threshold: float = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    output_col: str = "leaks",
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the benchmark matches in each full text as ``item_id``, ``similarity`` and ``first_word``, sorted by item.

    If the benchmark index fits in ``index_bytes``, it is sent to the executors to avoid shuffling the documents.
    Otherwise the two sides are joined on their shingles, with the same result.

    All rows are preserved. On either side, null texts and texts without words never match. Duplicate items count
    once. If an item occurs several times in a text, the most similar match is reported, with ties going to the
    earliest. A text shorter than an item is compared with it as a whole.
    """
    entries = _build_index_entries(benchmark, config.shingle_words)
    empty_leaks = F.array().cast(LEAKS_TYPE)
    num_entries, sizes = entries.agg(F.count("*"), F.collect_set("size")).first()
    if not num_entries:
        return docs.withColumn(output_col, empty_leaks)
    max_entries = max(index_bytes // _ENTRY_BYTES, 1)
    bloom_filter = ShingleBloomFilter.of(entries, sizes, min(num_entries, max_entries))
    if num_entries <= max_entries:
        index = BenchmarkIndex.of(entries, bloom_filter, config.threshold)
        return docs.withColumn(
            output_col,
            F.sort_array(
                map_texts(docs, index.leaks, LEAKS_TYPE, _TEXT_BYTES_PER_BATCH)
            ),
        )

    docs = docs.withColumn(output_col, empty_leaks)
    key_col = unique_column_name(docs, "row")
    leaks_col = unique_column_name(docs, "found")
    leaks_df = materialize(
        _find_leaks_by_join(docs, entries, bloom_filter, config.threshold)
    ).toDF(key_col, leaks_col)
    joined = docs.join(leaks_df, document_join_key() == F.col(key_col), "left")
    return joined.withColumn(output_col, F.coalesce(leaks_col, empty_leaks)).drop(
        key_col, leaks_col
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, preserving the input schema."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


@dataclass(frozen=True)
class ShingleBloomFilter:
    """Single-hash Bloom filter over the benchmark's shingles. ``sizes`` lists their distinct lengths in words."""

    sizes: list[int]
    bits: np.ndarray

    @classmethod
    def of(
        cls, entries: DataFrame, sizes: list[int], num_slots: int
    ) -> ShingleBloomFilter:
        by_slot = entries.groupBy(
            F.pmod(F.shiftright("shingle", 6), F.lit(num_slots)).alias("slot")
        )
        slot_masks = by_slot.agg(
            F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
        ).toArrow()
        bits = np.zeros(num_slots, np.int64)
        bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(sizes, bits)

    def shingles(self, texts: list[str]) -> list[list[tuple]]:
        """Return ``occurrences`` grouped by text, as (hash, positions) pairs."""
        text_ids, shingles, offsets, positions = (
            values.tolist() for values in self.occurrences(texts)
        )
        results = [[] for _ in texts]
        for text_id, shingle, (start, end) in zip(
            text_ids, shingles, pairwise(offsets)
        ):
            results[text_id].append((shingle, positions[start:end]))
        return results

    def occurrences(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Filter each text's distinct shingles, returning text indices, hashes, offsets and sorted positions."""
        words, hits = Words.of(texts), []
        text_ids = words.owners
        for size in self.sizes:
            hashes = hash_ngrams(words.hashes, size).view(np.int64)
            starts = np.flatnonzero(
                self.bits.take((hashes >> 6) % len(self.bits)) >> (hashes & 63) & 1
            )
            starts = starts[text_ids[starts] == text_ids[starts + size - 1]]
            hits.append(
                np.stack(
                    [
                        starts - words.offsets[text_ids[starts]],
                        hashes[starts],
                        text_ids[starts],
                    ]
                )
            )
        hits = np.hstack(hits)
        positions, shingles, text_ids = hits[:, np.lexsort(hits)]
        group_starts = np.flatnonzero(run_start_mask(text_ids, shingles))
        return (
            text_ids[group_starts],
            shingles[group_starts],
            np.append(group_starts, len(positions)),
            positions,
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """In-memory inverted index: columnar ``entries`` sorted by shingle hash, with the item ID of each entry."""

    entries: dict[str, np.ndarray]
    item_ids: list[int | None]
    sieve: ShingleBloomFilter
    threshold: float

    @classmethod
    def of(
        cls, entries: DataFrame, bloom_filter: ShingleBloomFilter, threshold: float
    ) -> BenchmarkIndex:
        table = entries.orderBy("shingle").toArrow()
        columns = {name: table[name].to_numpy() for name in ("item", *_ENTRY_FIELDS)}
        return cls(columns, table["item_id"].to_pylist(), bloom_filter, threshold)

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        text_ids, shingles, offsets, positions = self.sieve.occurrences(texts)
        results = [[] for _ in texts]
        counts = np.diff(offsets)
        for shingle_idx, entry_idx, pair_starts in self._candidates(
            text_ids, shingles, counts
        ):
            entries = {name: values[entry_idx] for name, values in self.entries.items()}
            hit_positions = positions[
                concat_ranges(offsets[shingle_idx], counts[shingle_idx])
            ]
            for pair_start, similarity, first_word in zip(
                pair_starts,
                *_find_best_passages(
                    entries, pair_starts, counts[shingle_idx], hit_positions
                ),
            ):
                if similarity >= self.threshold:
                    results[text_ids[shingle_idx[pair_start]]].append(
                        (
                            self.item_ids[entry_idx[pair_start]],
                            float(similarity),
                            int(first_word),
                        )
                    )
        return results

    def _candidates(
        self, text_ids: np.ndarray, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (text, item) pairs whose shared shingle weight reaches the threshold, ignoring position.

        Each batch holds the matched shingle indices, their entry indices, and each pair's start offset in both arrays.
        """
        entry_hashes, item, weight, repeats, total = map(
            self.entries.get, ("shingle", "item", "weight", "repeats", "total")
        )
        match_starts = np.searchsorted(entry_hashes, shingles)
        match_counts = np.searchsorted(entry_hashes, shingles, "right") - match_starts
        for chunk in _chunk_by_group(run_start_mask(text_ids), match_counts):
            shingle_idx = np.arange(chunk.start, chunk.stop).repeat(match_counts[chunk])
            entry_idx = concat_ranges(match_starts[chunk], match_counts[chunk])
            order = np.lexsort((item[entry_idx], text_ids[shingle_idx]))
            shingle_idx = shingle_idx[order]
            entry_idx = entry_idx[order]
            is_pair_start = run_start_mask(text_ids[shingle_idx], item[entry_idx])
            pair_ids = np.cumsum(is_pair_start) - 1
            shared_weight = np.bincount(
                pair_ids,
                weight[entry_idx] * np.minimum(repeats[entry_idx], counts[shingle_idx]),
            )
            is_candidate = shared_weight[pair_ids] / total[entry_idx] >= self.threshold
            shingle_idx = shingle_idx[is_candidate]
            entry_idx = entry_idx[is_candidate]
            is_pair_start = is_pair_start[is_candidate]
            for batch in _chunk_by_group(is_pair_start, counts[shingle_idx]):
                yield shingle_idx[batch], entry_idx[batch], np.flatnonzero(
                    is_pair_start[batch]
                )


def _chunk_by_group(is_group_start: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices like ``chunk_by_size``, without splitting a group across chunks."""
    boundaries = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    for chunk in chunk_by_size(
        np.diff(sizes_to_offsets(sizes)[boundaries]), _MATCHES_PER_BATCH
    ):
        yield slice(boundaries[chunk.start], boundaries[chunk.stop])


def _find_best_passages(
    entries: dict[str, np.ndarray],
    pair_starts: np.ndarray,
    counts: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each (text, item) pair's highest passage similarity and the earliest start word that achieves it.

    ``pair_starts`` holds each pair's offset into ``entries``, and ``counts`` the number of ``positions`` per entry.
    """
    pair_ids = np.searchsorted(pair_starts, np.arange(len(counts)), "right").repeat(
        counts
    )
    weights, repeats, max_offset = (
        entries[name].repeat(counts) for name in ("weight", "repeats", "reach")
    )
    # A shingle adds its weight to each passage containing it, with its count capped at its frequency in the item.
    prev_positions = positions.take(np.arange(len(positions)) - repeats, mode="clip")
    prev_positions[concat_ranges(np.zeros_like(counts), counts) < repeats] = -1
    starts = np.concatenate(
        [np.maximum(positions - max_offset, prev_positions + 1), positions + 1]
    )
    pair_ids = np.tile(pair_ids, 2)
    deltas = np.concatenate([weights, -weights])
    # Apply negative deltas first so the running sum never overshoots a passage's score. Each pair's deltas sum to 0.
    order = np.lexsort((deltas, starts, pair_ids))
    pair_ids = pair_ids[order]
    starts = starts[order]
    shared_weight = np.cumsum(deltas[order])
    best_idx = np.lexsort((-shared_weight, pair_ids))[run_start_mask(pair_ids)]
    return shared_weight[best_idx] / entries["total"][pair_starts], starts[best_idx]


def _compute_item_entries(shingle_words: int, texts: list[str]) -> list[list[tuple]]:
    words = Words.of(texts)
    results = [[] for _ in texts]
    for item_entries, (start, end) in zip(results, pairwise(words.offsets.tolist())):
        if size := min(shingle_words, end - start):
            hashes = hash_ngrams(words.hashes[start:end], size).view(np.int64)
            char_offsets = sizes_to_offsets(words.lengths[start:end])
            weights = char_offsets[size:] - char_offsets[:-size]
            shingles, first_idx, repeats = np.unique(
                hashes, return_index=True, return_counts=True
            )
            columns = np.broadcast_arrays(
                shingles,
                size,
                weights[first_idx],
                repeats,
                len(hashes) - 1,
                weights.sum(),
            )
            item_entries += zip(*(column.tolist() for column in columns))
    return results


def _build_index_entries(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Build entries for all distinct items. ``item`` is a surrogate key, as ``item_id`` may be null or duplicated."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_entries = map_texts(
        items,
        partial(_compute_item_entries, shingle_words),
        _ENTRIES_TYPE,
        _TEXT_BYTES_PER_BATCH,
    )
    items = items.select(
        "item_id",
        F.monotonically_increasing_id().alias("item"),
        item_entries.alias("entries"),
    )
    return materialize(items.select("item_id", "item", F.inline("entries")))


def _find_leaks_by_join(
    docs: DataFrame,
    entries: DataFrame,
    bloom_filter: ShingleBloomFilter,
    threshold: float,
) -> DataFrame:
    """Return the join key and leaks of each distinct contaminated document."""
    filtered_shingles = map_texts(
        docs, bloom_filter.shingles, _SHINGLES_TYPE, _TEXT_BYTES_PER_BATCH
    )
    shingles = docs.select(
        document_join_key().alias("row"), filtered_shingles.alias("passed")
    ).select("row", F.inline("passed"))
    matches = lookup(
        materialize(shingles.distinct()), entries, "shingle", spread_by="row"
    )
    pairs = matches.groupBy("row", "item", "item_id").agg(
        (
            F.sum(F.col("weight") * F.least("repeats", F.size("positions")))
            / F.max("total")
        ).alias("at_most"),
        F.collect_list(F.struct(*_ENTRY_FIELDS, "positions")).alias("shared"),
    )
    scored = pairs.filter(F.col("at_most") >= threshold).mapInArrow(
        _score_pairs, _PAIRS_DDL
    )
    leaks = F.sort_array(
        F.collect_list(F.struct("item_id", "similarity", "first_word"))
    )
    return (
        scored.filter(F.col("similarity") >= threshold)
        .groupBy("row")
        .agg(leaks.alias("leaks"))
    )


def _score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = batch["shared"].flatten()
        entries = {name: matches.field(name).to_numpy() for name in _ENTRY_FIELDS}
        positions = matches.field("positions")
        pair_starts = sizes_to_offsets(batch["shared"].value_lengths())[:-1]
        counts = positions.value_lengths().to_numpy()
        best_passages = _find_best_passages(
            entries, pair_starts, counts, positions.flatten().to_numpy()
        )
        yield pa.record_batch(
            [batch["row"], batch["item_id"], *best_passages],
            ["row", "item_id", "similarity", "first_word"],
        )


class HammingIndex:
    """Multi-index hash tables for finding all stored 64-bit values within a Hamming radius of a query.

    The block radii, each plus one, sum to more than the radius, so every match is within at least one block's radius.
    """

    def __init__(self, values: np.ndarray, radius: int):
        self._values = values
        self._radius = radius
        self._tables = []
        for keys, flip_masks in zip(
            _split_into_blocks(values), _block_flip_masks(radius)
        ):
            neighbour_keys = (keys[:, None] ^ flip_masks).ravel()
            offsets = sizes_to_offsets(
                np.bincount(neighbour_keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            entries = (
                np.argsort(neighbour_keys, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            self._tables.append((np.diff(offsets) > 0, offsets, entries))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored value index) pairs within the Hamming radius."""
        pairs = set()
        for keys, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(keys))
            keys = keys.take(query_idx).astype(np.intp)
            cursors = offsets.take(keys)
            ends = offsets.take(keys + 1)
            while len(query_idx):
                value_idx = entries.take(cursors)
                distances = np.bitwise_count(
                    self._values.take(value_idx) ^ queries.take(query_idx)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.update(
                    zip(query_idx[matches].tolist(), value_idx[matches].tolist())
                )
                cursors += 1
                active = np.flatnonzero(cursors < ends)
                query_idx = query_idx.take(active)
                cursors = cursors.take(active)
                ends = ends.take(active)
        return pairs


def window_fingerprints(hashes: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """Yield the word-bigram SimHash of every window, for each window size. One-word windows use the word's hash."""
    counter_dtype = np.min_scalar_type(max(sizes))
    bits = (
        np.unpackbits(hash_ngrams(hashes, 2).view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    # Counters are packed into 64-bit words. Prefix sums overflow into adjacent counters, but subtraction cancels that.
    packed = bits.view(np.uint64)
    prefix_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
    np.cumsum(packed, axis=0, out=prefix_sums[1:])
    for num_bigrams in (size - 1 for size in sizes):
        if num_bigrams:
            yield np.packbits(
                (prefix_sums[num_bigrams:] - prefix_sums[:-num_bigrams]).view(
                    counter_dtype
                )
                > num_bigrams // 2
            ).view(np.uint64)
        else:
            yield hashes


def _split_into_blocks(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


@cache
def _block_flip_masks(radius: int) -> list[np.ndarray]:
    """Return each block's XOR masks for all bit flips within its share of the radius."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return [
        masks[np.bitwise_count(masks) < (radius + _NUM_BLOCKS - block) // _NUM_BLOCKS]
        for block in range(_NUM_BLOCKS)
    ]
