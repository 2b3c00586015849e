"""Group near-duplicates by SimHash, using a grid range join over per-segment popcounts.

A fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the segment popcounts.
Flipping one bit moves the point by one step, so Manhattan distance is a lower bound on Hamming distance.

The dimensions are divided among ``max_distance // 2 + 1`` grids. Two points within range are at most one step apart
in at least one grid, so each point probes its own cell and the next higher cell along each axis. Candidate pairs that
share a cell are filtered by the Manhattan bound and then by exact Hamming distance. Only distinct fingerprints are
compared, dense cells are split into tiles, and each task returns a spanning forest instead of all its edges. The
joins that assign component IDs are salted to handle skew from large groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchledger.llm.batches import (
    chunk_by_size,
    rebatch,
    map_texts,
    configure_workers,
    concat_ranges,
)
from touchledger.llm.components import connected_components, union_sets
from touchledger.llm.corpus import document_join_key, unique_column_name
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize

SEED = 42
POINTS_PER_BLOCK = 512

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
_PAIRS_PER_BATCH = 1 << 19
_POINTS_PER_BATCH = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little", signed=True)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``representative`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and that document is its representative. Null text is treated as
    empty. Documents with null IDs are connected as usual but sort last; ties on ID are broken by text hash.
    """
    fingerprints = map_texts(
        docs, lambda texts: [fingerprint(text, shingle_words) for text in texts], "long"
    )
    fingerprinted = materialize(
        docs.select(document_join_key().alias("row"), fingerprints.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row")
    points = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(points, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    connected = materialize(points.join(components, "fingerprint"))
    component_reps = materialize(
        connected.groupBy("component").agg(F.min("first").alias("head"))
    )
    connected_reps = lookup(
        connected, component_reps, "component", spread_by="fingerprint"
    ).select("fingerprint", "head")
    fingerprint_reps = points.join(connected_reps, "fingerprint", "left")
    fingerprint_reps = materialize(
        fingerprint_reps.select(
            "fingerprint", F.coalesce("head", "first")["row"].alias("head")
        )
    )
    return lookup(
        fingerprinted, fingerprint_reps, "fingerprint", spread_by="row"
    ).select(
        "row.*",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        (F.col("head") == F.col("row")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping one representative row, with all its columns, per ``simhash_groups`` group."""
    key_column = unique_column_name(docs, "row")
    rank_column = unique_column_name(docs, "copy")
    representatives = simhash_groups(docs, shingle_words, max_distance).filter(
        "representative"
    )
    representatives = materialize(
        representatives.select(F.struct("doc_id", "text_hash").alias(key_column))
    )
    ranked = docs.withColumn(key_column, document_join_key())
    ranked = ranked.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    deduplicated = ranked.filter(F.col(rank_column) == 1).join(
        representatives.distinct(), key_column, "left_semi"
    )
    return deduplicated.drop(key_column, rank_column)


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, block_size: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all pairs in range."""
    if not 0 <= max_distance < 2 * _SEGMENTS:
        raise ValueError("max_distance must be from 0 to 63")
    configure_workers(points.sparkSession)
    cell_points = _assign_grid_cells(points, max(max_distance // 2 + 1, 2))
    # Most neighbouring cells are empty, so drop those probes early.
    cell_points = materialize(
        cell_points.join(
            cell_points.filter(~F.col("visitor")).select("cell"), "cell", "left_semi"
        )
    )
    cell_counts = cell_points.groupBy("cell").count().filter("count > 1")
    members = cell_points.join(
        materialize(
            cell_counts.select(
                "cell", F.ceil(F.col("count") / block_size).alias("blocks")
            )
        ),
        "cell",
    )
    members = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    tile = F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other"))
    tiles = members.select(tile.alias("tile"), "visitor", "fingerprint").repartition(
        "tile"
    )
    return tiles.sortWithinPartitions("tile", "visitor").mapInArrow(
        partial(_find_edges_in_tiles, max_distance), "a long, b long"
    )


def _assign_grid_cells(points: DataFrame, n_grids: int) -> DataFrame:
    """Assign each point to its own ``cell`` in every grid and, as a probe (``visitor``), to the cells one step higher."""
    low, high = (
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(_LOW_BITS_MASK)
        for shift in (0, 1)
    )
    popcounts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))

    def build_grid_entry(grid: int) -> Column:
        start, end = (_SEGMENTS * boundary // n_grids for boundary in (grid, grid + 1))
        cell = F.shiftrightunsigned(popcounts, 2 * start).bitwiseAND(
            4 ** (end - start) - 1
        ) + (grid << _SEGMENTS)
        steps = F.array(
            *(
                F.lit(step).cast("long")
                for step in [0, *(4**axis for axis in range(end - start))]
            )
        )
        return F.struct(cell.alias("home"), steps.alias("steps"))

    base_cells = points.select(
        "fingerprint", F.inline(F.array(*map(build_grid_entry, range(n_grids))))
    )
    cell_steps = base_cells.select(
        "fingerprint", "home", F.explode("steps").alias("step")
    )
    # Skip axes where the popcount is already at its maximum of two.
    cell_steps = cell_steps.filter(F.col("home").bitwiseAND(2 * F.col("step")) == 0)
    return cell_steps.selectExpr(
        "fingerprint", "home + step AS cell", "step > 0 AS visitor"
    )


def unary_popcounts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount as 00, 01 or 11, so the Hamming distance of two codes is the Manhattan distance."""
    low = fingerprints & _LOW_BITS_MASK
    high = fingerprints >> 1 & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def _find_edges_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _POINTS_PER_BATCH, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints, node_ids = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)
        popcounts = unary_popcounts(bits)
        roots = np.arange(len(bits))
        positions = np.arange(len(tiles))
        # Non-probe rows sort first within a tile, and each is paired with every later row in that tile.
        pair_counts = (
            np.searchsorted(tiles, tiles, "right") - positions - 1
        ) * ~np.asarray(batch["visitor"])
        for chunk in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(node_ids[chunk], pair_counts[chunk])
            right = node_ids[concat_ranges(positions[chunk] + 1, pair_counts[chunk])]
            for encoding in (popcounts, bits):
                in_range = (
                    np.bitwise_count(encoding[left] ^ encoding[right]) <= max_distance
                )
                left, right = left[in_range], right[in_range]
            union_sets(roots, left, right)
        non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
        )
