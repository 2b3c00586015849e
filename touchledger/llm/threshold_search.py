"""Exact top-k inner product search over integer vectors, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards and queries into blocks, and each task searches one shard for one block. It
sorts the shard along every dimension and scans each sorted list in the direction given by the sign of the query
component. Every visited vector is scored in full. The values at the current depth give an upper bound on the score
of any unvisited vector, and a query stops once that bound is below its k-th best score. The per-shard results are
then merged.

Queries stop sooner when a few dimensions dominate the data. With isotropic data, nearly all vectors are visited.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.batches import configure_workers
from touchledger.scratch import materialize

COMPONENTS_PER_SIDE = 1 << 20

_QUERIES_PER_BATCH = 128
_INT64_INFO = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component quantised to ``floor(scale * x)``.

    Rows are dropped if ``embedding`` is null or contains a null or non-finite component.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    components: int = COMPONENTS_PER_SIDE,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from ``quantise``. A query never matches its own id, and ties go to the smaller id. Rows with a
    null id or vector are dropped, and each id is deduplicated to its smallest vector. Shorter vectors are
    zero-padded. Scores saturate at the int64 limits. Each task holds about ``components`` values from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    configure_workers(spark)
    queries, num_blocks = _materialize_vectors(queries, components)
    candidates, num_shards = _materialize_vectors(candidates, components)
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism // num_blocks)
    query_blocks = queries.select(
        "*",
        _partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    candidate_shards = candidates.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _partition_id(num_shards).alias("shard"),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k) if block.num_rows and shard.num_rows else [],
            _RESULT_SCHEMA,
        )

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    ).filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of a shard's vectors, sorted along each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rising = np.argsort(vectors.T, axis=1).T

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k row indices, their scores and its final scan depth. Ties go to the lower index."""
        num_vectors, num_dims = self._vectors.shape
        k = min(k, num_vectors)
        rows = np.full((len(queries), k), num_vectors)
        scores = np.full((len(queries), k), _INT64_INFO.min)
        # Each dimension has two sorted lists: descending for positive weights and ascending for negative weights.
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        dim_indices = np.tile(np.arange(num_dims), 2)
        active = np.arange(len(queries))
        depths = np.zeros(len(queries), int)
        visited = np.zeros(num_vectors, bool)
        depth = 0
        while len(active):
            next_depth = min(2 * depth + k, num_vectors)
            entries = np.hstack(
                [self._rising[::-1][depth:next_depth], self._rising[depth:next_depth]]
            )
            scan_mask = weights[active].any(axis=0)
            scan_mask[0] = True
            new_rows = np.flatnonzero(
                (np.bincount(entries[:, scan_mask].ravel(), minlength=num_vectors) > 0)
                & ~visited
            )
            visited[new_rows] = True
            new_scores = _inner_products(queries[active], self._vectors[new_rows])
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )
            upper_bounds = _inner_products(
                weights[active], self._vectors[entries[-1], dim_indices][None]
            )[:, 0]
            depths[active] = depth = next_depth
            # Continue when the bound equals the k-th score, since an unvisited row with a lower index could tie.
            active = active[(upper_bounds >= scores[active, -1]) & ~visited.all()]
        return rows, scores, depths


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's top-k results."""
    k = rows.shape[1]
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    query_indices, column_indices = np.nonzero(
        scores >= np.partition(scores, -k)[:, [-k]]
    )
    rows = rows[query_indices, column_indices]
    scores = scores[query_indices, column_indices]
    top_indices = np.lexsort((rows, ~scores, query_indices))[
        np.searchsorted(query_indices, np.arange(len(new_scores)))[:, None]
        + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using floats if no sum can exceed 2^53 and Python integers otherwise."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    if (
        np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max(initial=0)
        < 2**53
    ):
        return (left_floats @ right_floats.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k + 1`` candidates for each query, since one may be a self-match."""
    shard = shard.sort_by("vec_id")
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
    )
    queries = _to_matrix(block, num_dims)
    index = SortedLists(_to_matrix(shard, num_dims))
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
        rows, scores, _ = index.search(queries[batch_slice], k + 1)
        yield pa.record_batch(
            [
                np.repeat(query_ids[batch_slice], rows.shape[1]),
                candidate_ids[rows].ravel(),
                scores.ravel(),
            ],
            _RESULT_SCHEMA,
        )


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, num_dims), np.int64)
    has_value = (
        np.arange(num_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix


def _materialize_vectors(vectors: DataFrame, components: int) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id, and return the materialized result and the number of partitions it needs."""
    valid_vectors = vectors.select(F.col("vec_id").cast("long"), "vector").dropna()
    deduplicated = materialize(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_vectors, num_dims = deduplicated.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    return deduplicated, num_vectors * (num_dims or 1) // components + 1


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
