"""Exact top-k search by integer inner product, with block-max pruning.

Candidates are grouped into blocks of consecutive ids, and each block stores the minimum and maximum
of every dimension. Combined with a query, these give an upper bound on all scores in the block.
Each query visits blocks in descending order of bound and scores them through their forward index,
stopping once a bound falls below its k-th best score
(Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning").
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardledger.llm import arrays
from wardledger.sources.workspace import materialize_with_metrics

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)
_INITIAL_BATCH_BLOCKS = 4
_BLOCKS_PER_RANGE = 4


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Return floor(``scale`` * x) per component, or null for a null or non-finite vector."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    limit = lit(2.0**62)
    scaled = transform(
        doubles, lambda x: floor(greatest(-limit, least(x * scale, limit)))
    )
    return when(is_finite, scaled)


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    block_size: int = 64,
    shard_size: int = 16_384,
    query_group_size: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Self-matches are excluded, and ties
    go to the smaller id. Each task searches one candidate shard for one query group; their sizes do
    not affect the result. Whole id ranges are assigned to shards, so blocks hold adjacent ids and
    keep tight bounds regardless of the shard count.

    Rows with a null id, vector or component are dropped, rows are deduplicated by id, and other
    columns are ignored. Shorter vectors are zero-padded. Scores are clamped to the int64 range. If
    there are fewer than ``k`` candidates, all are returned.
    """
    queries, num_groups = partition_by_id_range(queries, query_group_size, 1)
    candidates, num_shards = partition_by_id_range(
        candidates, shard_size, _BLOCKS_PER_RANGE * block_size
    )

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, replica_col: str, num_replicas: int
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.select(
            "vec_id",
            "vector",
            col("part").alias(partition_col),
            replica_id.alias(replica_col),
        )

    hits = (
        replicate_to_tiles(queries, "group", "shard", num_shards)
        .groupBy("group", "shard")
        .cogroup(
            replicate_to_tiles(candidates, "shard", "group", num_groups).groupBy(
                "group", "shard"
            )
        )
        .applyInArrow(
            lambda query_group, candidate_shard: _search_tile(
                query_group, candidate_shard, k, block_size
            ),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex:
    """Block-max index over vectors sorted by id. Tracks the number of blocks scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.ids = ids
        self.vectors = vectors
        self.block_size = block_size
        starts = np.arange(0, len(ids), block_size)
        self.highest = np.maximum.reduceat(vectors, starts)
        self.lowest = np.minimum.reduceat(vectors, starts)
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the query row indices, candidate ids and scores of the top ``k`` hits per query.

        All queries advance in lockstep, doubling the number of blocks each round, so queries that
        visit the same block share one matrix multiplication.
        """
        upper_bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        upper_bounds = _to_int64(upper_bounds)
        order = np.argsort(upper_bounds, axis=1)[:, ::-1]
        kth_score = np.full(len(queries), _INT64_INFO.min)
        kth_id = np.full(len(queries), _INT64_INFO.max)
        top_hits = [np.empty(0, np.int64)] * 3
        offset, batch_size = 0, _INITIAL_BATCH_BLOCKS
        while True:
            blocks = order[:, offset : offset + batch_size]
            rows, cols = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, 1) >= kth_score[:, None]
            )
            if not len(rows):
                return top_hits
            blocks = blocks[rows, cols]
            by_block = np.argsort(blocks)
            hits = [top_hits]
            for pair_indices in np.split(
                by_block, arrays.find_run_boundaries(blocks[by_block])[1:-1]
            ):
                query_rows = rows[pair_indices]
                ids, scores = self._score(blocks[pair_indices[0]], queries[query_rows])
                is_competitive = (scores >= kth_score[query_rows, None]) & (
                    ids != query_ids[query_rows, None]
                )
                # Break ties with the k-th hit by smaller id, so duplicate vectors don't accumulate.
                is_competitive &= (scores > kth_score[query_rows, None]) | (
                    ids <= kth_id[query_rows, None]
                )
                hit_rows, hit_cols = np.nonzero(is_competitive)
                hits.append(
                    [query_rows[hit_rows], ids[hit_cols], scores[hit_rows, hit_cols]]
                )
            rows, ids, scores = map(np.concatenate, zip(*hits))
            ranking = np.lexsort([ids, ~scores, rows])
            ranks = arrays.positions_within_groups(
                np.diff(arrays.find_run_boundaries(rows[ranking]))
            )
            top_indices = ranking[ranks < k]
            kth_indices = ranking[ranks == k - 1]
            top_hits = [rows[top_indices], ids[top_indices], scores[top_indices]]
            kth_score[rows[kth_indices]], kth_id[rows[kth_indices]] = (
                scores[kth_indices],
                ids[kth_indices],
            )
            offset = offset + batch_size
            batch_size = 2 * batch_size

    def _score(self, block: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's candidate ids and its query-by-candidate score matrix."""
        self.blocks_scored += len(queries)
        block_slice = slice(block * self.block_size, (block + 1) * self.block_size)
        return self.ids[block_slice], _to_int64(queries @ self.vectors[block_slice].T)


def partition_by_id_range(
    df: DataFrame, partition_size: int, width: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a partition id in ``part``, and the number of partitions.

    Partitions hold about ``partition_size`` rows. Ids are bucketed into ranges of ``width``, and a
    range is never split across partitions.
    """
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    materialized, metrics = materialize_with_metrics(vectors, count=count("vector"))
    materialized = materialized.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    num_partitions = max(math.ceil(metrics["count"] / partition_size), 1)
    partition_id = pmod(
        xxhash64(expr(f"vec_id DIV {min(width, partition_size)}")), num_partitions
    )
    return materialized.withColumn("part", partition_id.cast("int")), num_partitions


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, block_size: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    (query_ids, query_matrix), (ids, candidate_matrix) = _to_padded_matrix(
        queries
    ), _to_padded_matrix(candidates)
    num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    max_abs = [
        max(int(m.max(initial=0)), -int(m.min(initial=0)))
        for m in (query_matrix, candidate_matrix)
    ]
    # float64 multiplication is fastest and exact below 2**53; otherwise fall back to Python integers.
    dtype = np.float64 if num_dims * math.prod(max_abs) < 2**53 else object
    index = BlockIndex(ids, candidate_matrix[:, :num_dims].astype(dtype), block_size)
    rows, hit_ids, scores = index.search(
        query_ids, query_matrix[:, :num_dims].astype(dtype), k
    )
    return pa.table([query_ids[rows], hit_ids, scores], schema=_HITS_SCHEMA)


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors as a zero-padded matrix."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    vectors = table["vector"].take(first_indices).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return ids, matrix


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)
