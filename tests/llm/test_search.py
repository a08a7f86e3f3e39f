"""Tests for top-k vector search against brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa

from tests.llm.support import with_conflicting_columns
from tests.support import unordered
from wardledger.llm.queries import nearest_embeddings
from wardledger.llm.search import BlockIndex, partition_by_id_range, find_top_k_matches
from wardledger.specs import load_sql_spec


def vectors(spark, rows, column="vector", element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), column: pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def test_matches_sql_spec_on_sample_embeddings(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_sql_spec(nearest_embeddings)).to_arrow_table()
    actual = nearest_embeddings(spark, medium).toArrow()
    assert actual.schema.types == expected.schema.types and unordered(
        actual
    ) == unordered(expected)


def test_nearest_embeddings_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (-2, [0.5, 1.0]),
        (3, [-1.0]),
        (4, []),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (7, [None, 1.0]),
        (50, None),
        (None, [9.0, 9.0]),
    ]
    source = {"embeddings": vectors(spark, rows, "embedding", pa.float32())}
    assert unordered(nearest_embeddings(spark, source)) == [
        (0, 1, -2, 32512),
        (0, 2, 1, 32512),
        (0, 3, 4, 0),
        (0, 4, 3, -65536),
    ]


def test_tie_breaking_is_deterministic_across_shards_and_blocks(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(600)]
    expected = []
    for query_id, query in rows[::20]:
        ranked = sorted(
            (-np.dot(query, vector), n) for n, vector in rows if n != query_id
        )
        expected += [
            (query_id, rank + 1, n, -score)
            for rank, (score, n) in enumerate(ranked[:7])
        ]
    search_options = {"block_size": 4, "shard_size": 200, "query_group_size": 10}
    matches_df = find_top_k_matches(
        vectors(spark, rows[::20]), vectors(spark, rows), k=7, **search_options
    )
    assert unordered(matches_df) == expected


def test_scores_beyond_float_precision_stay_exact(spark):
    candidates_df = vectors(spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**40, 0])])
    matches_df = find_top_k_matches(vectors(spark, [(0, [2**30, 1])]), candidates_df)
    assert unordered(matches_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 1),
        (0, 3, 1, 2**60),
    ]


def test_prunes_blocks_without_query_terms():
    ids = np.arange(6400)
    candidate_vectors = np.zeros((6400, 100))
    candidate_vectors[ids, ids // 64] = 1 + ids % 64
    index = BlockIndex(ids, candidate_vectors, block_size=64)
    _, matched_ids, scores = index.search(np.array([-1]), np.eye(100)[[42]], 2)
    assert matched_ids.tolist() == [2751, 2750] and scores.tolist() == [64, 63]
    assert index.blocks_scored <= 4


def test_range_partitioning_colocates_adjacent_ids(spark):
    partitioned_df, num_shards = partition_by_id_range(
        vectors(spark, [(n, [1]) for n in range(6400)]), 640, 64
    )
    block_shard_pairs = {
        (row.vec_id // 64, row.part) for row in partitioned_df.collect()
    }
    assert (
        len(block_shard_pairs) == 100
        and len({shard for _, shard in block_shard_pairs}) == num_shards == 10
    )


def test_empty_input(spark):
    assert (
        find_top_k_matches(vectors(spark, []), vectors(spark, [(1, [1])])).collect()
        == []
    )
    assert (
        find_top_k_matches(vectors(spark, [(1, [1])]), vectors(spark, [])).collect()
        == []
    )
