"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    settings,
    tuples,
    unordered,
)
from wardledger.functions.draws import KeyedRandom
from wardledger.operators.changes import update_where
from wardledger.operators.graphs import find_chain_roots, connected_components
from wardledger.operators.joins import lookup_join, left_join_children
from wardledger.operators.profiling import (
    profile_amount_defects,
    profile_missing_values,
)
from wardledger.operators.ranking import rank_distinct_values
from wardledger.operators.running import (
    BLOCK_COLUMN,
    Lag,
    RunningMax,
    RunningSum,
    with_running_values,
    split_hot_groups,
)
from wardledger.operators.sampling import in_exact_sample
from wardledger.operators.similarity import _generate_signatures, find_similar_pairs
from wardledger.operators.skew import find_hot_keys
from wardledger.schemas import LONG, TEXT, layout
from wardledger.sources.literals import create_literal_df

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third have key 0, a sixth have a null key, and some keys are unmatched."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 1100 END AS key",
        "if(id % 7 = 0 OR id < 9000, NULL, pmod(hash(id), 2001) - 1000) AS value",
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(1_000).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, names, how):
    actual = lookup_join(skewed, names, "key", row_id="id", how=how)
    assert "_salt" in get_physical_plan(actual)
    assert unordered(actual) == unordered(skewed.join(names, "key", how))


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, skewed, names):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            lookup_join(skewed, names, "key", row_id="id")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(size for _, size in partition_sizes.collect()) < NUM_ROWS / 5


def test_small_lookup_table_is_broadcast_without_salting(skewed, names):
    plan = get_physical_plan(lookup_join(skewed, names, "key", row_id="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_mismatched_key_types(skewed, names):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(skewed, names.selectExpr("int(key) AS key"), "key", row_id="id")


def test_hot_keys_from_counts_match_sampled_hot_keys(skewed):
    hot_keys = find_hot_keys(skewed.groupBy("key").count(), ["key"], weight="count")
    assert hot_keys.pieces.keys() == find_hot_keys(skewed, ["key"]).pieces.keys()
    assert sorted(hot_keys.pieces.values()) == [16, 32]


@pytest.mark.parametrize("counted", [False, True])
def test_left_join_children_matches_plain_join(
    spark, as_if_large, skewed, names, counted
):
    edge_cases = [
        (None, "no key"),
        (0, "hot, twice"),
        (2, "twice"),
        (-1, "alone"),
        (-1, "alone"),
    ]
    parents = names.union(
        create_literal_df(spark, edge_cases, layout(key=LONG, name=TEXT))
    )
    counts = skewed.groupBy("key").count() if counted else None
    actual = left_join_children(parents, skewed, "key", child_id="id", counts=counts)
    assert "_salt" in get_physical_plan(actual)
    assert unordered(actual) == unordered(parents.join(skewed, "key", "left"))


def test_running_values_match_window_functions(as_if_large, skewed):
    actual = with_running_values(
        skewed,
        "key",
        ["id"],
        total=RunningSum("value"),
        high=RunningMax("value"),
        earlier_high=RunningMax("value", before=True),
        last=Lag("value"),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        F.sum("value").over(window),
        F.max("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
    )
    assert unordered(actual) == unordered(expected)


def test_hot_groups_are_split_into_small_blocks(as_if_large, skewed):
    non_hot_rows, blocks = split_hot_groups(skewed, "key", ["id"])
    assert non_hot_rows.filter("key = 0 OR key IS NULL").isEmpty()
    assert (
        max(size for _, size in blocks.groupBy(BLOCK_COLUMN).count().collect())
        < NUM_ROWS / 16
    )


def test_rank_distinct_values_across_orders_of_magnitude(skewed):
    df = skewed.selectExpr("nullif(id % 2, 0) AS side", "pow(value, 9) / 1e12 AS value")
    counts = Counter(row for row in tuples(df) if row[1] is not None)
    expected = []
    for side in (None, 1):
        group = sorted(
            (value, count) for (key, value), count in counts.items() if key == side
        )
        num_below = 0
        group_size = sum(count for _, count in group)
        for value, count in group:
            expected.append((side, value, count, num_below, group_size))
            num_below += count
    assert unordered(rank_distinct_values(df, ["side"], "value")) == unordered(expected)


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    ids = random.Random(2).sample(range(10**12), 3_000)
    chain = ids[:2_500]
    cycle = ids[2_500:2_564]
    tail = ids[2_564:]
    edges = [
        *((node, parent) for parent, node in pairwise(chain)),
        *pairwise([*cycle, cycle[0]]),
        *pairwise([*tail, cycle[5]]),
        (-1, -1),
    ]
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain) if depth]
    expected += [(node, None, None) for node in [*cycle, *tail, -1]]
    actual = find_chain_roots(
        create_literal_df(spark, edges, layout(node=LONG, parent=LONG))
    )
    assert unordered(actual) == unordered(expected)


def test_connected_components_of_long_path_star_and_pair(spark):
    path = random.Random(4).sample(range(1_000, 9_000), 300)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 200)),
        (2, 1),
        (1, 2),
        (5, 5),
    ]
    expected = [(node, min(path)) for node in path] + [(1, 1), (2, 1)]
    expected += [(node, 100) for node in [*range(100, 200), 500]]
    actual = connected_components(
        create_literal_df(spark, edges, layout(a=LONG, b=LONG))
    )
    assert unordered(actual) == unordered(expected)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_pairs_match_brute_force_across_block_sizes(spark, max_edits):
    rng, rows = random.Random(max_edits), []
    for block, size in enumerate([1, 2, 3, 8, 20, 50, 200]):
        for _ in range(size):
            chars = list("ab𠀋cabéb" * 4)[: rng.randint(1, 3 + size // 4)]
            chars[rng.randrange(len(chars))] = rng.choice(["", "a", "é𠀋"])
            rows.append((len(rows), block, "".join(chars)))
    distances = (
        (a[1], a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and abs(len(a[2]) - len(b[2])) <= max_edits
    )
    rows_with_nulls = [*rows, (-1, None, "a"), (-2, None, "a"), (-3, 3, None)]
    df = create_literal_df(
        spark, rows_with_nulls, layout(id=LONG, block=LONG, name=TEXT)
    )
    actual = find_similar_pairs(df, ["block"], "name", row_id="id", max_edits=max_edits)
    assert unordered(actual) == unordered(
        [pair for pair in distances if pair[3] <= max_edits]
    )


def test_block_of_long_names_is_split_into_small_signature_buckets(spark):
    names = spark.range(1_500).selectExpr(
        "id", "1 AS block", "concat(sha2(string(id DIV 2), 256), id % 2) AS text"
    )
    bucket_sizes = (
        _generate_signatures(names.withColumn("block_rows", lit(1_500)), 2)
        .groupBy("signature")
        .count()
    )
    assert (
        bucket_sizes.count() > 50 and bucket_sizes.agg(F.max("count")).first()[0] < 350
    )
    actual = find_similar_pairs(names, ["block"], "text", row_id="id", max_edits=2)
    assert unordered(actual) == [
        (1, left_id, left_id + 1, 1) for left_id in range(0, 1_500, 2)
    ]


@pytest.mark.parametrize(
    ("size", "share", "wanted"),
    [(19, 0.05, 0), (100, 0.29, 29), (50, 1, 50), (NUM_ROWS, 0.05, 1_500)],
)
def test_exact_sample_selects_rows_with_lowest_random_values(
    spark, size, share, wanted
):
    df = spark.range(size)
    rng = KeyedRandom("id", seed=9)
    sample = df.filter(in_exact_sample(df, rng, share, max_sorted_rows=2))
    assert unordered(sample) == unordered(df.orderBy(rng.bits("sample")).limit(wanted))


def test_profiles_accept_arbitrary_columns_and_count_nan_as_missing(spark):
    df = spark.sql(
        "VALUES (double('NaN'), ''), (NULL, 'None'), (-2D, ' '), (3D, '') t(`a.b`, c)"
    )
    assert tuples(profile_missing_values(df)) == [("a.b", 1, 4, 2, 2, 50)]
    assert tuples(profile_amount_defects(df, ["absent", "a.b"])) == [
        ("a.b", 2, 1, 0, 1, 3)
    ]
    assert profile_amount_defects(df, ["absent"]).isEmpty()


def test_update_where_accepts_column_expression(spark):
    df = spark.sql("VALUES (1, 10), (2, 20), (NULL, 30) t(a, b)")
    updated = update_where(df, col("a") > 1, "a", col("b") * 2, flag="hit")
    assert tuples(updated) == [(1, 10, False), (40, 20, True), (None, 30, False)]
