"""Tests for the Jaccard similarity join, checked against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    corpus,
    edited,
    reference_components,
    reference_groups,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import settings, tuples, unordered
from wardledger.llm import near_duplicates, signature_tree
from wardledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardledger.llm.queries import near_duplicate_groups
from wardledger.llm.shingles import build_candidate_blocks
from wardledger.llm.signature_tree import BOTH, LEFT, RIGHT, find_spanning_edges


def test_groups_match_reference_on_sample_data(spark, small):
    expected = reference_groups(read_texts(small), 4, "0.85")
    assert unordered(near_duplicate_groups(spark, small)) == expected


def test_finds_expected_groups_with_edge_cases(spark, as_if_large):
    words = generate_text(1, 30).split()
    long_text = generate_text(2, 50_000)
    rows = [
        (5, " ".join(words[:20])),
        (4, "\t\n".join(words[:23]).upper()),
        (-3, " ".join(words[:26])),
        (6, " ".join(words[:17])),
        (7, None),
        (8, " \n"),
        (9, "Two  words"),
        (10, "two words"),
        (11, "É"),
        (12, "é"),
        (13, "a " * 50),
        (13, "a " * 50),
        (14, "a a a a"),
        (15, long_text),
        (2**62, long_text + " more"),
        (None, "two words"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(corpus(spark, rows)), width=4, threshold=0.85
    )
    assert unordered(groups_df) == [
        (-3, 23, -3),
        (4, 20, -3),
        (5, 17, -3),
        (6, 14, 6),
        (7, 0, 7),
        (8, 0, 8),
        (9, 1, 9),
        (10, 1, 9),
        (11, 1, 11),
        (12, 1, 12),
        (13, 1, 13),
        (14, 1, 13),
        (15, 49_997, 15),
        (2**62, 49_998, 15),
    ]


def test_partitioning_large_group_preserves_connectivity(spark):
    base_text = generate_text(1, 90)
    texts = {n: edited(base_text, n, 1 + n % 3) for n in range(150)}
    texts |= {1000 + n: edited(texts[n], 1000 + n, n % 2) + " end" for n in range(150)}
    groups_df = find_near_duplicate_groups(corpus(spark, texts), part_size=900)
    assert unordered(groups_df) == reference_groups(texts, 5, "0.8")


def test_parallelizes_group_that_fits_in_one_task(spark, monkeypatch):
    base_text = generate_text(1, 90)
    assign_tiles = near_duplicates._seats
    assignments = []
    texts = {n: edited(base_text, n, 1 if n % 25 else 2) for n in range(300)}

    def record_assignments(*args):
        assignments.append(assign_tiles(*args))
        return assignments[-1]

    monkeypatch.setattr(near_duplicates, "_seats", record_assignments)
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        groups_df = find_near_duplicate_groups(corpus(spark, texts), part_size=50_000)
        assert unordered(groups_df) == reference_groups(texts, 5, "0.8")
    assert (
        max(count for _, count in tuples(assignments[0].groupBy("seat.tile").count()))
        < 200
    )


def test_shared_boilerplate_does_not_create_corpus_wide_block(spark):
    texts = {
        n: f"one common line {generate_text(n, 4, 10**9)}" for n in range(-24_000, 0)
    }
    texts |= {5000: "one common line", 5001: "One common line"}
    blocks_df = build_candidate_blocks(
        corpus(spark, texts).drop("source"), 3, Fraction(4, 5), 120_000
    )
    members = unordered(blocks_df.drop("reach"))
    assert [doc_id for doc_id, _ in members] == [5000, 5001] and members[0][
        1
    ] == members[1][1]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text, "a"),
        (2, edited(text, 1, 2), "b"),
        (4, None, None),
        (4, None, None),
    ]
    documents = with_conflicting_columns(corpus(spark, rows)).select(
        "source", "text", "doc_id", "block"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert unordered(deduplicated_df.select("doc_id", "source")) == [
        (2, "b"),
        (4, None),
    ]


def test_empty_input(spark):
    assert tuples(find_near_duplicate_groups(corpus(spark, []))) == []


@pytest.mark.parametrize("bitmap_words", [1, 1 << 21])
@pytest.mark.parametrize("sides", [[BOTH], [LEFT, RIGHT]])
@pytest.mark.parametrize("seed", range(4))
def test_signature_tree_components_match_reference(
    monkeypatch, seed, sides, bitmap_words
):
    monkeypatch.setattr(signature_tree, "_BITMAP_WORDS", bitmap_words)
    rng = random.Random(seed)
    bases = [rng.sample(range(400), rng.randrange(5, 90)) for _ in range(6)]
    sets = [
        {x for x in rng.choice(bases) if rng.random() < 0.85} | {400}
        for _ in range(101)
    ]
    join_sides = rng.choices(sides, k=len(sets))
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if join_sides[a] | join_sides[b] == BOTH
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    arrays = [np.array(sorted(members), np.uint64) for members in sets]
    edges = list(find_spanning_edges(arrays, np.array(join_sides), Fraction(4, 5)))
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs and len(
        edges
    ) < len(sets)
    assert reference_components(range(101), edges) == reference_components(
        range(101), similar_pairs
    )
