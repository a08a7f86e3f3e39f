"""Tests for source mixing: per-source target sizes and sampling to meet them."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import corpus, with_conflicting_columns
from tests.support import assert_scalable_plan, unordered
from wardledger.llm.mixing import mix_sources, plan_mix
from wardledger.llm.queries import source_mix


def assert_near_targets(rows):
    for source_key in {(row.source_size, row.target) for row in rows}:
        source_rows = [
            row for row in rows if (row.source_size, row.target) == source_key
        ]
        deviation = abs(sum(row.taken for row in source_rows) - source_key[1])
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
        copy_counts = {row.taken // row.size for row in source_rows if row.size}
        assert (
            not copy_counts
            or max(copy_counts) - min(copy_counts) <= 1
            and max(copy_counts) <= 2
        )


def test_allocates_expected_targets_with_edge_cases(spark, as_if_large):
    # Source weights in code point order are 5, 2, 1, 5, 2; the budget is 150 words. "B" and "é" are
    # capped immediately, "a" after one redistribution; "b" and null split the remaining 90 words 1:2.
    sizes = {"B": [10], "a": [10, 10], "b": [10] * 3, "é": [0], None: [10] * 4}
    doc_specs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        (n, "x\t y " * (size // 2) or None, source)
        for n, (source, size) in enumerate(doc_specs)
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*rows, rows[0], (None, "no id", "a")])
    )
    result = source_mix(spark, {"documents": documents})
    actual = sorted(result.collect())
    targets = {"B": 20, "a": 40, "b": 30, "é": 0, None: 60}
    assert [row[:4] for row in actual] == [
        (n, size, sum(sizes[source]), pytest.approx(targets[source]))
        for n, (source, size) in enumerate(doc_specs)
    ]
    sampled_sizes = [row.taken for row in actual]
    assert sampled_sizes[:7] == [20, 20, 20, 10, 10, 10, 0] and sorted(
        sampled_sizes[7:]
    ) == [10, 10, 20, 20]


def test_meets_targets_on_sample_data(spark, medium):
    rows = source_mix(spark, medium).collect()
    targets = {(row.source_size, row.target) for row in rows}
    assert sum(t for _, t in targets) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert_near_targets(rows)


def test_skewed_source_sampling_is_quality_weighted_and_partition_independent(
    spark, as_if_large
):
    documents = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 7)) AS text",
        "if(id % 3 = 0, 'a', 'b') AS source",
    )
    options = {
        "budget": 0.1,
        "quality": expr("CASE doc_id % 5 WHEN 0 THEN 4 WHEN 1 THEN 1 END"),
    }
    plan_df = plan_mix(documents, {"b": 1}, **options)
    assert_scalable_plan(plan_df)
    rows = sorted(plan_df.collect())
    assert_near_targets(rows)
    sampled_counts = Counter(row.doc_id % 5 for row in rows if row.copies)
    assert (
        set(sampled_counts) == {0, 1}
        and 2.5 < sampled_counts[0] / sampled_counts[1] < 4.5
    )
    assert {row.source for row in rows if row.copies} == {"b"}
    assert (
        sorted(plan_mix(documents.repartition(3), {"b": 1}, **options).collect())
        == rows
    )


def test_emits_each_document_once_per_epoch(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "c d", "y")]
    documents = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "epoch", lit("old")
    )
    mixed_df = mix_sources(documents, [2, 1], budget=1.5)
    assert mixed_df.columns == documents.columns
    assert unordered(mixed_df.select("doc_id", "epoch", "copies")) == [
        (1, 0, "x"),
        (1, 1, "x"),
        (2, 0, "x"),
    ]


def test_empty_input(spark):
    assert source_mix(spark, {"documents": corpus(spark, [])}).collect() == []
