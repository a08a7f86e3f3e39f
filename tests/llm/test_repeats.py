"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    corpus,
    reference_repeats,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, unordered
from wardledger.llm.corpus import compute_num_tasks
from wardledger.llm.queries import repeated_passages
from wardledger.llm.repeats import (
    strip_duplicate_substrings,
    deduplicate_substrings,
    deduplicate_with_index,
)
from wardledger.llm.suffix_index import SuffixIndex


def collect_by_doc_id(df):
    return {
        row.doc_id: (
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in df.collect()
    }


def test_removes_duplicate_substrings_and_keeps_first_occurrence(spark):
    texts = {7: "xx0123456789yy", 3: "0123456789", 9: "012345678", 11: "ab" * 8}
    assert collect_by_doc_id(
        deduplicate_substrings(corpus(spark, texts), min_length=10, batches=2)
    ) == {
        3: (10, [], b"0123456789"),
        7: (14, [(2, 12)], b"xxyy"),
        9: (9, [], b"012345678"),
        11: (16, [(2, 16)], b"ab"),
    }


def test_matches_reference_on_sample_documents(spark, small):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in reference_repeats(
            read_texts(small), 100
        ).items()
    ]
    assert unordered(repeated_passages(spark, small)) == expected


def test_matches_reference_on_edge_case_rows(spark, as_if_large):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    texts = {
        -(2**62): passage,
        0: None,
        1: "",
        2: passage[:99],
        3: "!" + passage[:100],
        4: passage[:60],
        5: passage[60:130],
        6: "é" + "ü" * 30 + passage[:50] + "é",
        7: "©" + "ü" * 30 + passage[:50] + "è",
        8: "\0" * 300,
        9: long_text + long_text[1000:9000],
        10: generate_text(3, 50),
        2**62: passage,
    }
    rows = [*texts.items(), (10, texts[10]), (None, passage)]
    result_df = deduplicate_substrings(
        with_conflicting_columns(corpus(spark, rows))
    ).cache()
    assert collect_by_doc_id(result_df) == reference_repeats(texts, 100)
    assert result_df.count() == len(texts) + 1


def test_stripping_preserves_schema_and_utf8_boundaries(spark):
    rows = [(1, "é0123456789𠀋"), (2, "©0123456789𠀌"), (3, "0123456789"), (4, None)]
    rows += [rows[1], (None, "0123456789")]
    documents_df = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "n_chars", lit(-1)
    )
    result_df = strip_duplicate_substrings(
        documents_df, min_length=10, batches=1, length_column="n_chars"
    )
    assert result_df.dtypes == documents_df.dtypes
    assert unordered(result_df.select("doc_id", "text", "n_chars")) == [
        (None, "0123456789", -1),
        (1, "é0123456789𠀋", -1),
        *[(2, "©𠀌", 2)] * 2,
        (3, "", 0),
        (4, None, -1),
    ]


def test_deduplicates_long_near_duplicate_with_many_edits(spark):
    text = generate_text(1, 700_000)[:4_000_000]
    edited_text = "".join(
        f"{text[start : start + 199]}#" for start in range(0, len(text), 200)
    )
    actual = collect_by_doc_id(
        deduplicate_substrings(corpus(spark, {1: text, 2: edited_text}), batches=1)
    )
    spans = [(start, start + 199) for start in range(0, len(text), 200)]
    assert actual == {
        1: (len(text), [], text.encode()),
        2: (len(text), spans, b"#" * len(spans)),
    }


@pytest.mark.parametrize("length", [8, 21])
def test_matches_reference_on_highly_repetitive_texts(spark, length):
    rng = random.Random(length)
    texts = {
        n: "".join(rng.choices("ab", [4, 1], k=rng.randrange(400))) for n in range(80)
    }
    result_df = deduplicate_substrings(
        corpus(spark, texts), min_length=length, batches=2
    )
    assert collect_by_doc_id(result_df) == reference_repeats(texts, length)


def test_skewed_substring_uses_partial_aggregation(spark, tmp_path, as_if_large):
    texts = {
        n: f"{generate_text(n, 4, 9)} a common line {generate_text(n + 9000, 4, 9)}"
        for n in range(9000)
    }
    documents_df = corpus(spark, texts)
    index = SuffixIndex(spark, str(tmp_path), shards=12, min_length=24)
    index.add(documents_df)
    result_df = deduplicate_with_index(documents_df, index)
    assert "partial_min" in get_physical_plan(result_df)
    assert collect_by_doc_id(result_df) == reference_repeats(texts, 24)


def test_task_can_process_multiple_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardledger.llm.corpus._MOST_TASKS", 1)
    texts = {
        n: f"{generate_text(n, 30)} {generate_text(100 + n % 7, 25)}" for n in range(40)
    }
    documents_df = corpus(spark, texts)
    index = SuffixIndex(spark, str(tmp_path), shards=50)
    assert compute_num_tasks(documents_df, index.shards) < index.shards
    for batch in range(2):
        index.add(documents_df.filter(f"doc_id % 2 = {batch}"))
    assert collect_by_doc_id(
        deduplicate_with_index(documents_df, index)
    ) == reference_repeats(texts, 100)


def test_index_compacts_equal_sized_levels_and_resumes_on_reopen(spark, tmp_path):
    texts = {
        n: f"{generate_text(n, 30)} {generate_text(100 + n % 7, 25)} {generate_text(-n, 5)}"
        for n in range(1, 41)
    }
    documents_df = corpus(spark, texts)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), shards=3)
        index.add(documents_df.filter(f"doc_id % 5 = {batch}"))
        level_sizes.append(list(index.levels().values()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    assert collect_by_doc_id(
        deduplicate_with_index(documents_df, index)
    ) == reference_repeats(texts, 100)
    index.close()
    with pytest.raises(ValueError, match="closed"):
        SuffixIndex(spark, str(tmp_path), shards=3).add(documents_df)
    with pytest.raises(ValueError, match="other settings"):
        SuffixIndex(spark, str(tmp_path), shards=4)


def test_empty_input(spark):
    assert deduplicate_substrings(corpus(spark, [])).collect() == []
