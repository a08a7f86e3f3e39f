"""Tests for benchmark decontamination, checked against a reference edit distance."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    corpus,
    edited,
    reference_substring_edit_distance,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, unordered
from wardledger.llm.decontamination import drop_contaminated, fewest_edits, find_leaks
from wardledger.llm.queries import benchmark_contamination

QUESTION = "Which river flows through the old town of Straßburg, and where?"

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [1 << 20, 0], ids=["broadcast", "joined"]
)


def benchmark(spark, *items):
    ids, texts = zip(*items) if items else ((), ())
    columns = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_leaks_by_id(documents, benchmark_df, **options):
    leaks_by_id = {doc_id: [] for (doc_id,) in unordered(documents.select("doc_id"))}
    for doc_id, *leak in unordered(find_leaks(documents, benchmark_df, **options)):
        leaks_by_id[doc_id].append(tuple(leak))
    return leaks_by_id


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(400):
        pattern = rng.choices(range(4), k=rng.choice([1, 2, 7, 63, 64, 65, 130]))
        text = rng.choices(range(4), k=rng.randrange(90))
        assert fewest_edits(pattern, text) == reference_substring_edit_distance(
            pattern, text
        )


@parametrize_join_strategy
def test_finds_expected_leaks_with_edge_cases(spark, limit):
    benchmark_df = benchmark(
        spark,
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "?!"),
        (None, "river"),
        (4, "今天天气很好"),
    )
    texts = {
        0: f"Quiz. {QUESTION} The Ill.",
        1: QUESTION.upper().replace(" ", " –\n"),
        2: "which stream flows through the town of Straßburg and where",
        3: "which stream runs through the town of Straßburg and where",
        4: "Which river flows through the",
        5: "old town of Straßburg, and where?",
        6: None,
        7: "",
        8: f"{generate_text(1, 200_000)} {QUESTION}",
        9: "他说今天天气真好。",
    }
    expected = dict.fromkeys(texts, []) | {
        0: [(1, 0)],
        1: [(1, 0)],
        2: [(1, 2)],
        8: [(1, 0)],
    }
    actual = collect_leaks_by_id(
        corpus(spark, texts),
        with_conflicting_columns(benchmark_df),
        broadcast_bytes=limit,
    )
    assert actual == expected | {9: [(4, 1)]}


@parametrize_join_strategy
def test_finds_all_matches_within_edit_threshold(spark, limit):
    items = {n: generate_text(n, 4 + 3 * n, 12) for n in range(12)}
    texts = {
        n: f"{generate_text(-n, n % 9, 12)} {edited(items[2 + n % 10], n, n % 7)} {generate_text(7 * n, n % 5, 12)}"
        for n in range(140)
    }
    expected = {
        doc_id: [
            (item_id, edits)
            for item_id, item in items.items()
            if (edits := reference_substring_edit_distance(item.split(), text.split()))
            <= len(item.split()) // 5
        ]
        for doc_id, text in texts.items()
    }
    benchmark_df = benchmark(spark, *items.items())
    assert (
        collect_leaks_by_id(corpus(spark, texts), benchmark_df, broadcast_bytes=limit)
        == expected
    )
    clean_df = drop_contaminated(
        corpus(spark, texts), benchmark_df, broadcast_bytes=limit
    )
    assert "Exchange" not in get_physical_plan(clean_df).replace(
        "BroadcastExchange", ""
    )
    assert [row[0] for row in unordered(clean_df)] == [
        n for n in texts if not expected[n]
    ]


def test_join_handles_skewed_item_and_document_containing_all_items(spark, as_if_large):
    items = {n: generate_text(n, 40) for n in range(1, 2000)}
    texts = {n: f"{generate_text(-n, 3)} {QUESTION}" for n in range(1, 4000)}
    documents = corpus(spark, texts | {0: " ".join(items.values())})
    benchmark_df = benchmark(spark, (0, QUESTION), *items.items())
    expected = [(0, item_id, 0) for item_id in items] + [
        (doc_id, 0, 0) for doc_id in texts
    ]
    assert (
        unordered(find_leaks(documents, benchmark_df, broadcast_bytes=1000)) == expected
    )


def test_finds_verbatim_leaks_in_sample_data(spark, medium):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(item) for item in read_texts(medium, "benchmark").values()]
    texts = {doc_id: normalize(text) for doc_id, text in read_texts(medium).items()}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = benchmark_contamination(spark, medium)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    rows = result.collect()
    assert len(rows) == len(texts)
    assert (
        verbatim_ids
        and {row.doc_id for row in rows if row.fewest_edits == 0} == verbatim_ids
    )


@parametrize_join_strategy
def test_preserves_uncontaminated_rows(spark, limit):
    def decontaminate(documents, *items):
        benchmark_df = benchmark(spark, *items)
        return unordered(
            drop_contaminated(documents, benchmark_df, broadcast_bytes=limit)
        )

    clean_rows = [
        (1, "same id", "a"),
        (2, "clean", None),
        (2, "clean", None),
        (None, None, "b"),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [(1, QUESTION, "a"), (None, QUESTION, "a"), *clean_rows])
    )
    assert decontaminate(documents, (1, QUESTION)) == unordered(
        with_conflicting_columns(corpus(spark, clean_rows))
    )
    assert (
        decontaminate(documents)
        == decontaminate(documents, (1, "?!"))
        == unordered(documents)
    )
    assert decontaminate(corpus(spark, []), (1, QUESTION)) == []
