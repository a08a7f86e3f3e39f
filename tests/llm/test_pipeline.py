"""End-to-end tests for the corpus pipeline. The credential here is fake test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, edited, generate_text
from tests.support import unordered
from wardledger.sources.workspace import materialize

BENCHMARK_ITEM = generate_text(900, 20)


def write_corpus(corpus_dir, texts):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "ab"[doc_id % 2] if doc_id else None}
        for doc_id, text in texts
    ]
    documents = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in ("n_chars", "score", "size", "row"):
        documents = documents.append_column(name, pa.array([0] * len(rows), pa.int64()))
    tables = {
        "documents": documents,
        "labels": pa.table({"doc_id": range(60), "quality": [1] * 40 + [0] * 20}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 120) for n in range(40)} | {
        n: f"BUY{n}!! " * 50 for n in range(40, 65)
    }
    texts |= {
        70: texts[1],
        71: edited(texts[2], 1, 1),
        72: f"{generate_text(72, 60)} {edited(BENCHMARK_ITEM, 1, 2)}",
        73: f"{generate_text(73, 99)} password=made-up-4711",
    }
    corpus_dir = write_corpus(tmp_path, [*texts.items(), (3, texts[3])])
    documents_df, removed_ids_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, corpus_dir))
        assert output_df.dtypes == documents_df.dtypes
        removed_ids_df = documents_df.select("doc_id").exceptAll(
            output_df.select("doc_id")
        )
        removed_ids_by_stage.append([doc_id for (doc_id,) in unordered(removed_ids_df)])
        documents_df = output_df
    assert removed_ids_by_stage == [list(range(40, 65)), [3, 70, 71], [72], []]

    rows_by_id = {row.doc_id: row for row in documents_df.collect()}
    assert rows_by_id[73].text.endswith(" password=<SECRET>")
    assert rows_by_id[73].n_chars == len(rows_by_id[73].text)
    assert all(rows_by_id[n].text == texts[n] for n in range(40))
    mixed_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, documents_df, corpus_dir
    ).collect()
    word_counts = [
        sum(len(row.text.split()) for row in rows)
        for rows in (mixed_rows, rows_by_id.values())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], abs=180)


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], set()), ([(100, None), (101, ""), (None, "a"), (103, "b")], {101, 103})],
)
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, texts, kept):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert {row.doc_id for row in mixed_df.collect()} == kept
