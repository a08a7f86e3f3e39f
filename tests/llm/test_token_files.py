"""Tests for scanning flat token files, using round trips and a whole-file reference scan."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    corpus,
    build_reference_encoding,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import unordered
from wardledger.llm.token_files import (
    Vocabulary,
    count_document_tokens,
    scan_token_files,
    write_token_files,
)


@pytest.fixture(scope="module")
def encoding():
    return build_reference_encoding()


def collect_token_counts(documents_df, output_dir):
    vocabulary = Vocabulary.load()
    files_df = write_token_files(documents_df, str(output_dir), vocabulary)
    return unordered(count_document_tokens(files_df, vocabulary.separator))


def reference_documents(tokens, separator):
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == separator:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    if start < len(tokens):
        documents.append((len(documents), start, len(tokens) - start, False))
    return documents


@pytest.mark.parametrize(("token_type", "block_tokens"), [("<u2", 3), (">u4", 1000)])
def test_reassembles_documents_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    # The separator's two bytes also occur across the boundary between the other two token IDs.
    separator = 0x0101
    other_tokens = [0x0100, 0x0001]
    rng = random.Random(1)
    tokens_by_file = {
        "large.bin": rng.choices([separator, *other_tokens], [1, 8, 8], k=12_000),
        "no end.bin": other_tokens * 20,
        "blank.bin": [separator] * 7,
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(np.array(tokens, token_type).tobytes() + b"\1")
    files_df = with_conflicting_columns(
        spark.read.format("binaryFile").load(str(tmp_path))
    )
    result_df = scan_token_files(
        files_df.union(files_df),
        separator,
        token_type=token_type,
        block_tokens=block_tokens,
    )
    assert [
        (path.rpartition("/")[2], *rest) for path, *rest in unordered(result_df)
    ] == [
        (name, *document)
        for name in sorted(tokens_by_file)
        for document in reference_documents(tokens_by_file[name], separator)
    ]


def test_counts_match_tokenizer_on_sample_and_edge_case_rows(
    spark, small, tmp_path, encoding
):
    edge_cases = {-1: None, -2: "", -3: "<|endoftext|>", -4: generate_text(1, 100_000)}
    rows = sorted([*(read_texts(small) | edge_cases).items(), (-3, edge_cases[-3])])
    documents_df = with_conflicting_columns(corpus(spark, [*rows, (None, "no id")]))
    assert collect_token_counts(documents_df, tmp_path) == [
        (doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in rows
    ]


def test_texts_round_trip_and_writes_are_idempotent(spark, tmp_path, encoding):
    texts = {n: generate_text(n, 50) + " é𠀋" for n in range(30)} | {
        30: " " * 1_500_000 + "end"
    }
    vocabulary = Vocabulary.load()
    for _ in range(2):
        files_df = write_token_files(
            corpus(spark, texts), str(tmp_path), vocabulary, file_bytes=2000
        )
    doc_ids_by_path = {row.path: row.doc_ids for row in files_df.collect()}
    assert len(doc_ids_by_path) == len(list(tmp_path.iterdir())) > 3
    assert texts == {
        doc_ids_by_path[row.path][row.ordinal]: encoding.decode(
            np.fromfile(
                row.path, "<u2", row.n_tokens, offset=2 * row.first_token
            ).tolist()
        )
        for row in scan_token_files(files_df, vocabulary.separator).collect()
    }


def test_empty_input(spark, tmp_path):
    assert collect_token_counts(corpus(spark, []), tmp_path) == []
