"""Tests for invalid UTF-8 input. All texts are synthetic and deliberately corrupted."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.support import corpus, build_reference_encoding, generate_text
from tests.support import tuples, unordered
from wardledger.llm.credentials import redact_secrets
from wardledger.llm.decontamination import BROADCAST_BYTES, drop_contaminated
from wardledger.llm.personal_data import find_personal_data_spans, redact_personal_data
from wardledger.llm.token_files import (
    Vocabulary,
    count_document_tokens,
    write_token_files,
)

# A lead byte without continuation bytes, and a byte that is never valid in UTF-8.
BROKEN, MENDED = b"\xf0 \xff ", "� � "


def create_invalid_utf8_corpus(spark, texts):
    text = concat(lit(BROKEN), col("text").cast("binary")).cast("string")
    return corpus(spark, texts).withColumn("text", text).withColumn("source", lit("a"))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_drops_contaminated_documents(spark, broadcast_bytes):
    item = generate_text(1, 20)
    documents = create_invalid_utf8_corpus(spark, {1: f"{item} and more", 2: "clean"})
    benchmark_df = create_invalid_utf8_corpus(spark, {7: item}).withColumnRenamed(
        "doc_id", "item_id"
    )
    clean_df = drop_contaminated(
        documents, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert tuples(clean_df.selectExpr("doc_id", "binary(text)")) == [
        (2, BROKEN + b"clean")
    ]


def test_redacts_entire_secret(spark):
    redacted_df = redact_secrets(
        create_invalid_utf8_corpus(spark, {1: "token=made-up-4711 stays", 2: "clean"})
    )
    assert unordered(redacted_df.selectExpr("doc_id", "binary(text)")) == [
        (1, f"{MENDED}token=<SECRET> stays".encode()),
        (2, BROKEN + b"clean"),
    ]


def test_detects_and_redacts_personal_data(spark):
    text = col("text")
    result = create_invalid_utf8_corpus(spark, {1: "a@b.co"}).select(
        find_personal_data_spans(text)["start"], redact_personal_data(text)
    )
    assert tuples(result) == [([4], f"{MENDED}<EMAIL>")]


def test_counts_tokens(spark, tmp_path):
    vocab = Vocabulary.load()
    files = write_token_files(
        create_invalid_utf8_corpus(spark, {1: "some words"}), str(tmp_path), vocab
    )
    expected = len(build_reference_encoding().encode_ordinary(f"{MENDED}some words"))
    assert tuples(count_document_tokens(files, vocab.separator)) == [(1, expected)]
