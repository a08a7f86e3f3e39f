"""Write flat token files for model training and count the tokens per document.

A token file contains only fixed-width token ids, with an end-of-document id after each document.
It has no index, so it is scanned for that id in blocks, and a prefix scan over the blocks resolves
documents that span block boundaries. Tasks open the files through Arrow, which supports shared
mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
)

from wardledger.llm import arrays
from wardledger.llm.corpus import replace_invalid_utf8, select_texts_with_id
from wardledger.operators.running import RunningMax, RunningSum, with_running_values
from wardledger.operators.skew import get_shuffle_partitions
from wardledger.sources.workspace import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Split whitespace runs at this length, as much longer ones overflow the tokenizer's regex engine.
_MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank is the document separator."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a BPE ranks file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def separator(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def token_type(self) -> str:
        return "<u2" if self.separator < 1 << 16 else "<u4"


def scan_token_files(
    files: DataFrame,
    separator: int,
    *,
    token_type: str = "<u2",
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Return one row per document in the files listed by ``path`` and ``length`` (in bytes).

    Spark's ``binaryFile`` source provides these columns. The result has ``path``, ``ordinal`` and
    ``first_token`` (both zero-based within the file), ``n_tokens`` (excluding the separator), and
    ``terminated``, which is false for trailing tokens after a file's last separator.

    Consecutive separators produce a document with 0 tokens. An empty file has no documents, and
    trailing bytes that do not form a full token are ignored. Duplicate file entries are scanned
    once, rows with nulls are skipped, and other columns are ignored.
    """
    blocks = (
        files.select("path", "length")
        .dropna()
        .distinct()
        .selectExpr("path", f"length DIV {np.dtype(token_type).itemsize} AS tokens")
        .filter("tokens > 0")
        .selectExpr("*", f"explode(sequence(0L, tokens - 1, {block_tokens}L)) AS start")
    )
    scan_blocks = partial(
        _find_document_ends,
        separator=separator,
        token_type=token_type,
        size=block_tokens,
    )
    document_ends = materialize(
        blocks.repartition(get_shuffle_partitions(blocks), "path", "start").mapInArrow(
            scan_blocks, "path STRING, tokens BIGINT, start BIGINT, ends ARRAY<BIGINT>"
        )
    )
    block_stats = document_ends.selectExpr(
        "path", "start", "size(ends) AS count", "array_max(ends) AS last"
    )
    running_stats = with_running_values(
        block_stats,
        "path",
        ["start"],
        ended=RunningSum("count"),
        end_before=RunningMax("last", before=True),
    )
    previous_ends = concat(array(coalesce("end_before", lit(-1))), "ends")
    return (
        document_ends.join(running_stats, ["path", "start"])
        .withColumn("previous", F.slice(previous_ends, 1, col("count")))
        .select(
            "*", posexplode(arrays_zip("previous", "ends")).alias("place", "document")
        )
        .selectExpr(
            "path",
            "ended - count + place AS ordinal",
            "document.previous + 1 AS first_token",
            "document.ends - document.previous - 1 AS n_tokens",
            "document.ends < tokens AS terminated",
        )
    )


def count_document_tokens(files: DataFrame, separator: int, **options) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each document found by ``scan_token_files``.

    The ``doc_ids`` column lists each file's document ids in order. Extra documents get a null id.
    """
    doc_ids = files.select(
        "path", posexplode("doc_ids").alias("ordinal", "doc_id")
    ).distinct()
    documents = scan_token_files(files, separator, **options)
    # Prevent a broadcast join: Spark's size estimate ignores the number of ids per file.
    return documents.join(doc_ids.hint("merge"), ["path", "ordinal"], "left").select(
        "doc_id", "n_tokens"
    )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    *,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents into flat files of up to about ``file_bytes`` of text each.

    Returns a materialized file manifest with ``path``, ``length`` and the ordered ``doc_ids``.
    Files are named by content hash and written atomically, so task retries are idempotent.
    Special tokens are encoded as plain text. Null text becomes an empty document, invalid UTF-8 is
    replaced with U+FFFD, duplicate rows are kept, and rows without an id are dropped.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern
    separator = vocabulary.separator
    token_type = vocabulary.token_type

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
        )
        separator_bytes = np.array([separator], token_type).tobytes()
        for batch in batches:
            for chunk in arrays.chunks(batch["text"], file_bytes):
                content = bytearray()
                doc_ids = batch["doc_id"][chunk].to_numpy()
                for text in batch["text"][chunk]:
                    for part in _split_long_whitespace(text.as_py()):
                        content += (
                            encoding.encode_to_numpy(part).astype(token_type).tobytes()
                        )
                    content += separator_bytes
                digest = hashlib.sha256(doc_ids)
                digest.update(content)
                path = f"{output_dir}/tokens-{digest.hexdigest()[:32]}.bin"
                _write_atomically(path, content)
                manifest_entry = {
                    "path": path,
                    "length": len(content),
                    "doc_ids": doc_ids,
                }
                yield pa.RecordBatch.from_pylist([manifest_entry])

    texts = replace_invalid_utf8(select_texts_with_id(documents))
    return materialize(
        texts.mapInArrow(
            write_partition, "path STRING, length BIGINT, doc_ids ARRAY<BIGINT>"
        )
    )


def _split_long_whitespace(text: str) -> Iterator[str]:
    start = 0
    if len(text) > _MAX_WHITESPACE_RUN:
        for match in re.finditer(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN},}}", text):
            for end in range(
                match.start() + _MAX_WHITESPACE_RUN, match.end(), _MAX_WHITESPACE_RUN
            ):
                yield text[start:end]
                start = end
    yield text[start:]


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, token_type: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets: its separators, plus EOF if unterminated."""
    bytes_per_token = np.dtype(token_type).itemsize
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = block["path"]
        start = block["start"]
        total_tokens = block["tokens"]
        count = min(size, total_tokens - start)
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            token_ids = np.frombuffer(
                file.read_at(count * bytes_per_token, start * bytes_per_token),
                token_type,
                count,
            )
        ends = start + np.flatnonzero(token_ids == separator)
        if start + count == total_tokens and token_ids[-1] != separator:
            ends = np.append(ends, total_tokens)
        yield pa.RecordBatch.from_pylist([block | {"ends": ends}])


def _write_atomically(path: str, content: bytearray) -> None:
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Convert Spark's file: and s3a: URIs to the forms Arrow expects.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", path)))
