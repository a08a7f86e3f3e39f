"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.llm.token_files import Vocabulary

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block component copies count digest draw end found key kind label length n_shingles one"
    " original owner part quality rank row score shard size spans start target tile weight words"
).split()


def corpus(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str | None]
) -> DataFrame:
    """Create a DataFrame from IDs, texts and optional sources, coalesced to three partitions."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        num_added, num_removed = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_removed] = [f"e{seed}x{i}"] * num_added
    return " ".join(words)


def read_texts(sf_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def build_reference_encoding() -> tiktoken.Encoding:
    vocab = Vocabulary.load()
    return tiktoken.Encoding(
        "plain", pat_str=vocab.pattern, mergeable_ranks=vocab.ranks, special_tokens={}
    )


def reference_repeats(texts: Mapping[int, str | None], length: int) -> dict[int, tuple]:
    """Remove previously seen byte windows; return (size, removed spans, kept bytes) per ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_dup in zip(content, duplicate_mask) if not is_dup
        )
        results[doc_id] = len(content), spans, kept_bytes
    return results


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def reference_groups(
    texts: Mapping[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Return (ID, shingle count, component) per document using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: set(map(hash, reference_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(a: set, b: set) -> bool:
        if (
            not a
            or not b
            or min(len(a), len(b)) * denominator < max(len(a), len(b)) * numerator
        ):
            return False
        return len(a & b) * denominator >= len(a | b) * numerator

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair))
    )
    components = reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id])
        for doc_id in sorted(shingles)
    ]


def reference_substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance to any substring of ``text``, using the full DP table."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[i] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[i + 1] + 1, column[-1] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
