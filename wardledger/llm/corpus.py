"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wardledger.operators.skew import get_shuffle_partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MOST_TASKS = 1 << 15


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_texts_with_id(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, dropping null ids. Null text becomes empty."""
    return documents.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since Spark's readers do not validate it."""
    return texts.withColumn("text", make_valid_utf8("text"))


def apply_text_edits(
    documents: DataFrame,
    spans: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    length_column: str | None = None,
) -> DataFrame:
    """Apply ``edit_fn(text, spans)`` to documents that have ``spans``, keeping all rows and columns.

    If ``length_column`` exists, it is updated to the new character count in the edited rows.
    """
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    edited_row = col("row").withField("text", col("edited"))
    if length_column in documents.columns:
        length = F.length("edited").cast(documents.schema[length_column].dataType)
        edited_row = edited_row.withField(length_column, length)
    return (
        rows.join(spans, "doc_id", "left")
        .withColumn(
            "edited", when(isnotnull("spans"), edit_fn(col("row.text"), col("spans")))
        )
        .select(when(isnull("edited"), col("row")).otherwise(edited_row).alias("row"))
        .select("row.*")
    )


def compute_num_shards(
    df: DataFrame, total_size: int | None, max_shard_size: int
) -> int:
    """Return enough shards to respect ``max_shard_size``, and one per shuffle partition unless tiny."""
    min_shards = (total_size or 1) / max_shard_size
    return math.ceil(max(min_shards, min(get_shuffle_partitions(df), 64 * min_shards)))


def compute_num_tasks(df: DataFrame, shards: int) -> int:
    """Return one task per shard, capped at what Spark can track. Above that, tasks run several."""
    return min(shards, max(get_shuffle_partitions(df), _MOST_TASKS))


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, binding it once so Spark won't copy a binary value per lambda call."""
    return transform(array(value), fn)[0]


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each ``(start, end)`` span in the text. Spans must be sorted and non-overlapping.

    Offsets are zero-based, in characters for a string and in bytes for a binary value.
    """
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(text)))

    def join_segments(full_text: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(full_text, start + 1, end - start),
        )
        return array_join(segments.cast("array<string>"), replacement)

    return when(size(spans) > 0, evaluate_once(text, join_segments)).otherwise(
        text.cast("string")
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each action's shuffle files as soon as it finishes.

    Intended for actions that materialize their full result, so the files are never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
