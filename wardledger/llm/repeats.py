"""Byte-exact substring deduplication for a text corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from wardledger.llm import arrays
from wardledger.llm.corpus import (
    select_texts_with_id,
    evaluate_once,
    replace_spans,
    compute_num_shards,
    compute_num_tasks,
    apply_text_edits,
)
from wardledger.llm.suffix_index import BYTES_PER_SHARD, SuffixIndex, sort_key_length
from wardledger.operators.joins import lookup_join
from wardledger.sources.workspace import materialize_with_metrics, new_scratch_path

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20

# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"

# A run of ``windows`` consecutive windows from byte offset ``start``. A window is a duplicate if
# the signs of the runs containing it sum to more than 0.
_RUNS_SCHEMA = "doc_id BIGINT, start INT, windows INT, sign INT"


def deduplicate_substrings(
    documents: DataFrame, *, min_length: int = 100, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by byte offset. Duplicates may overlap their first
    occurrence but never cross document boundaries, and are detected on the original texts.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans as ``(start, end)``) and
    ``kept`` (the remaining UTF-8 bytes). A span boundary can split a character. Documents are added
    to a ``SuffixIndex`` in ``batches`` id ranges; the batch count does not affect the result.

    Null texts are treated as empty, rows with a null id are dropped and other columns are ignored.
    Rows with the same id count as one document, and each gets that document's result. Empty input
    produces empty output.
    """
    texts = select_texts_with_id(documents)
    quantiles = [batch / batches for batch in range(batches)]
    total_bytes, batch_start_ids = texts.agg(
        F.sum(octet_length("text")), percentile_approx("doc_id", quantiles)
    ).first()
    index = SuffixIndex(
        documents.sparkSession,
        new_scratch_path(documents.sparkSession),
        shards=compute_num_shards(texts, total_bytes, BYTES_PER_SHARD),
        min_length=min_length,
    )
    for low, high in pairwise([None, *sorted(set(batch_start_ids or ()))[1:], None]):
        index.add(texts.where(_id_in_range(low, high)))
    index.close()
    return deduplicate_with_index(texts, index)


def strip_duplicate_substrings(
    documents: DataFrame, *, length_column: str | None = None, **options
) -> DataFrame:
    """Strip the spans found by ``deduplicate_substrings``, preserving all rows and columns.

    Characters only partly inside a span are kept, so valid UTF-8 stays valid. ``length_column``, if
    present, is updated to the new character count. A fully duplicated text becomes empty. Rows
    without duplicates, including those with a null id or text, are unchanged.
    """
    with_duplicates = deduplicate_substrings(documents, **options).where(
        size("removed") > 0
    )
    spans = with_duplicates.selectExpr("doc_id", "removed AS spans").distinct()

    def remove_spans(text: Column, removed: Column) -> Column:
        content = text.cast("binary")
        trimmed = evaluate_once(
            content,
            lambda data: transform(
                removed, lambda s: _trim_to_char_boundaries(data, s)
            ),
        )
        return replace_spans(content, trimmed, "")

    return apply_text_edits(documents, spans, remove_spans, length_column)


def deduplicate_with_index(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``deduplicate_substrings``, for the documents of all batches already added to ``index``.

    The index reports suffixes with equal sort keys. Only the windows that selected those suffixes
    can be duplicates, and these candidates are verified here byte by byte.
    """
    length = index.min_length
    all_matches = index.matches()
    matches, has_hot_anchors = _flag_hot_anchors(
        all_matches.where("anchor IS NOT NULL"), index.shards
    )
    texts = select_texts_with_id(documents).select("doc_id", col("text").cast("binary"))
    suffix = struct("anchor", "place", "lead", "windows", "hot")
    candidates = matches.groupBy("doc_id").agg(collect_set(suffix).alias("suffixes"))
    segment_array = evaluate_once(
        col("text"),
        lambda text: transform(
            "suffixes", lambda s: _extract_window_bytes(text, s, length)
        ),
    )
    segments = (
        texts.join(candidates, "doc_id")
        .select("doc_id", inline(segment_array))
        .where(F.length("bytes") == col("windows") + length - 1)
    )
    cold_segments = segments.where("NOT hot").drop("hot")
    runs = (
        cold_segments.repartition(
            compute_num_tasks(cold_segments, index.shards), "anchor"
        )
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(partial(_find_duplicate_windows, length=length), _RUNS_SCHEMA)
        .unionByName(_matches_to_runs(all_matches.where("anchor IS NULL")))
    )
    if has_hot_anchors:
        first_occurrences = _find_first_occurrences(segments.where("hot"), length)
        runs = runs.unionByName(_matches_to_runs(matches.where("hot"))).unionByName(
            first_occurrences
        )

    merge_runs_udf = arrow_udf(
        lambda run_lists: _merge_runs_into_spans(run_lists, length), _SPANS_TYPE
    )
    removed = runs.groupBy("doc_id").agg(
        merge_runs_udf(collect_set(struct("start", "windows", "sign"))).alias("removed")
    )
    return texts.join(removed, "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array().cast(_SPANS_TYPE)).alias("removed"),
        replace_spans(col("text"), col("removed"), "").cast("binary").alias("kept"),
    )


def _id_in_range(low: int | None, high: int | None) -> Column:
    doc_id = col("doc_id")
    return coalesce(doc_id >= low, lit(True)) & coalesce(doc_id < high, lit(True))


def _trim_to_char_boundaries(content: Column, span: Column) -> Column:
    """Shrink a byte span to whole UTF-8 characters, which have at most three continuation bytes."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = (offset + step * distance for distance in range(4))
        boundaries = (
            when(~substring(content, p + 1, 1).between(*_UTF8_CONTINUATION_RANGE), p)
            for p in candidates
        )
        return coalesce(*boundaries, offset)

    start = find_boundary(span["start"], 1)
    end = find_boundary(span["end"], -1)
    return struct(start.alias("start"), end.alias("end"))


def _flag_hot_anchors(matches: DataFrame, shards: int) -> tuple[DataFrame, bool]:
    """Flag anchors that would fill half a shard as ``hot``, and also return whether any exist.

    Hot anchors are estimated from a sample, which affects work distribution but never the result.
    Their number grows with the corpus, so they stay in a DataFrame instead of being collected.
    """
    counts = (
        matches.select("anchor")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("anchor")
        .count()
    )
    threshold = counts.agg(
        greatest(F.sum("count") / shards / 2, lit(_MIN_SAMPLE_COUNT))
    ).scalar()
    hot_anchors, metrics = materialize_with_metrics(
        counts.where(col("count") >= threshold).select(
            "anchor", lit(True).alias("hot")
        ),
        anchors=count("*"),
    )
    if not metrics["anchors"]:
        return matches.withColumn("hot", lit(False)), False
    flagged = lookup_join(matches, hot_anchors, "anchor", row_id="doc_id")
    return flagged.withColumn("hot", isnotnull("hot")), True


def _extract_window_bytes(text: Column, suffix: Column, length: int) -> Column:
    """Extract the byte segment covering all windows that selected ``suffix``."""
    start = suffix["place"] - suffix["lead"]
    num_windows = suffix["windows"].cast("int")
    return struct(
        suffix["anchor"].alias("anchor"),
        suffix["hot"].alias("hot"),
        start.alias("start"),
        suffix["lead"].cast("int").alias("lead"),
        num_windows.alias("windows"),
        substring(text, start + 1, num_windows + length - 1).alias("bytes"),
    )


def _matches_to_runs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("doc_id", "place - lead AS start", "windows", "1 AS sign")


def _find_first_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """Return negative ``_RUNS_SCHEMA`` rows that cancel the first occurrence of each window.

    Used for anchors too frequent for one task. Identical segments, and then identical windows, are
    reduced to their first occurrence by partial aggregation before each shuffle.
    """
    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    return (
        segments.groupBy("bytes")
        .agg(first_occurrence)
        .select(
            "*", explode(sequence(lit(0), F.length("bytes") - length)).alias("shift")
        )
        .select(
            substring("bytes", col("shift") + 1, length).alias("bytes"),
            "first.doc_id",
            (col("first.start") + col("shift")).alias("start"),
        )
        .groupBy("bytes")
        .agg(first_occurrence)
        .selectExpr("first.*", "1 AS windows", "-1 AS sign")
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate runs (``_RUNS_SCHEMA``) from segments sorted by anchor, then corpus position.

    Segments are aligned on their selected suffix. Two windows at the same offset from it are equal
    if they match both forward and backward, which is checked with longest common prefix (LCP) arrays.
    """
    max_lead = length - sort_key_length(length)
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        dedup_keys = (batch[name].to_numpy() for name in ("anchor", "doc_id", "start"))
        batch = batch.take(arrays.find_run_boundaries(*dedup_keys)[:-1])
        start_columns = max_lead - batch["lead"].to_numpy()
        end_columns = start_columns + batch["windows"].to_numpy()
        columns = np.arange(max_lead + length)
        aligned = np.zeros((len(batch), len(columns)), np.uint8)
        data_mask = (columns >= start_columns[:, None]) & (
            columns < end_columns[:, None] + length - 1
        )
        aligned[data_mask] = np.frombuffer(
            arrays.concat_text_bytes(batch["bytes"])[0], np.uint8
        )
        forward_rank, forward_lcp = _compute_ranks_and_lcp(aligned[:, max_lead:])
        backward_rank, backward_lcp = _compute_ranks_and_lcp(aligned[:, max_lead::-1])

        is_duplicate = np.zeros((len(batch), max_lead + 3), np.int8)
        for column in range(max_lead + 1):
            rows = np.flatnonzero((start_columns <= column) & (column < end_columns))
            forward_group = np.cumsum(forward_lcp < length - max_lead + column)[
                forward_rank[rows]
            ]
            backward_group = np.cumsum(backward_lcp <= max_lead - column)[
                backward_rank[rows]
            ]
            is_duplicate[rows, column + 1] = pd.Index(
                forward_group * len(batch) + backward_group
            ).duplicated()

        rows, edges = np.nonzero(np.diff(is_duplicate))
        rows = rows[::2]
        run_starts = edges[::2]
        run_ends = edges[1::2]
        runs = {
            "start": batch["start"].to_numpy()[rows] + run_starts - start_columns[rows],
            "windows": run_ends - run_starts,
            "sign": np.ones(len(rows)),
        }
        runs = {name: values.astype(np.int32) for name, values in runs.items()}
        yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), **runs})


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's sort rank and, indexed by rank, its LCP length with the previous row."""
    rows, width = np.ascontiguousarray(rows), rows.shape[1]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    sorted_rows = rows[order]
    mismatches = np.ones((len(rows), width + 1), bool)
    mismatches[1:, :width] = sorted_rows[1:] != sorted_rows[:-1]
    return np.argsort(order), mismatches.argmax(axis=1)


def _merge_runs_into_spans(run_lists: pa.ListArray, length: int) -> pa.ListArray:
    """Merge each list of runs into the maximal byte spans covered by its duplicate windows."""
    runs = run_lists.flatten()
    starts, window_counts, signs = (
        runs.field(n).to_numpy() for n in ("start", "windows", "sign")
    )
    # Shift each list into a disjoint range so that a single sweep-line pass handles all of them.
    base_offsets = np.arange(len(run_lists) + 1, dtype=np.int64) << 32
    starts = starts + np.repeat(base_offsets[:-1], run_lists.value_lengths().to_numpy())
    positions = np.concatenate([starts, starts + window_counts])
    order = np.argsort(positions)
    positions = positions[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    covered = np.flatnonzero((coverage[:-1] > 0) & (positions[1:] > positions[:-1]))
    span_starts = positions[covered]
    span_ends = positions[covered + 1] + length - 1
    has_gap = np.ones(len(span_starts) + 1, bool)
    has_gap[1:-1] = span_starts[1:] > span_ends[:-1]
    span_starts = span_starts[has_gap[:-1]]
    span_ends = span_ends[has_gap[1:]]
    spans = pa.StructArray.from_arrays(
        [span_starts.astype(np.int32), span_ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(span_starts, base_offsets).astype(np.int32), spans
    )
