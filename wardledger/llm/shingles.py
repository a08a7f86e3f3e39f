"""Word shingling and prefix-filter blocking for Jaccard similarity, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wardledger.llm import arrays
from wardledger.llm.corpus import compute_num_shards
from wardledger.llm.packing import (
    PACKED_SCHEMA,
    group_by_shard,
    pack_records,
    build_record_array,
    assign_shards,
    unpack_records,
)

_NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_SHINGLES_PER_SHARD = 1 << 20
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20
_MAX_HOT_SHINGLES = 1 << 21

# Shingles use 32-bit keys within a shard. Collisions only inflate their frequencies.
_POSTING_DTYPE = np.dtype([("shingle", "u4"), ("size", "i4"), ("doc_id", "i8")])
_SHARED_POSTING_DTYPE = np.dtype(
    [("frequency", "u4"), ("block", "i8"), ("size", "i4"), ("doc_id", "i8")]
)

HotShingles = tuple[np.ndarray, np.ndarray]


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words produces one shingle of all its words, and a text with no words produces none.
    """
    content, bounds = arrays.concat_text_bytes(texts)
    starts, ends, word_bounds = arrays.find_word_spans(
        content, bounds, _NON_WHITESPACE_MASK
    )
    word_hashes = arrays.hash_spans(content.lower(), starts, ends)
    word_counts = np.diff(word_bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_bounds[1:], padding), 0)
    word_counts += padding

    sizes = np.maximum(word_counts - width + 1, 0)
    offsets = arrays.counts_to_offsets(sizes)
    shifts = np.repeat((arrays.counts_to_offsets(word_counts) - offsets)[:-1], sizes)
    shingles = arrays.hash_ngrams(word_hashes, width)[np.arange(offsets[-1]) + shifts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_candidate_blocks(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``(doc_id, block)`` rows so that any two sets meeting the Jaccard threshold share a block.

    Uses prefix filtering: all shingles in the corpus are counted, and each set is sorted by
    ascending frequency. The first shingle that two similar sets share must be in the prefix of both
    to leave room for the required overlap. A set is therefore assigned only to the blocks of its
    prefix shingles, and to none if those are all unique to it. A shingle's blocking key is the
    smallest id of a document containing it, which collapses the many shingles shared by a cluster
    of duplicates into a few blocks.

    ``reach`` is an upper bound on the overlap with any set first encountered in this block.
    """
    shards = compute_num_shards(texts, total_shingles, _SHINGLES_PER_SHARD)
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width, total_shingles, shards)
    )
    postings = texts.mapInArrow(
        lambda batches: _partition_postings(batches, width, shards, hot_shingles.value),
        PACKED_SCHEMA,
    )
    shared_postings = group_by_shard(postings, shards).applyInArrow(
        lambda table: _find_shared_postings(table, shards, hot_shingles.value),
        PACKED_SCHEMA,
    )
    return group_by_shard(shared_postings, shards).applyInArrow(
        lambda table: _select_prefix_blocks(table, threshold),
        "doc_id BIGINT, block BIGINT, reach BIGINT",
    )


def _find_hot_shingles(
    texts: DataFrame, width: int, total_shingles: int, shards: int
) -> HotShingles:
    """Return the sorted shingles that would fill half a shard, and their blocks, capped at 32 MB.

    Hot shingles are estimated from a sample, which affects work distribution but never the result.
    Beyond the cap, the least frequent ones are counted in their shards like any other shingle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, doc_ids, _ in _flatten_shingle_sets(batches, width):
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "doc_id": doc_ids}
            )

    hot_table = (
        texts.sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(explode_shingles, "shingle BIGINT, doc_id BIGINT")
        .groupBy("shingle")
        .agg(count("*").alias("seen"), F.min("doc_id").alias("block"))
        .filter(
            col("seen")
            >= max(_MIN_SAMPLE_COUNT, _SAMPLE_FRACTION * total_shingles / shards / 2)
        )
        .orderBy(desc("seen"), "shingle")
        .limit(min(2 * shards, _MAX_HOT_SHINGLES))
        .toArrow()
    )
    shingles = hot_table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], hot_table["block"].to_numpy()[order]


def _flatten_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of shingle hashes, document ids and document set sizes."""
    for batch in batches:
        for chunk in arrays.chunks(batch["text"]):
            shingles, offsets = compute_shingle_sets(batch["text"][chunk], width)
            sizes = np.diff(offsets)
            doc_ids = batch["doc_id"][chunk].to_numpy()
            yield shingles, np.repeat(doc_ids, sizes), np.repeat(sizes, sizes)


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    shards: int,
    hot_shingles: HotShingles,
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle hash.

    Hot shingles need no count, so they are keyed by their index and spread by document to avoid skew.
    """
    for shingles, doc_ids, sizes in _flatten_shingle_sets(batches, width):
        shingle_keys = np.maximum(shingles.astype(np.uint32), len(hot_shingles[0]))
        hot_rows, hot_indices = arrays.lookup_sorted(hot_shingles[0], shingles)
        shingle_keys[hot_rows], shingles[hot_rows] = hot_indices, arrays.mix_bits(
            doc_ids[hot_rows]
        )
        postings = build_record_array(
            _POSTING_DTYPE, shingle=shingle_keys, size=sizes, doc_id=doc_ids
        )
        yield pack_records(postings, assign_shards(shingles, shards))


def _find_shared_postings(
    table: pa.Table, shards: int, hot_shingles: HotShingles
) -> pa.Table:
    """Return the postings of shared shingles with their frequency and block, sharded by document."""
    postings = unpack_records(table, _POSTING_DTYPE)
    sort_keys = postings["shingle"].astype(np.uint64) << np.uint64(32)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    shingles = (sort_keys >> np.uint64(32)).astype(np.uint32)
    bounds = arrays.find_run_boundaries(shingles)
    counts = np.diff(bounds)
    distinct = shingles[bounds[:-1]]
    is_shared = (counts > 1) | (distinct < len(hot_shingles[0]))
    order = order[np.repeat(is_shared, counts)]
    counts = counts[is_shared]
    distinct = distinct[is_shared]

    is_hot = distinct < len(hot_shingles[0])
    blocks = np.minimum.reduceat(
        postings["doc_id"][order], arrays.counts_to_offsets(counts)[:-1]
    )
    blocks[is_hot] = hot_shingles[1][distinct[is_hot]]
    frequencies = np.where(is_hot, np.iinfo(np.uint32).max, counts)
    # Restore document order, which compresses much better.
    doc_order = np.argsort(order)
    postings = postings.take(order[doc_order])
    shared = build_record_array(
        _SHARED_POSTING_DTYPE,
        frequency=np.repeat(frequencies, counts)[doc_order],
        block=np.repeat(blocks, counts)[doc_order],
        size=postings["size"],
        doc_id=postings["doc_id"],
    )
    return pa.table(
        pack_records(shared, assign_shards(arrays.mix_bits(shared["doc_id"]), shards))
    )


def _select_prefix_blocks(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Select the blocks in each set's prefix, where enough shingles remain to meet the threshold."""
    postings = unpack_records(table, _SHARED_POSTING_DTYPE)
    postings = postings.take(
        np.lexsort([postings[name] for name in ("block", "frequency", "doc_id")])
    )
    bounds = arrays.find_run_boundaries(postings["doc_id"])
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(postings))
    scaled_min_overlap = postings["size"].astype(np.int64) * threshold.numerator
    in_prefix = remaining * threshold.denominator >= scaled_min_overlap
    keys = ["doc_id", "block"]
    pairs = pa.table(
        {name: postings[name][in_prefix] for name in keys}
        | {"left": remaining[in_prefix]}
    )
    max_overlaps = pairs.group_by(keys, use_threads=False).aggregate([("left", "max")])
    return max_overlaps.rename_columns({"left_max": "reach"})
