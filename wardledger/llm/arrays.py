"""Vectorized array helpers for processing batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 19

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group texts into chunks of about ``size`` bytes. No text is split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    return [
        slice(*pair) for pair in pairwise(find_run_boundaries(ends // size).tolist())
    ]


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def find_word_spans(
    data: bytes, text_offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word start and end positions, and each text's offset into those arrays.

    ``class_table`` maps each byte value to a class. A word is a maximal run of one nonzero class.
    """
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    return starts, boundaries[word_indices + 1], np.searchsorted(starts, text_offsets)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span, reading eight bytes at a time."""
    blocks = sliding_uint64_view(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = np.maximum(64 - 8 * remaining, 0).view(np.uint64)
        return mix_bits(
            mix_bits(blocks[positions] << unused_bits >> unused_bits)
            + remaining.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * (positions_within_groups(extra_block_counts) + 1)
    extra_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, counts_to_offsets(extra_block_counts)[:-1]
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` words. Results are indexed by the n-gram's start position."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes[shift : shift + count]
    return hashes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to each value."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_array`` and their first positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matched_indices = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matched_indices, positions[matched_indices]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that rows with the same key share a batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
