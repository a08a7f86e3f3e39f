"""Set similarity self-join within one task, using a dual traversal of a signature tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Join-side bit flags. Two sets are compared only if the bitwise OR of their flags is BOTH.
LEFT, RIGHT, BOTH = 1, 2, 3

_BITMAP_WORDS = 1 << 21
_WORDS_PER_BATCH = 1 << 17


class TreeLevel(NamedTuple):
    """One level of the tree. Node i summarizes the sets under its children, 2i and 2i + 1."""

    bitmap: np.ndarray
    """Bitmap of the shingles that any of the node's sets shares with another set in the tree."""
    folded: np.ndarray
    """Maximum number of shingles that any of the node's sets lost to bit collisions."""
    shared: np.ndarray
    """Maximum number of shared shingles in any of the node's sets."""
    smallest: np.ndarray
    largest: np.ndarray
    sides: np.ndarray

    def parents(self) -> TreeLevel:
        reducers = (
            np.bitwise_or,
            np.maximum,
            np.maximum,
            np.minimum,
            np.maximum,
            np.bitwise_or,
        )
        starts = np.arange(0, len(self.sides), 2)
        return TreeLevel(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Check whether two nodes' maximum possible overlap meets the threshold for their smallest sets."""
        overlap = np.bitwise_count(self.bitmap[a] & self.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.folded[a], self.folded[b])
        overlap = np.minimum(overlap, np.minimum(self.shared[a], self.shared[b]))
        total_size = np.maximum(self.smallest[a], overlap) + np.maximum(
            self.smallest[b], overlap
        )
        return _meets_threshold(overlap, total_size - overlap, threshold)

    def may_meet(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Cheap prefilter: check that two nodes cover both join sides and have compatible set sizes."""
        lower = np.minimum(self.largest[a], self.largest[b])
        upper = np.maximum(self.smallest[a], self.smallest[b])
        return (self.sides[a] | self.sides[b] == BOTH) & _meets_threshold(
            lower, upper, threshold
        )


def find_spanning_edges(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the graph linking non-empty sets that meet a Jaccard threshold.

    There are fewer edges than sets. Node pairs are pruned if they cannot contain an edge or if all
    their sets are already connected, so a cluster of near-duplicates takes roughly linear time.
    """
    order = np.argsort([len(shingles) for shingles in sets], kind="stable")
    sets = [sets[index] for index in order]
    levels = [_build_leaves(sets, sides[order])]
    while len(levels[-1].sides) > 1:
        levels.append(levels[-1].parents())
    batch_size = max(_WORDS_PER_BATCH // max(levels[0].bitmap.shape[1], 32), 1)

    group = np.arange(len(sets))
    members = {index: [index] for index in range(len(sets))}
    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        nodes = levels[height]
        pairs = pairs[
            :,
            nodes.may_meet(*pairs, threshold)
            & _spans_multiple_groups(group, height, *pairs),
        ]
        pairs = pairs[:, nodes.may_link(*pairs, threshold)]
        if height:
            child_pairs = _expand_child_pairs(pairs, len(levels[height - 1].sides))
            for start in range(0, child_pairs.shape[1], batch_size):
                stack.append((height - 1, child_pairs[:, start : start + batch_size]))
            continue
        for a, b in pairs.T.tolist():
            if group[a] != group[b] and _is_similar(sets[a], sets[b], threshold):
                smaller, larger = sorted(
                    (group[a], group[b]), key=lambda label: len(members[label])
                )
                group[members[smaller]] = larger
                members[larger] += members.pop(smaller)
                yield order[a], order[b]


def _build_leaves(sets: Sequence[np.ndarray], sides: np.ndarray) -> TreeLevel:
    """Build one leaf per set. Each shared shingle gets its own bit if the memory budget allows."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    num_words = min(is_shared.sum() // 64 + 1, max(_BITMAP_WORDS // len(sets), 1))
    is_shared_posting = is_shared[shingle_ids]
    bits = np.cumsum(is_shared)[shingle_ids[is_shared_posting]] % (64 * num_words)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared_posting]
    bitmap = np.zeros(len(sets) * num_words, np.uint64)
    masks = np.uint64(1) << (bits & 63).astype(np.uint64)
    np.bitwise_or.at(bitmap, set_indices * num_words + (bits >> 6), masks)
    bitmap = bitmap.reshape(len(sets), num_words)
    shared_counts = np.bincount(set_indices, minlength=len(sets))
    collision_counts = shared_counts - np.bitwise_count(bitmap).sum(
        axis=1, dtype=np.int64
    )
    return TreeLevel(bitmap, collision_counts, shared_counts, sizes, sizes, sides)


def _spans_multiple_groups(
    group: np.ndarray, height: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Check whether the sets under two nodes span more than one connected component."""
    starts = np.arange(0, len(group), 1 << height)
    min_group = np.minimum.reduceat(group, starts)
    max_group = np.maximum.reduceat(group, starts)
    return (min_group[a] != max_group[b]) | (max_group[a] != min_group[b])


def _expand_child_pairs(pairs: np.ndarray, nodes: int) -> np.ndarray:
    child_pairs = (2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]).reshape(
        2, -1
    )
    return child_pairs[:, (child_pairs[0] <= child_pairs[1]) & (child_pairs[1] < nodes)]


def _is_similar(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return _meets_threshold(overlap, len(a) + len(b) - overlap, threshold)


def _meets_threshold(
    count: np.ndarray | int, total: np.ndarray | int, threshold: Fraction
) -> np.ndarray:
    return count * threshold.denominator >= total * threshold.numerator
