"""Exact near-duplicate clustering of documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The rest are assigned to candidate blocks so that
every similar pair shares a block, and each block is self-joined using a signature tree. Only edges
that merge separate components are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardledger.llm import arrays
from wardledger.llm.corpus import (
    select_texts_with_id,
    compute_num_shards,
    shuffles_released,
)
from wardledger.llm.shingles import build_candidate_blocks, compute_shingle_sets
from wardledger.llm.signature_tree import BOTH, LEFT, RIGHT, find_spanning_edges
from wardledger.operators.graphs import connected_components
from wardledger.operators.joins import lookup_join
from wardledger.sources.workspace import materialize, materialize_with_metrics


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    part_size: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    Two documents share an edge if the Jaccard similarity of their shingle sets (see
    ``compute_shingle_sets``) is at least ``threshold``. Shingles are compared by 64-bit hashes. A
    block that exceeds the per-task workload, or ``part_size`` shingles, is split into parts, and a
    task holds at most two parts at a time. Splitting does not affect the result.

    Null texts and texts without words match nothing. Rows with a null id are dropped, rows with the
    same id count as one document, and other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts_with_id(documents)
    with shuffles_released(documents.sparkSession):
        canonical_ids, total_shingles = _deduplicate_shingle_sets(texts, width)
        canonical_docs = canonical_ids.filter("doc_id = original").select(
            "doc_id", "n_shingles"
        )
        members = build_candidate_blocks(
            texts, width, min_similarity, total_shingles
        ).join(canonical_docs, "doc_id")
        components = _cluster_blocks(members, texts, width, min_similarity, part_size)
    components = components.selectExpr("node AS original", "component")
    return lookup_join(
        canonical_ids, components, "original", row_id="doc_id"
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(component, original) AS component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    representatives = find_near_duplicate_groups(documents, **options).filter(
        "doc_id = component_id"
    )
    return (
        documents.join(representatives, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .to(documents.schema)
    )


def _deduplicate_shingle_sets(texts: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Map each document to ``original``, the smallest id with an identical shingle set.

    Return the mapping, which includes each set's size, and the total shingle count.
    """
    digests, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_hash_shingle_sets, width=width),
            "doc_id BIGINT, n_shingles BIGINT, digest BINARY",
        ),
        total=F.sum("n_shingles"),
    )
    duplicate_digests = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    canonical_ids = (
        lookup_join(digests, duplicate_digests, "digest", row_id="doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("original", "doc_id")).alias("original"),
        )
    )
    return materialize(canonical_ids), metrics["total"] or 0


def _hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunks(batch["text"]):
            shingle_sets = _build_shingle_arrays(batch["text"][chunk], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                }
            )


def _cluster_blocks(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    part_size: int,
) -> DataFrame:
    """Return the connected components of all similarity edges within the blocks.

    The first pass joins each part of a block with itself and its adjacent parts. This fully covers
    blocks of up to two parts and connects most of a large near-duplicate group. In larger blocks,
    the second pass only has to compare members outside the largest component with all others.
    """

    def compute_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles_by_doc = tile_assignments.groupBy("doc_id").agg(
            collect_list("seat").alias("seats")
        )
        edges = (
            texts.join(tiles_by_doc, "doc_id")
            .select("doc_id", "text", inline("seats"))
            .repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(
                partial(_find_tile_edges, width=width, threshold=threshold),
                "a BIGINT, b BIGINT",
            )
        )
        return materialize(edges)

    members, member_metrics = materialize_with_metrics(
        members, shingles=F.sum("n_shingles")
    )
    shingles_per_task = (member_metrics["shingles"] or 1) / compute_num_shards(
        members, member_metrics["shingles"], part_size
    )
    blocks, block_metrics = materialize_with_metrics(
        members.groupBy("block")
        .agg(
            count("*").alias("members"),
            F.min("n_shingles").alias("smallest"),
            least(ceil(F.sum("n_shingles") / shingles_per_task), count("*")).alias(
                "parts"
            ),
        )
        .filter("members > 1"),
        parts=F.max("parts"),
    )
    # Avoid shuffling members that cannot meet the threshold even against the block's smallest set.
    min_union_size = col("n_shingles") + col("smallest") - col("reach")
    candidates = lookup_join(
        members, blocks, "block", row_id="doc_id", how="inner"
    ).filter(
        col("reach") * threshold.denominator >= min_union_size * threshold.numerator
    )
    own_part = pmod(xxhash64("doc_id"), "parts")
    last_part = col("parts") - 1
    edges = compute_edges(
        _seats(
            candidates,
            own_part,
            greatest(own_part - 1, lit(0)),
            least(own_part + 1, last_part),
        )
    )
    components = connected_components(edges)
    if (block_metrics["parts"] or 0) <= 2:
        return components
    extra_edges = compute_edges(
        _assign_remaining_tiles(
            candidates.filter("parts > 2"), components, part_size, shingles_per_task
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.unionByName(extra_edges))
    )


def _assign_remaining_tiles(
    members: DataFrame, components: DataFrame, part_size: int, shingles_per_task: float
) -> DataFrame:
    """Assign tiles covering every pair in a block, except pairs within its largest component.

    Members outside that component are replicated to each of its parts, so its parts are sized to be
    at least as large as theirs.
    """
    labelled = materialize(
        members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "block", "doc_id", "n_shingles", "coalesce(component, doc_id) AS component"
        )
    )
    main_size = F.max("size")
    outer_size = F.sum("size") - F.max("size")
    main_part_size = greatest(least(outer_size, lit(part_size)), lit(shingles_per_task))
    main_components = (
        labelled.groupBy("block", "component")
        .agg(F.sum("n_shingles").alias("size"))
        .groupBy("block")
        .agg(
            F.max(struct("size", "component"))["component"].alias("main"),
            ceil(outer_size / part_size).alias("outer_parts"),
            ceil(main_size / main_part_size).alias("main_parts"),
        )
        .filter("outer_parts > 0")
    )
    outer_parts = col("outer_parts")
    main_parts = col("main_parts")
    doc_hash = xxhash64("doc_id")
    in_main = col("component") == col("main")
    own_part = when(in_main, outer_parts + pmod(doc_hash, main_parts)).otherwise(
        pmod(doc_hash, outer_parts)
    )
    last_part = when(in_main, outer_parts).otherwise(outer_parts + main_parts) - 1
    candidates = lookup_join(
        labelled, main_components, "block", row_id="doc_id", how="inner"
    )
    return _seats(candidates, own_part, lit(0), last_part)


def _seats(members: DataFrame, own: Column, first: Column, last: Column) -> DataFrame:
    """Assign each member to the tiles pairing its ``own`` part with parts ``first`` to ``last``."""
    part_pairs = members.select(
        "doc_id",
        "block",
        own.alias("own"),
        explode(sequence(first, last)).alias("other"),
    )
    tile = xxhash64("block", least("own", "other"), greatest("own", "other"))
    side = expr(f"if(own = other, {BOTH}, if(own < other, {LEFT}, {RIGHT}))")
    return part_pairs.select(
        "doc_id", struct(tile.alias("tile"), side.alias("side")).alias("seat")
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the spanning edges of each tile. Input rows must be sorted by tile."""
    batch_slices = (
        batch[chunk] for batch in batches for chunk in arrays.chunks(batch["text"])
    )
    for batch in arrays.rebatch_by_key(batch_slices, "tile"):
        texts, doc_ids, sides = (
            batch["text"],
            batch["doc_id"].to_numpy(),
            batch["side"].to_numpy(),
        )
        shingle_sets = [
            shingles
            for chunk in arrays.chunks(texts)
            for shingles in _build_shingle_arrays(texts[chunk], width)
        ]
        pairs = [
            (start + a, start + b)
            for start, end in pairwise(
                arrays.find_run_boundaries(batch["tile"].to_numpy())
            )
            for a, b in find_spanning_edges(
                shingle_sets[start:end], sides[start:end], threshold
            )
        ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": doc_ids[a], "b": doc_ids[b]})


def _build_shingle_arrays(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = compute_shingle_sets(texts, width)
    return [shingles[start:end] for start, end in pairwise(offsets.tolist())]
