"""Fuzzy matching that finds every similar pair without an all-pairs comparison of large blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardledger.operators.joins import lookup_join
from wardledger.operators.skew import get_shuffle_partitions
from wardledger.sources.workspace import materialize

_TEXTS_PER_CHUNK = 128


def find_similar_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    *,
    row_id: str,
    max_edits: int,
) -> DataFrame:
    """Find all row pairs with equal ``block_keys`` whose texts are at most ``max_edits`` apart.

    Returns the blocking keys, ``id_a`` < ``id_b``, and ``edits``, the Levenshtein distance in code
    points. Rows with a null blocking key, text or id are excluded. Texts are deduplicated before
    comparison, and only those that share a signature are compared.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1; for equal texts, group by them")
    records = df.select(
        *block_keys, col(text_col).alias("text"), col(row_id).alias("id")
    ).dropna()
    sizes = (
        records.groupBy(*block_keys)
        .agg(count("*").alias("block_rows"))
        .filter("block_rows > 1")
    )
    candidates = materialize(
        lookup_join(records, sizes, block_keys, row_id="id", how="inner")
    )

    num_partitions = get_shuffle_partitions(df)
    texts = candidates.drop("id").distinct()
    signatures = (
        _generate_signatures(
            texts.repartition(num_partitions, *block_keys, "text"), max_edits
        )
        .select(*block_keys, "text", "signature")
        .repartition(num_partitions, *block_keys, "signature")
        .distinct()
    )
    distance = levenshtein("text_a", "text_b", max_edits)
    fuzzy_pairs = (
        # Force a sort-merge join: Spark's size estimate ignores the number of signatures per text.
        signatures.withColumnRenamed("text", "text_a")
        .join(
            signatures.withColumnRenamed("text", "text_b").hint("merge"),
            [*block_keys, "signature"],
        )
        .filter((col("text_a") < col("text_b")) & (distance >= 0))
        .select(*block_keys, "text_a", "text_b")
        .distinct()
        .withColumn("edits", distance)
    )
    exact_pairs = texts.selectExpr(
        *block_keys, "text AS text_a", "text AS text_b", "0 AS edits"
    )

    def select_side(suffix: str) -> DataFrame:
        return candidates.selectExpr(
            *block_keys, f"text AS text_{suffix}", f"id AS id_{suffix}"
        )

    left_matches = lookup_join(
        select_side("a"),
        fuzzy_pairs.unionByName(exact_pairs),
        [*block_keys, "text_a"],
        row_id="id_a",
        how="inner",
    ).repartition(num_partitions, "id_a")
    pairs = lookup_join(
        left_matches,
        select_side("b"),
        [*block_keys, "text_b"],
        row_id="id_a",
        how="inner",
        keys_from=select_side("b"),
    )
    return pairs.filter("edits > 0 OR id_a < id_b").selectExpr(
        *block_keys,
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "edits",
    )


def _generate_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures such that any two similar texts in a block share at least one.

    Similar texts become equal when up to ``max_edits`` characters are deleted from each, so these
    deletion variants serve as signatures. A text with more variants than its block has rows is
    cheaper to compare directly. Such texts are hashed into small chunks, with one signature per
    pair of chunks to spread the comparisons over many tasks. Texts near the length threshold get
    both kinds of signature, so pairs that straddle it are not missed.
    """
    length_threshold = F.pow(
        col("block_rows") * math.factorial(max_edits), 1 / max_edits
    )
    num_chunks = ceil(col("block_rows") / _TEXTS_PER_CHUNK)
    chunk = pmod(xxhash64("text"), num_chunks)
    chunk_signatures = (
        texts.filter(length("text") >= length_threshold)
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .withColumn(
            "signature", xxhash64(least(chunk, "other"), greatest(chunk, "other"))
        )
        .drop("other")
    )

    variants = texts.filter(length("text") < length_threshold + max_edits).withColumns(
        {"remainder": col("text"), "place": lit(1)}
    )
    for _ in range(max_edits):
        # Delete from left to right; deleting at the position just past the end is a no-op.
        variants = variants.withColumn(
            "place", expr("explode(sequence(place, length(remainder) + 1))")
        ).withColumn("remainder", expr("overlay(remainder, '', place, 1)"))
    deletion_signatures = variants.withColumn("signature", xxhash64("remainder"))
    return deletion_signatures.select(chunk_signatures.columns).unionByName(
        chunk_signatures
    )
