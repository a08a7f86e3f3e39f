"""Random samples of an exact size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from wardledger.functions.draws import KeyedRandom

_BITS_PER_PASS = 10
_MAX_SORTED_ROWS = 100_000


def in_exact_sample(
    df: DataFrame,
    rng: KeyedRandom,
    fraction: float,
    *,
    tag: str = "sample",
    max_sorted_rows: int = _MAX_SORTED_ROWS,
) -> Column:
    """Return a predicate selecting exactly floor(n * fraction) of the n rows, uniformly at random.

    Each row gets a random score derived from its key, which must be unique, and the lowest scores
    are selected. The cutoff is found by radix selection: count the scores in 1,024 buckets, then
    narrow down to the bucket containing the cutoff. This avoids shuffling or sorting the full input.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    score, key = rng.bits(tag), col(rng.key)
    candidates = df.select(score.alias("lot"), key.alias("key"))

    remaining = None
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = shiftright("lot", shift)
        bucket_sizes = sorted(candidates.groupBy(bucket).count().collect())
        if remaining is None:
            remaining = math.floor(
                sum(size for _, size in bucket_sizes) * Fraction(str(fraction))
            )
            if not remaining:
                return lit(False)
        for cutoff_bucket, size in bucket_sizes:
            if remaining <= size:
                break
            remaining -= size
        candidates = candidates.filter(bucket == cutoff_bucket)
        if size <= max_sorted_rows:
            break

    selected = candidates.orderBy("lot", "key").limit(remaining)
    cutoff_score, cutoff_key = selected.agg(F.max(struct("lot", "key"))).first()[0]
    return (score < cutoff_score) | ((score == cutoff_score) & (key <= cutoff_key))


def exact_sample(df: DataFrame, rng: KeyedRandom, fraction: float) -> DataFrame:
    """Sample exactly floor(n * fraction) rows without replacement, deterministically per seed."""
    return df.filter(in_exact_sample(df, rng, fraction))
