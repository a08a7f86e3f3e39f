"""Detection of hot keys: those with too many rows for one task, like a shared walk-in account."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SPLITS_PER_TASK = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``; ``pieces`` maps each key's hash to its number of splits."""

    columns: Sequence[str]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def task_loads(self) -> int:
        """The estimated number of tasks needed for the hot rows, rounded up."""
        return math.ceil(sum(self.pieces.values()) / _SPLITS_PER_TASK)

    def contains_row(self) -> Column:
        """Return whether a row's key is hot, as a non-null boolean column."""
        return self._hash_in(self.pieces)

    def pieces_of_row(self) -> Column:
        """Return the number of splits for a row's key, which is 1 unless the key is hot."""
        case_expr = when(~self.contains_row(), 1)
        for count in sorted(set(self.pieces.values()), reverse=True):
            hashes = (
                key_hash for key_hash, splits in self.pieces.items() if splits == count
            )
            case_expr = case_expr.when(self._hash_in(hashes), count)
        return case_expr

    def _hash_in(self, hashes: Iterable[int]) -> Column:
        # One SQL string costs one call to the JVM; ``isin`` costs several for each value.
        columns = ", ".join(f"`{name}`" for name in self.columns)
        values = ", ".join(f"{value}L" for value in hashes)
        return expr(f"xxhash64({columns}) IN ({values})")


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    *,
    tasks: int | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Find the keys, including null, that hold more than half the average rows per shuffle task.

    There are at most two hot keys per task regardless of table size; ``tasks`` defaults to the
    session's shuffle partition count. They are estimated from a sample, which only affects how work
    is partitioned, never query results. For input that is pre-aggregated per key, pass the name of
    the count column as ``weight`` to skip sampling.
    """
    if weight is None:
        sample = df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(xxhash64(*columns).alias("key")).count()
    else:
        scaled_count = col(weight) * _SAMPLE_FRACTION
        # Keys too rare to be hot only contribute to the total, so group them under a null hash.
        candidate_hash = when(scaled_count >= _MIN_SAMPLED_ROWS, xxhash64(*columns))
        counts = df.groupBy(candidate_hash.alias("key")).agg(
            F.sum(scaled_count).alias("count")
        )
    rows_per_task = counts.agg(
        F.sum("count") / (tasks or get_shuffle_partitions(df))
    ).scalar()
    hot_key_loads = (
        counts.filter(col("count") >= _MIN_SAMPLED_ROWS)
        .select("key", (col("count") / rows_per_task).alias("load"))
        .filter("load > 0.5")
        .collect()
    )
    # Round up to powers of two to limit the number of CASE branches evaluated per row.
    split_counts = {
        key_hash: 2 ** math.ceil(math.log2(_SPLITS_PER_TASK * load))
        for key_hash, load in hot_key_loads
        if key_hash is not None
    }
    return HotKeys(tuple(columns), split_counts)
