"""Skew-aware joins that spread the rows of a hot key across tasks.

Jobs that can pre-aggregate per key before joining should do that instead. These joins are for
jobs that need row-level output.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from wardledger.operators.skew import HotKeys, find_hot_keys

JoinType = Literal["left", "inner", "semi", "anti"]

_SALT_COLUMN = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold()


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the latter can be broadcast; otherwise return ``df``.

    This saves work ahead of a step that ignores unmatched rows anyway, such as joining a streaming
    micro-batch to a large table.
    """
    return (
        df.join(keys_df, _normalize_join_keys(on), "semi")
        if fits_broadcast(keys_df)
        else df
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *,
    row_id: str,
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has few rows per key.

    A lookup table within the broadcast threshold is joined directly, without a shuffle. Otherwise,
    the hot keys of ``df`` are detected first and salted using the ``row_id`` column. Adaptive query
    execution can't replace this: it doesn't split skewed joins with an aggregate on one side.
    If ``df`` is expensive to compute, pass the source table of its keys as ``keys_from``.
    That may also be a table of row counts per key, with ``weight`` naming the count column.
    """
    keys = _normalize_join_keys(on)
    for key in keys:
        if (
            df.schema[key].dataType.simpleString()
            != lookup.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} needs the same type on both sides, or its hashes would differ"
            )
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    hot_keys = find_hot_keys(
        df if keys_from is None else keys_from, keys, weight=weight
    )
    return _salted_join(df, lookup, hot_keys, row_id, how)


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *,
    child_id: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a one-to-many left join from parents to children.

    The children are the large side, so they are inner-joined to their parents, and unmatched
    parents are unioned in afterwards. A plain outer join from the parents would always shuffle the
    children, and could not split a hot key.

    If the ``count`` of children per key is already materialized, pass it as ``counts``. It is used
    to find hot keys and unmatched parents, so the children are read only once.
    """
    weight = None if counts is None else "count"
    matched = lookup_join(
        children,
        parents,
        key,
        row_id=child_id,
        how="inner",
        keys_from=counts,
        weight=weight,
    )
    child_keys = (
        children.select(key).distinct() if counts is None else counts.select(key)
    )
    unmatched_parents = parents.join(child_keys, key, "anti")
    return unmatched_parents.unionByName(matched, allowMissingColumns=True)


def _salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys, row_id: str, how: JoinType
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt value.

    The salt is a hash of ``row_id``, so partitioning is deterministic across task retries.
    """
    if not hot_keys:
        return df.join(lookup, list(hot_keys.columns), how)
    num_salts = hot_keys.pieces_of_row()
    salted = df.withColumn(_SALT_COLUMN, pmod(xxhash64(row_id), num_salts).cast("int"))
    replicated = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*hot_keys.columns, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
