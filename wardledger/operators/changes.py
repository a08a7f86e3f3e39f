"""Row-level updates: change log merges and conditional updates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), sequence_col).alias("_row")
    )
    return latest.select(*keys, "_row.*")


def apply_changes(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    is_delete: Column,
) -> DataFrame:
    """Apply a change log of full-row upserts and deletes. Keys must not be null.

    Only the change with the highest ``sequence_col`` per key is applied, so log order and duplicate
    changes don't matter. The result includes ``sequence_col``, which is null on unchanged rows.
    """
    unchanged = df.join(changes.select(*keys).distinct(), list(keys), "anti")
    latest = get_latest_per_key(changes, keys, sequence_col)
    upserts = latest.filter(~is_delete.eqNullSafe(True)).select(
        *df.columns, sequence_col
    )
    return unchanged.select(df.columns).unionByName(upserts, allowMissingColumns=True)


def update_where(
    df: DataFrame,
    condition: Column,
    column: str,
    value: Any,
    *,
    flag: str | None = None,
) -> DataFrame:
    """Set a column to a value or expression on the rows that meet a condition, keeping its type.

    If ``flag`` is given, add a non-null boolean column of that name marking the matching rows.
    """
    new_value = lit(value).cast(df.schema[column].dataType)
    updates = {column: when(condition, new_value).otherwise(col(column))}
    if flag:
        updates[flag] = condition.eqNullSafe(True)
    return df.withColumns(updates)
