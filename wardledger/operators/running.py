"""Running values over ordered groups, without sorting a hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    greatest,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wardledger.operators.skew import find_hot_keys
from wardledger.sources.workspace import materialize

BLOCK_COLUMN = "_block"


class RunningValue(Protocol):
    """A window calculation that can be computed per block and then merged."""

    def over(self, window: WindowSpec) -> Column:
        """Compute each row's value using only the rows of its own block."""

    def of_block(self, sort_key: Column) -> Column:
        """Aggregate a block into the summary that later blocks need."""

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        """Compute a block's carry-in value from the summaries of the preceding blocks."""

    def joined(self, local: Column, carry: Column, is_first: Column) -> Column:
        """Merge the local and carry-in values; ``is_first`` marks the first row of a block."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum including the current row. Skips nulls, and is null until the first value."""

    column: Column | str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_cumulative_window(window, 0))

    def of_block(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return F.sum(summary_col).over(_cumulative_window(window, -1))

    def joined(self, local: Column, carry: Column, is_first: Column) -> Column:
        return coalesce(local + carry, local, carry)


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum, including the current row unless ``before`` is set."""

    column: Column | str
    before: bool = False

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(
            _cumulative_window(window, -1 if self.before else 0)
        )

    def of_block(self, sort_key: Column) -> Column:
        return F.max(self.column)

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return F.max(summary_col).over(_cumulative_window(window, -1))

    def joined(self, local: Column, carry: Column, is_first: Column) -> Column:
        return greatest(local, carry)


@dataclass(frozen=True)
class Lag:
    """The value from the previous row."""

    column: Column | str

    def over(self, window: WindowSpec) -> Column:
        return lag(self.column).over(window)

    def of_block(self, sort_key: Column) -> Column:
        return max_by(self.column, sort_key)

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return lag(summary_col).over(window)

    def joined(self, local: Column, carry: Column, is_first: Column) -> Column:
        return when(is_first, carry).otherwise(local)


def with_running_values(
    df: DataFrame, key: str, order_by: Sequence[str], /, **specs: RunningValue
) -> DataFrame:
    """Add running values per key in ascending order of ``order_by``, which must have no ties.

    Regular groups use a plain window. Hot groups are computed per block, and each block is merged
    with the carry-in value from the preceding blocks.
    """

    def window_by(*partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*order_by)

    regular, blocks = split_hot_groups(df, key, order_by)
    result = regular.withColumns(
        {name: spec.over(window_by(key)) for name, spec in specs.items()}
    )
    if blocks is None:
        return result

    summaries = blocks.groupBy(
        col(key).alias("_key"), col(BLOCK_COLUMN).alias("_into")
    ).agg(
        *(spec.of_block(struct(*order_by)).alias(name) for name, spec in specs.items())
    )
    key_window = Window.partitionBy("_key").orderBy("_into")
    carry = struct(
        *(spec.carried(name, key_window).alias(name) for name, spec in specs.items())
    )
    # Safe to broadcast: one row per block of a hot key, and at most six per shuffle partition.
    carry_df = broadcast(summaries.select("_key", "_into", carry.alias("_carry")))

    block_window = window_by(key, BLOCK_COLUMN)
    local_cols = {name: spec.over(block_window) for name, spec in specs.items()}
    merged_cols = {
        name: spec.joined(col(name), col("_carry")[name], col("_place") == 1)
        for name, spec in specs.items()
    }
    hot_result = (
        blocks.withColumns({**local_cols, "_place": row_number().over(block_window)})
        .join(carry_df, equal_null(key, "_key") & (col(BLOCK_COLUMN) == col("_into")))
        .withColumns(
            {
                name: merged_cols[name].cast(result.schema[name].dataType)
                for name in specs
            }
        )
    )
    return result.unionByName(hot_result.select(result.columns))


def split_hot_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot groups; the latter is None if no key is hot.

    Hot rows get a ``BLOCK_COLUMN`` that numbers contiguous ranges of each group in ascending order.
    They are materialized, since repeating the range shuffle could pick different boundaries.
    If ``df`` is expensive to compute, pass the source table of its keys as ``keys_from``.
    """
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, [key])
    if not hot_keys:
        return df, None
    is_hot = hot_keys.contains_row()
    hot_df = df.filter(is_hot).repartitionByRange(
        2 * hot_keys.task_loads, key, *order_by
    )
    return df.filter(~is_hot), materialize(
        hot_df.withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
