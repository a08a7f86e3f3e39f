"""Payment status history (SCD Type 2) for each bill, built from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from wardledger.operators.running import BLOCK_COLUMN, split_hot_groups
from wardledger.operators.stacking import union_by_name
from wardledger.plans.extracts.refresh import is_delete
from wardledger.schemas import TIMESTAMP
from wardledger.sources.tables import Location, read_table


def bill_status_history(spark: SparkSession, source: Location) -> DataFrame:
    """Collapse each bill's consecutive changes with the same status into one validity period.

    A period ends when the status changes or the bill is deleted; the current period has a null
    ``valid_to``. To handle skew, bills with many changes are processed in blocks and then merged.
    """
    change_log = read_table(spark, source, "billing_changes")
    changes = change_log.select(
        "bill_id",
        "change_id",
        struct(is_delete().alias("deleted"), "payment_status").alias("state"),
        col("changed_at").alias("valid_from"),
    ).distinct()
    periods = changes.withColumns(
        {"valid_to": lit(None).cast(TIMESTAMP), "num_changes": lit(1)}
    )

    unskewed, skewed_blocks = split_hot_groups(
        periods, "bill_id", ["change_id"], keys_from=change_log
    )
    parts = [_merge_adjacent_periods(unskewed, "bill_id")]
    if skewed_blocks is not None:
        per_block = _merge_adjacent_periods(
            skewed_blocks, "bill_id", BLOCK_COLUMN
        ).drop(BLOCK_COLUMN)
        parts += [
            per_block.filter("NOT at_edge"),
            _merge_adjacent_periods(per_block.filter("at_edge"), "bill_id"),
        ]
    return (
        union_by_name(parts)
        .filter("NOT state.deleted")
        .select(
            "change_id",
            "bill_id",
            "state.payment_status",
            "valid_from",
            "valid_to",
            "num_changes",
        )
    )


def _merge_adjacent_periods(periods: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each open period with the next if their states match, or close it when the next starts.

    ``at_edge`` flags the first and last period of a window partition, which may extend beyond it.
    """
    window = Window.partitionBy(*partition_cols).orderBy("change_id")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_state = when(col("valid_to").isNull(), col("state"))
    continues_previous = lag(open_state).over(window).eqNullSafe(col("state"))
    with_boundaries = periods.withColumns(
        {
            "opener": when(~continues_previous, col("change_id")),
            "ends_at": coalesce("valid_to", lead("valid_from").over(window)),
            "is_first": row_number().over(window) == 1,
        }
    )
    return (
        with_boundaries.withColumn("opener", F.max("opener").over(running_window))
        .groupBy(*partition_cols, "opener", "state")
        .agg(
            min_by("valid_from", "change_id").alias("valid_from"),
            max_by("ends_at", "change_id").alias("valid_to"),
            F.sum("num_changes").alias("num_changes"),
            bool_or(col("is_first") | col("ends_at").isNull()).alias("at_edge"),
        )
        .withColumnRenamed("opener", "change_id")
    )
