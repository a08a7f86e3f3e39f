"""Exact ranks, quantiles and top-N rows for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    get,
    isnotnull,
    log1p,
    pmod,
    posexplode,
    rint,
    row_number,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardledger.operators.joins import lookup_join
from wardledger.operators.skew import get_shuffle_partitions
from wardledger.sources.workspace import materialize

# Each band has a relative width of 1.6%, so 1,300 bands cover amounts from a cent to a billion.
_BANDS_PER_LOG_UNIT = 64


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str, *, weight: str | None = None
) -> DataFrame:
    """Rank the distinct non-null values of a numeric ``column`` within each group.

    Returns the keys, the value and three row counts: ``ties`` (equal value), ``below`` (smaller
    value) and ``group_rows``. Each row counts ``weight`` times, and null keys form groups.

    Equal values are counted before the shuffle. Distinct values are then sorted within narrow
    log-scale bands. Only a group's band counts are collected in a single task, and the number of
    bands is bounded by the value range.
    """
    ties = F.sum(weight) if weight else F.count("*")
    magnitude = signum(column) * log1p(F.abs(col(column).cast("double")))
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(ties.alias("ties"))
        .withColumn(
            "_band", struct(*keys, rint(magnitude * _BANDS_PER_LOG_UNIT).alias("_at"))
        )
    )
    window = (
        Window.partitionBy("_band")
        .orderBy(column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    num_below = col("_offset") + F.sum("ties").over(window) - col("ties")
    with_offsets = value_counts.join(_compute_band_offsets(value_counts, keys), "_band")
    return with_offsets.select(
        *keys, column, "ties", num_below.alias("below"), "group_rows"
    )


def _compute_band_offsets(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each band, count the rows in the lower bands of its group and in the whole group."""
    prefix_sum = "(sums, size) -> sums || array(element_at(sums, -1) + size)"
    return (
        value_counts.groupBy(*keys, col("_band._at").alias("_at"))
        .agg(F.sum("ties").alias("size"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("_at", "size"))).alias("bands"))
        .withColumn("sums", expr(f"aggregate(bands.size, array(0L), {prefix_sum})"))
        .select(*keys, "sums", posexplode("bands._at").alias("index", "_at"))
        .select(
            struct(*keys, "_at").alias("_band"),
            get("sums", "index").alias("_offset"),
            element_at("sums", -1).alias("group_rows"),
        )
    )


def percentile_of_ranks(column: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of ``rank_distinct_values``.

    For n rows, this is the value at position ceil(n * percent / 100).
    """
    reaches_percentile = (col("below") + col("ties")) * 100 >= col(
        "group_rows"
    ) * percent
    return F.min(when(reaches_percentile, col(column)))


def with_rank(
    df: DataFrame, keys: Sequence[str], column: str, *, row_id: str
) -> DataFrame:
    """Add a 1-based ``rank`` per group by descending ``column``; ties share a rank, with gaps."""
    materialized = materialize(df)
    join_key = struct(*keys, column).alias("_standing")
    ranks = rank_distinct_values(materialized, keys, column).select(
        join_key, expr("group_rows - below - ties + 1").alias("rank")
    )
    ranked = lookup_join(
        materialized.select("*", join_key), ranks, "_standing", row_id=row_id
    )
    return ranked.drop("_standing")


def get_top_n_per_group(
    df: DataFrame, key: str, measure: str, *, row_id: str, count: int
) -> DataFrame:
    """Return the ``count`` rows with the largest ``measure`` per group, breaking ties by lowest id.

    Adds a 1-based ``rank`` and ``group_total``, the measure summed over the whole group. Each group
    is salted, and only the top rows of each salt bucket are shuffled to one task for final ranking.
    """
    order_by = [desc(measure), asc(row_id)]
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    def select_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        window_cols = {
            "rank": row_number().over(window),
            "group_total": F.sum("group_total").over(window.rowsBetween(*full_frame)),
        }
        return candidates.withColumns(window_cols).filter(col("rank") <= count)

    salt = pmod(xxhash64(row_id), 4 * get_shuffle_partitions(df))
    salted = df.withColumns({"_heat": salt, "group_total": col(measure)})
    first_row_subtotal = when(col("rank") == 1, col("group_total"))
    partial_top_n = select_top_n(salted, key, "_heat").withColumn(
        "group_total", first_row_subtotal
    )
    return select_top_n(partial_top_n, key).drop("_heat")
