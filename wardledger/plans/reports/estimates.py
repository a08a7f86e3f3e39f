"""Approximate aggregates using mergeable sketches, avoiding the shuffle cost of exact results.

Each task builds sketches for its own partition. These are merged in two stages, so no single task
has to merge a sketch from every partition of a large scan.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    trunc,
)
from pyspark.sql.types import BinaryType

from wardledger.operators.joins import lookup_join
from wardledger.schemas import DATE, LONG, MONEY, layout
from wardledger.sources.tables import Location, read_table, read_tables
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import new_output_path

MONTH_SUMMARY_SCHEMA = layout(bill_month=DATE, num_bills=LONG, patients=BinaryType())

_TASKS_PER_MERGE = 256
# 2^14 registers give a standard error of 0.8% on a distinct count.
_DISTINCT_SKETCH_BITS = 14
# This size keeps the normalized rank error of a quantile within about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
# The count error is at most 3.5 / num_counters of the rows, about a sixth of the share threshold.
_COUNTERS_PER_INVERSE_SHARE = 20


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def build_month_summaries(billing: DataFrame) -> DataFrame:
    """Build monthly bill counts and patient HLL sketches, skipping null dates and patient ids."""
    return (
        billing.dropna(subset=["bill_date", "patient_id"])
        .groupBy(trunc("bill_date", "month").alias("bill_month"), _merge_group_id())
        .agg(
            count("*").alias("num_bills"),
            hll_sketch_agg("patient_id", _DISTINCT_SKETCH_BITS).alias("patients"),
        )
        .groupBy("bill_month")
        .agg(
            F.sum("num_bills").alias("num_bills"),
            hll_union_agg("patients").alias("patients"),
        )
    )


def get_month_summaries_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/month-summaries", MONTH_SUMMARY_SCHEMA, ["bill_month"]
    )


def combine_months(summaries: DataFrame, *periods: Column) -> DataFrame:
    """Roll up monthly summaries into bill counts and approximate distinct patients per period.

    Each of ``periods`` is an expression that maps ``bill_month`` to a period label. The billing
    table is not rescanned.
    """
    return (
        summaries.withColumn("period", explode(array(*periods)))
        .groupBy("period")
        .agg(
            F.sum("num_bills").alias("num_bills"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def approx_billed_patients(
    spark: SparkSession, source: Location, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients billed per month, per year and overall.

    The monthly summaries are written to the output directory for reuse with ``combine_months``.
    """
    summary_table = get_month_summaries_table(
        spark, output or new_output_path(spark, "summaries")
    )
    summary_table.replace(build_month_summaries(read_table(spark, source, "billing")))
    month = date_format("bill_month", "yyyy-MM")
    year = date_format("bill_month", "yyyy")
    return combine_months(summary_table.read(), month, year, lit("all"))


def approx_charge_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the p50, p90 and p99 charge per insurance type, without interpolation.

    Charges are sketched as integer cents, since a double would lose precision on the largest ones.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    charges = lookup_join(
        billing.dropna(subset=["patient_id", "amount_charged"]),
        patients.select("patient_id", "insurance_type"),
        "patient_id",
        row_id="bill_id",
        how="inner",
    )
    cents = (col("amount_charged") * 100).cast("long")
    sketches = (
        charges.groupBy("insurance_type", _merge_group_id())
        .agg(kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("insurance_type")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )

    def estimate_percentile(percent: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return (quantile_cents * Decimal("0.01")).cast(MONEY).alias(f"p{percent}")

    return sketches.select(
        "insurance_type",
        kll_sketch_get_n_bigint("sketch").alias("num_charges"),
        *map(estimate_percentile, (50, 90, 99)),
    )


def approx_frequent_patients(
    spark: SparkSession, source: Location, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters by bill count in one pass, without grouping by patient.

    Every patient with more than ``share`` of the bills is returned, and none with under half that.
    """
    num_counters = math.ceil(_COUNTERS_PER_INVERSE_SHARE / share)
    merged_df = (
        read_table(spark, source, "billing")
        .filter("patient_id IS NOT NULL")
        .groupBy(_merge_group_id())
        .agg(
            count("*").alias("bills"),
            expr(f"approx_top_k_accumulate(patient_id, {num_counters})").alias(
                "sketch"
            ),
        )
        # Group by a constant so empty input yields no rows; merging zero sketches would fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("bills").alias("total_bills"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        merged_df.select(inline(top_k), "total_bills")
        .filter(col("count") >= col("total_bills") * (share * 3 / 4))
        .toDF("patient_id", "approx_bills", "total_bills")
    )
