"""Billing distribution across patients by decile, registration cohort, age and gender."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from wardledger.functions.dates import age_in_years, birth_date_or_null, month_index
from wardledger.functions.money import total, sum_bill_amounts
from wardledger.operators.ranking import percentile_of_ranks, rank_distinct_values
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import BALANCE
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, read_tables

_DECILES = 10
_YEARS_PER_AGE_BAND = 10


def billing_concentration(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate billed patients by decile of lifetime billing, with the largest in decile 1.

    Patients with equal totals are interchangeable here, so only the distinct totals are ranked.
    Tied patients are split across the deciles that their rank range overlaps.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    accounts = aggregate_bills_by_patient(billing).join(patients, "patient_id", "semi")
    ranks = rank_distinct_values(
        accounts.filter("lifetime_billed > 0"), [], "lifetime_billed"
    )

    def build_decile_sql(position: str) -> str:
        return f"int({_DECILES} * ({position}) DIV group_rows) + 1"

    def get_decile_end(decile: str) -> Column:
        return expr(f"(({decile}) * group_rows + {_DECILES - 1}) DIV {_DECILES}")

    overlap_end = least("after", get_decile_end("decile"))
    overlap_count = overlap_end - greatest("ahead", get_decile_end("decile - 1"))
    deciles = (
        ranks.selectExpr(
            "*", "group_rows - below - ties AS ahead", "group_rows - below AS after"
        )
        .withColumn(
            "decile",
            expr(
                f"explode(sequence({build_decile_sql('ahead')}, {build_decile_sql('after - 1')}))"
            ),
        )
        .groupBy("decile")
        .agg(
            F.sum(overlap_count).alias("num_patients"),
            total(overlap_count * col("lifetime_billed")).alias("total_billed"),
            F.min("lifetime_billed").alias("min_billed"),
            F.max("lifetime_billed").alias("max_billed"),
        )
    )
    return _with_cumulative_share(deciles)


def _with_cumulative_share(deciles: DataFrame) -> DataFrame:
    """Add ``cumulative_share`` by aggregating to one row of cumulative totals, then exploding."""
    cumulative_totals = [
        total(when(col("decile") <= max_decile, col("total_billed")), BALANCE).cast(
            "double"
        )
        for max_decile in range(1, _DECILES + 1)
    ]
    aggregated_df = deciles.agg(
        sort_array(collect_list(struct("*"))).alias("deciles"),
        array(*cumulative_totals).alias("up_to"),
    )
    cumulative_share = element_at("up_to", col("decile")) / element_at(
        "up_to", _DECILES
    )
    exploded_df = aggregated_df.select(inline("deciles"), "up_to")
    return exploded_df.withColumn("cumulative_share", cumulative_share).drop("up_to")


def registration_cohorts(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate billed patients and amounts by registration cohort and months since registration.

    ``months_since`` counts calendar months from 0. Undated bills and those from before the month of
    registration are excluded. ``cohort_size`` includes patients who were never billed.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    cohort_members = patients.filter("registered_at IS NOT NULL").select(
        "patient_id", trunc("registered_at", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    patient_months = billing.groupBy(
        "patient_id", month_index("bill_date").alias("month")
    ).agg(count("*").alias("bills"), sum_bill_amounts("amount_charged").alias("billed"))
    cohort_activity = (
        patient_months.join(cohort_members, "patient_id")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("billed_patients"),
            F.sum("bills").alias("num_bills"),
            total("billed").alias("total_billed"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "billed_patients",
        "num_bills",
        "total_billed",
    )


def billing_by_age_gender(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Return patient count, total billed and exact median billed by ten-year age band and gender.

    The age band is null if the birth date is missing, a placeholder, or after the run date.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    age = age_in_years(birth_date_or_null(), lit(resolve_run_date(run_date)))
    accounts = patients.join(
        aggregate_bills_by_patient(billing), "patient_id", "left"
    ).select(
        when(age >= 0, age - age % _YEARS_PER_AGE_BAND).alias("age_band"),
        "gender",
        zeroifnull("lifetime_billed").alias("billed"),
    )
    group_cols = ["age_band", "gender"]
    return (
        rank_distinct_values(accounts, group_cols, "billed")
        .groupBy(group_cols)
        .agg(
            F.sum("ties").alias("num_patients"),
            total(col("ties") * col("billed")).alias("total_billed"),
            percentile_of_ranks("billed", 50).alias("median_billed"),
        )
    )
