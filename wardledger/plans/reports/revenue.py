"""Billing and payment reports by month, insurance type, payment method and department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    isnull,
    lag,
    lit,
    trunc,
    when,
    year,
    zeroifnull,
)

from wardledger.functions.money import (
    BILL_BALANCE,
    recovery_rate,
    total,
    sum_bill_amounts,
)
from wardledger.plans.totals import aggregate_bills_by_patient, aggregate_bills_by_visit
from wardledger.schemas import BALANCE
from wardledger.sources.tables import Location, read_table, read_tables


def monthly_revenue(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly billed and paid amounts, with month-over-month and year-to-date billing.

    Bills with a null date are excluded, and null sums default to 0. The month-over-month change is
    null when the previous calendar month has no bills.
    """
    monthly_totals = (
        read_table(spark, source, "billing")
        .filter("bill_date IS NOT NULL")
        .groupBy(trunc("bill_date", "month").alias("bill_month"))
        .agg(
            count("*").alias("num_bills"),
            zeroifnull(sum_bill_amounts("amount_charged")).alias("total_billed"),
            zeroifnull(sum_bill_amounts("patient_paid")).alias("paid_by_patient"),
            zeroifnull(sum_bill_amounts("insurance_paid")).alias("paid_by_insurance"),
        )
    )
    # Duplicate December into the next year's window partition so lag() works for January.
    years = array_distinct(array(year("bill_month"), year(add_months("bill_month", 1))))
    is_bill_year = year("bill_month") == col("year")
    year_window = Window.partitionBy("year").orderBy("bill_month")
    has_prev_month = lag("bill_month").over(year_window) == add_months("bill_month", -1)
    change = when(
        has_prev_month, col("total_billed") - lag("total_billed").over(year_window)
    )
    ytd_total = F.sum(when(is_bill_year, col("total_billed"))).over(year_window)
    return (
        monthly_totals.withColumn("year", explode(years))
        .withColumns(
            {
                "billed_change": change.cast(BALANCE),
                "billed_ytd": ytd_total.cast(BALANCE),
            }
        )
        .filter(is_bill_year)
        .drop("year")
    )


def recovery_by_insurance(spark: SparkSession, source: Location) -> DataFrame:
    """Return patient counts, billing totals, recovery rate and balance per insurance type.

    The rate is computed from each type's totals, not by averaging per-patient rates. A null type
    forms its own group. Bills with a null or unknown patient id are excluded.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    totals = (
        patients.join(aggregate_bills_by_patient(billing), "patient_id", "left")
        .groupBy("insurance_type")
        .agg(
            count("*").alias("num_patients"),
            count_if(isnull("num_bills")).alias("patients_without_bills"),
            zeroifnull(F.sum("num_bills")).alias("num_bills"),
            total("lifetime_billed").alias("total_billed"),
            total("paid_by_patient").alias("paid_by_patient"),
            total("paid_by_insurance").alias("paid_by_insurance"),
            total("outstanding_balance", BALANCE).alias("outstanding_balance"),
        )
    )
    rate = recovery_rate("total_billed").alias("recovery_rate_pct")
    return totals.select(*totals.columns[:-1], rate, "outstanding_balance")


def payment_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate bills by payment status and method, with subtotals for each and a grand total.

    Rolled-up dimensions are null, so ``breakdown`` distinguishes subtotals from nulls in the data.
    """
    dimensions = ("payment_status", "payment_method")
    # Pre-aggregate by status and method, because the cube expands each input row into four.
    pair_totals = (
        read_table(spark, source, "billing")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("num_bills"),
            sum_bill_amounts("amount_charged").alias("total_billed"),
            sum_bill_amounts(BILL_BALANCE, BALANCE).alias("outstanding_balance"),
        )
    )
    # A cube over empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder_row = spark.range(1).selectExpr("0L AS num_bills")
    breakdown = get(
        lit(["both", "status", "method", "total"]), grouping_id().cast("int")
    )
    return (
        pair_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            breakdown.alias("breakdown"),
            F.sum("num_bills").alias("num_bills"),
            *_money_sums(),
        )
        .filter("num_bills > 0 OR breakdown = 'total'")
        .select(
            "breakdown", *dimensions, "num_bills", "total_billed", "outstanding_balance"
        )
    )


def department_revenue(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills, denials and outstanding balance per department.

    Bills with no matching department are grouped under null. Totals are rolled up from visit to
    doctor to department, so each join has one row per join key.
    """
    billing, appointments, doctors, departments = read_tables(
        spark, source, "billing", "appointments", "doctors", "departments"
    )
    count_columns = ["num_bills", "num_denied"]
    aggs = [
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        *_money_sums(),
    ]

    def roll_up(
        totals: DataFrame, lookup: DataFrame, key: str, group_key: str
    ) -> DataFrame:
        return (
            totals.join(lookup.select(key, group_key), key, "left")
            .groupBy(group_key)
            .agg(*aggs)
        )

    per_doctor = roll_up(
        aggregate_bills_by_visit(billing), appointments, "appointment_id", "doctor_id"
    )
    per_department = roll_up(per_doctor, doctors, "doctor_id", "department_id")
    return (
        per_department.withColumnRenamed("department_id", "claimed_id")
        .join(departments, col("claimed_id") == col("department_id"), "full")
        .groupBy("department_id", "department_name")
        .agg(*aggs)
    )


def _money_sums() -> list[Column]:
    return [
        total("total_billed").alias("total_billed"),
        total("outstanding_balance", BALANCE).alias("outstanding_balance"),
    ]
