"""Accounts receivable reports: aging, top debtors and running balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, when

from wardledger.functions.money import bill_balance, total
from wardledger.operators.ranking import get_top_n_per_group
from wardledger.operators.running import Lag, RunningSum, with_running_values
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import BALANCE
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, read_table, read_tables


def receivables_aging(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Aggregate bills with a positive balance by the patient's insurance type and aging bucket.

    Payment status is ignored. Bills dated after the run date and undated bills have their own
    buckets. Bills with a null or unknown patient are grouped under a null insurance type.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    age_days = datediff(lit(resolve_run_date(run_date)), "bill_date")
    age_bucket = (
        when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over_90")
    )
    receivables = (
        billing.filter(bill_balance() > 0)
        .groupBy("patient_id", age_bucket.alias("age_bucket"))
        .agg(F.count("*").alias("bills"), F.sum(bill_balance()).alias("due"))
    )
    return (
        receivables.join(patients, "patient_id", "left")
        .groupBy("insurance_type", "age_bucket")
        .agg(
            F.sum("bills").alias("num_bills"),
            F.count("patient_id").alias("num_patients"),
            total("due", BALANCE).alias("amount_due"),
        )
    )


def top_debtors_by_city(
    spark: SparkSession, source: Location, *, count: int = 10
) -> DataFrame:
    """Return each city's top ``count`` debtors for collections, with the city's total debt.

    A debtor is a patient with a positive outstanding balance. Ties are broken by the smaller id,
    and patients with a null city form their own group.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    accounts = patients.join(aggregate_bills_by_patient(billing), "patient_id")
    debtors = accounts.filter("outstanding_balance > 0")
    top_debtors = get_top_n_per_group(
        debtors, "city", "outstanding_balance", row_id="patient_id", count=count
    )
    return top_debtors.select(
        "patient_id",
        "city",
        col("rank").alias("city_rank"),
        "last_name",
        "outstanding_balance",
        col("group_total").cast(BALANCE).alias("city_total"),
    )


def patient_running_balance(spark: SparkSession, source: Location) -> DataFrame:
    """Build account statements listing each patient's bills with a running balance.

    Bills are ordered by date (nulls last), then by id. The running balance skips null balances, and
    its final value equals the patient's outstanding balance in the extract. Unknown patient ids
    also get a statement.
    """
    statement_lines = (
        read_table(spark, source, "billing")
        .filter("patient_id IS NOT NULL")
        .select(
            "bill_id",
            "patient_id",
            "bill_date",
            isnull("bill_date").alias("undated"),
            bill_balance().alias("balance"),
        )
    )
    statements = with_running_values(
        statement_lines,
        "patient_id",
        ["undated", "bill_date", "bill_id"],
        line_no=RunningSum(lit(1)),
        running_balance=RunningSum("balance"),
        previous_date=Lag("bill_date"),
    )
    return statements.select(
        "bill_id",
        "patient_id",
        "bill_date",
        "line_no",
        col("balance").cast(BALANCE),
        col("running_balance").cast(BALANCE),
        datediff("bill_date", "previous_date").alias("days_since_previous"),
    )
