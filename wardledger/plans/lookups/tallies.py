"""Count and sum aggregations. Null keys form their own group, and a sum of no values is null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, year

from wardledger.functions.money import bill_balance, recovery_rate
from wardledger.plans.quality.bills import defect_flags
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import BALANCE
from wardledger.sources.tables import Location, read_table, read_tables


def bill_count(spark: SparkSession, source: Location) -> DataFrame:
    """Count all bills."""
    return read_table(spark, source, "billing").agg(count("*").alias("num_bills"))


def defect_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Count bills with each type of amount defect."""
    count_exprs = (count_if(flag).alias(name) for name, flag in defect_flags().items())
    return read_table(spark, source, "billing").agg(*count_exprs)


def payment_methods(spark: SparkSession, source: Location) -> DataFrame:
    """Return the distinct payment methods."""
    return read_table(spark, source, "billing").select("payment_method").distinct()


def bills_per_day(spark: SparkSession, source: Location) -> DataFrame:
    """Count bills by bill date."""
    billing = read_table(spark, source, "billing")
    return billing.groupBy("bill_date").agg(count("*").alias("num_bills"))


def billed_per_status(spark: SparkSession, source: Location) -> DataFrame:
    """Return the bill count and total amount billed by payment status."""
    by_status = read_table(spark, source, "billing").groupBy("payment_status")
    return by_status.agg(
        count("*").alias("num_bills"), F.sum("amount_charged").alias("billed")
    )


def balance_per_status(spark: SparkSession, source: Location) -> DataFrame:
    """Sum the outstanding balance by payment status, ignoring bills with any null amount."""
    by_status = read_table(spark, source, "billing").groupBy("payment_status")
    return by_status.agg(F.sum(bill_balance()).alias("outstanding_balance"))


def payments_per_method(spark: SparkSession, source: Location) -> DataFrame:
    """Sum charges, patient payments and insurance payments by payment method."""
    by_method = read_table(spark, source, "billing").groupBy("payment_method")
    return by_method.agg(
        F.sum("amount_charged").alias("billed"),
        F.sum("patient_paid").alias("paid_by_patient"),
        F.sum("insurance_paid").alias("paid_by_insurance"),
    )


def recovery_per_method(spark: SparkSession, source: Location) -> DataFrame:
    """Return payments as a percentage of the amount billed, by payment method."""
    rate = recovery_rate("billed").alias("recovery_rate_pct")
    return payments_per_method(spark, source).select("payment_method", rate)


def contact_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Count patients by city: in total, with an email address, and with a phone number."""
    by_city = read_table(spark, source, "patients").groupBy("city")
    return by_city.agg(
        count("*").alias("num_patients"),
        count("email").alias("with_email"),
        count("phone").alias("with_phone"),
    )


def last_claim_dates(spark: SparkSession, source: Location) -> DataFrame:
    """Return the latest bill date for each account."""
    accounts = aggregate_bills_by_patient(read_table(spark, source, "billing"))
    return accounts.select("patient_id", "last_claim_date")


def accounts_by_last_claim_year(spark: SparkSession, source: Location) -> DataFrame:
    """Count accounts by the year of their latest bill, to show how many are dormant."""
    by_year = last_claim_dates(spark, source).groupBy(
        year("last_claim_date").alias("claim_year")
    )
    return by_year.agg(count("*").alias("num_accounts"))


def credit_balances(spark: SparkSession, source: Location) -> DataFrame:
    """Return overpaid accounts, which may be due a refund.

    Non-null payments are compared with non-null charges across all of an account's bills. Accounts
    with only null charges or only null payments are excluded, as are bills with a null patient ID.
    """
    accounts = aggregate_bills_by_patient(
        read_table(spark, source, "billing").dropna(subset="patient_id")
    )
    patient_paid = col("paid_by_patient")
    insurance_paid = col("paid_by_insurance")
    total_paid = coalesce(
        patient_paid + insurance_paid, patient_paid, insurance_paid
    ).cast(BALANCE)
    return accounts.filter(total_paid > col("lifetime_billed")).select(
        "patient_id",
        "lifetime_billed",
        total_paid.alias("total_paid"),
        (total_paid - col("lifetime_billed")).cast(BALANCE).alias("credit"),
    )


def patient_bill_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each patient's bill count and latest bill date, both null if they have no bills."""
    patients, billing = read_tables(spark, source, "patients", "billing")
    accounts = patients.join(aggregate_bills_by_patient(billing), "patient_id", "left")
    return accounts.select("patient_id", "last_name", "num_bills", "last_claim_date")


def years_billed(spark: SparkSession, source: Location) -> DataFrame:
    """Count distinct calendar years billed per patient. Patients sharing a name stay separate."""
    patients, billing = read_tables(spark, source, "patients", "billing")
    patient_years = billing.select(
        "patient_id", year("bill_date").alias("year")
    ).distinct()
    return (
        patients.join(patient_years, "patient_id", "left")
        .groupBy("patient_id", "first_name", "last_name", "insurance_type")
        .agg(count("year").alias("num_years"))
        .drop("patient_id")
    )
