"""Row-level calculations and formatting for letters, ledgers and downstream systems."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    date_format,
    date_sub,
    datediff,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from wardledger.functions.dates import visit_day
from wardledger.functions.money import bill_balance, percent_half_up
from wardledger.functions.text import (
    format_appointment_id,
    format_bill_id,
    normalize_email,
)
from wardledger.schemas import MONEY
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, read_table


def bill_receipts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the amounts charged and received for each bill, using the ledger's column names."""
    return read_table(spark, source, "billing").select(
        col("bill_id").alias("document_no"),
        col("amount_charged").alias("debit"),
        (col("insurance_paid") + col("patient_paid")).alias("credit"),
    )


def instalment_quotes(
    spark: SparkSession, source: Location, *, instalments: int = 3
) -> DataFrame:
    """Split each bill's balance into equal instalments, adjusting the last one for rounding."""
    instalment_amount = F.round(bill_balance() / instalments, 2).cast(MONEY)
    return read_table(spark, source, "billing").select(
        "bill_id",
        instalment_amount.alias("instalment"),
        (bill_balance() - instalment_amount * (instalments - 1))
        .cast(MONEY)
        .alias("last_instalment"),
    )


def rounded_charges(
    spark: SparkSession, source: Location, *, decimals: int = 1
) -> DataFrame:
    """Round each charge for cash payment, with ties rounded away from zero."""
    cash_amount = F.round("amount_charged", decimals).alias("cash_amount")
    return read_table(spark, source, "billing").select("bill_id", cash_amount)


def credit_notes(spark: SparkSession, source: Location) -> DataFrame:
    """Return each bill's credit note amount, which is negative regardless of the charge's sign."""
    credit = (-F.abs("amount_charged")).alias("credit_amount")
    return read_table(spark, source, "billing").select("bill_id", credit)


def payments_or_zero(spark: SparkSession, source: Location) -> DataFrame:
    """Return each bill's payments with nulls replaced by 0, for systems that reject nulls."""
    payment_cols = (
        coalesce(name, lit(0)).alias(name)
        for name in ("insurance_paid", "patient_paid")
    )
    return read_table(spark, source, "billing").select("bill_id", *payment_cols)


def insurer_shares(spark: SparkSession, source: Location) -> DataFrame:
    """Return the percentage of each charge paid by the insurer, or null if the charge is 0."""
    insurer_pct = percent_half_up(col("insurance_paid"), col("amount_charged"))
    return read_table(spark, source, "billing").select(
        "bill_id", insurer_pct.alias("insurer_pct")
    )


def patient_remainders(spark: SparkSession, source: Location) -> DataFrame:
    """Return each bill's patient share, or null if the charge or insurer payment is 0 or null."""
    charge = col("amount_charged")
    insurance_paid = col("insurance_paid")
    remainder = when((charge != 0) & (insurance_paid != 0), charge - insurance_paid)
    return read_table(spark, source, "billing").select(
        "bill_id", remainder.alias("remainder")
    )


def bill_ages(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Return the age of each bill in days as of the run date."""
    age_days = datediff(lit(resolve_run_date(run_date)), "bill_date")
    return read_table(spark, source, "billing").select(
        "bill_id", age_days.alias("age_days")
    )


def reminder_dates(
    spark: SparkSession, source: Location, *, days_ahead: int = 3
) -> DataFrame:
    """Return a reminder date ``days_ahead`` days before each visit, but not before its booking."""
    notice_days = greatest(
        least(datediff(visit_day(), "booked_on"), lit(days_ahead)), lit(0)
    )
    remind_on = date_sub(visit_day(), notice_days).alias("remind_on")
    return read_table(spark, source, "appointments").select("appointment_id", remind_on)


def bill_labels(spark: SparkSession, source: Location) -> DataFrame:
    """Format bill and appointment IDs for display."""
    return read_table(spark, source, "billing").select(
        format_bill_id(col("bill_id")).alias("bill_no"),
        format_appointment_id(col("appointment_id")).alias("appointment_no"),
    )


def bills_as_text(spark: SparkSession, source: Location) -> DataFrame:
    """Cast every billing column to string, preserving two decimal places in amounts."""
    billing = read_table(spark, source, "billing")
    return billing.select(*(col(name).cast("string") for name in billing.columns))


def patient_dates_as_text(spark: SparkSession, source: Location) -> DataFrame:
    """Format each patient's birth and registration dates as ISO 8601 strings."""
    formatted_dates = (
        date_format(name, "yyyy-MM-dd").alias(name)
        for name in ("date_of_birth", "registered_at")
    )
    return read_table(spark, source, "patients").select("patient_id", *formatted_dates)


def mail_recipients(spark: SparkSession, source: Location) -> DataFrame:
    """Return ``First Last <address>`` for each patient, or null if there is no usable email."""
    full_name = concat_ws(" ", "first_name", "last_name")
    email = normalize_email("email")
    recipient = when(email.isNotNull(), format_string("%s <%s>", full_name, email))
    return read_table(spark, source, "patients").select(
        "patient_id", recipient.alias("recipient")
    )


def query_milliseconds(spark: SparkSession, source: Location) -> DataFrame:
    """Round past query durations to whole milliseconds, using half-even to avoid biasing sums."""
    rounded_ms = bround("duration_ms").cast("long").alias("whole_ms")
    return read_table(spark, source, "query_history").select(
        "run_id", "started_at", rounded_ms
    )


def run_durations(spark: SparkSession, source: Location) -> DataFrame:
    """Sum the query time of each past run, using decimals to avoid floating-point error."""
    total_ms = F.sum(col("duration_ms").cast("decimal(18, 1)")).alias("total_ms")
    return (
        read_table(spark, source, "query_history")
        .distinct()
        .groupBy("run_id")
        .agg(total_ms)
    )
