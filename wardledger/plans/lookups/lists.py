"""Queries that list, filter and sort bills and patients.

Every sort sets the null ordering explicitly, since Spark's default is the opposite of PostgreSQL's.
The primary key breaks ties, which makes the order deterministic and lets Spark spread rows with
equal sort values across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, desc_nulls_last

from wardledger.functions.money import PLACEHOLDER_CHARGE, bill_balance
from wardledger.operators.joins import left_join_children
from wardledger.operators.profiling import is_missing
from wardledger.plans.extracts.patient import with_lineage
from wardledger.sources.tables import Location, open_source, read_table, read_tables


def all_bills(spark: SparkSession, source: Location) -> DataFrame:
    """Read the billing table with its declared types, including any extra columns."""
    return read_table(spark, source, "billing", all_columns=True)


def patient_contacts(spark: SparkSession, source: Location) -> DataFrame:
    """Return the name, email and phone number of each patient record."""
    return read_table(spark, source, "patients").select(
        "last_name", "first_name", "email", "phone"
    )


def stamped_patients(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Return the patients table with source schema and run date columns for downstream use."""
    tables = open_source(spark, source)
    return with_lineage(tables.table("patients"), tables.schema, run_date)


def patient_bill_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Left join patient names to their charges. Patients without bills appear once."""
    patients, billing = read_tables(spark, source, "patients", "billing")
    joined = left_join_children(patients, billing, "patient_id", child_id="bill_id")
    return joined.select("patient_id", "last_name", "bill_id", "amount_charged")


def unsettled_bills(
    spark: SparkSession,
    source: Location,
    *,
    statuses: Sequence[str] = ("pending", "partial"),
) -> DataFrame:
    """Return bills that are still awaiting payment."""
    return all_bills(spark, source).filter(col("payment_status").isin(*statuses))


def negative_charges(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills with a negative charge."""
    return all_bills(spark, source).filter(col("amount_charged") < 0)


def placeholder_charges(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills whose charge is the placeholder value."""
    return all_bills(spark, source).filter(col("amount_charged") == PLACEHOLDER_CHARGE)


def unreachable_patients(spark: SparkSession, source: Location) -> DataFrame:
    """Return patients with neither an email address nor a phone number."""
    patients = read_table(spark, source, "patients")
    is_unreachable = is_missing(patients.schema["email"]) & is_missing(
        patients.schema["phone"]
    )
    return patients.filter(is_unreachable).select(
        "patient_id", "first_name", "last_name", "city"
    )


def bills_oldest_first(spark: SparkSession, source: Location) -> DataFrame:
    """Return all bills sorted by date ascending, nulls last."""
    return all_bills(spark, source).orderBy(asc_nulls_last("bill_date"), "bill_id")


def patients_newest_first(spark: SparkSession, source: Location) -> DataFrame:
    """Return all patients sorted by registration date descending, nulls first."""
    patients = read_table(spark, source, "patients")
    return patients.orderBy(desc_nulls_first("registered_at"), "patient_id")


def bills_by_balance(spark: SparkSession, source: Location) -> DataFrame:
    """Return all bills sorted by balance descending, nulls last."""
    balances = all_bills(spark, source).select(
        "bill_id", bill_balance().alias("balance")
    )
    return balances.orderBy(desc_nulls_last("balance"), "bill_id")


def largest_bills(
    spark: SparkSession, source: Location, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` bills by amount charged."""
    sorted_bills = all_bills(spark, source).orderBy(
        desc_nulls_last("amount_charged"), "bill_id"
    )
    return sorted_bills.limit(count)
