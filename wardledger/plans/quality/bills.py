"""Billing quality checks: invalid amounts, duplicates, outliers and bills with no linked visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, struct

from wardledger.functions.dates import visit_day
from wardledger.functions.money import (
    PLACEHOLDER_CHARGE,
    bill_balance,
    has_valid_charge,
)
from wardledger.functions.visits import is_completed
from wardledger.operators.changes import update_where
from wardledger.operators.duplicates import find_duplicates
from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import percentile_of_ranks, rank_distinct_values
from wardledger.operators.running import RunningMax, with_running_values
from wardledger.schemas import BILLING_SCHEMA
from wardledger.sources.tables import Location, read_table, read_tables
from wardledger.sources.workspace import materialize


def defect_flags() -> dict[str, Column]:
    """Return a non-null boolean expression for each amount defect, keyed by flag name."""
    charge = col("amount_charged")
    conditions = {
        "missing_charge": charge.isNull(),
        "negative_charge": charge < 0,
        "placeholder_charge": charge == PLACEHOLDER_CHARGE,
        "missing_payment": isnull("insurance_paid") | isnull("patient_paid"),
        "paid_mismatch": (col("payment_status") == "paid") & (bill_balance() != 0),
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def defective_bills(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills with missing, negative, placeholder or mismatched amounts, flagged by defect.

    A mismatch is a bill marked as paid whose two payments don't add up to its charge.
    """
    flags = defect_flags()
    flagged_df = read_table(spark, source, "billing").withColumns(flags)
    defective_df = flagged_df.filter(greatest(*flags))
    return defective_df.select("bill_id", "patient_id", "amount_charged", *flags)


def masked_update(spark: SparkSession, source: Location) -> DataFrame:
    """Return all bills, with placeholder charges set to null and flagged as ``updated``."""
    is_placeholder = col("amount_charged") == PLACEHOLDER_CHARGE
    billing = read_table(spark, source, "billing").select(BILLING_SCHEMA.names)
    return update_where(billing, is_placeholder, "amount_charged", None, flag="updated")


def duplicate_bills(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills with the same patient, visit, charge and date as a bill with a smaller id.

    Payments, status and method may differ. Null appointment ids match each other, but bills with a
    null patient, charge or date are excluded.
    """
    required_cols = ["patient_id", "amount_charged", "bill_date"]
    bills = read_table(spark, source, "billing").dropna(subset=required_cols)
    duplicates = find_duplicates(
        bills, [*required_cols, "appointment_id"], row_id="bill_id"
    )
    return duplicates.drop("bill_date", "appointment_id")


def charge_outliers(
    spark: SparkSession, source: Location, *, spreads: int = 3
) -> DataFrame:
    """Return valid charges above ``Q3 + spreads * IQR`` for their visit type.

    The quartiles are exact. Bills without a known visit type form a single group.
    """
    billing, appointments = read_tables(spark, source, "billing", "appointments")
    bills_with_visit_type = lookup_join(
        billing.filter(has_valid_charge()),
        appointments.select("appointment_id", "visit_type"),
        "appointment_id",
        row_id="bill_id",
    )
    charges = materialize(
        bills_with_visit_type.select("bill_id", "visit_type", "amount_charged")
    )
    group_key = struct("visit_type").alias("peers")
    quartiles = (
        rank_distinct_values(charges, ["visit_type"], "amount_charged")
        .groupBy(group_key)
        .agg(
            percentile_of_ranks("amount_charged", 25).alias("q1"),
            percentile_of_ranks("amount_charged", 75).alias("q3"),
        )
    )
    upper_bound = col("q3") + (col("q3") - col("q1")) * spreads
    joined_df = lookup_join(
        charges.select("*", group_key),
        materialize(quartiles),
        "peers",
        row_id="bill_id",
    )
    return joined_df.filter(col("amount_charged") > upper_bound).drop("peers")


def match_bills_to_visits(spark: SparkSession, source: Location) -> DataFrame:
    """Match each unlinked bill to the patient's latest completed visit on or before the bill date.

    This as-of join unions bills and visits into one timeline per patient and takes a running max of
    the visits, which avoids a many-to-many join on the patient.
    """
    billing, appointments = read_tables(spark, source, "billing", "appointments")
    appointment_ids = appointments.select("appointment_id")
    unlinked_bills = lookup_join(
        billing, appointment_ids, "appointment_id", row_id="bill_id", how="anti"
    )
    bill_events = materialize(
        unlinked_bills.selectExpr("bill_id AS id", "patient_id", "bill_date AS day")
    )
    visit_events = (
        appointments.filter(is_completed())
        .dropna(subset=["patient_id", "scheduled_at"])
        .select(
            col("appointment_id").alias("id"),
            "patient_id",
            visit_day().alias("day"),
            struct("scheduled_at", "appointment_id").alias("visit"),
        )
    )
    # Undated bills sort before all visits; dated bills sort after visits on the same day.
    timeline = bill_events.unionByName(
        visit_events, allowMissingColumns=True
    ).withColumn("is_bill", isnull("visit"))
    matched_df = with_running_values(
        timeline, "patient_id", ["day", "is_bill", "id"], latest=RunningMax("visit")
    )
    return matched_df.filter("is_bill").selectExpr(
        "id AS bill_id",
        "patient_id",
        "day AS bill_date",
        "latest.appointment_id AS matched_appointment_id",
        "datediff(day, date(latest.scheduled_at)) AS days_after_visit",
    )
