"""Clean and validate raw billing for analysis, quarantining rejected bills so none are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardledger.functions.dates import PLACEHOLDER_DATE
from wardledger.functions.money import MONEY_COLUMNS, PLACEHOLDER_CHARGE
from wardledger.functions.text import normalize_text
from wardledger.operators.duplicates import find_duplicates
from wardledger.operators.joins import lookup_join
from wardledger.schemas import BILLING_SCHEMA, TEXT, layout
from wardledger.sources.tables import Location, read_tables
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import materialize, new_output_path

VALIDATED_BILL_SCHEMA = StructType([*BILLING_SCHEMA, *layout(reject_reason=TEXT)])


def get_clean_billing_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/clean-billing", BILLING_SCHEMA)


def get_quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/quarantine", VALIDATED_BILL_SCHEMA)


def validate_bills(
    billing: DataFrame, patients: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Normalize bills, adding ``reject_reason`` (null if valid) and the original row as ``raw``."""
    bills = billing.withColumn("raw", struct(BILLING_SCHEMA.names))
    for parent_df, join_key in (
        (patients, "patient_id"),
        (appointments, "appointment_id"),
    ):
        parent_keys = parent_df.select(join_key, lit(True).alias(f"known_{join_key}"))
        bills = lookup_join(
            bills, parent_keys, join_key, row_id="bill_id", keys_from=billing
        )
    normalized_df = bills.withColumns(
        {
            "appointment_id": when(col("known_appointment_id"), col("appointment_id")),
            "amount_charged": nullif("amount_charged", lit(PLACEHOLDER_CHARGE)),
            "bill_date": nullif("bill_date", lit(PLACEHOLDER_DATE)),
            "payment_status": nullif(normalize_text("payment_status"), lit("")),
            "payment_method": nullif(normalize_text("payment_method"), lit("")),
        }
    )
    total_paid = zeroifnull("insurance_paid") + zeroifnull("patient_paid")
    validation_error = (
        when(isnull("known_patient_id"), "no_patient")
        .when(isnull("amount_charged"), "no_charge")
        .when(least(*MONEY_COLUMNS) < 0, "negative_amount")
        .when(total_paid > col("amount_charged"), "overpaid")
    )
    validated_df = materialize(
        normalized_df.select(
            *BILLING_SCHEMA.names, validation_error.alias("reject_reason"), "raw"
        )
    )
    duplicates = find_duplicates(
        validated_df.filter("reject_reason IS NULL AND bill_date IS NOT NULL"),
        ["patient_id", "amount_charged", "bill_date", "appointment_id"],
        row_id="bill_id",
    )
    duplicate_flags = materialize(
        duplicates.select("bill_id", lit("duplicate").alias("repeat"))
    )
    reject_reason = coalesce("reject_reason", "repeat").alias("reject_reason")
    return validated_df.join(duplicate_flags, "bill_id", "left").select(
        *BILLING_SCHEMA.names, reject_reason, "raw"
    )


def clean_billing_table(
    spark: SparkSession, source: Location, *, output: str | None = None
) -> DataFrame:
    """Write valid bills to the clean table, quarantine the rest, and return all bills.

    Placeholders and unknown appointment ids become null, and status and method are trimmed and
    case-normalized. A bill is then rejected for the first of: unknown patient, missing charge,
    negative amount, payments above the charge, or duplicating a valid, dated bill with a smaller
    id. The quarantine table keeps the raw values. Each run overwrites both tables, and fails if
    their combined row count differs from the source's.
    """
    billing, *parent_dfs = read_tables(
        spark, source, "billing", "patients", "appointments"
    )
    validated_df = validate_bills(billing, *parent_dfs)
    output_dir = output or new_output_path(spark, "cleaning")
    clean_table = get_clean_billing_table(spark, output_dir)
    quarantine_table = get_quarantine_table(spark, output_dir)
    clean_table.replace(validated_df.filter("reject_reason IS NULL"))
    quarantine_table.replace(
        validated_df.dropna(subset="reject_reason").select("raw.*", "reject_reason")
    )
    written_count = clean_table.read().count() + quarantine_table.read().count()
    expected_count = billing.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{written_count} bills are stored or quarantined, but billing has {expected_count}"
        )
    return validated_df.drop("raw")
