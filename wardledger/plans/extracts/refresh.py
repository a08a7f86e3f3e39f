"""Refresh the stored billing table and patient extract from the change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from wardledger.operators.changes import apply_changes
from wardledger.operators.joins import prefilter_by_keys
from wardledger.plans.extracts.patient import to_patient_extract, extract_patients
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import BILLING_SCHEMA, LONG, PATIENT_EXTRACT_SCHEMA, layout
from wardledger.sources.tables import Location, Source, open_source, read_tables
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import materialize, new_output_path

MERGED_BILLING_SCHEMA = StructType([*BILLING_SCHEMA, *layout(last_change_id=LONG)])

_COMPARED_TOTAL_COLUMNS = ("num_bills", "lifetime_billed", "outstanding_balance")


def is_delete() -> Column:
    return col("change_type") == "delete"


def apply_billing_changes(billing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to billing, adding the ID of each bill's latest change, if any."""
    merged = apply_changes(
        billing.select(BILLING_SCHEMA.names),
        changes,
        ["bill_id"],
        "change_id",
        is_delete(),
    )
    return merged.withColumnRenamed("change_id", "last_change_id")


def get_merged_billing_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/merged-billing", MERGED_BILLING_SCHEMA, ["bill_id"]
    )


def get_patient_extract_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/patient-extract", PATIENT_EXTRACT_SCHEMA, ["patient_id"]
    )


def billing_merge(
    spark: SparkSession, source: Location, *, output: str | None = None
) -> DataFrame:
    """Merge all logged inserts, updates and deletes into billing, then save and return the result.

    The previous table version remains readable until the new one is fully written.
    """
    table = get_merged_billing_table(spark, output or new_output_path(spark, "merge"))
    table.replace(
        apply_billing_changes(*read_tables(spark, source, "billing", "billing_changes"))
    )
    return table.read()


def recompute_affected_patients(
    source: Source, run_date: date | None = None
) -> DataFrame:
    """Recompute extract rows for patients who are the previous or new owner of a changed bill.

    Totals are recomputed rather than adjusted by deltas: a max date or a null sum can't be reversed
    by subtraction, and recomputing keeps the refresh idempotent.
    """
    billing = source.table("billing")
    changes = source.table("billing_changes")
    changed_bills = billing.join(
        changes.select("bill_id").distinct(), "bill_id", "semi"
    )
    patient_ids = changed_bills.select("patient_id").union(changes.select("patient_id"))
    affected_ids = materialize(patient_ids.dropna().distinct())
    totals = aggregate_bills_by_patient(
        apply_billing_changes(
            prefilter_by_keys(billing, affected_ids, "patient_id"), changes
        )
    )
    patients = source.table("patients").join(affected_ids, "patient_id", "semi")
    return to_patient_extract(
        patients.join(totals, "patient_id", "left"), source.schema, run_date
    )


def find_changed_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return old and new totals for patients whose bill count, amount billed or balance changed."""

    def select_totals(extract: DataFrame, side: str) -> DataFrame:
        return extract.select(
            "patient_id", struct(*_COMPARED_TOTAL_COLUMNS).alias(side)
        )

    changed = (
        select_totals(old_df, "old")
        .join(select_totals(new_df, "new"), "patient_id")
        .filter("old <> new")
    )
    comparison_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in _COMPARED_TOTAL_COLUMNS
        for side in ("old", "new")
    )
    return changed.selectExpr("patient_id", *comparison_exprs)


def extract_incremental_refresh(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert affected patients into the stored extract and return those whose totals changed.

    The first run saves a baseline extract before applying the change log. Totals are compared with
    that baseline, so reruns return the same result. Unaffected patients keep their extraction date.
    """
    tables = open_source(spark, source)
    extract_table = get_patient_extract_table(
        spark, output or new_output_path(spark, "refresh")
    )
    if extract_table.latest_version() is None:
        extract_table.replace(
            extract_patients(spark, tables, run_date=run_date, ordered=False)
        )
    refreshed = extract_table.upsert(recompute_affected_patients(tables, run_date))
    return find_changed_totals(extract_table.read(version=0), refreshed)
