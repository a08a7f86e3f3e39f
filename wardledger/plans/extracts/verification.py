"""Completeness and reconciliation checks to run on an extract before delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, zeroifnull

from wardledger.functions.money import total_or_zero
from wardledger.operators.stacking import union_by_name
from wardledger.plans.extracts.delivery import EXTRACT_NAME
from wardledger.plans.extracts.patient import extract_patients
from wardledger.plans.extracts.wide import denormalize_bills
from wardledger.plans.totals import (
    bill_aggregates,
    get_shared_patient_totals,
    aggregate_bills_by_patient,
)
from wardledger.schemas import BALANCE, LONG, PATIENT_EXTRACT_SCHEMA, TEXT, layout
from wardledger.sources import files
from wardledger.sources.csv_files import read_csv, write_csv
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Location, open_source
from wardledger.sources.workspace import new_output_path

REQUIRED_COLUMNS = ("patient_id", "bill_id", "amount_charged")

_CHECKS_SCHEMA = layout(check_name=TEXT, expected=LONG, found=LONG)


def check_saved_csv(
    spark: SparkSession, path: str, expected_rows: int, required_columns: Sequence[str]
) -> DataFrame:
    """Validate a saved CSV and return one row per check. Missing output has no rows or columns."""
    actual_rows, header = 0, []
    if files.size_in_bytes(spark, path):
        saved_df = read_csv(spark, path, infer_types=False)
        actual_rows, header = saved_df.count(), saved_df.columns
    checks = [("row_count", expected_rows, actual_rows)]
    checks += [(f"has_{name}", 1, int(name in header)) for name in required_columns]
    return create_literal_df(spark, checks, _CHECKS_SCHEMA).withColumn(
        "passed", expr("found = expected")
    )


def describe_saved_extract(spark: SparkSession, path: str) -> DataFrame:
    """Summarize a saved extract's size by source schema. Multiple rows indicate mixed sources."""
    saved_df = read_csv(spark, path, infer_types=False)
    stats = saved_df.groupBy("source_schema").agg(
        count("*").alias("rows_saved"),
        lit(len(saved_df.columns)).alias("cols_saved"),
        count_distinct("patient_id").alias("distinct_patients"),
    )
    return stats.select(
        "rows_saved", "cols_saved", "distinct_patients", "source_schema"
    )


def verify_extract(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Save the patient and bill extracts, and validate their row counts and required columns.

    Returns one row per check, pass or fail. With the default columns the patient extract fails two
    checks, which alerts consumers that expect the flat schema. Both extracts share the per-patient
    totals, so billing is scanned once for the totals and once for the individual bills.
    """
    tables = open_source(spark, source)
    output_dir = output or new_output_path(spark, "extract")

    def write_and_validate(name: str, extract: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}-extract.csv"
        checks = check_saved_csv(
            spark, path, write_csv(extract, path), required_columns
        )
        return checks.select(lit(name).alias("extract_name"), "*")

    # Unlike a scratch table, persisting preserves the partitioning by patient for the joins.
    totals = get_shared_patient_totals(tables).persist(StorageLevel.DISK_ONLY)
    try:
        patients = extract_patients(
            spark, tables, run_date=run_date, ordered=False, totals=totals
        )
        bill_counts = totals.selectExpr("patient_id", "num_bills AS count")
        bills = denormalize_bills(tables, run_date, bill_counts=bill_counts)
        return union_by_name(
            [write_and_validate("patient", patients), write_and_validate("bill", bills)]
        )
    finally:
        totals.unpersist()


def extract_csv_round_trip(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the patient extract to CSV and read it back. Lossless, except that '' becomes null."""
    path = f"{output or new_output_path(spark, 'extract')}/{EXTRACT_NAME}"
    write_csv(extract_patients(spark, source, run_date=run_date, ordered=False), path)
    return read_csv(spark, path, PATIENT_EXTRACT_SCHEMA)


def extract_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile the extract's totals with billing, accounting for excluded bills.

    ``all_bills`` is computed directly from billing as a control total for the other three rows.
    ``balance_gap`` is the net amount on bills whose balance is null because an amount is missing.
    """
    tables = open_source(spark, source)
    patients = tables.table("patients")
    billing = tables.table("billing")
    has_patient = col("patient_id").isNotNull()
    patient_totals = aggregate_bills_by_patient(billing).filter(has_patient)
    buckets = {
        "in_extract": extract_patients(spark, tables, ordered=False),
        "unknown_patient": patient_totals.join(patients, "patient_id", "anti"),
        "null_patient": billing.filter(~has_patient).agg(*bill_aggregates()),
        "all_bills": billing.agg(*bill_aggregates()),
    }
    agg_exprs = [
        zeroifnull(F.sum("num_bills")).alias("num_bills"),
        total_or_zero("lifetime_billed").alias("total_billed"),
        total_or_zero("paid_by_patient").alias("paid_by_patient"),
        total_or_zero("paid_by_insurance").alias("paid_by_insurance"),
        total_or_zero("outstanding_balance", BALANCE).alias("outstanding_balance"),
    ]
    balance_gap = expr(
        "total_billed - paid_by_patient - paid_by_insurance - outstanding_balance"
    )
    bucket_totals = union_by_name(
        df.agg(lit(name).alias("bucket"), *agg_exprs) for name, df in buckets.items()
    )
    return bucket_totals.withColumn("balance_gap", balance_gap.cast(BALANCE))
