"""Denormalized extracts: bill-level, visit-level, and patient-level with visit history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from wardledger.functions.dates import visit_day
from wardledger.functions.text import format_appointment_id, format_bill_id
from wardledger.functions.visits import is_completed, is_no_show
from wardledger.operators.joins import lookup_join, left_join_children
from wardledger.plans.extracts.patient import extract_patients, with_lineage
from wardledger.plans.totals import aggregate_bills_by_visit
from wardledger.schemas import DATE, FLAT_EXTRACT_SCHEMA
from wardledger.sources.csv_files import write_csv
from wardledger.sources.tables import Location, Source, open_source
from wardledger.sources.workspace import materialize, new_output_path

_LINEAGE_COLUMNS = ("source_schema", "extracted_date")


def denormalize_bills(
    source: Source,
    run_date: date | None = None,
    *,
    bill_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join patients to their bills and convert the result to the flat extract schema.

    Pass ``bill_counts``, a precomputed ``count`` per ``patient_id``, to avoid rescanning billing.
    """
    patients = source.table("patients")
    billing = source.table("billing")
    joined = left_join_children(
        patients, billing, "patient_id", child_id="bill_id", counts=bill_counts
    )
    formatted_cols = {
        "blood_type": col("blood_group"),
        "bill_id": format_bill_id(col("bill_id")),
        "appointment_id": format_appointment_id(col("appointment_id")),
        **{
            field.name: col(field.name).cast("string")
            for field in FLAT_EXTRACT_SCHEMA
            if field.dataType == DATE
        },
    }
    extract = with_lineage(joined, source.schema, run_date)
    return extract.withColumns(formatted_cols).select(FLAT_EXTRACT_SCHEMA.names)


def patient_histories(source: Source, run_date: date | None = None) -> DataFrame:
    """Return the patient extract enriched with appointment counts and the last visit date."""
    history = (
        source.table("appointments")
        .groupBy("patient_id")
        .agg(
            count("*").alias("num_appointments"),
            count_if(is_completed()).alias("num_completed"),
            count_if(is_no_show()).alias("num_no_shows"),
            count_distinct("doctor_id").alias("num_doctors"),
            F.max(when(is_completed(), visit_day())).alias("last_visit_date"),
        )
    )
    count_cols = [name for name in history.columns if name.startswith("num_")]
    extract = extract_patients(source.spark, source, run_date=run_date, ordered=False)
    joined = extract.join(history, "patient_id", "left").fillna(0, count_cols)
    return joined.select(
        *(name for name in joined.columns if name not in _LINEAGE_COLUMNS),
        *_LINEAGE_COLUMNS,
    )


def denormalize_visits(source: Source, run_date: date | None = None) -> DataFrame:
    """Return one row per appointment with its patient, doctor, department and bill totals."""
    appointments = source.table("appointments")
    patients = source.table("patients").selectExpr(
        "patient_id", "last_name AS patient_last_name", "insurance_type"
    )
    doctors = source.table("doctors").selectExpr(
        "doctor_id", "last_name AS doctor_last_name", "department_id"
    )
    visits = lookup_join(appointments, doctors, "doctor_id", row_id="appointment_id")
    visits = lookup_join(
        visits, source.table("departments"), "department_id", row_id="appointment_id"
    )
    visits = lookup_join(
        visits, patients, "patient_id", row_id="appointment_id", keys_from=appointments
    )
    visits = visits.join(
        aggregate_bills_by_visit(source.table("billing")), "appointment_id", "left"
    ).select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        visit_day().alias("visit_date"),
        "visit_type",
        "visit_status",
        "patient_last_name",
        "insurance_type",
        "doctor_last_name",
        "department_name",
        zeroifnull("num_bills").alias("num_bills"),
        "total_billed",
        "outstanding_balance",
    )
    return with_lineage(visits, source.schema, run_date)


def bill_level_extract(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Save and return patients left joined to their bills, in the flat extract schema.

    This makes source data compatible with consumers of site files or synthetic data. IDs are
    formatted as labels and dates as strings. Bills with a null or unknown patient ID are excluded.
    """
    return save_extract(
        denormalize_bills(open_source(spark, source), run_date), output, "bills.csv"
    )


def patient_history_extract(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Save and return one row per patient with billing totals and appointment history.

    Bills and appointments are aggregated separately to avoid join fan-out. Appointment counts are 0
    for patients without appointments, and the last visit is the latest completed one.
    """
    histories = patient_histories(open_source(spark, source), run_date)
    return save_extract(histories, output, "patient-histories.csv")


def visit_billing_extract(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Save and return all five source tables denormalized to one row per appointment.

    Appointments with null or unmatched foreign keys are kept, with nulls in the joined columns.
    Totals include all bills for the appointment, regardless of their patient ID.
    """
    return save_extract(
        denormalize_visits(open_source(spark, source), run_date), output, "visits.csv"
    )


def save_extract(df: DataFrame, output: str | None, file_name: str) -> DataFrame:
    """Materialize the DataFrame before writing it to CSV, so the returned and saved rows match."""
    materialized = materialize(df)
    write_csv(
        materialized,
        f"{output or new_output_path(df.sparkSession, 'extract')}/{file_name}",
    )
    return materialized
