"""Enrich bills with the visit and insurance columns used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardledger.functions.text import normalize_text
from wardledger.operators.joins import lookup_join
from wardledger.sources.tables import Source


def with_visit(bills: DataFrame, source: Source, *columns: str) -> DataFrame:
    """Add the given visit columns to each bill, with nulls where no visit matches.

    Accepts the appointment columns, ``visit_patient_id`` and the doctor's ``department_id``.
    """
    appointments = source.table("appointments").withColumnRenamed(
        "patient_id", "visit_patient_id"
    )
    doctor_departments = source.table("doctors").select("doctor_id", "department_id")
    visits = lookup_join(
        appointments, doctor_departments, "doctor_id", row_id="appointment_id"
    )
    visit_lookup = visits.select("appointment_id", *columns)
    return lookup_join(bills, visit_lookup, "appointment_id", row_id="bill_id")


def with_insurance(
    bills: DataFrame, source: Source, *, keys_from: DataFrame
) -> DataFrame:
    """Add the patient's normalized insurance type to each bill as ``insurance``."""
    insurance_lookup = source.table("patients").select(
        "patient_id", normalize_text("insurance_type").alias("insurance")
    )
    return lookup_join(
        bills, insurance_lookup, "patient_id", row_id="bill_id", keys_from=keys_from
    )
