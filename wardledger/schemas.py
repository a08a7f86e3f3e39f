"""Schemas for the source tables and extract files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
BALANCE = DecimalType(30, 2)
PERCENT = DecimalType(20, 1)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PATIENTS_SCHEMA = layout(
    patient_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    city=TEXT,
    insurance_type=TEXT,
    registered_at=DATE,
    blood_group=TEXT,
)

BILLING_SCHEMA = layout(
    bill_id=LONG,
    patient_id=LONG,
    appointment_id=LONG,
    amount_charged=MONEY,
    insurance_paid=MONEY,
    patient_paid=MONEY,
    payment_status=TEXT,
    bill_date=DATE,
    payment_method=TEXT,
)

APPOINTMENTS_SCHEMA = layout(
    appointment_id=LONG,
    patient_id=LONG,
    doctor_id=LONG,
    follows_appointment_id=LONG,
    booked_on=DATE,
    scheduled_at=TIMESTAMP,
    duration_minutes=INT,
    visit_type=TEXT,
    visit_status=TEXT,
    notes=TEXT,
)

DOCTORS_SCHEMA = layout(
    doctor_id=LONG, first_name=TEXT, last_name=TEXT, department_id=LONG, hired_on=DATE
)

DEPARTMENTS_SCHEMA = layout(department_id=LONG, department_name=TEXT, site=TEXT)

BILLING_CHANGES_SCHEMA = StructType(
    [
        *layout(
            change_id=LONG,
            change_type=TEXT,
            changed_at=TIMESTAMP,
            received_at=TIMESTAMP,
        ),
        *BILLING_SCHEMA,
    ]
)

FLAT_RECORDS_SCHEMA = layout(record_id=LONG, file_name=TEXT, csv_text=TEXT)

QUERY_HISTORY_SCHEMA = layout(
    run_id=LONG,
    started_at=TIMESTAMP,
    sql_preview=TEXT,
    num_rows=LONG,
    num_cols=INT,
    duration_ms=DOUBLE,
    status=TEXT,
)

TABLE_SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "billing": BILLING_SCHEMA,
    "appointments": APPOINTMENTS_SCHEMA,
    "doctors": DOCTORS_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "billing_changes": BILLING_CHANGES_SCHEMA,
    "flat_records": FLAT_RECORDS_SCHEMA,
    "query_history": QUERY_HISTORY_SCHEMA,
}

# Patient extract: one row per patient, with totals over all of the patient's bills.
PATIENT_EXTRACT_SCHEMA = StructType(
    [
        *(field for field in PATIENTS_SCHEMA if field.name != "blood_group"),
        *layout(
            num_bills=LONG,
            lifetime_billed=TOTAL,
            paid_by_patient=TOTAL,
            paid_by_insurance=TOTAL,
            recovery_rate_pct=PERCENT,
            outstanding_balance=BALANCE,
            last_claim_date=DATE,
            source_schema=TEXT,
            extracted_date=DATE,
        ),
    ]
)

# Flat extract: one denormalized row per patient and bill. Used for site files and generated data.
FLAT_EXTRACT_SCHEMA = layout(
    patient_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    blood_type=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    insurance_type=TEXT,
    registered_at=DATE,
    bill_id=TEXT,
    appointment_id=TEXT,
    amount_charged=MONEY,
    insurance_paid=MONEY,
    patient_paid=MONEY,
    payment_status=TEXT,
    bill_date=DATE,
    payment_method=TEXT,
    source_schema=TEXT,
    extracted_date=DATE,
)
