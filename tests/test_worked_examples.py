"""Check each job against expected rows calculated by hand from its specification.

Each case lists the columns to select, with an optional WHERE clause, and the expected rows. Rows
are separated by semicolons, with ``_`` for null.
"""

from decimal import Decimal

import pytest

from tests.support import records, tuples, write_tables
from tests.ward import SAMPLE_TABLES
from wardledger.jobs import all_jobs
from wardledger.plans.quality.cleaning import (
    get_clean_billing_table,
    get_quarantine_table,
)
from wardledger.sources.tables import read_table

ORDERED_CASES = {
    "bills_oldest_first": ("bill_id", "1; 2; 3; 6; 4; 5"),
    "patients_newest_first": ("patient_id", "3; 2; 1"),
    "bills_by_balance": ("*", "2 100.05; 1 30.05; 3 -10; 5 -20; 4 _; 6 _"),
    "largest_bills": ("bill_id", "4; 1; 2; 3; 5; 6"),
    "patients_by_blood_group": ("*", "Ann Lee Private O-; Bo Ray Corporate B-"),
}

LOOKUP_CASES = {
    "all_bills": ("* WHERE bill_id = 3", "3 2 12 50 40 20 paid 2025-01-05 Wire"),
    "patient_contacts": (
        "*",
        "Lee Ann Ann@x.org 555-01; Lea Ann ann@x.org _; Ray Bo _ _",
    ),
    "stamped_patients": (
        "source_schema extracted_date WHERE city = 'Elm'",
        "healthcare 2025-06-30",
    ),
    "patient_bill_lines": ("last_name bill_id", "Lee 1; Lee 2; Lee 4; Lea 3; Ray _"),
    "unsettled_bills": ("bill_id", "1; 2"),
    "negative_charges": ("bill_id", "5"),
    "placeholder_charges": ("bill_id", "4"),
    "unreachable_patients": ("*", "3 Bo Ray Elm"),
    "bill_receipts": (
        "*",
        "1 100.05 70; 2 100.05 0; 3 50 60; 4 99999.99 _; 5 -20 0; 6 _ _",
    ),
    "instalment_quotes": (
        "*",
        "1 10.02 10.01; 2 33.35 33.35; 3 -3.33 -3.34; 4 _ _; 5 -6.67 -6.66; 6 _ _",
    ),
    "rounded_charges": ("*", "1 100.1; 2 100.1; 3 50; 4 100000; 5 -20; 6 _"),
    "credit_notes": ("*", "1 -100.05; 2 -100.05; 3 -50; 4 -99999.99; 5 -20; 6 _"),
    "payments_or_zero": ("*", "1 60 10; 2 0 0; 3 40 20; 4 0 0; 5 0 0; 6 0 5"),
    "insurer_shares": ("*", "1 60; 2 0; 3 80; 4 _; 5 0; 6 _"),
    "patient_remainders": ("*", "1 40.05; 2 _; 3 10; 4 _; 5 _; 6 _"),
    "bill_ages": ("*", "1 190; 2 190; 3 176; 4 -2; 5 _; 6 150"),
    "reminder_dates": (
        "*",
        "11 2024-12-17; 12 2025-01-09; 13 2025-01-09; 14 2025-06-17",
    ),
    "bill_labels": (
        "* WHERE bill_no > 'BILL-000004'",
        "BILL-000005 _; BILL-000006 APT-77",
    ),
    "bills_as_text": ("* WHERE bill_id = '5'", "5 _ _ -20.00 0.00 0.00 _ _ Card"),
    "patient_dates_as_text": ("* WHERE patient_id = 3", "3 2025-03-01 2025-02-01"),
    "mail_recipients": ("*", "1 Ann Lee <ann@x.org>; 2 Ann Lea <ann@x.org>; 3 _"),
    "query_milliseconds": ("run_id whole_ms", "1 2; 1 2; 1 4; 2 0"),
    "run_durations": ("*", "1 6; 2 0.1"),
    "bill_count": ("*", "6"),
    "defect_counts": ("*", "1 1 1 2 1"),
    "payment_methods": ("*", "Card; Wire; card; _"),
    "bills_per_day": (
        "*",
        "2024-12-22 2; 2025-01-05 1; 2025-01-31 1; 2025-07-02 1; _ 1",
    ),
    "billed_per_status": (
        "*",
        "partial 1 100.05; pending 1 100.05; paid 2 50; denied 1 99999.99; _ 1 -20",
    ),
    "balance_per_status": (
        "*",
        "partial 30.05; pending 100.05; paid -10; denied _; _ -20",
    ),
    "payments_per_method": (
        "*",
        "Card 180.1 10 60; Wire 50 20 40; _ 99999.99 _ _; card _ 5 _",
    ),
    "recovery_per_method": ("*", "Card 38.9; Wire 120; _ _; card _"),
    "contact_coverage": ("*", "Ash 2 2 1; Elm 1 0 0"),
    "last_claim_dates": ("*", "1 2025-07-02; 2 2025-01-05; 9 2025-01-31; _ _"),
    "accounts_by_last_claim_year": ("*", "2025 3; _ 1"),
    "credit_balances": ("*", "2 50 60 10"),
    "patient_bill_counts": ("*", "1 Lee 3 2025-07-02; 2 Lea 1 2025-01-05; 3 Ray _ _"),
    "years_billed": ("last_name num_years", "Lee 2; Lea 1; Ray 0"),
}

DATA_QUALITY_CASES = {
    "profile_shape": (
        "*",
        "patients 3 11; billing 6 9; appointments 4 10; doctors 2 5; departments 2 3",
    ),
    "profile_nulls": (
        "* WHERE column_name IN ('phone', 'city', 'patient_id')",
        "patients phone 5 3 11 2 66.7; billing patient_id 2 6 9 1 16.7",
    ),
    "profile_negatives_sentinels": (
        "*",
        "amount_charged 5 1 1 100230.09 250.1; insurance_paid 4 0 0 100 100;"
        " patient_paid 5 0 0 35 35",
    ),
    "profile_categories": (
        "raw_value num_rows num_spellings WHERE column_name = 'payment_method'",
        "Card 3 2; card 1 2; Wire 1 1; _ 1 1",
    ),
    "defective_bills": (
        "bill_id missing_payment paid_mismatch",
        "3 False True; 4 True False; 5 False False; 6 True False",
    ),
    "masked_update": (
        "amount_charged updated WHERE bill_id > 3",
        "_ True; -20 False; _ False",
    ),
    "duplicate_bills": ("*", "2 1 1 100.05 2"),
    "match_bills_to_visits": (
        "*",
        "4 1 2025-07-02 12 173; 5 _ _ _ _; 6 9 2025-01-31 _ _",
    ),
    "clean_billing_table": (
        "bill_id appointment_id payment_method reject_reason",
        "1 11 card _; 2 11 card duplicate; 3 12 wire overpaid; 4 _ _ no_charge;"
        " 5 _ card no_patient; 6 _ card no_patient",
    ),
    "broken_references": (
        "*",
        "billing.patient_id 6 1 1 1; billing.appointment_id 6 2 1 1; doctors.department_id 2 0 0 0;"
        " appointments.patient_id 4 0 0 0; appointments.doctor_id 4 0 1 1",
    ),
    "misfiled_bills": ("*", "3 12 2 1 50"),
    "impossible_dates": (
        "*",
        "born_after_registration 3 28; billed_before_registration 3 5; billed_before_visit 3 5;"
        " billed_in_future 4 2",
    ),
    "duplicate_bookings": (
        "appointment_id original_appointment_id group_size",
        "13 12 2",
    ),
    "overlapping_bookings": (
        "appointment_id earlier_appointment_id overlap_minutes",
        "13 12 20",
    ),
    "duplicate_patient_groups": ("*", "1 1 2 100250.09; 2 1 2 100250.09"),
    "merged_patient_records": (
        "*",
        "1 2 2024-12-05 1980-07-01 Ann Lea F Ash Private O- ann@x.org 555-01",
    ),
    "fuzzy_patient_matching": ("*", "1 2 1980-07-01 1"),
    "flat_file_ingest": (
        "record_id patient_id amount_charged reject_reason",
        "2 7 -1.01 _; 3 _ _ value; 4 _ _ layout",
    ),
    "flat_file_report": (
        "metric column_name total",
        "rows _ 2; unreadable _ 1; nulls email 2; nulls phone 2; nulls insurance_type 2;"
        " negative amount_charged 2",
    ),
    "flat_file_infer_types": (
        "column_name inferred_type WHERE column_name RLIKE '^patient|email|charged'",
        "patient_id text; email empty; amount_charged float; patient_paid integer",
    ),
}


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ward"), **SAMPLE_TABLES)


def assert_job_output(
    spark, source, job_name: str, selection: str, expected: str, **options
):
    def format_value(value) -> str:
        if isinstance(value, Decimal | float):
            return f"{value:.6f}".rstrip("0").rstrip(".")
        return "_" if value is None else str(value)

    columns, _, condition = selection.partition(" WHERE ")
    result = all_jobs()[job_name](spark, source, **options)
    rows = tuples(result.filter(condition or "true").selectExpr(*columns.split()))
    order_rows = list if job_name in ORDERED_CASES else sorted
    assert order_rows(" ".join(map(format_value, row)) for row in rows) == order_rows(
        expected.split("; ")
    )


def test_credit_balances_include_bills_with_null_payments(spark, tmp_path):
    bills = records(
        "bill_id patient_id amount_charged insurance_paid patient_paid",
        (1, 1, "10", "20", "0"),
        (2, 1, "500", None, "0"),
        (3, 2, "10", None, "15"),
    )
    assert_job_output(
        spark,
        write_tables(tmp_path, billing=bills),
        "credit_balances",
        "*",
        "2 10 15 5",
    )


def test_outlier_and_sql_jobs_find_unusually_high_charge(spark, tmp_path):
    charges = ["10", "20", "30", "40", "500"]
    rows = ((n, n, charge, "pending", "2025-01-01") for n, charge in enumerate(charges))
    bills = records("bill_id patient_id amount_charged payment_status bill_date", *rows)
    source = write_tables(
        tmp_path, patients=[{"patient_id": n} for n in range(5)], billing=bills
    )
    assert_job_output(spark, source, "charge_outliers", "bill_id q1 q3", "4 20 40")
    assert_job_output(spark, source, "sql_adhoc", "*", "4 _ 500 120")
    assert_job_output(spark, source, "sql_named_params", "param_set bill_id", "1 4")


def test_pseudonymised_extract_suppresses_quasi_identifiers_in_small_groups(
    spark, tmp_path
):
    patients = records(
        "patient_id date_of_birth gender city",
        (1, "1980-01-01", "F", "Ash"),
        (2, "1989-12-31", "F", "Ash"),
        (3, "1985-01-01", "F", "Elm"),
        (4, "1900-01-01", None, "Ash"),
        (5, None, None, None),
    )
    assert_job_output(
        spark,
        write_tables(tmp_path, patients=patients),
        "pseudonymised_extract",
        "birth_decade gender city withheld",
        "1980 F Ash nothing; 1980 F Ash nothing; _ _ _ all; _ _ _ city; _ _ _ city",
        min_group=2,
    )


def test_cleaning_quarantines_raw_rejects_and_is_idempotent(spark, ward, tmp_path):
    for _ in range(2):
        all_jobs()["clean_billing_table"](spark, ward, output=str(tmp_path))
    rejects = get_quarantine_table(spark, str(tmp_path)).read()
    assert (
        rejects.count() == 5
        and rejects.filter("amount_charged = 99999.99").count() == 1
    )
    clean_tables = {
        name: read_table(spark, ward, name) for name in ("patients", "appointments")
    }
    clean_tables["billing"] = get_clean_billing_table(spark, str(tmp_path)).read()
    expected = "1 1 11 100.05 60 10 partial 2024-12-22 card _"
    assert_job_output(spark, clean_tables, "clean_billing_table", "*", expected)
