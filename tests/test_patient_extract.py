"""Tests for the patient extract and standard reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import get_physical_plan, records, tuples, write_tables
from wardledger.plans.extracts.patient import extract_patients, patient_billing_extract
from wardledger.plans.reports import standard
from wardledger.schemas import PATIENT_EXTRACT_SCHEMA
from wardledger.settings import RUN_DATE_ENV_VAR

# Synthetic patients; 1 and 3 have the same name.
PATIENTS = records(
    "patient_id first_name last_name insurance_type blood_group",
    (1, "Ann", "Lee", "Private", "O-"),
    (2, "Ben", "Ray", None, "B-"),
    (3, "Ann", "Lee", "Private", "A+"),
    (4, "Cy", "Fox", "Corporate", None),
    (5, "Di", "Poe", "None", "O-"),
    (6, "Ed", "Orr", "Mutual", "B+"),
    (7, "Flo", "Kim", "Mutual", "O+"),
    (8, "Gus", "Ito", "State Plan", "B-"),
    (9, "Hal", "Ng", "Corporate", "AB-"),
)
BILLS = records(
    "bill_id patient_id amount_charged insurance_paid patient_paid bill_date",
    (1, 1, "100.00", "60.00", "40.00", "2025-01-01"),
    (2, 1, "200.50", "100.00", "50.25", "2025-01-02"),
    (3, 3, "100.00", None, "30.00", "2025-01-03"),
    (4, 3, "50.00", "10.00", "20.00", "2025-01-04"),
    (5, 4, "0.00", "0.00", "5.00", "2025-01-05"),
    (6, 5, None, None, None, "2025-01-06"),
    (7, 6, "-80.00", "-20.00", "-10.00", "2025-01-07"),
    (8, 7, "99999.99", None, None, "2025-01-08"),
    (9, 8, "16.00", "0.00", "1.00", "2025-01-09"),
    (10, 9, "999999.92", "122499.99", "0.00", "2025-01-10"),
    (11, 99, "10.00", "5.00", "5.00", "2025-01-11"),
    (12, None, "10.00", "5.00", "5.00", "2025-01-12"),
)


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("clinic"), patients=PATIENTS, billing=BILLS
    )


def test_extract_totals_rates_and_sort_order(spark, clinic):
    extract = patient_billing_extract(spark, clinic)
    columns = [
        "patient_id",
        "num_bills",
        "lifetime_billed",
        "recovery_rate_pct",
        "outstanding_balance",
    ]
    assert extract.schema.simpleString() == PATIENT_EXTRACT_SCHEMA.simpleString()
    assert tuples(extract.select(columns)) == [
        (9, 1, Decimal("999999.92"), Decimal("12.2"), Decimal("877499.93")),
        (1, 2, Decimal("300.50"), Decimal("83.3"), Decimal("50.25")),
        (3, 2, 150, 40, 20),
        (8, 1, 16, Decimal("6.3"), 15),
        (4, 1, 0, None, -5),
        (6, 1, -80, Decimal("37.5"), -50),
        (2, None, None, None, None),
        (5, 1, None, None, None),
        (7, 1, Decimal("99999.99"), None, None),
    ]


def test_extract_reads_both_tables_from_given_schema_and_defaults_to_today(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    write_tables(tmp_path, patients=PATIENTS, billing=BILLS)
    write_tables(tmp_path / "dental", patients=PATIENTS[:1], billing=BILLS[:1])
    start_date = date.today()
    (row,) = patient_billing_extract(spark, tmp_path, schema="dental").collect()
    assert (row.num_bills, row.source_schema) == (1, "dental")
    assert start_date <= row.extracted_date <= date.today()


def test_insurance_types_sort_nulls_last(spark, clinic):
    types = [name for (name,) in tuples(standard.insurance_types(spark, clinic))]
    assert types == ["Corporate", "Mutual", "None", "Private", "State Plan", None]


def test_summary_keeps_unknown_and_null_patients(spark, clinic):
    patient_ids = [row[0] for row in tuples(standard.billing_summary(spark, clinic))]
    assert patient_ids == [1, 3, 4, 5, 6, 7, 8, 9, 99, None]


def test_top_billed_separates_patients_with_same_name_and_breaks_ties_by_id(
    spark, clinic
):
    top = standard.top_billed_patients(spark, clinic, count=6).select(
        "first_name", "num_bills"
    )
    assert tuples(top) == [
        ("Hal", 1),
        ("Flo", 1),
        ("Ann", 2),
        ("Ann", 2),
        ("Gus", 1),
        ("Ben", 0),
    ]


def test_bills_are_partially_aggregated_before_single_shuffle(
    spark, clinic, as_if_large
):
    plan = get_physical_plan(extract_patients(spark, clinic, ordered=False))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan
    assert "payment_method" not in plan and "blood_group" not in plan


def test_filters_are_pushed_down_and_top_n_avoids_global_sort(spark, clinic):
    assert "PushedFilters: [In(blood_group" in get_physical_plan(
        standard.patients_by_blood_group(spark, clinic)
    )
    top_plan = get_physical_plan(standard.top_billed_patients(spark, clinic))
    assert "TakeOrderedAndProject" in top_plan and "rangepartitioning" not in top_plan
