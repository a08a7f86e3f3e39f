"""Tests for the SQL runner and its audit log."""

from decimal import Decimal

import pytest

from tests.support import records, run_spec, tuples, unordered, write_tables
from wardledger.plans.extracts.patient import patient_billing_extract
from wardledger.sources.tables import read_tables
from wardledger.sql import examples


@pytest.fixture
def two_schemas(tmp_path):
    columns = "bill_id patient_id amount_charged"
    patients = [{"patient_id": 1}]
    write_tables(
        tmp_path / "archive",
        patients=patients,
        billing=records(columns, (1, 1, "7.25")),
    )
    return write_tables(
        tmp_path, patients=patients, billing=records(columns, (1, 1, "123.45"))
    )


def test_ad_hoc_jobs_support_audit_logging_and_fail_soft(spark, two_schemas, tmp_path):
    options = {"output": str(tmp_path / "output"), "fail_soft": True}
    query = "SELECT bill_id FROM {industry}.billing WHERE amount_charged > :least"
    assert examples.sql_adhoc(
        spark, two_schemas, text=query, params={"least": 9}, **options
    ).count()
    assert examples.sql_adhoc(spark, two_schemas, text=query, **options).isEmpty()
    assert examples.sql_named_params(
        spark, two_schemas, searches=[{}], **options
    ).isEmpty()
    audit_log = spark.read.parquet(f"{options['output']}/audit").orderBy("started_at")
    assert [row.status[:5] for row in audit_log.collect()] == [
        "succe",
        "error",
        "error",
    ]


def test_analyst_session_reports_each_query(spark, tmp_path):
    bills = records(
        "bill_id patient_id amount_charged payment_status bill_date",
        (1, 1, "10", "pending", "2025-01-01"),
        (2, 9, "20", "pending", "2025-02-01"),
        (3, 1, "40", "pending", "2024-12-31"),
    )
    patients = records("patient_id city", (1, "Ash"), (2, None))
    source = write_tables(tmp_path, patients=patients, billing=bills)
    result = examples.sql_analyst_session(spark, source)
    assert tuples(
        result.select("seq", "rows", "cols", "total_charged", "succeeded")
    ) == [
        (1, 2, 9, 30, True),
        (2, 0, 0, None, False),
        (3, 0, 0, None, False),
        (4, 2, 2, 50, True),
    ]
    assert result.first().sql_preview == (
        "SELECT * FROM healthcare.billing WHERE payment_status = :status AND bill_date >="
    )


def test_template_can_query_two_schemas_in_one_plan(spark, two_schemas):
    current = examples.account_totals(spark, two_schemas)
    archive = examples.account_totals(spark, two_schemas, schema="archive")
    assert unordered(
        current.union(archive).select("source_schema", "lifetime_billed")
    ) == [
        ("archive", Decimal("7.25")),
        ("healthcare", Decimal("123.45")),
    ]


def test_template_matches_patient_extract(spark, awkward):
    totals = examples.account_totals(spark, awkward)
    expected = run_spec(patient_billing_extract, awkward).select(totals.columns)
    assert unordered(totals) == unordered(expected)


def test_missing_sql_file_is_logged_and_returns_empty_result(
    spark, two_schemas, caplog
):
    result = examples.sql_file_job(spark, two_schemas, name="absent.sql")
    assert result.collect() == [] and result.columns == []
    assert "absent.sql" in caplog.text


def test_fail_soft_reports_errors_and_continues(spark, small):
    patients, billing = read_tables(spark, small, "patients", "billing")
    outcomes = tuples(examples.sql_fail_soft(spark, small))
    assert [(*row[:4], bool(row[4])) for row in outcomes] == [
        (1, "good", True, billing.count(), False),
        (2, "bad_syntax", False, 0, True),
        (3, "missing_table", False, 0, True),
        (4, "runtime_error", False, 0, True),
        (5, "missing_file", False, 0, True),
        (6, "good_again", True, patients.count(), False),
    ]
