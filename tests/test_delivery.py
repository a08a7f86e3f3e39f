"""Tests for saving and reporting on extracts, the synthetic data fallback and the full run."""

import csv
from decimal import Decimal
from fractions import Fraction
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.support import SMALL_PARTITIONS_CONF, run_spec, settings, tuples
from wardledger.plans.extracts import wide
from wardledger.plans.extracts.delivery import (
    extract_from_sql_file,
    extract_save_report,
    compute_extract,
)
from wardledger.plans.extracts.patient import patient_billing_extract
from wardledger.plans.extracts.run import full_run
from wardledger.plans.extracts.verification import check_saved_csv, verify_extract
from wardledger.plans.reports.standard import STANDARD_REPORTS
from wardledger.plans.totals import get_shared_patient_totals
from wardledger.schemas import FLAT_EXTRACT_SCHEMA
from wardledger.sources.tables import FolderSource, open_source, read_tables
from wardledger.synthetic.generator import GENERATED_LABEL


def list_part_files(path: Path) -> list[Path]:
    return sorted(path.glob("part-*.csv")) if path.is_dir() else [path]


def read_csv_rows(path: Path) -> list[dict[str, str]]:
    """Read saved rows with Python's CSV reader to verify them independently of Spark."""
    rows = []
    for part_file in list_part_files(path):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize("single_file", [False, True])
def test_extract_is_idempotent_and_sorted_with_matching_report(
    spark, awkward, tmp_path, single_file
):
    with settings(spark, SMALL_PARTITIONS_CONF):
        for _ in range(2):
            report_df = extract_save_report(
                spark, awkward, output=str(tmp_path), single_file=single_file
            )
    expected = run_spec(patient_billing_extract, awkward)
    output_path = tmp_path / "raw-data.csv"

    assert (
        output_path.is_file() if single_file else len(list_part_files(output_path)) > 1
    )
    assert read_csv_rows(output_path) == [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in expected.to_pylist()
    ]
    size_kb = round(
        sum(part_file.stat().st_size for part_file in list_part_files(output_path))
        / 1024,
        1,
    )
    null_counts = {name: expected[name].null_count for name in expected.column_names}
    assert tuples(report_df) == [
        ("rows", None, len(expected), None, size_kb),
        ("columns", None, 19, None, size_kb),
        *(
            (
                "nulls",
                name,
                count,
                Decimal(round(Fraction(1000 * count, len(expected)))) / 10,
                size_kb,
            )
            for name, count in null_counts.items()
            if count
        ),
    ]


@pytest.mark.parametrize(
    "job", [extract_save_report, partial(full_run, skip_reports=True)]
)
def test_single_file_and_multipart_outputs_overwrite_each_other(
    spark, small, tmp_path, job
):
    output_path = tmp_path / "raw-data.csv"
    patient_count = len(run_spec(patient_billing_extract, small))
    for single_file in (False, True, False):
        job(spark, small, output=str(tmp_path), single_file=single_file)
        assert (
            output_path.is_file() == single_file
            and len(read_csv_rows(output_path)) == patient_count
        )


def test_sql_file_edits_apply_and_invalid_files_preserve_previous_output(
    spark, small, tmp_path
):
    sql_file = tmp_path / "own.sql"
    output_dir = tmp_path / "output"

    def run_extract(query: str | None) -> int:
        if query:
            sql_file.write_text(query)
        sql_path = str(sql_file if query else tmp_path / "absent" / sql_file.name)
        return extract_from_sql_file(
            spark, small, sql_files=sql_path, output=str(output_dir)
        ).count()

    assert run_extract("SELECT 1 AS n") == 1
    assert (
        run_extract(
            "SELECT id AS `a.b`, :run_date AS day FROM range(2) ORDER BY id DESC"
        )
        == 2
    )
    assert [
        run_extract(query) for query in ("SELECT nothing", "SELECT 1 LIMIT 0", None)
    ] == [0, 0, 0]
    assert read_csv_rows(output_dir / "own.csv") == [
        {"a.b": n, "day": "2025-06-30"} for n in "10"
    ]
    assert [row["total"] for row in read_csv_rows(output_dir / "own-report.csv")] == [
        "2",
        "2",
    ]
    assert spark.read.parquet(str(output_dir / "audit")).count() == 5


def test_full_run_reads_billing_once(spark, small):
    requested_tables = []

    class SpySource(FolderSource):
        def as_stored(self, name):
            requested_tables.append(name)
            return super().as_stored(name)

    assert (
        full_run(spark, SpySource(spark, small)).filter("status = 'success'").count()
        == 6
    )
    assert requested_tables.count("billing") == 1


def test_empty_or_failed_extract_preserves_previous_output(
    spark, small, empty, tmp_path
):
    extract_save_report(spark, small, output=str(tmp_path))
    previous_rows = read_csv_rows(tmp_path / "raw-data.csv")

    report_df = extract_save_report(spark, empty, output=str(tmp_path))
    assert tuples(report_df.select("metric", "total")) == [("rows", 0), ("columns", 19)]

    patients_df, billing_df = read_tables(spark, small, "patients", "billing")
    failing_source = {
        "patients": patients_df,
        "billing": billing_df.filter("1 / (bill_id - bill_id) > 0"),
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        extract_save_report(spark, failing_source, output=str(tmp_path))
    assert read_csv_rows(tmp_path / "raw-data.csv") == previous_rows


@pytest.mark.parametrize(
    "problem", ["is unreachable", "could not be queried", "has no patients"]
)
def test_fallback_warns_and_returns_labelled_synthetic_rows(
    spark, empty, tmp_path, caplog, problem
):
    location = {
        "is unreachable": "jdbc:derby:memory:never_created",
        "could not be queried": str(tmp_path),
        "has no patients": empty,
    }[problem]
    extract = compute_extract(open_source(spark, location), fallback=True)
    report_df = extract.report(extract.save(str(tmp_path / "out.csv")))
    rows = read_csv_rows(tmp_path / "out.csv")

    assert extract.generated and f"{problem}; using generated rows" in caplog.text
    assert [int(row["patient_id"]) for row in rows] == list(range(1, 301))
    assert list(rows[0]) == FLAT_EXTRACT_SCHEMA.names
    assert {row["source_schema"] for row in rows} == {GENERATED_LABEL}
    negative_count = sum(row["amount_charged"].startswith("-") for row in rows)
    assert tuples(report_df.filter("metric = 'negative'").select("total")) == [
        (negative_count,)
    ]


def test_fallback_is_not_used_when_source_is_available(spark, small):
    assert not compute_extract(open_source(spark, small), fallback=True).generated


def test_full_run_writes_all_outputs_and_audit_log(spark, awkward, tmp_path):
    audit_rows = tuples(full_run(spark, awkward, output=str(tmp_path)))
    jobs = [*STANDARD_REPORTS, patient_billing_extract]
    assert [row[:5] for row in audit_rows] == [
        (step, job.__name__, *run_spec(job, awkward).shape, "success")
        for step, job in enumerate(jobs, start=1)
    ]
    report_paths = [
        tmp_path / "reports" / f"{job.__name__}.csv" for job in STANDARD_REPORTS
    ]
    row_counts = [
        len(read_csv_rows(path)) for path in [*report_paths, tmp_path / "raw-data.csv"]
    ]
    assert row_counts == [row[2] for row in audit_rows]
    assert read_csv_rows(tmp_path / "extract-report.csv")[0]["metric"] == "rows"

    rerun_audit_df = full_run(spark, awkward, output=str(tmp_path), skip_reports=True)
    assert tuples(rerun_audit_df.select("step", "job")) == [
        (1, "patient_billing_extract")
    ]
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 7


def test_full_run_continues_after_report_failure(spark, small):
    patients_df, billing_df = read_tables(spark, small, "patients", "billing")
    audit_rows = full_run(
        spark, {"patients": patients_df.drop("blood_group"), "billing": billing_df}
    ).collect()
    assert [row.status == "success" for row in audit_rows] == [
        True,
        False,
        True,
        True,
        True,
        True,
    ]
    assert (audit_rows[1].rows, audit_rows[1].cols) == (0, 0)


def test_full_run_fails_on_write_error(spark, small, tmp_path):
    (tmp_path / "raw-data.csv").write_text("in the way")
    with pytest.raises(FileExistsError):
        full_run(spark, small, output=str(tmp_path), skip_reports=True, fallback=True)
    last_audit_row = (
        spark.read.parquet(str(tmp_path / "audit")).orderBy("seq").collect()[-1]
    )
    assert (
        last_audit_row.sql_preview == "save_extract"
        and last_audit_row.status.startswith("error: ")
    )


@pytest.mark.parametrize(
    "job",
    [wide.bill_level_extract, wide.patient_history_extract, wide.visit_billing_extract],
)
def test_wide_extract_output_matches_returned_dataframe(spark, small, tmp_path, job):
    result_df = job(spark, small, output=str(tmp_path))
    (output_path,) = tmp_path.iterdir()
    saved_rows = read_csv_rows(output_path)
    assert (
        len(saved_rows) == result_df.count()
        and list(saved_rows[0]) == result_df.columns
    )
    assert not any(small in path for path in result_df.inputFiles())


def test_verification_reads_billing_once_per_extract(spark, small, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    patients_df, billing_df = read_tables(spark, small, "patients", "billing")
    instrumented_df = billing_df.filter(count_row.asNondeterministic()())
    verify_extract(spark, {"patients": patients_df, "billing": instrumented_df})
    assert rows_read.value == 2 * billing_df.count()


def test_verification_unpersists_totals_on_failure(spark, small, tmp_path):
    (tmp_path / "bill-extract.csv").write_text("not an extract")
    with pytest.raises(FileExistsError):
        verify_extract(spark, small, output=str(tmp_path))
    assert not get_shared_patient_totals(open_source(spark, small)).storageLevel.useDisk


def test_csv_checks_detect_missing_rows_columns_and_output(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('patient_id,Bill_Id\n1,"two\nlines"\n')
    truncated_checks_df = check_saved_csv(
        spark, str(tmp_path / "cut.csv"), 2, ["patient_id", "bill_id"]
    )
    assert tuples(truncated_checks_df) == [
        ("row_count", 2, 1, False),
        ("has_patient_id", 1, 1, True),
        ("has_bill_id", 1, 0, False),
    ]
    missing_file_checks_df = check_saved_csv(
        spark, str(tmp_path / "none.csv"), 2, ["patient_id"]
    )
    assert tuples(missing_file_checks_df.select("passed")) == [(False,), (False,)]
