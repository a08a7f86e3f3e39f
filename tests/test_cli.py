"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import write_tables
from wardledger.cli import main
from wardledger.jobs import all_jobs
from wardledger.settings import RUN_DATE_ENV_VAR


@pytest.fixture(autouse=True)
def plain_environment(spark, monkeypatch):
    monkeypatch.delenv("DB_URL", raising=False)
    monkeypatch.delenv("INDUSTRY", raising=False)
    monkeypatch.delenv(RUN_DATE_ENV_VAR)


def test_list_prints_every_job_with_summary(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_run_without_source_fails_unless_fallback_is_enabled(spark, tmp_path):
    assert main(["run", "--output", str(tmp_path), "--skip-reports"]) == 1
    assert not (tmp_path / "raw-data.csv").exists()
    assert main(["run", "--output", str(tmp_path), "--fallback", "--single-file"]) == 0
    assert (
        len((tmp_path / "raw-data.csv").read_text(encoding="utf-8").splitlines()) == 301
    )


def test_job_accepts_run_date_and_saves_result(spark, small, tmp_path):
    output_path = str(tmp_path / "patients")
    args = ["--source", small, "--run-date", "2024-01-31", "--save", output_path]
    assert main(["job", "stamped_patients", *args]) == 0
    assert spark.read.parquet(output_path).first().extracted_date == date(2024, 1, 31)
    assert main(["job", "bill_count", *args]) == 1


def test_job_run_date_defaults_to_today(spark, tmp_path):
    source = write_tables(tmp_path, billing=[{"bill_id": 1, "bill_date": date.today()}])
    assert (
        main(["job", "bill_ages", "--source", source, "--save", f"{source}/ages"]) == 0
    )
    assert spark.read.parquet(f"{source}/ages").first().age_days in (0, 1)


def test_job_accepts_job_specific_options(spark, small, tmp_path):
    output_path = str(tmp_path / "largest")
    args = ["--source", small, "--set", "count", "3", "--save", output_path]
    assert main(["job", "largest_bills", *args]) == 0
    assert spark.read.parquet(output_path).count() == 3


def test_sql_accepts_parameters(small, capsys):
    query = "SELECT DISTINCT upper(payment_status) FROM {industry}.billing WHERE payment_status = :s"
    assert main(["sql", query, "--source", small, "--param", "s", "denied"]) == 0
    assert "DENIED" in capsys.readouterr().out
