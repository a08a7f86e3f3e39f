"""Tests that jobs with a SQL spec return the same results as the spec."""

import re

import pytest

from tests.support import assert_matches_spec
from wardledger.jobs import all_jobs
from wardledger.specs import load_sql_spec

JOBS_WITH_SPECS = [job for job in all_jobs().values() if load_sql_spec(job)]
parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SPECS, ids=lambda job: job.__name__
)


def is_ordered(job) -> bool:
    return bool(re.search(r"^ORDER BY [^)]*\Z", load_sql_spec(job), re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "broken_references",
        "care_episode_costs",
        "duplicate_patient_groups",
        "extract_backfill",
        "extract_csv_round_trip",
        "extract_reconciliation",
        "flat_file_ingest",
        "payment_mix",
        "profile_negatives_sentinels",
        "stream_flat_export",
    ],
)
def test_job_matches_spec_on_empty_tables(spark, empty, name):
    job = all_jobs()[name]
    assert_matches_spec(job(spark, empty), job, empty)
