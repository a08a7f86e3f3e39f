"""Streams give the same result whatever the order of arrival, and across stops and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_spec,
    records,
    settings,
    tuples,
    unordered,
    write_table,
    write_tables,
)
from wardledger.schemas import LONG, TABLE_SCHEMAS, layout
from wardledger.sources.tables import open_source
from wardledger.streaming import balances, extracts, matching, monitors
from wardledger.streaming.lifecycle import replay_as_stream
from wardledger.streaming.state import BucketedState

# For each job, the tables that it reads as streams and how it is started on them.
STREAMS = {
    extracts.stream_patient_extract: (
        ["billing"],
        lambda source, bills, folder: extracts.start_patient_extract(
            bills, source.table("patients"), folder
        ),
    ),
    extracts.stream_flat_export: (
        ["billing"],
        lambda source, bills, folder: extracts.start_flat_export(
            bills, source.table("patients"), folder
        ),
    ),
    balances.stream_open_balances: (
        ["billing_changes"],
        lambda source, changes, folder: balances.start_open_balances(
            changes, source.table("billing"), folder
        ),
    ),
    monitors.stream_hourly_changes: (
        ["billing_changes"],
        lambda source, changes, folder: monitors.start_hourly_changes(changes, folder),
    ),
    monitors.stream_defect_monitor: (
        ["billing"],
        lambda source, bills, folder: monitors.start_defect_monitor(bills, folder),
    ),
    matching.stream_visit_bill_match: (
        ["appointments", "billing"],
        lambda source, visits, bills, folder: matching.start_visit_bill_match(
            visits, bills, folder
        ),
    ),
}


def list_commits(folder: Path) -> list[Path]:
    return sorted(folder.glob("checkpoint/commits/[0-9]*"))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_crash_after_writing_a_batch_loses_and_doubles_nothing(
    spark, awkward, tmp_path, job
):
    names, start = STREAMS[job]
    output = tmp_path / "output"

    def deliver_and_run(half: int):
        for name in names:
            table = pq.read_table(f"{awkward}/{name}.parquet")
            shuffled = random.Random(name).sample(range(len(table)), len(table))
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled[half::2]), tmp_path / name / f"{half}.parquet"
            )
        streams = (
            spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in names
        )
        return start(open_source(spark, awkward), *streams, str(output)).finish()

    assert not deliver_and_run(0).isEmpty()
    # Without its commit, the batch looks as if the job had died right after storing it.
    (commit,) = list_commits(output)
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_matches_spec(deliver_and_run(1), job, awkward)
    assert len(list_commits(output)) == 2


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_rerun_catches_up_with_a_folder_that_has_grown(spark, awkward, tmp_path, job):
    names = STREAMS[job][0]
    source = tmp_path / "source"
    whole = tmp_path / "whole"
    shutil.copytree(awkward, whole)
    shutil.copytree(
        awkward, source, ignore=lambda *_: [f"{name}.parquet" for name in names]
    )
    for part in range(3):
        for name in names:
            table = pq.read_table(f"{awkward}/{name}.parquet")
            folder = source / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(table[part::3], folder / f"{part}.parquet")
            pq.write_table(pq.read_table(folder), whole / f"{name}.parquet")
        assert_matches_spec(
            job(spark, source, output=str(tmp_path / "output")), job, str(whole)
        )


def test_a_rerun_catches_up_with_a_single_file_that_has_grown(spark, tmp_path):
    output = tmp_path / "output"
    for count in (0, 4, 6):
        folder = write_tables(
            tmp_path, billing=[{"bill_id": -number} for number in range(count)]
        )
        result = extracts.stream_flat_export(
            spark, folder, output=str(output), batches=2
        )
        assert unordered(result.select("bill_id")) == [
            (n,) for n in range(1 - count, 1)
        ]
    assert len(list_commits(output)) >= 3


def test_a_matched_bill_stops_waiting(spark, tmp_path):
    output = str(tmp_path / "output")
    bills = records(
        "bill_id appointment_id bill_date", (1, 7, "2025-01-03"), (2, 8, "2025-01-03")
    )
    for visits in ([], records("appointment_id scheduled_at", (7, "2025-01-01T23:00"))):
        folder = write_tables(tmp_path, billing=bills, appointments=visits)
        result = matching.stream_visit_bill_match(
            spark, folder, output=output, batches=1
        )
    assert tuples(result.select("bill_id", "lag_days")) == [(1, 2)]
    assert tuples(
        matching.get_unmatched_bills_state(spark, output).read(1).select("bill_id")
    ) == [(2,)]


def test_a_small_batch_reads_and_compacts_only_its_buckets(spark, tmp_path):
    schema = layout(id=LONG, value=LONG)
    state = BucketedState(
        spark, str(tmp_path), schema, "id", "id", ids_per_bucket=10, max_parts=3
    )
    state.upsert(spark.range(100).selectExpr("id", "0 AS value"), 0)
    batch = spark.range(41, 43)
    for version in (1, 2, 2):
        rows = batch.selectExpr("id", f"{version} AS value")
        state.upsert(rows, version, remove_if=rows.id + rows.value == 44)
    near = state.near(batch, 2)
    assert tuples(near) == [(41, 2)]
    assert all("/compacted/bucket=4/" in path for path in near.inputFiles())
    assert len(list(tmp_path.glob("*/compacted/bucket=*"))) == 1
    assert (state.read(1).count(), state.read(2).count()) == (100, 99)


def test_a_replay_comes_in_batches_and_a_rerun_adds_nothing(spark, small, tmp_path):
    for _ in range(2):
        result = extracts.stream_flat_export(
            spark, small, output=str(tmp_path), batches=5
        )
        assert_matches_spec(result, extracts.stream_flat_export, small)
        assert len(list_commits(tmp_path)) == 5
    folders = {path.name for path in (tmp_path / "bills").glob("destination=*")}
    assert folders == {"destination=export", "destination=unmatched"}


def test_a_table_of_many_files_is_replayed_where_it_lies(spark, small, tmp_path):
    billing = open_source(spark, small).table("billing")
    billing.repartition(6).write.parquet(str(tmp_path / "billing.parquet"))
    output = tmp_path / "output"
    stream = replay_as_stream(
        open_source(spark, tmp_path), "billing", str(output), batches=2
    )
    result = monitors.start_defect_monitor(stream, str(output)).finish()
    assert_matches_spec(result, monitors.stream_defect_monitor, small)
    assert len(list_commits(output)) == 2 and not (output / "arrivals").exists()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_running_job_keeps_the_stored_balances_current(spark, tmp_path):
    columns = "bill_id patient_id amount_charged insurance_paid patient_paid"
    folder = write_tables(tmp_path, billing=records(columns, (1, 5, "100", "0", "0")))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    stream = spark.readStream.schema(TABLE_SCHEMAS["billing_changes"]).parquet(
        str(arrivals)
    )
    billing = open_source(spark, folder).table("billing")
    job = balances.start_open_balances(
        stream, billing, f"{folder}/output", interval="1 second"
    )

    def balances_after(change_id: int, *change) -> list[tuple]:
        written = tmp_path / f"{change_id}.parquet"
        rows = records(f"change_id change_type {columns}", (change_id, *change))
        write_table(written, "billing_changes", rows)
        written.rename(arrivals / written.name)
        job.query.processAllAvailable()
        return tuples(job.read())

    try:
        assert tuples(job.read()) == [(5, 1, 100)]
        assert balances_after(10, "update", 1, None, "100", "30", "0") == [
            (None, 1, 70)
        ]
        assert balances_after(30, "delete", 1, None, None, None, None) == []
        assert balances_after(20, "update", 1, 6, "100", "0", "0") == []
        assert balances_after(40, "insert", 1, 7, "9", "0", "0") == [(7, 1, 9)]
    finally:
        job.query.stop()
