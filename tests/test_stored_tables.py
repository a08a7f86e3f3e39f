"""Tests for tables persisted across runs: failure recovery and idempotent reruns."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_matches_spec, tuples, unordered
from wardledger.plans.extracts import refresh, snapshots
from wardledger.plans.extracts.patient import patient_billing_extract
from wardledger.plans.quality.flat_files import flat_file_ingest
from wardledger.schemas import LONG, TEXT, layout
from wardledger.sources import files
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import open_source, read_table, read_tables
from wardledger.sources.versioned import VersionedTable

KEY_VALUE_SCHEMA = layout(key=LONG, value=TEXT)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=3
    )


def test_upsert_inserts_updates_and_deletes_by_key(spark, table):
    assert table.latest_version() is None and table.read().isEmpty()
    table.replace(
        create_literal_df(spark, [(None, "a"), (1, "b"), (2, "c")], KEY_VALUE_SCHEMA)
    )
    changes = create_literal_df(
        spark, [(None, "d"), (2, "gone"), (3, None)], KEY_VALUE_SCHEMA
    )
    table.upsert(changes, remove_if=col("value") == "gone")
    assert unordered(table.read()) == [(None, "d"), (1, "b"), (3, None)]
    assert unordered(table.read(version=0)) == [(None, "a"), (1, "b"), (2, "c")]


def test_changes_are_compacted_into_snapshot_and_replays_are_idempotent(spark, table):
    for version in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_literal_df(spark, [(version % 3, str(version))], KEY_VALUE_SCHEMA),
            version,
        )
    assert unordered(table.read()) == [(0, "3"), (1, "1"), (2, "2")]
    active = {Path(path).parent.name for path in table.read().inputFiles()}
    superseded = {Path(path).name for path in table.superseded_folders(keep_from=3)}
    assert len(active) == 2 and len(superseded) == 5 and not active & superseded


def test_failed_merge_preserves_previous_version(spark, small, tmp_path):
    merged = unordered(refresh.billing_merge(spark, small, output=str(tmp_path)))
    billing, changes = read_tables(spark, small, "billing", "billing_changes")
    failing_source = {
        "billing": billing.filter("1 / (bill_id - bill_id) > 0"),
        "billing_changes": changes,
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        refresh.billing_merge(spark, failing_source, output=str(tmp_path))
    stored = refresh.get_merged_billing_table(spark, str(tmp_path)).read()
    assert unordered(stored) == merged

    replay_source = {"billing": stored, "billing_changes": changes}
    assert (
        unordered(refresh.billing_merge(spark, replay_source, output=str(tmp_path)))
        == merged
    )


def test_incremental_refresh_writes_only_affected_patients_and_matches_rebuild(
    spark, small, tmp_path
):
    patients, billing, changes = read_tables(
        spark, small, "patients", "billing", "billing_changes"
    )
    updated_tables = {
        "patients": patients,
        "billing": refresh.apply_billing_changes(billing, changes),
    }
    rebuilt = unordered(patient_billing_extract(spark, updated_tables))
    for _ in range(2):
        result = refresh.extract_incremental_refresh(spark, small, output=str(tmp_path))
        assert_matches_spec(result, refresh.extract_incremental_refresh, small)
        assert (
            unordered(refresh.get_patient_extract_table(spark, str(tmp_path)).read())
            == rebuilt
        )

    affected_bills = billing.join(changes, "bill_id", "semi").unionByName(
        changes.select(billing.columns)
    )
    affected_patients = patients.join(affected_bills, "patient_id", "semi").select(
        "patient_id"
    )
    written = spark.read.parquet(str(min(tmp_path.glob("patient-extract/*-changes-*"))))
    assert unordered(written.select("patient_id")) == unordered(affected_patients)


def test_get_quarter_ends():
    assert snapshots.get_quarter_ends(date(2025, 3, 31), 2) == [
        date(2024, 12, 31),
        date(2025, 3, 31),
    ]
    assert snapshots.get_quarter_ends(date(2025, 3, 30), 2) == [
        date(2024, 9, 30),
        date(2024, 12, 31),
    ]


def test_backfill_resumes_and_redo_rewrites_only_requested_date(
    spark, small, tmp_path, monkeypatch
):
    source = open_source(spark, small)
    snapshot_dir = tmp_path / "patient-snapshots"
    first_date, second_date, *_ = snapshots.get_quarter_ends(date(2025, 6, 30), 4)
    snapshots.write_snapshots(source, str(snapshot_dir), [first_date])
    first_date_files = list_data_files(snapshot_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "mark_complete", raise_interrupted)
        snapshots.write_snapshots(source, str(snapshot_dir), [first_date, second_date])
    uncommitted_files = list_data_files(snapshot_dir) - first_date_files
    visible_dates = (
        snapshots.read_snapshots(spark, str(snapshot_dir))
        .select("extracted_date")
        .distinct()
    )
    assert uncommitted_files and tuples(visible_dates) == [(first_date,)]

    resumed = snapshots.extract_backfill(spark, small, output=str(tmp_path))
    assert_matches_spec(resumed, snapshots.extract_backfill, small)
    committed_files = list_data_files(snapshot_dir)
    assert (
        first_date_files < committed_files and not uncommitted_files & committed_files
    )

    assert snapshots.write_snapshots(
        source, str(snapshot_dir), [first_date], redo=True
    ) == [first_date]
    assert committed_files - list_data_files(snapshot_dir) == first_date_files
    assert_matches_spec(
        snapshots.read_snapshots(spark, str(snapshot_dir)),
        snapshots.extract_backfill,
        small,
    )


def test_flat_file_ingest_is_idempotent_and_quarantine_preserves_raw_text(
    spark, awkward, tmp_path
):
    raw_records = read_table(spark, awkward, "flat_records")
    flat_file_ingest(
        spark,
        {"flat_records": raw_records.filter("record_id < 500")},
        output=str(tmp_path),
    )
    flat_file_ingest(spark, awkward, output=str(tmp_path))
    files_before_rerun = list_data_files(tmp_path)
    assert_matches_spec(
        flat_file_ingest(spark, awkward, output=str(tmp_path)),
        flat_file_ingest,
        awkward,
    )
    assert list_data_files(tmp_path) == files_before_rerun

    quarantined = spark.read.parquet(
        str(tmp_path / "flat-rows" / "outcome=quarantined")
    )
    accepted = spark.read.parquet(str(tmp_path / "flat-rows" / "outcome=accepted"))
    assert set(tuples(quarantined.select(raw_records.columns))) < set(
        tuples(raw_records)
    )
    assert unordered(quarantined.select("reject_reason").distinct()) == [
        ("layout",),
        ("value",),
    ]
    assert accepted.filter("reject_reason IS NOT NULL").isEmpty()
