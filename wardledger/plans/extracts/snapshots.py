"""Date-partitioned snapshots of patient totals, with resumable backfills."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    nullifzero,
    posexplode,
    struct,
    when,
)

from wardledger.functions.money import bill_balance, total
from wardledger.schemas import BALANCE, DATE, LONG, TOTAL, layout
from wardledger.settings import resolve_run_date
from wardledger.sources import files
from wardledger.sources.parquet import read_parquet_or_empty, overwrite_partitions
from wardledger.sources.tables import Location, Source, open_source
from wardledger.sources.workspace import new_output_path

SNAPSHOT_SCHEMA = layout(
    extracted_date=DATE,
    patient_id=LONG,
    num_bills=LONG,
    lifetime_billed=TOTAL,
    outstanding_balance=BALANCE,
    last_claim_date=DATE,
)

_PARTITION_PREFIX = "extracted_date="
# Snapshot dates computed per billing scan. An interrupted run loses at most one such batch.
_DATES_PER_SCAN = 12

log = logging.getLogger(__name__)


def get_quarter_ends(end_date: date, count: int) -> list[date]:
    """Return the last ``count`` calendar quarter ends on or before ``end_date``, earliest first."""
    quarter_ends = []
    cursor = end_date + timedelta(days=1)
    for _ in range(count):
        quarter_start = date(cursor.year, cursor.month - (cursor.month - 1) % 3, 1)
        cursor = quarter_start - timedelta(days=1)
        quarter_ends.append(cursor)
    return quarter_ends[::-1]


def compute_totals_as_of(source: Source, dates: Sequence[date]) -> DataFrame:
    """Compute each patient's billing totals as of each date (inclusive) in a single scan."""

    def aggregate_as_of(snapshot_date: date) -> Column:
        in_snapshot = col("bill_date") <= lit(snapshot_date)
        return struct(
            nullifzero(count_if(in_snapshot)).alias("num_bills"),
            total(when(in_snapshot, col("amount_charged"))).alias("lifetime_billed"),
            total(when(in_snapshot, col("balance")), BALANCE).alias(
                "outstanding_balance"
            ),
            F.max(when(in_snapshot, col("bill_date"))).alias("last_claim_date"),
        )

    patient_totals = (
        source.table("billing")
        .filter(col("bill_date") <= lit(max(dates)))
        .withColumn("balance", bill_balance())
        .groupBy("patient_id")
        .agg(array(*map(aggregate_as_of, dates)).alias("by_date"))
    )
    return (
        source.table("patients")
        .join(patient_totals, "patient_id", "left")
        .select(
            "patient_id", "by_date", posexplode(lit(list(dates))).alias("index", "day")
        )
        .withColumn("totals", get("by_date", "index"))
        .select(col("day").alias("extracted_date"), "patient_id", "totals.*")
    )


def list_completed_dates(spark: SparkSession, table_path: str) -> list[date]:
    """List the dates whose snapshot partition is marked complete."""
    return [
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
        for name in files.list_names(spark, table_path, f"{_PARTITION_PREFIX}*")
        if files.is_complete(spark, f"{table_path}/{name}")
    ]


def write_snapshots(
    source: Source, table_path: str, dates: Iterable[date], *, redo: bool = False
) -> list[date]:
    """Write snapshots, skipping completed ones unless ``redo`` is set; return the dates written."""
    skipped = set() if redo else set(list_completed_dates(source.spark, table_path))
    pending = sorted(set(dates) - skipped)
    for start in range(0, len(pending), _DATES_PER_SCAN):
        batch = pending[start : start + _DATES_PER_SCAN]
        overwrite_partitions(
            compute_totals_as_of(source, batch), table_path, "extracted_date"
        )
        for snapshot_date in batch:
            files.mark_complete(
                source.spark, f"{table_path}/{_PARTITION_PREFIX}{snapshot_date}"
            )
        log.info("Stored the snapshots from %s to %s", batch[0], batch[-1])
    return pending


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all completed snapshots."""
    is_complete = col("extracted_date").isin(list_completed_dates(spark, table_path))
    return read_parquet_or_empty(spark, table_path, SNAPSHOT_SCHEMA).filter(is_complete)


def extract_backfill(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
    quarters: int = 4,
    redo: bool = False,
) -> DataFrame:
    """Backfill snapshots for the most recent quarter ends and return all completed snapshots."""
    table_path = f"{output or new_output_path(spark, 'backfill')}/patient-snapshots"
    dates = get_quarter_ends(resolve_run_date(run_date), quarters)
    write_snapshots(open_source(spark, source), table_path, dates, redo=redo)
    return read_snapshots(spark, table_path)
