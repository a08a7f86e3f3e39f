"""Match a stream of bills to a stream of visits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from wardledger.functions.dates import visit_day
from wardledger.operators.joins import lookup_join
from wardledger.schemas import DATE, INT, LONG, MONEY, layout
from wardledger.sources.parquet import read_parquet_or_empty, overwrite_partitions
from wardledger.sources.tables import Location, open_source
from wardledger.sources.workspace import new_output_path
from wardledger.streaming.lifecycle import (
    DEFAULT_BATCHES,
    StreamJob,
    cached,
    replay_as_stream,
    start_query,
)
from wardledger.streaming.state import BucketedState

MATCH_SCHEMA = layout(
    bill_id=LONG,
    appointment_id=LONG,
    doctor_id=LONG,
    visit_date=DATE,
    lag_days=INT,
    amount_charged=MONEY,
)

_VISIT_SCHEMA = layout(appointment_id=LONG, doctor_id=LONG, visit_date=DATE)
_BILL_SCHEMA = layout(
    appointment_id=LONG, bill_id=LONG, bill_date=DATE, amount_charged=MONEY
)


def get_unmatched_bills_state(spark: SparkSession, folder: str) -> BucketedState:
    """Return the state table of bills whose visit has not arrived yet, versioned per batch."""
    return BucketedState(
        spark, f"{folder}/waiting", _BILL_SCHEMA, "bill_id", "appointment_id"
    )


def start_visit_bill_match(
    appointments: DataFrame,
    bills: DataFrame,
    folder: str,
    *,
    max_lag_days: int = 30,
    interval: str | None = None,
) -> StreamJob:
    """Emit each bill dated 0 to ``max_lag_days`` days after its visit once, in any arrival order.

    Either side can be arbitrarily late, so a stream-stream join would keep every bill in state
    indefinitely and send all bills for a hot visit key to one task. This job stores the visits and
    only the unmatched bills. Each micro-batch reads only the affected buckets and salts its joins
    to handle skew.
    """
    spark = bills.sparkSession
    matches_path = f"{folder}/matches"
    visit_state = BucketedState(
        spark, f"{folder}/visits", _VISIT_SCHEMA, "appointment_id", "appointment_id"
    )
    visits = appointments.withColumn("visit_date", visit_day()).select(
        _VISIT_SCHEMA.names
    )
    events_df = visits.unionByName(
        bills.select(_BILL_SCHEMA.names), allowMissingColumns=True
    )
    process_batch = partial(
        _match_batch,
        visit_state,
        get_unmatched_bills_state(spark, folder),
        matches_path,
        max_lag_days,
    )
    query = start_query(
        spark, events_df.writeStream.foreachBatch(process_batch), folder, interval
    )
    return StreamJob(
        query, lambda: read_parquet_or_empty(spark, matches_path, MATCH_SCHEMA)
    )


def stream_visit_bill_match(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream visits and bills, attributing each bill within the lag limit to its visit's doctor."""
    tables = open_source(spark, source)
    folder = output or new_output_path(spark, "visit-matches")
    appointments = replay_as_stream(
        tables,
        "appointments",
        folder,
        batches,
        ["appointment_id", "doctor_id", "scheduled_at"],
    )
    bills = replay_as_stream(tables, "billing", folder, batches, _BILL_SCHEMA.names)
    return start_visit_bill_match(appointments, bills, folder).finish()


def _match_batch(
    seen: BucketedState,
    waiting: BucketedState,
    matches: str,
    max_lag_days: int,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Match a batch's bills and visits using the prior state version, so retries are idempotent."""
    join_key = "appointment_id"
    visits = seen.upsert(batch.dropna(subset=[join_key, "visit_date"]), batch_id)
    bills = batch.dropna(subset=[join_key, "bill_date"]).select(_BILL_SCHEMA.names)
    known_visits_df = seen.near(bills, batch_id - 1).unionByName(visits)
    joined_df = lookup_join(
        bills, known_visits_df, join_key, row_id="bill_id"
    ).withColumn("woken", lit(False))
    late_matches_df = lookup_join(
        waiting.near(visits, batch_id - 1),
        visits,
        join_key,
        row_id="bill_id",
        how="inner",
    )
    with cached(
        joined_df.unionByName(late_matches_df.withColumn("woken", lit(True)))
    ) as candidates_df:
        state_updates_df = candidates_df.filter("visit_date IS NULL OR woken")
        waiting.upsert(state_updates_df, batch_id, remove_if=col("woken"))
        with_lag_df = candidates_df.withColumn(
            "lag_days", datediff("bill_date", "visit_date")
        )
        matched_df = with_lag_df.filter(
            col("lag_days").between(0, max_lag_days)
        ).select(MATCH_SCHEMA.names)
        overwrite_partitions(
            matched_df.withColumn("batch_id", lit(batch_id)), matches, "batch_id"
        )
