"""Running counts of billing activity and defective charges. Late rows update their time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    explode,
    expr,
    lit,
)

from wardledger.functions.dates import hour_start
from wardledger.plans.quality.bills import defect_flags
from wardledger.schemas import LONG, TEXT, TIMESTAMP, TOTAL, layout
from wardledger.sources.tables import Location, open_source
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import new_output_path
from wardledger.streaming.lifecycle import (
    DEFAULT_BATCHES,
    StreamJob,
    apply_deltas,
    replay_as_stream,
    start_query,
)

HOURLY_CHANGES_SCHEMA = layout(
    hour_start=TIMESTAMP,
    change_type=TEXT,
    num_changes=LONG,
    num_late=LONG,
    total_charged=TOTAL,
)

_CHANGE_COLUMNS = [
    "change_id",
    "change_type",
    "changed_at",
    "received_at",
    "amount_charged",
]
_BILL_COLUMNS = ["bill_date", "amount_charged"]


def start_hourly_changes(
    changes: DataFrame,
    folder: str,
    *,
    late_after: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamJob:
    """Count total and late-arriving changes per hour and change type.

    A change can be redelivered at any time, so each is kept in state with its first and last batch
    timestamps, and is new only when the two are equal. Unlike ``dropDuplicates``, this uses partial
    aggregation to reduce large volumes of duplicates before the shuffle.
    """
    spark = changes.sparkSession
    table = VersionedTable(
        spark, f"{folder}/hours", HOURLY_CHANGES_SCHEMA, ["hour_start", "change_type"]
    )
    is_late = col("received_at") > col("changed_at") + lit(late_after)
    deduplicated_df = (
        changes.withColumn("batch_time", current_timestamp())
        .groupBy(
            "change_id",
            hour_start(col("changed_at")).alias("hour_start"),
            "change_type",
            is_late.cast("int").alias("num_late"),
            col("amount_charged").alias("total_charged"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_deltas(
            table, batch.filter("is_new").withColumn("num_changes", lit(1)), batch_id
        )

    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(start_query(spark, writer, folder, interval), table.read)


def start_defect_monitor(
    bills: DataFrame, folder: str, *, window_days: int = 7, interval: str | None = None
) -> StreamJob:
    """Count missing, negative and placeholder charges over bill-date windows with a one-day slide.

    The windows are built from dates, because ``window`` would align day boundaries to midnight UTC.
    """
    spark, flags = bills.sparkSession, defect_flags()
    windows_df = (
        bills.filter("bill_date IS NOT NULL")
        .withColumn("days_in", explode(lit(list(range(window_days)))))
        .groupBy(date_sub("bill_date", "days_in").alias("window_start"))
        .agg(
            count("*").alias("num_bills"),
            count_if(flags["missing_charge"]).alias("num_missing"),
            count_if(flags["negative_charge"]).alias("num_negative"),
            count_if(flags["placeholder_charge"]).alias("num_sentinel"),
        )
        .withColumn(
            "defect_rate",
            expr("(num_missing + num_negative + num_sentinel) / num_bills"),
        )
    )
    table = VersionedTable(
        spark, f"{folder}/windows", windows_df.schema, ["window_start"]
    )
    writer = windows_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(start_query(spark, writer, folder, interval), table.read)


def stream_hourly_changes(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change log and count deduplicated changes per hour and change type."""
    folder = output or new_output_path(spark, "hourly-changes")
    changes = replay_as_stream(
        open_source(spark, source), "billing_changes", folder, batches, _CHANGE_COLUMNS
    )
    return start_hourly_changes(changes, folder).finish()


def stream_defect_monitor(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream billing and count defective charges over a seven-day sliding window."""
    folder = output or new_output_path(spark, "defect-monitor")
    bills = replay_as_stream(
        open_source(spark, source), "billing", folder, batches, _BILL_COLUMNS
    )
    return start_defect_monitor(bills, folder).finish()
