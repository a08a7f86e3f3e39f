"""Maintain each account's open balance from the billing change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from wardledger.functions.money import bill_balance, total
from wardledger.operators.changes import get_latest_per_key
from wardledger.plans.extracts.refresh import is_delete
from wardledger.schemas import BALANCE, LONG, layout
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

OPEN_BALANCE_SCHEMA = layout(patient_id=LONG, open_bills=LONG, amount_due=BALANCE)

# A bill's contribution to its account balance; ``due`` is null once it is settled or deleted.
_RECEIVABLE_SCHEMA = layout(change_id=LONG, patient_id=LONG, due=BALANCE)
# Each bill's current receivable, with the previous one in ``old``.
_BILL_STATE_SCHEMA = StructType(
    [*layout(bill_id=LONG), *_RECEIVABLE_SCHEMA, *layout(old=_RECEIVABLE_SCHEMA)]
)


def start_open_balances(
    changes: DataFrame, billing: DataFrame, folder: str, *, interval: str | None = None
) -> StreamJob:
    """Initialize balances from the open bills in ``billing``, then apply each batch of changes.

    A change retracts a bill's old amount from one account and adds the new amount to the same or
    another account, which a streaming aggregation can't express. Bill state is therefore stored as
    a table too. It tracks the latest change per bill, including deleted bills, so stale
    out-of-order changes are ignored. A batch reads only the buckets for its bills and accounts.
    """
    spark = changes.sparkSession
    bills = BucketedState(
        spark, f"{folder}/bill-state", _BILL_STATE_SCHEMA, "bill_id", "bill_id"
    )
    balances = BucketedState(
        spark, f"{folder}/balances", OPEN_BALANCE_SCHEMA, "patient_id", "patient_id"
    )
    if balances.latest_version() < 0:
        null_change_columns = {
            "change_id": lit(None).cast(LONG),
            "old": lit(None).cast(_RECEIVABLE_SCHEMA),
        }
        initial_df = billing.withColumns({"due": _amount_due(), **null_change_columns})
        open_bills_df = bills.upsert(initial_df.filter("due IS NOT NULL"), version=0)
        receivables_df = open_bills_df.selectExpr(
            "patient_id", "1 AS open_bills", "due AS amount_due"
        )
        balances.upsert(_aggregate_by_patient(receivables_df), version=0)
    writer = changes.writeStream.foreachBatch(partial(_apply_batch, bills, balances))
    return StreamJob(start_query(spark, writer, folder, interval), balances.read)


def stream_open_balances(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the change log to compute each account's open bill count and amount due."""
    tables = open_source(spark, source)
    folder = output or new_output_path(spark, "open-balances")
    changes = replay_as_stream(tables, "billing_changes", folder, batches)
    return start_open_balances(changes, tables.table("billing"), folder).finish()


def _amount_due() -> Column:
    return when(bill_balance() > 0, bill_balance()).cast(BALANCE)


def _apply_batch(
    bills: BucketedState, balances: BucketedState, batch: DataFrame, batch_id: int
) -> None:
    """Advance both state tables from version ``batch_id`` to the next. Idempotent on retry."""
    receivables_df = batch.withColumn("due", when(~is_delete(), _amount_due()))
    incoming_df = receivables_df.select("bill_id", *_RECEIVABLE_SCHEMA.names)
    previous_df = bills.near(incoming_df, batch_id)
    newer_df = (
        get_latest_per_key(incoming_df, ["bill_id"], "change_id")
        .join(
            previous_df.select(
                "bill_id", struct(*_RECEIVABLE_SCHEMA.names).alias("old")
            ),
            "bill_id",
            "left",
        )
        .filter("old.change_id IS NULL OR change_id > old.change_id")
    )
    upserted_df = bills.upsert(newer_df, batch_id + 1)
    entries_df = upserted_df.selectExpr(
        "stack(2, old.patient_id, -1, -old.due, patient_id, 1, due)"
    )
    deltas_df = entries_df.toDF(*OPEN_BALANCE_SCHEMA.names).filter(
        "amount_due IS NOT NULL"
    )
    with cached(_aggregate_by_patient(deltas_df)) as deltas_df:
        changed_keys_df = deltas_df.selectExpr("patient_id AS moved")
        candidates_df = balances.near(deltas_df, batch_id)
        current_df = candidates_df.join(
            changed_keys_df, expr("patient_id <=> moved"), "semi"
        )
        updated_df = _aggregate_by_patient(current_df.unionByName(deltas_df))
        balances.upsert(updated_df, batch_id + 1, remove_if=col("open_bills") == 0)


def _aggregate_by_patient(df: DataFrame) -> DataFrame:
    return df.groupBy("patient_id").agg(
        F.sum("open_bills").alias("open_bills"),
        total("amount_due", BALANCE).alias("amount_due"),
    )
