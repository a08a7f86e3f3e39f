"""Extracts updated incrementally from a stream of bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.functions.money import MONEY_COLUMNS
from wardledger.operators.joins import lookup_join, prefilter_by_keys
from wardledger.plans.extracts.patient import to_patient_extract, with_lineage
from wardledger.plans.extracts.refresh import get_patient_extract_table
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import DATE, LONG, MONEY, TEXT, layout
from wardledger.settings import DEFAULT_SCHEMA
from wardledger.sources.literals import create_literal_df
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

EXPORTED_BILL_SCHEMA = layout(
    bill_id=LONG,
    patient_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    insurance_type=TEXT,
    amount_charged=MONEY,
    insurance_paid=MONEY,
    patient_paid=MONEY,
    bill_date=DATE,
    destination=TEXT,
    source_schema=TEXT,
    extracted_date=DATE,
)


def start_patient_extract(
    bills: DataFrame,
    patients: DataFrame,
    folder: str,
    *,
    schema: str = DEFAULT_SCHEMA,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamJob:
    """Incrementally update a stored patient extract from a stream of bills.

    The extract starts with all patients and no totals. Spark keeps one row of totals per patient as
    state, and each micro-batch upserts only the patients with bills in that batch.
    """
    spark = bills.sparkSession
    extract = get_patient_extract_table(spark, folder)
    totals_df = aggregate_bills_by_patient(bills)
    if extract.latest_version() is None:
        initial_df = patients.join(
            create_literal_df(spark, [], totals_df.schema), "patient_id", "left"
        )
        extract.replace(to_patient_extract(initial_df, schema, run_date), version=0)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changed_df:
            # Force a full read: state commits only after one, and a join may short-circuit.
            changed_df.count()
            updates_df = to_patient_extract(
                patients.join(changed_df, "patient_id"), schema, run_date
            )
            extract.upsert(updates_df, version=batch_id + 1)

    writer = totals_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(start_query(spark, writer, folder, interval), extract.read)


def start_flat_export(
    bills: DataFrame,
    patients: DataFrame,
    folder: str,
    *,
    schema: str = DEFAULT_SCHEMA,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamJob:
    """Enrich incoming bills with patient details and write them partitioned by destination.

    Bills of known patients go to ``export`` and the rest to ``unmatched``. Each micro-batch has its
    own partitions, so a retried batch overwrites its earlier output.
    """
    spark = bills.sparkSession
    table_path = f"{folder}/bills"
    details_df = patients.selectExpr(
        "patient_id",
        "first_name",
        "last_name",
        "insurance_type",
        "'export' AS destination",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lookup_df = prefilter_by_keys(details_df, batch, "patient_id")
        enriched_df = lookup_join(batch, lookup_df, "patient_id", row_id="bill_id")
        export_df = with_lineage(
            enriched_df.fillna({"destination": "unmatched"}), schema, run_date
        )
        output_df = export_df.select(
            *EXPORTED_BILL_SCHEMA.names, lit(batch_id).alias("batch_id")
        )
        overwrite_partitions(output_df, table_path, "destination", "batch_id")

    query = start_query(
        spark, bills.writeStream.foreachBatch(write_batch), folder, interval
    )
    return StreamJob(
        query, lambda: read_parquet_or_empty(spark, table_path, EXPORTED_BILL_SCHEMA)
    )


def stream_patient_extract(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build the patient extract from billing as a stream, updating it after each batch."""
    tables = open_source(spark, source)
    folder = output or new_output_path(spark, "live-extract")
    bills = replay_as_stream(
        tables, "billing", folder, batches, ["patient_id", "bill_date", *MONEY_COLUMNS]
    )
    patients = tables.table("patients")
    job = start_patient_extract(
        bills, patients, folder, schema=tables.schema, run_date=run_date
    )
    return job.finish()


def stream_flat_export(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    run_date: date | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream billing and export each bill exactly once, enriched with patient details."""
    tables = open_source(spark, source)
    folder = output or new_output_path(spark, "export")
    bills = replay_as_stream(tables, "billing", folder, batches)
    patients = tables.table("patients")
    job = start_flat_export(
        bills, patients, folder, schema=tables.schema, run_date=run_date
    )
    return job.finish()
