"""Patient extract: one row per patient with aggregated billing totals.

The extract is intentionally raw. Negative, placeholder and duplicate bills are included in the
totals so that downstream cleaning steps see the source data as is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from wardledger.functions.money import recovery_rate
from wardledger.plans.totals import get_shared_patient_totals
from wardledger.schemas import PATIENT_EXTRACT_SCHEMA
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, open_source


def with_lineage(df: DataFrame, schema: str, run_date: date | None = None) -> DataFrame:
    """Add lineage columns for the source schema and the run date, which defaults to today."""
    lineage_cols = {
        "source_schema": lit(schema),
        "extracted_date": lit(resolve_run_date(run_date)),
    }
    return df.withColumns(lineage_cols)


def to_patient_extract(
    patients_with_totals: DataFrame, schema: str, run_date: date | None
) -> DataFrame:
    """Convert patients joined with ``aggregate_bills_by_patient`` output to the extract schema."""
    with_rate = patients_with_totals.withColumn(
        "recovery_rate_pct", recovery_rate("lifetime_billed")
    )
    return with_lineage(with_rate, schema, run_date).select(
        PATIENT_EXTRACT_SCHEMA.names
    )


def largest_balance_first(extract: DataFrame) -> DataFrame:
    return extract.orderBy(desc_nulls_last("outstanding_balance"), "patient_id")


def extract_patients(
    spark: SparkSession,
    source: Location,
    *,
    schema: str | None = None,
    run_date: date | None = None,
    ordered: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the patient extract for a source schema. ``run_date`` defaults to today.

    All totals, including the bill count, are null for patients without bills. Rows are sorted by
    balance descending; set ``ordered=False`` to skip the sort. Pass ``totals`` to reuse a
    ``get_shared_patient_totals`` result for the same source across steps.
    """
    tables = open_source(spark, source, schema)
    if totals is None:
        totals = get_shared_patient_totals(tables)
    joined = tables.table("patients").join(totals, "patient_id", "left")
    extract = to_patient_extract(joined, tables.schema, run_date)
    return largest_balance_first(extract) if ordered else extract


def patient_billing_extract(
    spark: SparkSession,
    source: Location,
    *,
    schema: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Return every patient with lifetime totals, recovery rate and balance.

    This is the denormalized base table for finance and analytics. The recovery rate is patient plus
    insurance payments as a percentage of the amount billed; it is uncapped, and null if nothing was
    billed. Bills with a null or unknown patient ID are excluded here and accounted for in
    ``extract_reconciliation``.
    """
    return extract_patients(spark, source, schema=schema, run_date=run_date)
