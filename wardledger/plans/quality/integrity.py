"""Referential integrity and cross-table consistency checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardledger.functions.dates import visit_day
from wardledger.operators.joins import lookup_join
from wardledger.operators.stacking import union_by_name
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, open_source, read_tables

# (child table, key column, parent table); the key has the same name in both tables.
FOREIGN_KEYS = (
    ("billing", "patient_id", "patients"),
    ("billing", "appointment_id", "appointments"),
    ("appointments", "patient_id", "patients"),
    ("appointments", "doctor_id", "doctors"),
    ("doctors", "department_id", "departments"),
)


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting all child rows and those with a null or orphaned foreign key."""
    key_counts = child_df.groupBy(key).agg(count("*").alias("uses"))
    joined_df = key_counts.join(
        parent_df.select(key, lit(True).alias("found")), key, "left"
    )
    is_orphan = isnotnull(key) & isnull("found")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("uses"))))

    return joined_df.agg(
        count_rows_where(lit(True)).alias("num_rows"),
        count_rows_where(isnull(key)).alias("num_null"),
        count_rows_where(is_orphan).alias("num_unknown"),
        count_if(is_orphan).alias("distinct_unknown"),
    )


def broken_references(spark: SparkSession, source: Location) -> DataFrame:
    """Count the rows that an inner join on each foreign key would silently drop.

    ``num_null`` counts rows with a null key, ``num_unknown`` counts orphaned rows whose key is not
    in the parent table, and ``distinct_unknown`` counts the distinct orphaned keys.
    """
    tables = open_source(spark, source)
    return union_by_name(
        check_foreign_key(tables.table(child), tables.table(parent), key).select(
            lit(f"{child}.{key}").alias("link"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )


def misfiled_bills(spark: SparkSession, source: Location) -> DataFrame:
    """Return bills whose patient differs from the patient on the linked appointment."""
    billing, appointments = read_tables(spark, source, "billing", "appointments")
    visit_patients = appointments.selectExpr(
        "appointment_id", "patient_id AS visit_patient_id"
    )
    return (
        lookup_join(
            billing, visit_patients, "appointment_id", row_id="bill_id", how="inner"
        )
        .filter("patient_id <> visit_patient_id")
        .select(
            "bill_id",
            "appointment_id",
            "patient_id",
            "visit_patient_id",
            "amount_charged",
        )
    )


def impossible_dates(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Return patients and bills that violate a date ordering rule, with the difference in days.

    There is one row per record and violated rule. ``record_id`` is the patient id for
    ``born_after_registration`` and the bill id otherwise. Missing dates and unmatched foreign keys
    are not violations.
    """
    patients, billing, appointments = read_tables(
        spark, source, "patients", "billing", "appointments"
    )
    bills = billing.withColumnRenamed("bill_id", "record_id")

    def join_to_bills(lookup_df: DataFrame, join_key: str, date_col: str) -> DataFrame:
        return lookup_join(
            bills,
            lookup_df.select(join_key, date_col),
            join_key,
            row_id="record_id",
            how="inner",
        )

    registrations = patients.withColumnRenamed("patient_id", "record_id")
    bills_with_patient = join_to_bills(patients, "patient_id", "registered_at")
    bills_with_visit = join_to_bills(appointments, "appointment_id", "scheduled_at")
    # Rule name -> (DataFrame to check, expected earlier date, expected later date).
    rules = {
        "born_after_registration": (registrations, "date_of_birth", "registered_at"),
        "billed_before_registration": (
            bills_with_patient,
            "registered_at",
            "bill_date",
        ),
        "billed_before_visit": (bills_with_visit, visit_day(), "bill_date"),
        "billed_in_future": (bills, "bill_date", lit(resolve_run_date(run_date))),
    }
    date_diffs = union_by_name(
        df.select(
            lit(rule).alias("rule"),
            "record_id",
            datediff(earlier, later).alias("days_off"),
        )
        for rule, (df, earlier, later) in rules.items()
    )
    return date_diffs.filter("days_off > 0")
