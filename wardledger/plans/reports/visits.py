"""Reports on visits and their associated billing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from wardledger.functions.dates import visit_day
from wardledger.functions.money import total, total_or_zero
from wardledger.functions.visits import is_completed, is_no_show
from wardledger.operators.graphs import find_chain_roots
from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import (
    percentile_of_ranks,
    rank_distinct_values,
    with_rank,
)
from wardledger.plans.totals import aggregate_bills_by_visit
from wardledger.settings import resolve_run_date
from wardledger.sources.tables import Location, read_table, read_tables
from wardledger.sources.workspace import materialize

_PROMPT_BILLING_DAYS = 30


def doctor_activity(spark: SparkSession, source: Location) -> DataFrame:
    """Return visit and billing metrics per doctor, ranked by total billed within each department.

    Doctors without appointments are included with zeros. ``patients_seen`` counts distinct
    patients with a completed visit. Equal totals share a rank, and doctors with a null department
    are ranked as one group.
    """
    doctors, appointments, billing = read_tables(
        spark, source, "doctors", "appointments", "billing"
    )
    doctor_metrics = (
        appointments.join(aggregate_bills_by_visit(billing), "appointment_id", "left")
        .groupBy("doctor_id")
        .agg(
            count("*").alias("num_appointments"),
            count_if(is_completed()).alias("num_completed"),
            count_if(is_no_show()).alias("num_no_shows"),
            count_distinct(when(is_completed(), col("patient_id"))).alias(
                "patients_seen"
            ),
            total_or_zero("total_billed").alias("total_billed"),
        )
    )
    metric_columns = (
        zeroifnull(name).alias(name) for name in doctor_metrics.columns[1:]
    )
    activity = doctors.join(doctor_metrics, "doctor_id", "left").select(
        "doctor_id", "department_id", *metric_columns
    )
    ranked = with_rank(activity, ["department_id"], "total_billed", row_id="doctor_id")
    return ranked.withColumn("billed_rank", col("rank").cast("int")).drop("rank")


def unbilled_visits(
    spark: SparkSession, source: Location, *, run_date: date | None = None
) -> DataFrame:
    """Return completed visits with no matching bill (lost revenue) and the days since each."""
    appointments, billing = read_tables(spark, source, "appointments", "billing")
    billed_ids = billing.select("appointment_id").distinct()
    return (
        appointments.filter(is_completed())
        .join(billed_ids, "appointment_id", "anti")
        .select(
            "appointment_id",
            "patient_id",
            "doctor_id",
            "visit_type",
            visit_day().alias("visit_date"),
            datediff(lit(resolve_run_date(run_date)), visit_day()).alias(
                "days_waiting"
            ),
        )
    )


def billing_lag(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize the days from visit to first bill per department, with exact percentiles.

    Visits billed before the visit date are excluded.
    """
    billing, appointments, doctors = read_tables(
        spark, source, "billing", "appointments", "doctors"
    )
    # The date range bounds the distinct lags per doctor, so these counts join without salting.
    lag_counts = (
        appointments.join(aggregate_bills_by_visit(billing), "appointment_id")
        .groupBy("doctor_id", datediff("first_bill_date", visit_day()).alias("lag"))
        .agg(count("*").alias("visits"))
        .filter("lag >= 0")
        .join(doctors, "doctor_id", "left")
    )
    lag, visits = col("lag"), col("ties")
    return (
        rank_distinct_values(lag_counts, ["department_id"], "lag", weight="visits")
        .groupBy("department_id")
        .agg(
            F.sum(visits).alias("num_visits"),
            F.sum(when(lag > _PROMPT_BILLING_DAYS, visits).otherwise(0)).alias(
                "over_30_days"
            ),
            percentile_of_ranks("lag", 50).alias("median_days"),
            percentile_of_ranks("lag", 90).alias("p90_days"),
            (F.sum(lag * visits) / F.sum(visits)).alias("mean_days"),
        )
    )


def return_visits(
    spark: SparkSession, source: Location, *, within_days: int = 30
) -> DataFrame:
    """Compute the return rate within ``within_days`` of a completed visit, by month and visit type.

    Visits are pre-aggregated by patient, day and type to limit skew, so even the walk-in account
    has only a few rows per day.
    """
    daily_visits = (
        read_table(spark, source, "appointments")
        .filter(is_completed())
        .dropna(subset=["patient_id", "scheduled_at"])
        .groupBy("patient_id", visit_day().alias("day"), "visit_type")
        .agg(count("*").alias("visits"))
    )
    # Sort descending so later days precede the current row and the window frame only expands.
    later_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("day").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    has_return_visit = (
        datediff(F.min("day").over(later_days_window), "day") <= within_days
    )
    return (
        daily_visits.withColumn(
            "returned", when(has_return_visit, col("visits")).otherwise(0)
        )
        .groupBy(trunc("day", "month").alias("visit_month"), "visit_type")
        .agg(
            F.sum("visits").alias("num_visits"), F.sum("returned").alias("num_returned")
        )
        .withColumn("return_rate", col("num_returned") / col("num_visits"))
    )


def care_episode_costs(spark: SparkSession, source: Location) -> DataFrame:
    """Return visit counts and billing per care episode (an initial visit and all its follow-ups).

    A visit with an unknown parent is treated as an initial visit. Visits that are in a follow-up
    cycle, or lead into one, have no root and are excluded.
    """
    appointments, billing = read_tables(spark, source, "appointments", "billing")
    edges = appointments.selectExpr(
        "appointment_id AS node", "follows_appointment_id AS parent"
    )
    known_ids = appointments.selectExpr("appointment_id AS parent")
    valid_edges = lookup_join(
        edges.dropna(), known_ids, "parent", row_id="node", how="semi"
    )
    roots = find_chain_roots(materialize(valid_edges))
    is_initial_visit = col("node").isNull()
    return (
        appointments.join(roots, col("appointment_id") == col("node"), "left")
        .filter(is_initial_visit | col("root").isNotNull())
        .join(aggregate_bills_by_visit(billing), "appointment_id", "left")
        .groupBy(coalesce("root", "appointment_id").alias("episode_id"))
        .agg(
            F.max(when(is_initial_visit, col("patient_id"))).alias("patient_id"),
            count("*").alias("num_appointments"),
            zeroifnull(F.max("depth")).cast("int").alias("max_depth"),
            zeroifnull(F.sum("num_bills")).alias("num_bills"),
            total("total_billed").alias("total_billed"),
        )
    )
