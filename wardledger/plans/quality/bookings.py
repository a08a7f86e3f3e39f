"""Appointment quality checks: duplicate and overlapping bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_dt_interval, struct

from wardledger.functions.visits import booked_minutes
from wardledger.operators.duplicates import find_duplicates
from wardledger.operators.running import RunningMax, with_running_values
from wardledger.sources.tables import Location, read_table


def duplicate_bookings(spark: SparkSession, source: Location) -> DataFrame:
    """Return bookings with the same patient, doctor and time as a booking with a smaller id."""
    appointments = read_table(spark, source, "appointments")
    bookings = appointments.dropna(subset=["patient_id", "scheduled_at"])
    return find_duplicates(
        bookings, ["patient_id", "doctor_id", "scheduled_at"], row_id="appointment_id"
    )


def overlapping_bookings(spark: SparkSession, source: Location) -> DataFrame:
    """Return bookings that start before an earlier booking for the same doctor has ended.

    Each is listed once, with the earlier booking that ends last. Cancelled bookings and those
    without a valid duration are ignored.
    """
    ends_at = col("scheduled_at") + make_dt_interval(mins=booked_minutes())
    slots = (
        read_table(spark, source, "appointments")
        .filter(~col("visit_status").eqNullSafe("cancelled"))
        .select("appointment_id", "doctor_id", "scheduled_at", ends_at.alias("ends_at"))
        .dropna()
        .withColumn("slot", struct("ends_at", "appointment_id"))
    )
    doctor_schedules = with_running_values(
        slots,
        "doctor_id",
        ["scheduled_at", "appointment_id"],
        busy=RunningMax("slot", before=True),
    )
    return doctor_schedules.filter("busy.ends_at > scheduled_at").selectExpr(
        "appointment_id",
        "doctor_id",
        "scheduled_at",
        "busy.appointment_id AS earlier_appointment_id",
        "int((least(ends_at, busy.ends_at) - scheduled_at) DIV INTERVAL 1 MINUTE)"
        " AS overlap_minutes",
    )
