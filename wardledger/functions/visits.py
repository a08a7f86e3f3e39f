"""Column expressions for appointment status and duration. Statuses are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Sentinel value entered by the front desk for an unknown visit duration.
PLACEHOLDER_MINUTES = 999


def is_completed() -> Column:
    return col("visit_status") == "completed"


def is_no_show() -> Column:
    return col("visit_status") == "no_show"


def booked_minutes() -> Column:
    """Return the booked duration, or null if it is not positive or is the placeholder."""
    minutes = col("duration_minutes")
    return when((minutes > 0) & (minutes != PLACEHOLDER_MINUTES), minutes)
