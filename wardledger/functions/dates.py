"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    nullif,
    year,
)

# Sentinel value entered by the front desk for an unknown date.
PLACEHOLDER_DATE = date(1900, 1, 1)


def visit_day() -> Column:
    """Return the scheduled date of an appointment."""
    return col("scheduled_at").cast("date")


def birth_date_or_null() -> Column:
    """Return the patient's date of birth, replacing the placeholder with null."""
    return nullif("date_of_birth", lit(PLACEHOLDER_DATE))


def month_index(date_col: Column | str) -> Column:
    """Return months since year 0, for calendar month differences that ignore the day of month."""
    return year(date_col) * 12 + month(date_col)


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age on ``as_of_date``. A 29 February birthday is 1 March in non-leap years."""

    def to_month_day(date_col: Column) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    is_before_birthday = to_month_day(birth_date) > to_month_day(as_of_date)
    return year(as_of_date) - year(birth_date) - is_before_birthday.cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp without time zone to the hour.

    ``date_trunc`` would convert to the session time zone and shift hours that fall in a DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
