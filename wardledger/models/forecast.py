"""Forecast monthly bill counts per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    dayofmonth,
    get,
    greatest,
    inline,
    last_day,
    lit,
    struct,
    trunc,
    when,
)

from wardledger.functions.dates import month_index
from wardledger.settings import OPENING_DATE, resolve_run_date
from wardledger.sources.tables import Location, Source, open_source

# Weight of each month relative to the next, so that the trend follows recent growth.
_DISCOUNT_FACTOR = 0.9


def count_monthly_bills(source: Source, start_date: date, end_date: date) -> DataFrame:
    """Count bills per department and ``month``, the zero-based month offset from ``start_date``."""
    month = month_index("bill_date") - month_index(lit(start_date))
    counts = (
        source.table("billing")
        .filter(col("bill_date").between(start_date, last_day(lit(end_date))))
        .groupBy("appointment_id", month.alias("month"))
        .agg(count("*").alias("bills"))
    )
    for table, join_key, group_key in [
        ("appointments", "appointment_id", "doctor_id"),
        ("doctors", "doctor_id", "department_id"),
    ]:
        joined = counts.join(source.table(table), join_key)
        counts = joined.groupBy(group_key, "month").agg(F.sum("bills").alias("bills"))
    return counts


def compute_trend_weights(training_months: int, target_month: int) -> list[float]:
    """Return each training month's weight in a discounted least-squares forecast of the target.

    The prediction is linear in the monthly values, so it reduces to a single weighted sum, and
    months without bills need no row.
    """
    months = range(training_months)
    discounts = [_DISCOUNT_FACTOR ** (training_months - month) for month in months]
    weights = [discount / sum(discounts) for discount in discounts]
    mean_month = sum(weights[month] * month for month in months)
    variance = sum(weights[month] * (month - mean_month) ** 2 for month in months)
    extrapolation_factor = (target_month - mean_month) / variance if variance else 0.0
    return [
        weights[month] * (1 + (month - mean_month) * extrapolation_factor)
        for month in months
    ]


def billing_forecast(
    spark: SparkSession,
    source: Location,
    *,
    run_date: date | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Return forecast and actual bill counts per department and month.

    Covers the last ``horizon`` months up to the run date, extrapolating the trend in bills per day
    from the preceding months. Use a future run date to forecast months that have no bills yet.
    """
    tables = open_source(spark, source)
    run_date = resolve_run_date(run_date)
    total_months = (
        (run_date.year - OPENING_DATE.year) * 12
        + run_date.month
        - OPENING_DATE.month
        + 1
    )
    training_months = total_months - horizon
    if horizon < 1 or training_months < 1:
        raise ValueError(
            "there must be at least one month to forecast and one to learn from"
        )

    month, bills = col("month"), col("bills")
    opening_month = trunc(lit(OPENING_DATE), "month")
    bills_per_day = bills / dayofmonth(last_day(add_months(opening_month, month)))
    monthly_forecasts = []
    for target_month in range(training_months, total_months):
        month_start = add_months(opening_month, target_month)
        trend = F.sum(
            bills_per_day
            * get(lit(compute_trend_weights(training_months, target_month)), month)
        )
        forecast = greatest(trend * dayofmonth(last_day(month_start)), lit(0.0))
        monthly_forecasts.append(
            struct(
                month_start.alias("bill_month"),
                F.sum(when(month == target_month, bills).otherwise(0)).alias(
                    "actual_bills"
                ),
                F.round(forecast, 3).alias("forecast_bills"),
            )
        )
    return (
        tables.table("departments")
        .join(
            count_monthly_bills(tables, OPENING_DATE, run_date), "department_id", "left"
        )
        .groupBy("department_id")
        .agg(array(*monthly_forecasts).alias("outlook"))
        .select("department_id", inline("outlook"))
    )
