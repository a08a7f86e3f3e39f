"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, expr, lit, try_divide, when
from pyspark.sql.types import DecimalType

from wardledger.schemas import PERCENT, TOTAL

# Sentinel value entered by billing clerks for an unknown charge.
PLACEHOLDER_CHARGE = Decimal("99999.99")

MONEY_COLUMNS = ("amount_charged", "insurance_paid", "patient_paid")

# Outstanding balance of a bill; null if the charge or either payment is null.
BILL_BALANCE = "amount_charged - patient_paid - insurance_paid"

_CENTS_PER_CARRY = 10**9


def bill_balance() -> Column:
    return expr(BILL_BALANCE)


def has_valid_charge() -> Column:
    """Return whether the charge is positive and not the placeholder, or null if it is null."""
    charge = col("amount_charged")
    return (charge > 0) & (charge != PLACEHOLDER_CHARGE)


def sum_bill_amounts(amount_sql: str, dtype: DecimalType = TOTAL) -> Column:
    """Return the exact sum of a per-bill SQL expression, or null if it has no non-null values.

    Spark sums integers twice as fast as high-precision decimals, so amounts are summed as integer
    cents. Billions of cents are summed separately, giving the same overflow headroom as a decimal
    sum. Non-money types use a plain sum; the type check is resolved once, at query planning time.
    """
    cents = f"bigint(({amount_sql}) * 100)"
    carry = _CENTS_PER_CARRY
    fast_sum = f"(sum({cents} DIV {carry}) * {carry}BD + sum({cents} % {carry})) * 0.01"
    is_money = f"typeof(max({amount_sql})) IN ('decimal(18,2)', 'decimal(20,2)')"
    return expr(
        f"CAST(if({is_money}, {fast_sum}, sum({amount_sql})) AS {dtype.simpleString()})"
    )


def total(amount: Column | str, dtype: DecimalType = TOTAL) -> Column:
    """Sum and cast to a fixed decimal type, so repeated aggregation does not widen the result."""
    return F.sum(amount).cast(dtype)


def total_or_zero(amount: Column | str, dtype: DecimalType = TOTAL) -> Column:
    """Like ``total``, but return 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(dtype)


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, with ties away from zero.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding turns
    12.24999998 into 12.3. Multiplying back by the denominator is exact and detects this case. The
    result is null if ``denominator`` is 0 or the percentage overflows its type.
    """
    step = Decimal("0.1")
    rounded = F.round(try_divide(numerator * 100, denominator), 1).try_cast(PERCENT)
    is_correct = (F.abs(rounded) - step / 2) * F.abs(denominator) <= F.abs(
        numerator
    ) * 100
    correction = when(is_correct, 0).when(rounded > 0, step).otherwise(-step)
    return (rounded - correction).cast(PERCENT)


def percent_half_even(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, rounded half-even to one decimal."""
    return bround(try_divide(count.cast(DecimalType(19)) * 100, total_count), 1).cast(
        PERCENT
    )


def recovery_rate(billed_col: str) -> Column:
    """Return the percentage of ``billed_col`` paid by patients and insurers."""
    return percent_half_up(
        col("paid_by_patient") + col("paid_by_insurance"), col(billed_col)
    )
