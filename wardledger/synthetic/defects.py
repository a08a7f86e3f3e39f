"""Transformations that each inject one defect type into a keyed table. Chain with ``transform``."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import DecimalType

from wardledger.functions.draws import KeyedRandom
from wardledger.functions.money import PLACEHOLDER_CHARGE
from wardledger.operators.changes import update_where
from wardledger.operators.sampling import in_exact_sample
from wardledger.schemas import MONEY

# Default injection rate for each defect type.
NEGATIVE_RATE = 0.02
PLACEHOLDER_RATE = 0.03
UNPAID_RATE = 0.10
MISMATCH_SHARE = 0.05

# Minimum and maximum amount by which a mismatched payment exceeds the charge.
OVERPAYMENT_RANGE = (10, 100)

_SHARE_TYPE = DecimalType(13, 12)


def blank_values(
    rows: DataFrame, draws: KeyedRandom, rates: Mapping[str, float]
) -> DataFrame:
    """Set each of the named columns to null at its own rate, independently of the others."""
    cols_with_nulls = {
        name: when(~draws.chance(f"blank {name}", rate), col(name))
        for name, rate in rates.items()
    }
    return rows.withColumns(cols_with_nulls)


def negate_values(
    rows: DataFrame, draws: KeyedRandom, column: str, rate: float = NEGATIVE_RATE
) -> DataFrame:
    """Make a column's values negative at the given rate, preserving their magnitude."""
    return update_where(
        rows, draws.chance(f"negate {column}", rate), column, -F.abs(column)
    )


def plant_placeholders(
    rows: DataFrame,
    draws: KeyedRandom,
    column: str,
    rate: float = PLACEHOLDER_RATE,
    placeholder: Decimal = PLACEHOLDER_CHARGE,
) -> DataFrame:
    """Replace a column's nulls with a sentinel value at the given rate."""
    should_replace = isnull(column) & draws.chance(f"placeholder {column}", rate)
    return update_where(rows, should_replace, column, placeholder)


def split_payments(
    bills: DataFrame, draws: KeyedRandom, unpaid_rate: float = UNPAID_RATE
) -> DataFrame:
    """Allocate a random fraction of each charge to the insurer and the remainder to the patient.

    Both payments are null for bills with a null or zero charge, and for other bills with
    probability ``unpaid_rate``. ``patient_paid`` is set only where ``insurance_paid`` is nonzero.
    """
    charge = col("amount_charged")
    is_paid = (charge != 0) & ~draws.chance("unpaid", unpaid_rate)
    insurer_amount = (charge * draws.uniform("insurer share").cast(_SHARE_TYPE)).cast(
        MONEY
    )
    with_insurance = bills.withColumn("insurance_paid", when(is_paid, insurer_amount))
    paid = col("insurance_paid")
    return with_insurance.withColumn(
        "patient_paid", when(paid != 0, charge - paid).cast(MONEY)
    )


def overpay(
    bills: DataFrame,
    draws: KeyedRandom,
    share: float = MISMATCH_SHARE,
    *,
    flag: str | None = None,
) -> DataFrame:
    """Sample an exact fraction of the bills and set ``patient_paid`` above the total charge.

    Sampled bills with a zero charge or insurance payment are left unchanged. If ``flag`` is set,
    add a boolean column with that name marking the sampled bills.
    """
    is_sampled = in_exact_sample(bills, draws, share, tag="overpay")
    charge = col("amount_charged")
    has_zero_amount = charge.eqNullSafe(0) | col("insurance_paid").eqNullSafe(0)
    inflated_payment = charge + draws.amount("overpayment", *OVERPAYMENT_RANGE)
    overpaid = update_where(
        bills, is_sampled & ~has_zero_amount, "patient_paid", inflated_payment
    )
    return overpaid.withColumn(flag, is_sampled) if flag else overpaid
