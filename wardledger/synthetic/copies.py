"""Test datasets derived from source tables, deterministic per seed regardless of partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from wardledger.functions.draws import KeyedRandom
from wardledger.operators.sampling import exact_sample
from wardledger.schemas import BILLING_SCHEMA
from wardledger.settings import DEFAULT_SEED
from wardledger.sources.tables import Location, read_table
from wardledger.synthetic import defects
from wardledger.synthetic.generator import (
    MISSING_VALUE_RATES,
    CHARGE_RANGE,
    VALUE_POOLS,
)


def sample_exact(
    spark: SparkSession,
    source: Location,
    *,
    share: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample an exact fraction of the bills, without replacement."""
    billing = read_table(spark, source, "billing").select(BILLING_SCHEMA.names)
    return exact_sample(billing, KeyedRandom("bill_id", seed), share)


def inject_nulls(
    spark: SparkSession,
    source: Location,
    *,
    rates: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject nulls into patient columns, by default email, phone and insurance type."""
    patients = read_table(spark, source, "patients")
    if rates is None:
        rates = {
            name: rate
            for name, rate in MISSING_VALUE_RATES.items()
            if name in patients.columns
        }
    return defects.blank_values(patients, KeyedRandom("patient_id", seed), rates)


def inject_negatives(
    spark: SparkSession,
    source: Location,
    *,
    rate: float = defects.NEGATIVE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Make charges negative at the given rate, keeping source values in ``original_charge``."""
    draws = KeyedRandom("bill_id", seed)
    return defects.negate_values(
        _read_charges(spark, source), draws, "amount_charged", rate
    )


def inject_sentinels(
    spark: SparkSession,
    source: Location,
    *,
    rate: float = defects.PLACEHOLDER_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace some null charges with the sentinel, keeping source values in ``original_charge``."""
    draws = KeyedRandom("bill_id", seed)
    return defects.plant_placeholders(
        _read_charges(spark, source), draws, "amount_charged", rate
    )


def invented_charges(
    spark: SparkSession,
    source: Location,
    *,
    max_shift_days: int = 14,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a uniform random charge per bill and shift its date by +/- ``max_shift_days`` at most."""
    draws = KeyedRandom("bill_id", seed)
    shift_days = draws.integer("shift", -max_shift_days, max_shift_days)
    return read_table(spark, source, "billing").select(
        "bill_id",
        draws.amount("charge", *CHARGE_RANGE).alias("amount_charged"),
        date_add("bill_date", shift_days).alias("bill_date"),
    )


def invented_identities(
    spark: SparkSession, source: Location, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic demographics from ``VALUE_POOLS`` for each source patient ID."""
    patients = read_table(spark, source, "patients")
    draws = KeyedRandom("patient_id", seed)
    synthetic_cols = (
        draws.choice(name, VALUE_POOLS[name]).alias(name)
        for name in VALUE_POOLS
        if name in patients.columns
    )
    return patients.select("patient_id", *synthetic_cols)


def generate_payment_split(
    spark: SparkSession,
    source: Location,
    *,
    unpaid_rate: float = defects.UNPAID_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the source charges with synthetic insurance and patient payments."""
    charges = read_table(spark, source, "billing").select("bill_id", "amount_charged")
    return defects.split_payments(charges, KeyedRandom("bill_id", seed), unpaid_rate)


def inject_mismatches(
    spark: SparkSession,
    source: Location,
    *,
    share: float = defects.MISMATCH_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject overpayments into an exact fraction of the bills.

    Source payments are kept in ``original_patient_paid``.
    """
    amounts = read_table(spark, source, "billing").select(
        "bill_id",
        "amount_charged",
        "insurance_paid",
        col("patient_paid").alias("original_patient_paid"),
        "patient_paid",
    )
    return defects.overpay(amounts, KeyedRandom("bill_id", seed), share, flag="picked")


def _read_charges(spark: SparkSession, source: Location) -> DataFrame:
    billing = read_table(spark, source, "billing")
    return billing.selectExpr(
        "bill_id", "amount_charged AS original_charge", "amount_charged"
    )
