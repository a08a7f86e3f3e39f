"""Generate synthetic patients with one bill each, for offline runs and downstream testing."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, date_sub, lit

from wardledger.functions.draws import KeyedRandom
from wardledger.functions.text import format_appointment_id, format_bill_id
from wardledger.schemas import FLAT_EXTRACT_SCHEMA
from wardledger.settings import DEFAULT_SEED, resolve_run_date
from wardledger.sources.tables import Location, read_table
from wardledger.synthetic import defects

DEFAULT_ROWS = 300

# The source_schema value that lets downstream consumers distinguish synthetic rows from real ones.
GENERATED_LABEL = "generated"

# Candidate values for each string column. Names and places are fictional.
VALUE_POOLS = {
    "first_name": (
        "Amara",
        "Bastian",
        "Céline",
        "Dmitri",
        "Esi",
        "Farid",
        "Greta",
        "Hiro",
        "Inés",
        "Jonas",
        "Kavya",
        "Lorcan",
    ),
    "last_name": (
        "Adeyemi",
        "Bergström",
        "Castellano",
        "Dubois",
        "Eriksen",
        "Fontaine",
        "Gupta",
        "Haddad",
        "Ishikawa",
        "Jovanović",
        "Kowalczyk",
        "O'Leary",
    ),
    "gender": ("F", "M", "Other", None),
    "blood_type": ("O+", "O-", "A+", "A-", "B+", "B-", "AB+", "AB-", None),
    "city": (
        "Alderwick",
        "Brackenmoor",
        "Cindervale",
        "Dunmarsh",
        "Eastmere",
        "Fallowfield",
        "Greyhaven",
        "Hollowby",
        "Ironford",
        "Juniper Bay",
        None,
    ),
    "insurance_type": (
        "Private",
        "Corporate",
        "State Plan",
        "Senior Fund",
        "Mutual",
        "Own Account",
        "None",
        None,
    ),
    "payment_status": ("paid", "pending", "denied", "partial", None),
    "payment_method": (
        "Card",
        "Insurer Remit",
        "Wire",
        "Counter",
        "Portal",
        "Voucher",
        None,
    ),
}

# Maximum number of days before the run date for each date column.
MAX_DAYS_BACK = {"date_of_birth": 34_675, "registered_at": 1_095, "bill_date": 180}

CHARGE_RANGE = (50, 5_000)

# Null injection rate per column, in addition to any nulls sampled from VALUE_POOLS.
MISSING_VALUE_RATES = {
    "amount_charged": 0.05,
    "email": 0.08,
    "phone": 0.10,
    "insurance_type": 0.10,
    "payment_status": 0.08,
}

_ROWS_PER_TASK = 2_000_000


def generate_flat_rows(
    spark: SparkSession,
    num_rows: int = DEFAULT_ROWS,
    *,
    seed: int = DEFAULT_SEED,
    run_date: date | None = None,
) -> DataFrame:
    """Generate ``num_rows`` rows in the flat extract schema, with injected data quality defects.

    Dates are offset backward from ``run_date``, which defaults to today. The same row count, seed
    and run date produce the same rows on any cluster.
    """
    draws = KeyedRandom("patient_id", seed)
    patient_id = col("patient_id")
    run_date_col = lit(resolve_run_date(run_date))
    exchange = draws.integer("exchange", 100, 999)
    line = draws.integer("line", 1_000, 9_999)
    base_cols = {
        **{name: draws.choice(name, pool) for name, pool in VALUE_POOLS.items()},
        **{
            name: date_sub(run_date_col, draws.integer(name, 0, max_days))
            for name, max_days in MAX_DAYS_BACK.items()
        },
        "email": concat(
            lit("patient"), patient_id.cast("string"), lit("@clinic.example")
        ),
        "phone": concat_ws(
            "-", lit("+1-555"), exchange.cast("string"), line.cast("string")
        ),
        "bill_id": format_bill_id(patient_id),
        "appointment_id": format_appointment_id(
            draws.integer("appointment", 10_000, 99_999)
        ),
        "amount_charged": draws.amount("charge", *CHARGE_RANGE),
        "source_schema": lit(GENERATED_LABEL),
        "extracted_date": run_date_col,
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_TASK)
    )
    # Inject sentinels last so that bills with a sentinel charge have no payments.
    return (
        spark.range(1, num_rows + 1, numPartitions=num_partitions)
        .toDF("patient_id")
        .withColumns(base_cols)
        .transform(defects.blank_values, draws, MISSING_VALUE_RATES)
        .transform(defects.negate_values, draws, "amount_charged")
        .transform(defects.split_payments, draws)
        .transform(defects.overpay, draws)
        .transform(defects.plant_placeholders, draws, "amount_charged")
        .select(FLAT_EXTRACT_SCHEMA.names)
    )


def generate_raw_extract(
    spark: SparkSession,
    source: Location,
    *,
    seed: int = DEFAULT_SEED,
    run_date: date | None = None,
) -> DataFrame:
    """Generate a synthetic extract with the same row count as the source patients table."""
    num_rows = read_table(spark, source, "patients").count()
    return generate_flat_rows(spark, num_rows, seed=seed, run_date=run_date)
