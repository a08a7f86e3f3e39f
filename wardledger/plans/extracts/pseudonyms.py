"""Pseudonymised extract for analysts, with tokenized IDs and small-group suppression."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    sha2,
    struct,
    when,
    year,
)

from wardledger.functions.dates import birth_date_or_null
from wardledger.operators.joins import lookup_join
from wardledger.plans.extracts.wide import save_extract
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.schemas import TEXT, layout
from wardledger.settings import TOKEN_SECRET_ENV_VAR
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Location, read_tables
from wardledger.sources.workspace import materialize


def pseudonymised_extract(
    spark: SparkSession,
    source: Location,
    *,
    secret: str | None = None,
    min_group: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Save and return patient totals keyed by token, with rare quasi-identifiers suppressed.

    The token is the SHA-256 hash of the secret (default: ``WARDLEDGER_TOKEN_SECRET``) and the
    patient ID. If fewer than ``min_group`` patients share a birth decade, gender and city, the city
    is suppressed. If too few of those patients share a birth decade and gender, all three are.
    The ``withheld`` column records the suppression level. Nulls are grouped like any other value.
    """
    secret = secret or os.environ.get(TOKEN_SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"give a secret, or set {TOKEN_SECRET_ENV_VAR}")
    patients, billing = read_tables(spark, source, "patients", "billing")
    birth_year = year(birth_date_or_null())
    cohort = struct(
        (birth_year - pmod(birth_year, lit(10))).alias("birth_decade"), "gender"
    )
    quasi_identifiers = struct(cohort.alias("cohort"), "city")
    demographics = patients.select("patient_id", quasi_identifiers.alias("peers"))

    small_groups = materialize(
        demographics.groupBy("peers").count().filter(col("count") < min_group)
    )
    small_groups = small_groups.withColumn("cohort", col("peers.cohort"))
    cohorts = small_groups.groupBy("cohort").agg(
        when(F.sum("count") >= min_group, "city").otherwise("all").alias("withheld")
    )
    suppressed_groups = lookup_join(
        small_groups, cohorts, "cohort", row_id="peers"
    ).select("peers", "withheld")
    withheld = coalesce("withheld", lit("nothing"))
    extract = (
        lookup_join(demographics, suppressed_groups, "peers", row_id="patient_id")
        .join(aggregate_bills_by_patient(billing), "patient_id", "left")
        .select(
            _patient_token(spark, secret).alias("patient_token"),
            when(withheld != "all", col("peers.cohort.birth_decade")).alias(
                "birth_decade"
            ),
            when(withheld != "all", col("peers.cohort.gender")).alias("gender"),
            when(withheld == "nothing", col("peers.city")).alias("city"),
            withheld.alias("withheld"),
            "num_bills",
            "lifetime_billed",
            "outstanding_balance",
        )
    )
    # Repartition and sort by token so that row order doesn't leak patient IDs.
    shuffled = extract.repartition("patient_token").sortWithinPartitions(
        "patient_token"
    )
    return save_extract(shuffled, output, "pseudonymised.csv")


def _patient_token(spark: SparkSession, secret: str) -> Column:
    # Use a scalar subquery because a literal would expose the secret in query plans and logs.
    secret_col = create_literal_df(spark, [(secret,)], layout(secret=TEXT)).scalar()
    return sha2(concat(secret_col, lit(":"), col("patient_id").cast("string")), 256)
