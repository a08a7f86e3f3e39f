"""Impute missing and placeholder bill charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, ln, log2, rint, when

from wardledger.functions.money import PLACEHOLDER_CHARGE, has_valid_charge
from wardledger.functions.visits import booked_minutes
from wardledger.models.context import with_visit
from wardledger.models.scorecard import fit_scorecard
from wardledger.settings import resolve_training_cutoff
from wardledger.sources.tables import Location, open_source

_DURATION_BINS_PER_DOUBLING = 8


def missing_charge_model(
    spark: SparkSession, source: Location, *, cutoff: date | None = None
) -> DataFrame:
    """Estimate missing and placeholder charges from the visit type, duration and department.

    The model is trained on the log of valid charges before the cutoff, which limits the influence
    of outliers such as a charge that is 100 times too high. Valid charges from the cutoff onward
    are also estimated, with kind ``holdout``, so that accuracy can be evaluated.
    """
    tables = open_source(spark, source)
    billing = tables.table("billing")
    charge = col("amount_charged")

    def with_features(bills: DataFrame) -> DataFrame:
        duration_bin = rint(log2(booked_minutes()) * _DURATION_BINS_PER_DOUBLING)
        duration_features = {
            "log_minutes": duration_bin / _DURATION_BINS_PER_DOUBLING,
            "has_minutes": duration_bin.isNotNull(),
        }
        bills_with_visits = with_visit(
            bills, tables, "visit_type", "duration_minutes", "department_id"
        )
        return bills_with_visits.withColumns(duration_features)

    is_before_cutoff = col("bill_date") < lit(resolve_training_cutoff(cutoff))
    scorecard = fit_scorecard(
        with_features(billing.filter(has_valid_charge() & is_before_cutoff)),
        ln(charge),
        "gaussian",
        numbers=["log_minutes"],
        categories=["has_minutes", "visit_type", "department_id"],
    )
    is_missing = charge.isNull() | (charge == PLACEHOLDER_CHARGE)
    kind = when(is_missing, "missing").when(
        has_valid_charge() & ~is_before_cutoff, "holdout"
    )
    bills_to_score = billing.withColumn("kind", kind).filter("kind IS NOT NULL")
    scored = scorecard.scored(
        with_features(bills_to_score), "log_charge", row_id="bill_id"
    )
    estimate = exp("log_charge").alias("estimated_charge")
    return scored.select("bill_id", "kind", "amount_charged", estimate)
