"""Detect doctors and patient accounts with anomalous billing relative to their peer groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.functions.money import bill_balance, has_valid_charge, total
from wardledger.models.context import with_insurance, with_visit
from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import with_rank
from wardledger.operators.stacking import union_by_name
from wardledger.sources.tables import Location, Source, open_source
from wardledger.sources.workspace import materialize

# Source table and primary key for each entity type that is ranked.
_ENTITY_TABLES = {
    "doctor": ("doctors", "doctor_id"),
    "patient": ("patients", "patient_id"),
}

# Peer group keys. Denials are also grouped by insurance, as denial rates vary widely by insurer.
_VISIT_GROUP_KEYS = ("department_id", "visit_type")
_CLAIM_GROUP_KEYS = (*_VISIT_GROUP_KEYS, "insurance")
_GROUP_KEYS_BY_SIGNAL = {"denials": _CLAIM_GROUP_KEYS}

_ROUND_AMOUNT_MULTIPLE = 25
# Added to each variance so that a rare event on an account's only bill does not inflate its z-score.
_PRIOR_VARIANCE = 1.0


def unusual_billing_review(spark: SparkSession, source: Location) -> DataFrame:
    """Rank all doctors and patient accounts that have bills by anomaly score, per entity type.

    Each bill is compared with bills for the same visit type and department, so an expensive
    speciality is not anomalous in itself. Each ``*_z`` column is the number of standard errors by
    which a signal exceeds its expected value for that mix of bills. ``score`` combines the positive
    z-scores, and ``main_reason`` names the signal with the largest one.
    """
    tables = open_source(spark, source)
    signals = _build_signal_expressions()
    bills = materialize(_compute_bill_signals(tables, signals))
    bills_with_baselines = lookup_join(
        bills,
        materialize(_compute_baselines(bills, signals)),
        "peers",
        row_id="bill_id",
    )
    aggregations = [
        count("*").alias("num_bills"),
        total("amount_charged").alias("total_billed"),
        *map(_z_score, signals),
    ]
    entities = union_by_name(
        tables.table(table)
        .select(key, concat_ws(" ", "first_name", "last_name").alias("name"))
        .join(bills_with_baselines.groupBy(key).agg(*aggregations), key)
        .withColumnRenamed(key, "subject_id")
        .withColumn("subject", lit(entity_type))
        for entity_type, (table, key) in _ENTITY_TABLES.items()
    )

    clipped_z_scores = {name: greatest(f"{name}_z", lit(0.0)) for name in signals}
    top_signal = greatest(
        *(
            struct(z.alias("z"), lit(name).alias("name"))
            for name, z in clipped_z_scores.items()
        )
    )
    score_columns = {
        "score": F.round(sqrt(sum(z * z for z in clipped_z_scores.values())), 3),
        "main_reason": when(top_signal["z"] > 0, top_signal["name"]),
    }
    ranked = with_rank(
        entities.withColumns(score_columns), ["subject"], "score", row_id="subject_id"
    )
    leading_columns = ["subject", "rank", "subject_id", "name", *score_columns]
    return ranked.select(
        *leading_columns,
        *(name for name in ranked.columns if name not in leading_columns),
    )


def _build_signal_expressions() -> dict[str, Column]:
    """Build the per-bill audit signals. Higher values are more suspicious; null means unknown."""
    charge = when(has_valid_charge(), col("amount_charged").cast("double"))
    return {
        "high_charges": ln(charge),
        "even_amounts": charge % _ROUND_AMOUNT_MULTIPLE == 0,
        "defective_charges": charge.isNull(),
        "denials": col("payment_status") == "denied",
        "overpayments": when(charge.isNotNull(), bill_balance() < 0),
        "visits_not_held": col("visit_status").isin("cancelled", "no_show"),
        "other_patients_visits": col("visit_patient_id") != col("patient_id"),
    }


def _compute_bill_signals(source: Source, signals: dict[str, Column]) -> DataFrame:
    billing = source.table("billing")
    visit_columns = (
        "doctor_id",
        "visit_status",
        "visit_patient_id",
        *_VISIT_GROUP_KEYS,
    )
    return with_insurance(
        with_visit(billing, source, *visit_columns), source, keys_from=billing
    ).select(
        "bill_id",
        "patient_id",
        "doctor_id",
        "amount_charged",
        struct(*_CLAIM_GROUP_KEYS).alias("peers"),
        *(signal.cast("double").alias(name) for name, signal in signals.items()),
    )


def _compute_baselines(bills: DataFrame, signals: dict[str, Column]) -> DataFrame:
    """Compute each signal's peer group mean and variance, returning one row per claim group."""
    moments = bills.groupBy("peers").agg(
        *(
            expr(
                f"struct(count({x}) AS n, sum({x}) AS sum, sum({x} * {x}) AS squares) AS {x}"
            )
            for x in signals
        )
    )
    baselines = {}
    for name in signals:
        peer_window = Window.partitionBy(
            *(
                f"peers.{key}"
                for key in _GROUP_KEYS_BY_SIGNAL.get(name, _VISIT_GROUP_KEYS)
            )
        )
        mean, mean_square = (
            try_divide(
                F.sum(f"{name}.{field}").over(peer_window),
                F.sum(f"{name}.n").over(peer_window),
            )
            for field in ("sum", "squares")
        )
        baselines |= {
            f"mean_{name}": mean,
            f"variance_{name}": mean_square - mean * mean,
        }
    return moments.withColumns(baselines).select("peers", *baselines)


def _z_score(signal: str) -> Column:
    residual_sum = F.sum(col(signal) - col(f"mean_{signal}"))
    variance = F.sum(when(isnotnull(signal), col(f"variance_{signal}")))
    score = zeroifnull(residual_sum / sqrt(variance + _PRIOR_VARIANCE))
    return F.round(score, 3).alias(f"{signal}_z")
