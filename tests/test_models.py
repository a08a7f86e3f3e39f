"""Tests for the models: holdout performance, edge-case and empty tables, and data leakage."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    SMALL_PARTITIONS_CONF,
    assert_scalable_plan,
    settings,
    tuples,
    unordered,
    write_tables,
)
from wardledger.models import risks
from wardledger.models.anomalies import unusual_billing_review
from wardledger.models.charges import missing_charge_model
from wardledger.models.evaluation import open_metrics_table
from wardledger.models.forecast import (
    billing_forecast,
    count_monthly_bills,
    compute_trend_weights,
)
from wardledger.models.scorecard import Scorecard, fit_scorecard
from wardledger.models.segments import patient_segments
from wardledger.schemas import TABLE_SCHEMAS
from wardledger.settings import OPENING_DATE
from wardledger.sources.tables import open_source, read_table

TRAINING_CUTOFF = date(2025, 1, 1)


def override_source_columns(spark, folder, table, condition, **values):
    """Return the source tables, overriding columns of `table` in rows that match `condition`."""
    tables = {name: read_table(spark, folder, name) for name in TABLE_SCHEMAS}
    overrides = {
        name: expr(f"if({condition}, {value}, {name})")
        for name, value in values.items()
    }
    return tables | {table: tables[table].withColumns(overrides).repartition(3)}


@pytest.mark.parametrize(
    ("job", "model", "least_auc", "table", "day", "hidden"),
    [
        (
            risks.denial_risk_model,
            risks.DENIAL_MODEL,
            0.68,
            "billing",
            "bill_date",
            ["payment_status", "payment_method", "insurance_paid", "patient_paid"],
        ),
        (
            risks.no_show_model,
            risks.NO_SHOW_MODEL,
            0.70,
            "appointments",
            "scheduled_at",
            ["visit_status"],
        ),
    ],
)
def test_risk_models_are_discriminative_calibrated_persisted_and_leakage_free(
    spark, medium, tmp_path, job, model, least_auc, table, day, hidden
):
    scored = job(spark, medium, output=str(tmp_path))
    is_holdout = f"date({day}) >= DATE '{TRAINING_CUTOFF}'"
    assert scored.count() == read_table(spark, medium, table).where(is_holdout).count()

    labeled = scored.dropna().toArrow().to_pandas()
    labels = labeled[model.outcome].to_numpy()
    scores = labeled[model.risk].to_numpy()
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc >= least_auc and abs(scores.mean() - labels.mean()) <= 0.05
    (metrics,) = open_metrics_table(spark, str(tmp_path)).read().collect()
    assert metrics.num_rows == len(labeled) and metrics.auc == pytest.approx(
        auc, abs=0.001
    )

    rescored = model.score(open_source(spark, medium), TRAINING_CUTOFF, str(tmp_path))
    assert unordered(rescored) == unordered(scored)
    masked_result = job(
        spark,
        override_source_columns(
            spark, medium, table, is_holdout, **dict.fromkeys(hidden, "NULL")
        ),
    )
    assert unordered(masked_result.drop(model.outcome)) == unordered(
        scored.drop(model.outcome)
    )


def test_no_show_model_is_stable_on_larger_dataset(spark, sample_data, tmp_path):
    risks.no_show_model(spark, str(sample_data / "sf0.1"), output=str(tmp_path))
    (metrics,) = open_metrics_table(spark, str(tmp_path)).read().collect()
    assert (
        metrics.auc >= 0.70 and abs(metrics.mean_risk - metrics.observed_rate) <= 0.05
    )


def max_absolute_error(scorecard, df, label):
    scored = scorecard.scored(df, "guess", row_id="size")
    return scored.agg(F.max(F.abs(col("guess") - label))).first()[0]


def test_scorecard_recovers_known_weights(spark):
    df = spark.range(20_000).selectExpr(
        "id % 7 AS size", "array('a', 'b', NULL)[id % 3] AS kind"
    )
    label = expr(
        "2 + 0.5 * size + CASE kind WHEN 'a' THEN 1 WHEN 'b' THEN -3 ELSE 0 END"
    )
    scorecard = fit_scorecard(
        df, label, "gaussian", numbers=["size"], categories=["kind"]
    )
    assert max_absolute_error(scorecard, df, label) < 0.01


def test_scorecard_fits_every_level_of_high_cardinality_feature(
    spark, tmp_path, as_if_large
):
    df = spark.range(30_000).selectExpr(
        "id", "id % 7 AS size", "if(id % 3 = 0, 0, id DIV 3 % 1000) AS kind"
    )
    label = expr("0.5 * size + kind * 37 % 11")
    scorecard = fit_scorecard(
        df, label, "gaussian", numbers=["size"], categories=["kind"]
    )
    scorecard.save(spark, str(tmp_path))
    loaded = Scorecard.load(spark, str(tmp_path))
    assert (
        loaded.levels.count() == 1_000 and max_absolute_error(loaded, df, label) < 0.1
    )


def test_all_negative_labels_give_small_nonzero_risk(spark):
    df = spark.range(98).selectExpr("id AS size", "'a' AS kind")
    scorecard = fit_scorecard(
        df, lit(False), "binomial", numbers=["size"], categories=["kind"]
    )
    risk = scorecard.scored(df, "risk", row_id="size").first().risk
    assert risk == pytest.approx(0.01, rel=1e-4)


def test_charge_model_beats_median_baseline_without_target_leakage(spark, medium):
    estimates = missing_charge_model(spark, medium)
    billing = read_table(spark, medium, "billing")
    is_valid_charge = "amount_charged > 0 AND amount_charged <> 99999.99"
    is_holdout = f"{is_valid_charge} AND bill_date >= DATE '{TRAINING_CUTOFF}'"
    assert dict(estimates.groupBy("kind").count().collect()) == {
        "holdout": billing.where(is_holdout).count(),
        "missing": billing.where("nullif(amount_charged, 99999.99) IS NULL").count(),
    }
    training_bills = billing.where(
        f"{is_valid_charge} AND bill_date < DATE '{TRAINING_CUTOFF}'"
    )
    (median,) = training_bills.agg(F.median("amount_charged")).first()
    model_error, baseline_error = (
        estimates.where("kind = 'holdout'")
        .selectExpr(
            *(
                f"avg(abs(ln({prediction} / amount_charged)))"
                for prediction in ("estimated_charge", median)
            )
        )
        .first()
    )
    assert model_error <= 0.65 * baseline_error
    masked_result = missing_charge_model(
        spark,
        override_source_columns(spark, medium, "billing", is_holdout, amount_charged=1),
    )
    assert unordered(masked_result.drop("amount_charged")) == unordered(
        estimates.drop("amount_charged")
    )


def test_segments_form_compact_clusters(spark, medium):
    patients = patient_segments(spark, medium).toArrow().to_pandas()
    features = np.c_[
        np.log(patients.num_bills),
        np.log(patients.mean_charge),
        patients.days_since_last,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(patients.segment) == set(range(5))
    centroids = np.array(
        [features[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[patients.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == patients.segment).mean() >= 0.95


def test_segments_are_independent_of_partitioning(spark, small):
    segments = unordered(patient_segments(spark, small))
    with settings(spark, SMALL_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert unordered(patient_segments(spark, small)) == segments


def test_patients_with_identical_features_share_a_segment(spark, tmp_path):
    valid_rows = [(patient_id, "0.10", "2025-06-20") for patient_id in (1, 2, 3)]
    invalid_rows = [
        (1, "99999.99", "2025-06-21"),
        (2, "5", "2022-12-31"),
        (3, "0", None),
        (9, "5", "2025-01-01"),
    ]
    bills = [
        {
            "bill_id": bill_id,
            "patient_id": patient_id,
            "amount_charged": charge,
            "bill_date": bill_date,
        }
        for bill_id, (patient_id, charge, bill_date) in enumerate(
            valid_rows + invalid_rows
        )
    ]
    folder = write_tables(
        tmp_path, patients=[{"patient_id": n} for n in range(5)], billing=bills
    )
    assert unordered(patient_segments(spark, folder)) == [
        (n, 1, 0.1, 10, 0) for n in (1, 2, 3)
    ]


def test_trend_weights_extrapolate_linear_trend():
    weights = compute_trend_weights(27, 29)
    extrapolated = sum(weight * (5 + 2 * month) for month, weight in enumerate(weights))
    assert extrapolated == pytest.approx(63)


def test_forecast_beats_mean_baseline_and_ignores_future_bills(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    forecast = billing_forecast(spark, folder)
    training_counts = count_monthly_bills(
        open_source(spark, folder), OPENING_DATE, date(2025, 3, 31)
    )
    means = dict(
        training_counts.groupBy("department_id").agg(F.sum("bills") / 27).collect()
    )
    rows = tuples(forecast)
    assert len(rows) == 3 * read_table(spark, folder, "departments").count()
    assert {month for _, month, _, _ in rows} == {
        date(2025, month, 1) for month in (4, 5, 6)
    }
    assert all(
        prediction == 0
        for department, _, _, prediction in rows
        if department not in means
    )
    error = sum(abs(prediction - actual) for _, _, actual, prediction in rows)
    assert error <= 0.75 * sum(abs(means.get(row[0], 0) - row[2]) for row in rows)

    masked_source = override_source_columns(
        spark, folder, "billing", "bill_date > DATE '2025-03-31'", bill_date="NULL"
    )
    masked_result = billing_forecast(spark, masked_source)
    assert unordered(masked_result.drop("actual_bills")) == unordered(
        forecast.drop("actual_bills")
    )


def test_overcharging_doctor_outranks_high_cost_department(spark, tmp_path):
    rng, visit_ids = random.Random(8), range(1_200)

    def generate_charge(doctor_id: int) -> Decimal:
        factor = 2 if doctor_id == 5 else 10 if doctor_id >= 20 else 1
        return Decimal(round(rng.lognormvariate(9, 0.3) * factor)) / 100

    folder = write_tables(
        tmp_path,
        patients=[{"patient_id": n} for n in range(97)],
        doctors=[{"doctor_id": n, "department_id": n // 20} for n in range(30)],
        appointments=[
            {"appointment_id": n, "doctor_id": n % 30, "patient_id": n % 97}
            for n in visit_ids
        ],
        billing=[
            {
                "bill_id": n,
                "appointment_id": n,
                "patient_id": n % 97,
                "amount_charged": generate_charge(n % 30),
                "payment_status": "denied" if n % 97 == 13 else "paid",
            }
            for n in visit_ids
        ],
    )
    top_ranked = unusual_billing_review(spark, folder).where("rank = 1")
    assert unordered(top_ranked.select("subject", "subject_id", "main_reason")) == [
        ("doctor", 5, "high_charges"),
        ("patient", 13, "denials"),
    ]


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (risks.denial_risk_model, "denial_risk", 0, 1),
        (risks.no_show_model, "no_show_risk", 0, 1),
        (missing_charge_model, "estimated_charge", 1e-9, 1e18),
        (patient_segments, "segment", 0, 4),
        (billing_forecast, "forecast_bills", 0, 1e9),
        (unusual_billing_review, "score", 0, 1e9),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward, empty, as_if_large, job, column, low, high
):
    result = job(spark, awkward)
    assert_scalable_plan(result)
    values = [value for (value,) in tuples(result.select(column))]
    assert values and all(
        math.isfinite(value) and low <= value <= high for value in values
    )
    assert job(spark, empty).isEmpty()
