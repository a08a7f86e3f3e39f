"""Evaluate predicted risks against observed outcomes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, rint

from wardledger.schemas import DOUBLE, LONG, layout
from wardledger.sources.versioned import VersionedTable

RISK_METRICS_SCHEMA = layout(
    num_rows=LONG, observed_rate=DOUBLE, mean_risk=DOUBLE, auc=DOUBLE
)

_RISK_RESOLUTION = 10_000


class RiskMetrics(NamedTuple):
    """Risk model metrics. ``auc`` (area under the ROC curve) is None unless both classes occur."""

    num_rows: int
    observed_rate: float | None
    mean_risk: float | None
    auc: float | None


def compute_risk_metrics(
    predictions: DataFrame, label_column: str, risk_column: str
) -> RiskMetrics:
    """Compute metrics for rows with a non-null label, using a histogram of 10,001 risk bins."""
    bins = (
        predictions.filter(isnotnull(label_column))
        .groupBy(rint(col(risk_column) * _RISK_RESOLUTION))
        .agg(count("*"), count_if(label_column), F.sum(risk_column))
        .collect()
    )
    if not bins:
        return RiskMetrics(0, None, None, None)
    _, counts, positives, risk_sums = np.array(sorted(bins), dtype=float).T
    negatives = counts - positives
    total_pairs = positives.sum() * negatives.sum()
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    return RiskMetrics(
        num_rows=int(counts.sum()),
        observed_rate=float(positives.sum() / counts.sum()),
        mean_risk=float(risk_sums.sum() / counts.sum()),
        auc=float(concordant_pairs / total_pairs) if total_pairs else None,
    )


def open_metrics_table(spark: SparkSession, model_dir: str) -> VersionedTable:
    """Open the model's metrics table, which has one version per training run."""
    return VersionedTable(spark, f"{model_dir}/quality", RISK_METRICS_SCHEMA)
