"""Generalized linear models stored as weight tables that finance can inspect and Spark can join.

Training rows are first aggregated by combination of feature values. Fitting iterates over these
groups, whose number grows very slowly with data size, so the input rows are read only once.

A categorical feature may have any number of levels, each with its own weight. Each pass computes a
table of per-level updates to the current score. A regression on those updates and the numeric
features then fits one coefficient per feature, so its size is independent of the number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    lit,
    try_divide,
    when,
    xxhash64,
)

from wardledger.operators.joins import lookup_join
from wardledger.schemas import DOUBLE, TEXT, layout
from wardledger.sources.literals import create_literal_df
from wardledger.sources.versioned import VersionedTable
from wardledger.sources.workspace import materialize, materialize_with_metrics

Family = Literal["binomial", "gaussian"]

_MISSING_LEVEL = "(missing)"
# A ridge penalty equivalent to this many rows shrinks the weights of rare levels.
_PRIOR_ROWS = {"binomial": 20.0, "gaussian": 2.0}
_PENALTY, _TOLERANCE, _MAX_STEPS = 0.1, 1e-3, 30
# SQL expressions for the label's mean, its variance and the loss, given the linear predictor s.
_LIKELIHOOD_EXPRESSIONS = {
    "binomial": (
        "1 / (1 + exp(-s))",
        "0.5 / (1 + cosh(s))",
        "greatest(s, 0) + log1p(exp(-abs(s))) - _label * s",
    ),
    "gaussian": ("s", "1", "(_label - s) * (_label - s) / 2"),
}
# Floating-point summation order is nondeterministic. Round weights to keep scores reproducible.
_WEIGHT_DECIMALS = 5

_LEVELS_SCHEMA = layout(feature=TEXT, level=TEXT, weight=DOUBLE)
# The intercept has a null feature and slopes have a null level. A row with a null level and weight
# declares a categorical feature.
_MODEL_TERMS_SCHEMA = layout(family=TEXT, feature=TEXT, level=TEXT, weight=DOUBLE)


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. ``levels`` has ``feature``, ``level`` and ``weight``; unseen levels get 0."""

    family: Family
    intercept: float
    slopes: Mapping[str, float]
    categories: Sequence[str]
    levels: DataFrame

    def scored(self, df: DataFrame, output_column: str, *, row_id: str) -> DataFrame:
        """Add a non-null prediction: a probability for binomial models, else the expected label."""
        encoded = _with_level_weights(df, self.levels, self.categories, row_id)
        terms = [
            _numeric_feature(feature) * slope
            for feature, slope in sorted(self.slopes.items())
        ]
        terms += [_weight_column(feature) for feature in sorted(self.categories)]
        prediction = _inverse_link(self.family, sum(terms, lit(self.intercept)))
        return encoded.select(*df.columns, prediction.alias(output_column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``, retaining earlier versions."""
        coefficients = {
            None: self.intercept,
            **self.slopes,
            **dict.fromkeys(self.categories),
        }
        feature_rows = [
            (feature, None, weight) for feature, weight in coefficients.items()
        ]
        terms = (
            create_literal_df(spark, feature_rows, _LEVELS_SCHEMA)
            .coalesce(1)
            .unionByName(self.levels)
        )
        _stored(spark, path).replace(terms.withColumn("family", lit(self.family)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        terms = _stored(spark, path).read()
        feature_rows = terms.filter("level IS NULL").collect()
        if not feature_rows:
            raise FileNotFoundError(f"no model is saved in {path}")
        coefficients = {row.feature: row.weight for row in feature_rows}
        return cls(
            family=feature_rows[0].family,
            intercept=coefficients.pop(None),
            slopes={
                name: weight
                for name, weight in coefficients.items()
                if weight is not None
            },
            categories=[
                name for name, weight in coefficients.items() if weight is None
            ],
            levels=terms.filter("level IS NOT NULL").select(_LEVELS_SCHEMA.names),
        )


def fit_scorecard(
    df: DataFrame,
    label: Column,
    family: Family,
    *,
    numbers: Sequence[str],
    categories: Sequence[str],
    passes: int = 2,
) -> Scorecard:
    """Fit a model to the labelled rows. It is intercept-only if all groups share one mean label.

    Bin numeric features to a few dozen values, since each distinct value creates more groups. Null
    numeric values are treated as 0, and null categorical values form their own level. Additional
    ``passes`` improve the fit for correlated features.
    """
    features = [_numeric_feature(name).alias(name) for name in numbers]
    features += [_categorical_feature(name).alias(name) for name in categories]
    groups, metrics = materialize_with_metrics(
        df.filter(label.isNotNull())
        .groupBy(features)
        .agg(F.count("*").alias("_rows"), avg(label.cast("double")).alias("_label")),
        rows=expr("coalesce(sum(_rows), 0)"),
        label_sum=expr("coalesce(sum(_rows * _label), 0)"),
        varies=expr("min(_label) < max(_label)"),
    )
    intercept = _baseline_score(family, metrics["rows"], metrics["label_sum"])
    slopes, levels = dict.fromkeys(numbers, 0.0), create_literal_df(
        df.sparkSession, [], _LEVELS_SCHEMA
    )
    group_id = xxhash64(*numbers, *categories)
    groups = groups.withColumns({"_cell": group_id, "_score": lit(intercept)})
    for _ in range(passes if metrics["varies"] else 0):
        newton_steps = (
            materialize(_compute_newton_steps(groups, family, categories))
            if categories
            else levels
        )
        inputs = {name: col(name) for name in numbers}
        inputs |= {name: _weight_column(name) for name in categories}
        encoded = materialize(
            _with_level_weights(groups, newton_steps, categories, "_cell")
        )
        intercept_delta, coefficients = _fit_regression(encoded, family, inputs)

        intercept += intercept_delta
        slopes = {name: slope + coefficients[name] for name, slope in slopes.items()}
        step_size = coalesce(
            *(when(col("feature") == name, coefficients[name]) for name in coefficients)
        )
        levels = levels.unionByName(
            newton_steps.withColumn("weight", col("weight") * step_size)
        )
        score = sum(
            (inputs[name] * coefficients[name] for name in inputs),
            col("_score") + intercept_delta,
        )
        groups = encoded.withColumn("_score", score).select(groups.columns)

    weight = F.sum(col("weight").cast(f"decimal(28, {_WEIGHT_DECIMALS})")).cast(
        "double"
    )
    levels = materialize(levels.groupBy("feature", "level").agg(weight.alias("weight")))
    return Scorecard(family, intercept, slopes, categories, levels)


def _compute_newton_steps(
    groups: DataFrame, family: Family, categories: Sequence[str]
) -> DataFrame:
    """Compute the regularized Newton step for each categorical level from its residuals."""
    prediction = _inverse_link(family, col("_score"))
    variance = prediction * (1 - prediction) if family == "binomial" else lit(1.0)
    residual_sum = F.sum(col("_rows") * (col("_label") - prediction))
    row_count = F.sum("_rows")
    hessian = F.sum(col("_rows") * variance) * (1 + _PRIOR_ROWS[family] / row_count)
    return (
        groups.unpivot(
            ["_rows", "_label", "_score"], list(categories), "feature", "level"
        )
        .groupBy("feature", "level")
        .agg(
            F.round(try_divide(residual_sum, hessian), _WEIGHT_DECIMALS).alias("weight")
        )
    )


def _fit_regression(
    groups: DataFrame, family: Family, inputs: Mapping[str, Column]
) -> tuple[float, dict[str, float]]:
    """Fit an intercept and one coefficient per input, using the current scores as an offset.

    Newton's method starts from zero coefficients and halves any step that increases the loss.
    """
    columns = [f"x{i}" for i in range(len(inputs) + 1)]
    design_matrix = groups.withColumns(
        dict(zip(columns, [lit(1.0), *inputs.values()], strict=True))
    )
    mean_sql, variance_sql, loss_sql = _LIKELIHOOD_EXPRESSIONS[family]
    gradient_sql = ", ".join(
        f"sum(_rows * (_label - {mean_sql}) * {x})" for x in columns
    )
    hessian_sql = ", ".join(
        f"sum(_rows * {variance_sql} * {x} * {y})" for x in columns for y in columns
    )
    weights, step, best_loss = np.zeros(len(columns)), np.zeros(len(columns)), math.inf
    for _ in range(_MAX_STEPS):
        candidate = weights + step
        score = expr(
            " + ".join(
                ["_score", *(f"{x} * {w:.17e}" for x, w in zip(columns, candidate))]
            )
        )
        sums = design_matrix.withColumn("s", score).selectExpr(
            f"sum(_rows * ({loss_sql}))",
            f"array({gradient_sql})",
            f"array({hessian_sql})",
        )
        loss, gradient, hessian = map(np.array, sums.first())
        if (loss := loss + _PENALTY * candidate @ candidate / 2) <= best_loss:
            weights, best_loss = candidate, loss
            hessian = hessian.reshape(len(columns), -1) + _PENALTY * np.eye(
                len(columns)
            )
            step = np.linalg.solve(hessian, gradient - _PENALTY * weights)
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
    intercept, *coefficients = (
        round(float(weight), _WEIGHT_DECIMALS) for weight in weights
    )
    return intercept, dict(zip(inputs, coefficients, strict=True))


def _with_level_weights(
    df: DataFrame, levels: DataFrame, categories: Sequence[str], row_id: str
) -> DataFrame:
    """Join each categorical feature's level weight onto the rows, for use by ``_weight_column``."""
    keyed = df.withColumns(
        {f"_level_{name}": _categorical_feature(name) for name in categories}
    )
    encoded = keyed
    for name in categories:
        join_key = f"_level_{name}"
        weights = levels.filter(col("feature") == name).select(
            col("level").alias(join_key), col("weight").alias(f"_weight_{name}")
        )
        encoded = lookup_join(
            encoded, weights, join_key, row_id=row_id, keys_from=keyed
        )
    return encoded


def _weight_column(feature: str) -> Column:
    return _numeric_feature(f"_weight_{feature}")


def _numeric_feature(feature: str) -> Column:
    return coalesce(col(feature).cast("double"), lit(0.0))


def _categorical_feature(feature: str) -> Column:
    return coalesce(col(feature).cast("string"), lit(_MISSING_LEVEL))


def _inverse_link(family: Family, score: Column) -> Column:
    return 1 / (1 + exp(-score)) if family == "binomial" else score


def _baseline_score(family: Family, count: int, label_sum: float) -> float:
    if family == "binomial":
        return round(
            math.log((label_sum + 1) / (count - label_sum + 1)), _WEIGHT_DECIMALS
        )
    return round(label_sum / max(count, 1), _WEIGHT_DECIMALS)


def _stored(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _MODEL_TERMS_SCHEMA)
