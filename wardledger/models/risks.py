"""Risk models for claim denials and appointment no-shows.

Both models are trained on data before a cutoff date and evaluated on data from that date onward.
Their features use only information available before the outcome.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor, lit, log2, rint, sqrt, when

from wardledger.functions.dates import age_in_years, birth_date_or_null, visit_day
from wardledger.functions.money import has_valid_charge
from wardledger.functions.text import normalize_text
from wardledger.functions.visits import is_completed, is_no_show
from wardledger.models.context import with_insurance, with_visit
from wardledger.models.evaluation import (
    RISK_METRICS_SCHEMA,
    compute_risk_metrics,
    open_metrics_table,
)
from wardledger.models.scorecard import Scorecard, fit_scorecard
from wardledger.operators.joins import lookup_join
from wardledger.settings import resolve_training_cutoff
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Location, Source, open_source
from wardledger.sources.workspace import materialize, new_output_path

_LATE_CLAIM_DAYS = 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskModel:
    """A binary classifier. ``examples`` returns the named columns plus ``day`` for the time split."""

    examples: Callable[[Source], DataFrame]
    key: str
    outcome: str
    risk: str
    numbers: Sequence[str]
    categories: Sequence[str]

    def train(self, source: Source, cutoff: date | None, model_dir: str) -> DataFrame:
        """Train on rows before the cutoff, save the model and metrics, and return holdout scores."""
        examples = materialize(self.examples(source))
        cutoff = resolve_training_cutoff(cutoff)
        training_examples = examples.filter(col("day") < lit(cutoff))
        scorecard = fit_scorecard(
            training_examples,
            col(self.outcome),
            "binomial",
            numbers=self.numbers,
            categories=self.categories,
        )
        scorecard.save(source.spark, f"{model_dir}/model")
        scored = self._scored(examples, scorecard, cutoff)
        metrics = compute_risk_metrics(scored, self.outcome, self.risk)
        log.info("Quality of %s from %s on: %s", self.risk, cutoff, metrics)
        metrics_df = create_literal_df(source.spark, [metrics], RISK_METRICS_SCHEMA)
        open_metrics_table(source.spark, model_dir).replace(metrics_df)
        return scored

    def score(self, source: Source, start_date: date, model_dir: str) -> DataFrame:
        """Score rows dated on or after ``start_date`` with the latest model in ``model_dir``."""
        scorecard = Scorecard.load(source.spark, f"{model_dir}/model")
        return self._scored(self.examples(source), scorecard, start_date)

    def _scored(
        self, examples: DataFrame, scorecard: Scorecard, start_date: date
    ) -> DataFrame:
        examples_to_score = examples.filter(col("day") >= lit(start_date))
        scored = scorecard.scored(examples_to_score, self.risk, row_id=self.key)
        return scored.select(self.key, self.outcome, self.risk)


def claim_examples(source: Source) -> DataFrame:
    """Build features for each dated bill. The ``denied`` label is null for undecided claims."""
    billing = source.table("billing").filter("bill_date IS NOT NULL")
    bills = with_visit(billing, source, "visit_type", "scheduled_at", "department_id")
    bills = with_insurance(bills, source, keys_from=billing)
    status = col("payment_status")
    return bills.select(
        "bill_id",
        col("bill_date").alias("day"),
        when(status == "denied", True)
        .when(status.isin("paid", "partial"), False)
        .alias("denied"),
        when(has_valid_charge(), rint(log2("amount_charged"))).alias("log_charge"),
        has_valid_charge().eqNullSafe(True).alias("has_charge"),
        (datediff("bill_date", visit_day()) > _LATE_CLAIM_DAYS).alias("late_claim"),
        "insurance",
        "visit_type",
        "department_id",
    )


def booking_examples(source: Source) -> DataFrame:
    """Build features per scheduled appointment. ``no_show`` is null unless completed or missed."""
    appointments = source.table("appointments").filter("scheduled_at IS NOT NULL")
    patients = source.table("patients").select(
        "patient_id", "date_of_birth", "insurance_type"
    )
    lead_days = datediff(visit_day(), "booked_on")
    age = age_in_years(birth_date_or_null(), visit_day())
    return lookup_join(
        appointments, patients, "patient_id", row_id="appointment_id"
    ).select(
        "appointment_id",
        visit_day().alias("day"),
        when(is_no_show(), True).when(is_completed(), False).alias("no_show"),
        when(lead_days >= 0, rint(sqrt(lead_days))).alias("root_lead_days"),
        (lead_days >= 0).eqNullSafe(True).alias("has_lead"),
        when(age >= 0, floor(age / 10)).alias("age_decade"),
        (age >= 0).eqNullSafe(True).alias("has_age"),
        normalize_text("insurance_type").alias("insurance"),
        "visit_type",
    )


DENIAL_MODEL = RiskModel(
    claim_examples,
    key="bill_id",
    outcome="denied",
    risk="denial_risk",
    numbers=["log_charge"],
    categories=["has_charge", "late_claim", "insurance", "visit_type", "department_id"],
)

NO_SHOW_MODEL = RiskModel(
    booking_examples,
    key="appointment_id",
    outcome="no_show",
    risk="no_show_risk",
    numbers=["root_lead_days", "age_decade"],
    categories=["has_lead", "has_age", "insurance", "visit_type"],
)


def denial_risk_model(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train the denial model and score bills from the cutoff onward to prioritize reviews."""
    return DENIAL_MODEL.train(
        open_source(spark, source), cutoff, output or new_output_path(spark, "denial")
    )


def no_show_model(
    spark: SparkSession,
    source: Location,
    *,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train the no-show model and score appointments from the cutoff onward to target reminders."""
    return NO_SHOW_MODEL.train(
        open_source(spark, source), cutoff, output or new_output_path(spark, "no-show")
    )
