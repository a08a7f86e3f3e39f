"""Billing aggregations shared across jobs.

Bills are aggregated by patient or visit before any join. Partial aggregation reduces a skewed key,
such as a shared account with a third of all bills, to one row per task before the shuffle, and
joins do not fan out. Spark prunes any aggregates that a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardledger.functions.money import BILL_BALANCE, sum_bill_amounts
from wardledger.schemas import BALANCE
from wardledger.sources.tables import Source


def bill_aggregates() -> list[Column]:
    """Return the aggregate expressions for the patient extract.

    A sum with no non-null inputs is null. The balance is computed per bill and then summed, so a
    bill with a null amount does not contribute. It can therefore differ from total billed minus
    total paid.
    """
    return [
        count("*").alias("num_bills"),
        sum_bill_amounts("amount_charged").alias("lifetime_billed"),
        sum_bill_amounts("patient_paid").alias("paid_by_patient"),
        sum_bill_amounts("insurance_paid").alias("paid_by_insurance"),
        sum_bill_amounts(BILL_BALANCE, BALANCE).alias("outstanding_balance"),
        F.max("bill_date").alias("last_claim_date"),
    ]


def aggregate_bills_by_patient(billing: DataFrame) -> DataFrame:
    """Aggregate bills by patient id, including null. Also supports streaming DataFrames."""
    return billing.groupBy("patient_id").agg(*bill_aggregates())


def get_shared_patient_totals(source: Source) -> DataFrame:
    """Return the source's ``aggregate_bills_by_patient`` result, shared across a run's steps."""
    return source.derived(_compute_patient_totals)


def aggregate_bills_by_visit(billing: DataFrame) -> DataFrame:
    """Aggregate bills by appointment id, including null."""
    return billing.groupBy("appointment_id").agg(
        count("*").alias("num_bills"),
        count_if(col("payment_status") == "denied").alias("num_denied"),
        sum_bill_amounts("amount_charged").alias("total_billed"),
        sum_bill_amounts(BILL_BALANCE, BALANCE).alias("outstanding_balance"),
        F.min("bill_date").alias("first_bill_date"),
    )


def _compute_patient_totals(source: Source) -> DataFrame:
    return aggregate_bills_by_patient(source.table("billing"))
