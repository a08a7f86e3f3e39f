"""The five standard reports that start every run. Values are compared and returned as stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, zeroifnull

from wardledger.plans.totals import get_shared_patient_totals
from wardledger.sources.tables import Location, open_source, read_table

RARE_BLOOD_GROUPS = ("O-", "B-")
COMMERCIAL_INSURANCE = ("Private", "Corporate")


def insurance_types(spark: SparkSession, source: Location) -> DataFrame:
    """Return the distinct insurance types in ascending order, nulls last."""
    types = read_table(spark, source, "patients").select("insurance_type").distinct()
    return types.orderBy(asc_nulls_last("insurance_type"))


def patients_by_blood_group(
    spark: SparkSession, source: Location, *, groups: Sequence[str] = RARE_BLOOD_GROUPS
) -> DataFrame:
    """Return patients with one of the given blood groups, sorted by blood group descending."""
    return (
        read_table(spark, source, "patients")
        .filter(col("blood_group").isin(*groups))
        # Adding patient_id to the sort key lets Spark split a blood group across partitions.
        .orderBy(desc("blood_group"), "patient_id")
        .select("first_name", "last_name", "insurance_type", "blood_group")
    )


def patients_by_insurance(
    spark: SparkSession,
    source: Location,
    *,
    types: Sequence[str] = COMMERCIAL_INSURANCE,
) -> DataFrame:
    """Return patients with one of the given insurance types."""
    patients = read_table(spark, source, "patients")
    matching_patients = patients.filter(col("insurance_type").isin(*types))
    return matching_patients.select("first_name", "insurance_type")


def billing_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Return bill and payment totals per patient id in billing, including unknown and null ids."""
    return (
        get_shared_patient_totals(open_source(spark, source))
        .select(
            "patient_id",
            "num_bills",
            "lifetime_billed",
            "paid_by_patient",
            "paid_by_insurance",
        )
        .orderBy(asc_nulls_last("patient_id"))
    )


def top_billed_patients(
    spark: SparkSession, source: Location, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` patients by total billed.

    Patients without bills have a total of 0. Ties are broken by ascending patient id.
    """
    data_source = open_source(spark, source)
    return (
        data_source.table("patients")
        .join(get_shared_patient_totals(data_source), "patient_id", "left")
        .withColumns(
            {
                "num_bills": zeroifnull("num_bills"),
                "total_billed": zeroifnull("lifetime_billed"),
            }
        )
        .orderBy(desc("total_billed"), "patient_id")
        .select(
            "first_name", "last_name", "insurance_type", "num_bills", "total_billed"
        )
        .limit(count)
    )


STANDARD_REPORTS = (
    insurance_types,
    patients_by_blood_group,
    patients_by_insurance,
    billing_summary,
    top_billed_patients,
)
