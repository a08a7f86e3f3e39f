"""Entity resolution for duplicate patient registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    nullif,
    struct,
    trim,
    when,
)

from wardledger.functions.dates import birth_date_or_null
from wardledger.functions.money import total
from wardledger.functions.text import normalize_email, normalize_text, normalize_phone
from wardledger.operators.graphs import connected_components
from wardledger.operators.joins import lookup_join, prefilter_by_keys
from wardledger.operators.similarity import find_similar_pairs
from wardledger.plans.totals import aggregate_bills_by_patient
from wardledger.sources.tables import Location, read_table, read_tables


def build_contact_edges(patients: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` connecting patients with the same birth date and email or phone.

    Each patient links only to the smallest matching id, so a widely shared phone produces one edge
    per patient rather than one per pair. Emails contain an @ and phones only digits, so the two
    never collide.
    """
    contacts = patients.select(
        col("patient_id").alias("a"),
        birth_date_or_null().alias("born"),
        explode(array(normalize_email("email"), normalize_phone("phone"))).alias(
            "contact"
        ),
    ).dropna()
    shared_contacts = (
        contacts.groupBy("born", "contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup_join(
        contacts, shared_contacts, ["born", "contact"], row_id="a", how="inner"
    ).select("a", "b")


def group_linked_patients(patients: DataFrame) -> DataFrame:
    """Map each linked ``patient_id`` to a ``group_id``, the smallest id in its component."""
    return connected_components(build_contact_edges(patients)).toDF(
        "patient_id", "group_id"
    )


def duplicate_patient_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group transitively linked registrations and report each group's size and total billed.

    Two registrations are linked if they share a known birth date and an email or phone, ignoring
    case, formatting and placeholders. Returns one row per patient in a group of two or more.
    """
    patients, billing = read_tables(spark, source, "patients", "billing")
    members = group_linked_patients(patients)
    patient_totals = aggregate_bills_by_patient(
        prefilter_by_keys(billing, members, "patient_id")
    )
    group_totals = (
        members.join(patient_totals, "patient_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            total("lifetime_billed").alias("group_billed"),
        )
    )
    joined_df = lookup_join(members, group_totals, "group_id", row_id="patient_id")
    return joined_df.select("patient_id", "group_id", "group_size", "group_billed")


def merged_patient_records(spark: SparkSession, source: Location) -> DataFrame:
    """Propose one merged record for each group of duplicate registrations.

    The record takes the group's smallest id and earliest dates. Every other attribute comes from
    the latest registration that has a valid value for it.
    """
    patients = read_table(spark, source, "patients")
    text_cols = (
        "first_name",
        "last_name",
        "gender",
        "city",
        "insurance_type",
        "blood_group",
    )
    validity_checks = {name: trim(name) != "" for name in text_cols}
    validity_checks |= {
        "email": normalize_email("email").isNotNull(),
        "phone": normalize_phone("phone").isNotNull(),
    }
    recency_key = struct("registered_at", "patient_id")
    return (
        patients.join(group_linked_patients(patients), "patient_id")
        .groupBy("group_id")
        .agg(
            count("*").alias("num_registrations"),
            F.min("registered_at").alias("registered_at"),
            F.min("date_of_birth").alias("date_of_birth"),
            *(
                max_by(name, when(validity_checks[name], recency_key)).alias(name)
                for name in validity_checks
            ),
        )
        .withColumnRenamed("group_id", "patient_id")
    )


def fuzzy_patient_matching(
    spark: SparkSession, source: Location, *, max_edits: int = 2
) -> DataFrame:
    """Return all patient pairs with the same birth date and first name, and a similar last name.

    Names are trimmed and compared ignoring ASCII case, and ``edits`` is the Levenshtein distance.
    Missing names and unknown birth dates never match. The pairs are intended for manual review, so
    they are not grouped transitively.
    """
    normalized_df = read_table(spark, source, "patients").select(
        "patient_id",
        birth_date_or_null().alias("date_of_birth"),
        *(
            nullif(normalize_text(name), lit("")).alias(name)
            for name in ("first_name", "last_name")
        ),
    )
    pairs = find_similar_pairs(
        normalized_df,
        ["date_of_birth", "first_name"],
        "last_name",
        row_id="patient_id",
        max_edits=max_edits,
    )
    return pairs.selectExpr(
        "id_a AS patient_id_a", "id_b AS patient_id_b", "date_of_birth", "edits"
    )
