"""Tests for visit features: shuffle behavior and values for hot keys, other keys and edge cases."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_spec,
    get_physical_plan,
    records,
    settings,
    tuples,
    write_tables,
)
from wardledger.models.features import visit_feature_table, build_visit_features
from wardledger.sources.tables import read_tables

NUM_ROWS = 30_000
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
VISIT_COLUMNS = "appointment_id patient_id booked_on scheduled_at visit_status"
BILL_COLUMNS = "bill_id patient_id bill_date amount_charged"


def compute_features(spark, folder):
    return build_visit_features(*read_tables(spark, folder, "appointments", "billing"))


def make_edge_case_visits(patient_id):
    """Return synthetic visits near the bounds of the year before 2024-03-01, with nulls and duplicates."""
    return records(
        VISIT_COLUMNS,
        (-1, patient_id, "2024-03-01", "2024-03-09 08:00", "cancelled"),
        (-1, patient_id, "2024-03-01", "2024-03-09 08:00", "cancelled"),
        (None, patient_id, "2024-03-02", "2024-03-01 23:59", "completed"),
        (-2, patient_id, None, "2023-03-02 00:00", "completed"),
        (-3, patient_id, None, "2023-03-01 23:59", "completed"),
        (-4, patient_id, "2024-02-01", "2024-02-29 10:00", "no_show"),
        (-4, patient_id, "2024-02-01", "2024-02-29 10:00", "no_show"),
        (-5, patient_id, "2024-01-01", None, "completed"),
        (-6, patient_id, None, None, "completed"),
        (-7, patient_id, "2031-01-01", "2031-01-02 10:00", None),
    )


def make_edge_case_bills(patient_id):
    return records(
        BILL_COLUMNS,
        (-1, patient_id, "2023-03-01", "9999999999999999.99"),
        (-2, patient_id, "2023-03-02", "10.01"),
        (-2, patient_id, "2023-03-02", "10.01"),
        (None, patient_id, "2023-08-01", "-3.50"),
        (-3, patient_id, "2024-02-29", None),
        (-4, patient_id, "2024-03-01", "500.00"),
        (-5, patient_id, None, "7.00"),
    )


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write skewed tables where patient 0 has a third of the rows; add edge cases for 0, 1 and null."""
    visits, bills = [], []
    for n in range(NUM_ROWS):
        patient_id = n % 1000 if n % 3 else 0
        timestamp = datetime(2022, 1, 1) + timedelta(n % 997)
        status = "completed" if n % 7 else "no_show"
        visits += records(
            VISIT_COLUMNS,
            (n, patient_id, timestamp.date() - timedelta(n % 11), timestamp, status),
        )
        bills += records(
            BILL_COLUMNS, (n, patient_id, timestamp.date(), Decimal(n) / 100)
        )
    for patient_id in (0, 1, None):
        visits += make_edge_case_visits(patient_id)
        bills += make_edge_case_bills(patient_id)
    return write_tables(
        tmp_path_factory.mktemp("busy"), appointments=visits, billing=bills
    )


def test_shuffles_once_by_patient_id(spark, busy):
    with settings(spark, NO_AQE_CONF):
        plan = get_physical_plan(compute_features(spark, busy))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["patient_id"]


def test_hot_key_is_spread_across_partitions(spark, busy):
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        features = compute_features(spark, busy).select(
            spark_partition_id().alias("task"), "*"
        )
        partition_sizes = features.groupBy("task").agg(count("bills_365d"))
        assert max(size for _, size in partition_sizes.collect()) < NUM_ROWS / 5


def test_skewed_input_with_edge_cases_matches_spec(spark, busy, as_if_large):
    assert_matches_spec(visit_feature_table(spark, busy), visit_feature_table, busy)


@pytest.mark.parametrize(
    "visits", [make_edge_case_visits(1) + make_edge_case_visits(None), []]
)
@pytest.mark.parametrize(
    "bills", [make_edge_case_bills(1) + make_edge_case_bills(None), []]
)
def test_edge_case_or_empty_input_without_skew_matches_spec(
    spark, tmp_path, visits, bills
):
    folder = write_tables(tmp_path, appointments=visits, billing=bills)
    assert_matches_spec(visit_feature_table(spark, folder), visit_feature_table, folder)


def test_high_precision_amounts_are_rounded_once(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        appointments=records(VISIT_COLUMNS, (1, 1, date(2024, 3, 1), None, None)),
        billing=records(BILL_COLUMNS, (1, 1, date(2024, 2, 1), None)),
    )
    appointments, billing = read_tables(spark, folder, "appointments", "billing")
    amount = lit(Decimal("1.004999999999999999")).cast("decimal(38,18)")
    actual = build_visit_features(
        appointments, billing.withColumn("amount_charged", amount)
    )
    assert tuples(actual.select("billed_365d")) == [(Decimal("1.00"),)]
