"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.support import tuples
from wardledger.plans.reports import estimates
from wardledger.sources.tables import read_table, read_tables


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, sample_data):
    if request.param == "large":
        return str(sample_data / "sf0.1")
    return request.getfixturevalue(request.param)


def test_approx_distinct_patients_per_period(spark, folder, tmp_path):
    patients_by_period = defaultdict(list)
    bills = read_table(spark, folder, "billing").selectExpr(
        "string(bill_date)", "patient_id"
    )
    for bill_date, patient_id in tuples(bills.dropna()):
        for period in (bill_date[:7], bill_date[:4], "all"):
            patients_by_period[period].append(patient_id)

    actual = tuples(
        estimates.approx_billed_patients(spark, folder, output=str(tmp_path))
    )
    assert sorted(period for period, *_ in actual) == sorted(patients_by_period)
    for period, num_bills, estimate in actual:
        exact = len(set(patients_by_period[period]))
        assert (
            num_bills == len(patients_by_period[period])
            and abs(estimate - exact) <= 0.05 * exact + 2
        )

    monthly_summaries = estimates.get_month_summaries_table(spark, str(tmp_path)).read()
    merged = tuples(
        estimates.combine_months(monthly_summaries, lit("all")).select(
            "period", "num_bills"
        )
    )
    assert merged == [row[:2] for row in actual if row[0] == "all"]


def test_approx_charge_quantiles(spark, folder):
    patients, billing = read_tables(spark, folder, "patients", "billing")
    joined = billing.join(patients, "patient_id").dropna(subset="amount_charged")
    charges_by_insurance = defaultdict(list)
    for insurance, charge in tuples(joined.select("insurance_type", "amount_charged")):
        charges_by_insurance[insurance].append(charge)

    actual = tuples(estimates.approx_charge_quantiles(spark, folder))
    assert len(actual) == len(charges_by_insurance)
    for insurance, count, *quantiles in actual:
        charges = sorted(charges_by_insurance[insurance])
        tolerance = 0.001 * count + 1
        assert count == len(charges) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(charges, value) + 1
            max_rank = bisect_right(charges, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_frequent_accounts(spark, billing):
    counts = Counter(
        patient_id for (patient_id,) in tuples(billing.select("patient_id").dropna())
    )
    total_bills = counts.total()
    actual = tuples(estimates.approx_frequent_patients(spark, {"billing": billing}))
    actual_ids = {patient_id for patient_id, *_ in actual}
    assert len(actual_ids) == len(actual)
    assert actual_ids >= {
        patient_id
        for patient_id, count in counts.items()
        if count > 0.002 * total_bills
    }
    for patient_id, estimate, reported_total in actual:
        assert (
            reported_total == total_bills and counts[patient_id] >= 0.001 * total_bills
        )
        assert abs(estimate - counts[patient_id]) <= 0.001 * total_bills


def test_approx_frequent_patients(spark, folder):
    assert_frequent_accounts(spark, read_table(spark, folder, "billing"))


def test_approx_frequent_patients_with_more_keys_than_counters_and_many_partitions(
    spark,
):
    patient_id_expr = (
        "CASE WHEN id % 2 = 0 THEN id WHEN id % 4 = 1 THEN id % 480 ELSE id % 1040 END"
    )
    billing = spark.range(300_000, numPartitions=600).selectExpr(
        f"{patient_id_expr} AS patient_id"
    )
    assert_frequent_accounts(spark, billing)
