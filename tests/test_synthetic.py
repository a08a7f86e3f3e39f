"""Generated rows and test copies have defects at the configured rates under any partitioning."""

from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import count_if, expr

from tests.support import assert_near_count, tuples, unordered
from wardledger.schemas import FLAT_EXTRACT_SCHEMA
from wardledger.sources.tables import read_table
from wardledger.synthetic import copies
from wardledger.synthetic.generator import (
    VALUE_POOLS,
    generate_flat_rows,
    generate_raw_extract,
)

NUM_ROWS = 100_000


def count_matching_rows(df, *conditions: str) -> tuple[int, ...]:
    return tuple(
        df.agg(*(count_if(expr(condition)) for condition in conditions)).first()
    )


def assert_all_rows_satisfy(df, *conditions: str):
    violations = count_matching_rows(
        df, *(f"({condition}) IS FALSE" for condition in conditions)
    )
    assert dict(zip(conditions, violations, strict=True)) == dict.fromkeys(
        conditions, 0
    )


@pytest.fixture(scope="module")
def generated(spark):
    return generate_flat_rows(spark, NUM_ROWS, run_date=date(2025, 6, 30))


def test_generated_rows_match_flat_schema_and_value_ranges(generated):
    assert generated.schema.simpleString() == FLAT_EXTRACT_SCHEMA.simpleString()
    assert generated.select("patient_id").distinct().count() == NUM_ROWS
    assert_all_rows_satisfy(
        generated,
        f"patient_id BETWEEN 1 AND {NUM_ROWS}",
        "bill_id = 'BILL-' || lpad(patient_id, 6, '0')",
        "email LIKE 'patient' || patient_id || '@%'",
        "phone RLIKE '^[+]1-555-[1-9][0-9]{2}-[1-9][0-9]{3}$'",
        "appointment_id RLIKE '^APT-[1-9][0-9]{4}$'",
        "datediff(extracted_date, date_of_birth) BETWEEN 0 AND 34675",
        "datediff(extracted_date, registered_at) BETWEEN 0 AND 1095",
        "datediff(extracted_date, bill_date) BETWEEN 0 AND 180",
        "abs(amount_charged) BETWEEN 50 AND 5000 OR amount_charged = 99999.99",
        "nullif(amount_charged, 99999.99) IS NOT NULL"
        " OR coalesce(insurance_paid, patient_paid) IS NULL",
        "insurance_paid + patient_paid <=> amount_charged"
        " OR patient_paid - amount_charged BETWEEN 10 AND 100",
    )


def test_generated_defects_match_expected_rates(generated):
    rates = {
        "amount_charged IS NULL": 0.0485,
        "amount_charged < 0": 0.019,
        "amount_charged = 99999.99": 0.0015,
        "insurance_paid IS NULL": 0.145,
        "coalesce(insurance_paid, 0) + patient_paid <> amount_charged": 0.05 * 0.95,
        "email IS NULL": 0.08,
        "phone IS NULL": 0.1,
        "gender IS NULL": 1 / 4,
        "blood_type IS NULL": 1 / 9,
        "city IS NULL": 1 / 11,
        "insurance_type IS NULL": 0.2125,
        "payment_status IS NULL": 0.264,
        "payment_method IS NULL": 1 / 7,
        "bill_date = extracted_date": 1 / 181,
        "bill_date = extracted_date - 180": 1 / 181,
    }
    for count, rate in zip(
        count_matching_rows(generated, *rates), rates.values(), strict=True
    ):
        assert_near_count(count, NUM_ROWS * rate)


def test_generator_is_deterministic_per_seed_and_matches_source_row_count(
    spark, small, empty
):
    rows = tuples(generate_raw_extract(spark, small))
    assert len(rows) == read_table(spark, small, "patients").count()
    assert rows == tuples(generate_raw_extract(spark, small))
    assert rows != tuples(generate_raw_extract(spark, small, seed=43))
    assert generate_raw_extract(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        copies.sample_exact,
        copies.inject_nulls,
        copies.inject_negatives,
        copies.inject_sentinels,
        copies.inject_mismatches,
        copies.generate_payment_split,
        copies.invented_charges,
        copies.invented_identities,
    ],
)
def test_copies_depend_on_seed_but_not_partitioning(spark, awkward, job):
    repartitioned_tables = {
        name: read_table(spark, awkward, name).repartition(5)
        for name in ("patients", "billing")
    }
    rows = unordered(job(spark, awkward))
    assert rows == unordered(job(spark, repartitioned_tables))
    assert rows != unordered(job(spark, awkward, seed=7))


def test_sample_is_unbiased_subset_of_exact_size(spark, medium):
    billing = read_table(spark, medium, "billing")
    sample = copies.sample_exact(spark, medium)
    assert sample.count() == billing.count() * 5 // 100
    assert sample.exceptAll(billing).isEmpty()
    groups = (
        "bill_id < 5000",
        "bill_id % 2 = 0",
        "amount_charged IS NULL",
        "patient_id = 1",
    )
    for num_sampled, group_size in zip(
        count_matching_rows(sample, *groups),
        count_matching_rows(billing, *groups),
        strict=True,
    ):
        assert_near_count(num_sampled, group_size * 0.05)


def test_nulls_are_injected_independently_per_column(spark, sample_data):
    source_dir = str(sample_data / "sf0.1")
    patients = read_table(spark, source_dir, "patients")
    joined_df = patients.alias("old").join(
        copies.inject_nulls(spark, source_dir).alias("new"), "patient_id"
    )
    rates = {"email": 0.08, "phone": 0.1, "insurance_type": 0.1}
    assert_all_rows_satisfy(
        joined_df,
        *(
            f"new.{c} {'=' if c in rates else '<=>'} old.{c}"
            for c in patients.columns[1:]
        ),
    )
    for col_a, col_b in [*combinations(rates, 2), *zip(rates, rates, strict=True)]:
        not_null = f"old.{col_a} IS NOT NULL AND old.{col_b} IS NOT NULL"
        num_rows, num_nulled = count_matching_rows(
            joined_df,
            not_null,
            f"{not_null} AND coalesce(new.{col_a}, new.{col_b}) IS NULL",
        )
        assert_near_count(
            num_nulled,
            num_rows * rates[col_a] * (rates[col_b] if col_b != col_a else 1),
        )


def test_inject_negatives_only_changes_sign(spark, medium):
    df = copies.inject_negatives(spark, medium)
    assert_all_rows_satisfy(
        df,
        "amount_charged <=> original_charge OR amount_charged <=> -abs(original_charge)",
    )
    num_positive, num_changed = count_matching_rows(
        df, "original_charge > 0", "amount_charged <> original_charge"
    )
    assert_near_count(num_changed, num_positive * 0.02)


def test_inject_sentinels_only_replaces_nulls(spark, sample_data):
    df = copies.inject_sentinels(spark, str(sample_data / "sf0.1"))
    is_injected = "original_charge IS NULL AND amount_charged <=> 99999.99"
    assert_all_rows_satisfy(
        df, f"amount_charged <=> original_charge OR ({is_injected})"
    )
    num_null, num_changed = count_matching_rows(
        df, "original_charge IS NULL", is_injected
    )
    assert_near_count(num_changed, num_null * 0.03)


def test_payment_split_has_uniform_insurer_share(spark, awkward):
    df = copies.generate_payment_split(spark, awkward)
    share = "try_divide(insurance_paid, amount_charged)"
    assert_all_rows_satisfy(
        df,
        f"{share} BETWEEN 0 AND 1",
        "nullif(amount_charged, 0) IS NOT NULL OR insurance_paid IS NULL",
        "patient_paid <=> amount_charged - nullif(insurance_paid, 0)",
    )
    filtered_df = df.filter("abs(amount_charged) > 1")
    bin_conditions = (f"floor({share} * 10) = {bin_index}" for bin_index in range(10))
    num_rows, num_null, *bin_counts = count_matching_rows(
        filtered_df, "true", "insurance_paid IS NULL", *bin_conditions
    )
    assert_near_count(num_null, num_rows * 0.1)
    for count in bin_counts:
        assert_near_count(count, num_rows * 0.09)


def test_inject_mismatches_selects_exact_fraction_and_skips_zero_amounts(spark, medium):
    df = copies.inject_mismatches(spark, medium)
    num_rows, num_selected = count_matching_rows(df, "picked IS NOT NULL", "picked")
    assert (num_rows, num_selected) == (df.count(), num_rows * 5 // 100)
    assert_all_rows_satisfy(
        df,
        "CASE WHEN NOT picked OR amount_charged = 0 OR insurance_paid = 0"
        "     THEN patient_paid <=> original_patient_paid"
        "     WHEN amount_charged IS NULL THEN patient_paid IS NULL"
        "     ELSE (patient_paid - amount_charged BETWEEN 10 AND 100) IS TRUE END",
    )


def test_synthetic_values_are_uniformly_distributed(spark, medium):
    charges = copies.invented_charges(spark, medium)
    num_rows, num_in_range, num_in_lowest_bin = count_matching_rows(
        charges, "true", "amount_charged BETWEEN 50 AND 5000", "amount_charged < 545"
    )
    assert num_in_range == num_rows
    assert_near_count(num_in_lowest_bin, num_rows / 10)
    city_counts = dict(
        copies.invented_identities(spark, medium).groupBy("city").count().collect()
    )
    assert set(city_counts) == set(VALUE_POOLS["city"])
    for count in city_counts.values():
        assert_near_count(count, sum(city_counts.values()) / len(city_counts))
