"""Profiles of the source tables: missing values, suspect amounts and variant spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardledger.functions.money import MONEY_COLUMNS
from wardledger.operators.profiling import (
    profile_amount_defects,
    category_values,
    profile_missing_values,
)
from wardledger.operators.stacking import union_by_name
from wardledger.sources.tables import Location, open_source, read_table

CATEGORY_COLUMNS = {
    "patients": ("gender", "city", "insurance_type", "blood_group"),
    "billing": ("payment_status", "payment_method"),
}


def profile_shape(
    spark: SparkSession,
    source: Location,
    *,
    tables: Sequence[str] = (
        "patients",
        "billing",
        "appointments",
        "doctors",
        "departments",
    ),
) -> DataFrame:
    """Return the row and column counts of each table."""
    reader = open_source(spark, source)
    table_dfs = {name: reader.table(name, all_columns=True) for name in tables}
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("num_rows"),
            lit(len(df.columns)).alias("num_cols"),
        )
        for name, df in table_dfs.items()
    )


def profile_nulls(
    spark: SparkSession,
    source: Location,
    *,
    tables: Sequence[str] = ("patients", "billing", "appointments"),
) -> DataFrame:
    """Return each table's shape, and the null count and rate of each column that has nulls.

    Only null and NaN count as missing. Empty strings, the string "None" and placeholders do not.
    """
    reader = open_source(spark, source)
    return union_by_name(
        profile_missing_values(reader.table(name, all_columns=True)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def profile_negatives_sentinels(
    spark: SparkSession, source: Location, *, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Profile negative and placeholder billing amounts and their effect on each column's total."""
    return profile_amount_defects(
        read_table(spark, source, "billing", all_columns=True), columns
    )


def profile_categories(spark: SparkSession, source: Location) -> DataFrame:
    """Return each categorical value with its frequency and number of spelling variants.

    Two values are variants if they differ only in leading or trailing spaces and ASCII case.
    """
    reader = open_source(spark, source)
    return union_by_name(
        category_values(reader.table(name), columns)
        for name, columns in CATEGORY_COLUMNS.items()
    )
