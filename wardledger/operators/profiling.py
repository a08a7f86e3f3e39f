"""Single-scan data profiling for any table."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from wardledger.functions.money import (
    PLACEHOLDER_CHARGE,
    percent_half_even,
    total_or_zero,
)
from wardledger.functions.text import quoted_col, normalize_text
from wardledger.schemas import LONG, TEXT, TOTAL, layout
from wardledger.sources.literals import create_literal_df

_AMOUNT_PROFILE_SCHEMA = layout(
    column_name=TEXT,
    num_values=LONG,
    num_negative=LONG,
    num_sentinel=LONG,
    total=TOTAL,
    total_without_defects=TOTAL,
)


def is_missing(field: StructField) -> Column:
    """Check whether a value is null or NaN. Empty strings and placeholders are not missing."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return value.isNull() | isnan(value)
    return value.isNull()


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return the table's shape and the missing count and percentage of each incomplete column."""
    counts = array(*(count_if(is_missing(field)) for field in df.schema))
    totals = df.agg(count("*").alias("num_rows"), counts.alias("counts"))
    per_column = totals.select(
        "num_rows", posexplode("counts").alias("index", "null_count")
    )
    return per_column.filter("null_count > 0").select(
        get(lit(df.columns), "index").alias("column_name"),
        (col("index") + 1).alias("column_position"),
        "num_rows",
        lit(len(df.columns)).alias("num_cols"),
        "null_count",
        percent_half_even(col("null_count"), col("num_rows")).alias("null_pct"),
    )


def profile_amount_defects(
    df: DataFrame, columns: Sequence[str], placeholder: Decimal = PLACEHOLDER_CHARGE
) -> DataFrame:
    """Count negative and placeholder amounts per column, and sum it with and without them.

    Columns that are not in ``df`` are skipped.
    """

    def profile_column(name: str) -> Column:
        amount = when(~is_missing(df.schema[name]), quoted_col(name))
        is_valid = (amount >= 0) & (amount != placeholder)
        return struct(
            lit(name),
            count(amount),
            count_if(amount < 0),
            count_if(amount == placeholder),
            total_or_zero(amount),
            total_or_zero(when(is_valid, amount)),
        ).cast(_AMOUNT_PROFILE_SCHEMA)

    profiles = [profile_column(name) for name in columns if name in df.columns]
    if not profiles:
        return create_literal_df(df.sparkSession, [], _AMOUNT_PROFILE_SCHEMA)
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each text column's values with their frequency, normalized form and variant count."""
    values = df.unpivot([], list(columns), "column_name", "raw_value")
    value_counts = values.groupBy("column_name", "raw_value").agg(
        count("*").alias("num_rows")
    )
    variant_window = Window.partitionBy("column_name", "folded_value")
    return value_counts.withColumn(
        "folded_value", normalize_text("raw_value")
    ).withColumn("num_spellings", count("*").over(variant_window))
