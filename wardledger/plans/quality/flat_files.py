"""Ingest and profile the flat CSV files sent by remote sites.

Records are processed independently, so one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from wardledger.functions.csv_fields import (
    is_full_match,
    parse_csv_record,
    unescape_quotes,
)
from wardledger.functions.money import PLACEHOLDER_CHARGE, percent_half_even
from wardledger.schemas import DATE, FLAT_EXTRACT_SCHEMA, LONG, MONEY, TEXT, layout
from wardledger.sources.parquet import read_parquet_or_empty, overwrite_partitions
from wardledger.sources.tables import Location, read_table
from wardledger.sources.workspace import new_output_path

LOADED_RECORD_SCHEMA = StructType(
    [
        *layout(record_id=LONG, file_name=TEXT),
        *FLAT_EXTRACT_SCHEMA,
        *layout(reject_reason=TEXT),
    ]
)

_HEADER_PREFIX = f"{FLAT_EXTRACT_SCHEMA.names[0]},"
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_NEGATIVE_NUMBER_PATTERN = rf"(?=-.*[1-9]){_NUMBER_PATTERN}"

# Required format for each type. A cast alone would also accept ' 7', '1e3' or '2024-1'.
_TYPE_PATTERNS = {
    LONG: "[0-9]{1,18}",
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    MONEY: r"-?[0-9]{1,15}(\.[0-9]+)?",
}

# Ordered from narrowest to widest; a column gets the widest type that any of its values needs.
_INFERRED_TYPES = ["empty", "integer", "float", "text"]


def split_records(records: DataFrame) -> DataFrame:
    """Drop header rows and add a ``fields`` array, which is null for malformed records."""
    csv_text = col("csv_text")
    data_records = records.filter(
        csv_text.isNull() | ~csv_text.startswith(_HEADER_PREFIX)
    )
    return data_records.withColumn(
        "fields", parse_csv_record(csv_text, len(FLAT_EXTRACT_SCHEMA))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns, or a ``reject_reason`` and raw ``csv_text`` if invalid."""
    cast_cols = {
        field.name: _cast_field(field)
        for field in FLAT_EXTRACT_SCHEMA
        if field.dataType != TEXT
    }
    cast_failures = (isnull(name) & (_get_field(name) != "") for name in cast_cols)
    reject_reason = when(isnull("fields"), "layout").when(
        greatest(*cast_failures), "value"
    )
    validated_df = (
        split_records(records)
        .withColumns(cast_cols)
        .withColumn("reject_reason", reject_reason)
    )

    is_valid = isnull("reject_reason")
    unescaped_fields = transform(
        "fields", lambda field: when(field != "", unescape_quotes(field))
    )
    output_cols = {
        name: when(is_valid, col(name)) if name in cast_cols else _get_field(name)
        for name in FLAT_EXTRACT_SCHEMA.names
    }
    return (
        validated_df.withColumn("fields", when(is_valid, unescaped_fields))
        .withColumns({**output_cols, "csv_text": when(~is_valid, col("csv_text"))})
        .select(*LOADED_RECORD_SCHEMA.names, "csv_text")
    )


def load_records(records: DataFrame, table_path: str) -> None:
    """Append records that are not already in the table, keyed by file name and record id.

    The ``outcome=accepted`` partition holds the typed rows, and ``outcome=quarantined`` holds the
    rejected records with their raw text and reason. Each can be read as a separate Parquet table.
    """
    key_cols = ["file_name", "record_id"]
    existing_keys = read_parquet_or_empty(
        records.sparkSession, table_path, LOADED_RECORD_SCHEMA
    ).select(key_cols)
    outcome = when(isnull("reject_reason"), "accepted").otherwise("quarantined")
    parsed_df = parse_records(records.join(existing_keys, key_cols, "anti"))
    output_df = parsed_df.withColumns(
        {"outcome": outcome, "load_id": lit(str(uuid.uuid4()))}
    )
    overwrite_partitions(output_df, table_path, "outcome", "load_id")


def flat_file_ingest(
    spark: SparkSession, source: Location, *, output: str | None = None
) -> DataFrame:
    """Load flat records into a typed table, quarantine invalid ones, and return all records.

    Headers are skipped. The reject reason is ``layout`` unless a record has exactly 21 well-formed
    fields, and ``value`` if an id, date or amount can't be parsed. Amounts are rounded to cents.
    The load is idempotent.
    """
    table_path = f"{output or new_output_path(spark, 'ingest')}/flat-rows"
    load_records(read_table(spark, source, "flat_records"), table_path)
    return read_parquet_or_empty(spark, table_path, LOADED_RECORD_SCHEMA)


def flat_file_report(spark: SparkSession, source: Location) -> DataFrame:
    """Count well-formed and malformed records, empty values and suspect charges per file.

    Fields are checked as strings, so a record with an invalid date still counts. ``pct`` is the
    percentage of the file's well-formed records where a column is empty. Zero counts are omitted.
    """
    charge = _get_field("amount_charged")
    conditions = {
        ("rows", None): isnotnull("fields"),
        ("unreadable", None): isnull("fields"),
        **{
            ("nulls", name): _get_field(name) == ""
            for name in FLAT_EXTRACT_SCHEMA.names
        },
        ("negative", "amount_charged"): is_full_match(charge, _NEGATIVE_NUMBER_PATTERN),
        ("placeholder", "amount_charged"): charge == str(PLACEHOLDER_CHARGE),
    }
    metric, column_name = (
        get(lit(list(names)), "place") for names in zip(*conditions, strict=True)
    )
    pct = percent_half_even(col("total"), col("readable"))
    return (
        split_records(read_table(spark, source, "flat_records"))
        .groupBy("file_name")
        .agg(
            count("fields").alias("readable"),
            array(*map(count_if, conditions.values())).alias("totals"),
        )
        .select("file_name", "readable", posexplode("totals").alias("place", "total"))
        .filter("total > 0")
        .select(
            "file_name",
            metric.alias("metric"),
            column_name.alias("column_name"),
            "total",
            when(metric == "nulls", pct).alias("pct"),
        )
    )


def flat_file_infer_types(spark: SparkSession, source: Location) -> DataFrame:
    """Infer the narrowest type that fits each column in each file, to detect schema drift.

    All well-formed records are scanned, so one non-numeric value widens a numeric column to text.
    Dates are inferred as text.
    """
    value = col("value")
    type_index = (
        when(value == "", _INFERRED_TYPES.index("empty"))
        .when(~is_full_match(value, _NUMBER_PATTERN), _INFERRED_TYPES.index("text"))
        .when(value.contains("."), _INFERRED_TYPES.index("float"))
        .otherwise(_INFERRED_TYPES.index("integer"))
    )
    return (
        split_records(read_table(spark, source, "flat_records"))
        # With a non-outer explode, Spark would add a non-empty filter that re-parses each record.
        .select("file_name", posexplode_outer("fields").alias("place", "value"))
        .filter("place IS NOT NULL")
        .groupBy("file_name", "place")
        .agg(
            get(lit(FLAT_EXTRACT_SCHEMA.names), "place").alias("column_name"),
            count_if(value != "").alias("num_values"),
            get(lit(_INFERRED_TYPES), F.max(type_index)).alias("inferred_type"),
        )
        .drop("place")
    )


def _get_field(name: str) -> Column:
    return get("fields", FLAT_EXTRACT_SCHEMA.names.index(name))


def _cast_field(field: StructField) -> Column:
    """Cast a field to its declared type, returning null if it is empty or invalid."""
    raw_value = _get_field(field.name)
    return when(
        is_full_match(raw_value, _TYPE_PATTERNS[field.dataType]),
        raw_value.try_cast(field.dataType),
    )
