"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.schemas import DATE, MONEY, TABLE_SCHEMAS, TIMESTAMP
from wardledger.specs import load_sql_spec

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_PARSERS_BY_TYPE = {
    DATE: date.fromisoformat,
    TIMESTAMP: datetime.fromisoformat,
    MONEY: Decimal,
}


def write_table(path: Path, table_name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write a source table as Parquet. Omitted columns are null; dates and money may be strings."""
    schema = TABLE_SCHEMAS[table_name]

    def parse_value(column: str, value: Any) -> Any:
        parser = _PARSERS_BY_TYPE.get(schema[column].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(source_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every source table to a directory and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


def records(columns: str, *rows: tuple) -> list[dict[str, Any]]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def unordered(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect and sort rows for order-insensitive comparison.

    Nulls sort first. Floats are excluded from the sort key so rounding error cannot reorder rows.
    """

    def sort_key(row: tuple) -> list:
        return [
            (1, value) if value is not None else (0,)
            for value in row
            if type(value) is not float
        ]

    return sorted(rows if isinstance(rows, list) else tuples(rows), key=sort_key)


def run_spec(job: Callable, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(load_sql_spec(job)).to_arrow_table()


def assert_matches_spec(
    actual_df: DataFrame, job: Callable, source_dir: str, *, in_order: bool = False
):
    """Assert that the columns, types and rows match the output of the job's SQL spec."""
    actual_table = actual_df.toArrow()
    expected_table = run_spec(job, source_dir)
    assert [(column.name, column.type) for column in actual_table.schema] == [
        (column.name, column.type) for column in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    collect_rows = tuples if in_order else unordered
    for row, expected in zip(
        collect_rows(actual_table), collect_rows(expected_table), strict=True
    ):
        if row != expected:
            approx_expected = (
                pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected
            )
            assert row == tuple(approx_expected)


def assert_near_count(actual: int, expected: float):
    """Assert that a random count is within about five standard deviations of its expected value."""
    assert abs(actual - expected) <= 5 * math.sqrt(expected) + 3


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(rows: DataFrame):
    """Assert that the plan has no cross or nested-loop join, Python UDF or unpartitioned window."""
    plan = get_physical_plan(rows)
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
