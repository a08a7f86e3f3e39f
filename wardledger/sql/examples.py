"""Example SQL jobs, each demonstrating one way to use the runner.

Given an ``output`` folder, a job appends to the audit table there. With ``fail_soft``, a failed
query returns an empty DataFrame instead of raising.

The last three are smoke tests with deliberate failures. Run them on a new cluster to verify that
errors are isolated and audited.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardledger.functions.money import total
from wardledger.operators.stacking import union_by_name
from wardledger.schemas import BOOLEAN, INT, LONG, TEXT, TOTAL, layout
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Location
from wardledger.sources.workspace import new_output_path
from wardledger.sql.audit import AUDIT_FOLDER, SUCCESS
from wardledger.sql.runner import Params, SqlRunner

BILL_SEARCHES = (
    {"status": "pending", "min_amount": Decimal("500.00"), "since": date(2025, 1, 1)},
    {"status": "denied", "min_amount": Decimal("1000.50"), "since": date(2024, 1, 1)},
    # SQL injection attempt. As a bound parameter, it is just a status that matches no bills.
    {
        "status": "paid' OR 'a'='a",
        "min_amount": Decimal("0.00"),
        "since": date(2023, 1, 1),
    },
)

AUDIT_EXAMPLE_QUERIES = (
    "SELECT * FROM billing",
    "  SELECT patient_id, first_name, last_name, insurance_type, blood_group"
    " FROM patients WHERE email IS NULL",
    "NOT A QUERY",
    "SELECT * FROM billing",
)

_RECENT_BILLS_SQL = "SELECT * FROM {industry}.billing WHERE payment_status = :status AND bill_date >= :since"
ANALYST_SESSION_QUERIES = (
    (_RECENT_BILLS_SQL, {"status": "pending", "since": date(2025, 1, 1)}),
    (_RECENT_BILLS_SQL, {"status": "pending"}),
    ("SELECT no_such_column FROM {industry}.patients", None),
    (
        "SELECT city, SUM(amount_charged) AS amount_charged FROM {industry}.patients"
        " LEFT JOIN {industry}.billing USING (patient_id) GROUP BY city",
        None,
    ),
)

_OUTCOMES_SCHEMA = layout(
    attempt=INT, label=TEXT, succeeded=BOOLEAN, num_rows=LONG, error_text=TEXT
)


def sql_adhoc(
    spark: SparkSession,
    source: Location,
    *,
    text: str | None = None,
    params: Params = None,
    schema: str | None = None,
    output: str | None = None,
    fail_soft: bool = False,
) -> DataFrame:
    """Run ad hoc SQL on the source tables. By default, find patients billed above their peers."""
    runner = _create_runner(spark, source, schema, output, fail_soft)
    return runner.answer(text or runner.load("billed_above_peers.sql"), params)


def sql_named_params(
    spark: SparkSession,
    source: Location,
    *,
    searches: Sequence[Mapping[str, Any]] = BILL_SEARCHES,
    schema: str | None = None,
    output: str | None = None,
    fail_soft: bool = False,
) -> DataFrame:
    """Search bills by status, amount and date for each parameter set, and union the results."""
    runner = _create_runner(spark, source, schema, output, fail_soft)
    query = runner.load("bill_search.sql")
    result_dfs = (
        runner.answer(query, params).select(lit(index).alias("param_set"), "*")
        for index, params in enumerate(searches, start=1)
    )
    return union_by_name(result_dfs, any_columns=True)


def sql_file_job(
    spark: SparkSession,
    source: Location,
    *,
    name: str = "patients_by_bill_count.sql",
    sql_folder: str | os.PathLike | None = None,
) -> DataFrame:
    """Run a SQL file of one or more statements. By default, report patients by bill count."""
    return SqlRunner(spark, source, sql_folder=sql_folder).run_file(name)


def account_totals(
    spark: SparkSession,
    source: Location,
    *,
    schema: str | None = None,
    output: str | None = None,
    fail_soft: bool = False,
) -> DataFrame:
    """Compute patient totals from a schema-agnostic SQL template, tagged with the schema name."""
    runner = _create_runner(spark, source, schema, output, fail_soft)
    return runner.answer(runner.load("account_totals.sql"))


def sql_fail_soft(spark: SparkSession, source: Location) -> DataFrame:
    """Smoke test: continue past each type of query failure and return one row per attempt."""
    runner = SqlRunner(spark, source, fail_soft=True)
    attempts = {
        "good": (runner.run, "SELECT * FROM billing"),
        "bad_syntax": (runner.run, "all the bills, please"),
        "missing_table": (runner.run, "SELECT * FROM no_such_table"),
        "runtime_error": (
            runner.run,
            "SELECT assert_true(count(*) < 0, 'drill') FROM billing",
        ),
        "missing_file": (runner.run_file, "no_such_file.sql"),
        "good_again": (runner.run, "SELECT * FROM patients"),
    }
    outcomes = []
    for attempt, (label, (run, argument)) in enumerate(attempts.items(), start=1):
        row_count = run(argument).count()
        error = runner.history[-1].error
        outcomes.append((attempt, label, error is None, row_count, error))
    return create_literal_df(spark, outcomes, _OUTCOMES_SCHEMA)


def query_audit(
    spark: SparkSession,
    source: Location,
    *,
    queries: Sequence[str] = AUDIT_EXAMPLE_QUERIES,
    output: str | None = None,
) -> DataFrame:
    """Smoke test: run several queries, one of them invalid, and return the stored audit rows."""
    runner = _create_runner(
        spark, source, None, output or new_output_path(spark, "audit"), fail_soft=True
    )
    for query in queries:
        runner.measure(query)
    return _read_audit_trail(runner)


def sql_analyst_session(
    spark: SparkSession,
    source: Location,
    *,
    queries: Sequence[tuple[str, Params]] = ANALYST_SESSION_QUERIES,
    schema: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Smoke test: run and audit an analyst's parameterized queries, tolerating failures.

    Returns the stored audit rows. ``total_charged`` is a control total: the sum of
    ``amount_charged`` in each query's result, or null if the result has none.
    """
    runner = _create_runner(
        spark, source, schema, output or new_output_path(spark, "audit"), fail_soft=True
    )
    totals = []
    for seq, (query, params) in enumerate(queries, start=1):
        result_df = runner.run(query, params)
        if "amount_charged" in result_df.columns:
            totals.append((seq, result_df.agg(total("amount_charged")).first()[0]))
    totals_df = create_literal_df(spark, totals, layout(seq=INT, total_charged=TOTAL))
    audit_df = _read_audit_trail(runner)
    columns = [*audit_df.columns[:4], "total_charged", *audit_df.columns[4:]]
    return audit_df.join(totals_df, "seq", "left").select(columns).orderBy("seq")


def _create_runner(
    spark: SparkSession,
    source: Location,
    schema: str | None,
    output: str | None,
    fail_soft: bool,
) -> SqlRunner:
    audit_folder = output and f"{output}/{AUDIT_FOLDER}"
    return SqlRunner(
        spark, source, schema=schema, audit_folder=audit_folder, fail_soft=fail_soft
    )


def _read_audit_trail(runner: SqlRunner) -> DataFrame:
    return runner.audit.this_run().select(
        "seq",
        "sql_preview",
        col("num_rows").alias("rows"),
        col("num_cols").alias("cols"),
        (col("status") == SUCCESS).alias("succeeded"),
        "status",
        "duration_ms",
    )
