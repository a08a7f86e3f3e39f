"""Tests for data sources, CSV files and the shared workspace."""

import math
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import records, tuples, write_tables
from wardledger.plans.extracts.delivery import extract_save_report
from wardledger.plans.quality.bills import masked_update
from wardledger.plans.quality.profiles import profile_nulls
from wardledger.plans.reports.standard import billing_summary
from wardledger.schemas import BILLING_SCHEMA
from wardledger.sources.tables import open_source, read_table
from wardledger.sources.workspace import materialize, get_shared_folder
from wardledger.sql.examples import sql_adhoc


def test_unknown_schema_does_not_fall_back_to_root(spark, small):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_source(spark, small, "helthcare").table("billing")


def test_rejects_sql_injection_in_schema_name(spark, small):
    # Simulated SQL injection attempt.
    with pytest.raises(ValueError, match="plain SQL name"):
        open_source(spark, small, "x; DROP TABLE billing")


def test_catalog_tables_use_declared_column_names_and_types(spark):
    spark.sql("CREATE DATABASE branch")
    spark.sql(
        "CREATE VIEW branch.billing AS SELECT 1 AS BILL_ID, 1.5D AS amount_charged, 'x' AS Till"
    )
    source = open_source(spark, "catalog:", "branch")
    assert source.table_names() == ["billing"]
    assert source.table("billing", all_columns=True).dtypes == [
        ("bill_id", "bigint"),
        ("amount_charged", "decimal(18,2)"),
        ("Till", "string"),
    ]


def test_parquet_tables_with_schema_drift_are_validated_and_cast(spark, tmp_path):
    columns = "bill_id patient_id amount_charged"
    bills = records(columns, (1, 1, "0.10"), (2, 1, "0.20"))
    folder = write_tables(
        tmp_path, patients=[{"patient_id": 1, "city": "Ash"}], billing=bills
    )
    path = f"{folder}/billing.parquet"
    output = f"{folder}/output"
    drifted = pq.read_table(path).drop_columns("amount_charged")
    drifted = drifted.append_column("city", [[math.nan] * 2])
    pq.write_table(drifted.append_column("AMOUNT_CHARGED", [[0.1, 0.2]]), path)

    profile = profile_nulls(spark, folder, tables=["billing"]).filter(
        "column_name = 'city'"
    )
    assert tuples(profile.select("num_cols", "num_rows")) == [(10, 2)]
    query_result = sql_adhoc(spark, folder, text="SELECT * FROM billing")
    assert query_result.columns == [*BILLING_SCHEMA.names, "city"]
    assert masked_update(spark, folder).columns == [*BILLING_SCHEMA.names, "updated"]
    extract_save_report(spark, folder, output=output, single_file=True)
    saved_csv = Path(output, "raw-data.csv").read_text()
    assert ",Ash,,,2,0.30," in saved_csv

    pq.write_table(drifted.append_column("charge", [[0.1, 0.2]]), path)
    with pytest.raises(AnalysisException, match="amount_charged"):
        extract_save_report(spark, folder, output=output, single_file=True)
    assert Path(output, "raw-data.csv").read_text() == saved_csv


def test_high_precision_amounts_are_rounded_after_summing_and_nan_is_treated_as_null(
    spark,
):
    billing = spark.range(3).selectExpr(
        "1 AS patient_id",
        "0.004 AS amount_charged",
        "if(id = 0, double('NaN'), 1D) AS patient_paid",
        "0 AS insurance_paid",
        "NULL AS bill_date",
    )
    assert tuples(billing_summary(spark, {"billing": billing})) == [
        (1, 3, Decimal("0.01"), 2, 0)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(10))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )
    assert materialized.count() == 10


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
