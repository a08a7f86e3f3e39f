"""Tests for JDBC reads, using an embedded Derby database so no server is required."""

import os
import shutil
import subprocess
import sys
import threading
import time
from datetime import date
from pathlib import Path
from textwrap import dedent
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, unordered
from wardledger.plans.extracts.delivery import compute_extract
from wardledger.plans.extracts.patient import patient_billing_extract
from wardledger.settings import Settings
from wardledger.sources.database import (
    Database,
    DatabaseUnreachable,
    MissingJdbcLibrary,
    redact,
    build_partition_predicates,
)
from wardledger.sources.tables import open_source, read_table

JDBC_URL = "jdbc:derby:memory:hospital"


@pytest.fixture(scope="module")
def database(spark, small):
    for table_name in ("patients", "billing"):
        df = read_table(spark, small, table_name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{JDBC_URL};create=true", f"healthcare.{table_name}"
        )
    return Database.from_url(JDBC_URL)


def test_partitions_are_balanced_despite_large_id_gap(spark, small, database):
    jdbc_df = read_table(spark, database, "billing")
    expected_df = read_table(spark, small, "billing")
    assert jdbc_df.schema.simpleString() == expected_df.schema.simpleString()
    assert unordered(jdbc_df) == unordered(expected_df)
    partition_sizes = [
        size for _, size in jdbc_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 6 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("cuts", [[], [-5], [10**12], [90, 3, 3, 40]])
def test_partition_predicates_on_nullable_column_read_each_row_once(
    spark, small, database, cuts
):
    jdbc_df = database.read_table(
        spark, "healthcare.billing", build_partition_predicates("appointment_id", cuts)
    )
    assert unordered(jdbc_df) == unordered(read_table(spark, small, "billing"))


def test_applies_predicate_pushdown_and_column_pruning(spark, database):
    plan = get_physical_plan(
        read_table(spark, database, "billing")
        .filter("patient_id = 3")
        .select("bill_id")
    )
    assert "*EqualTo(PATIENT_ID,3)" in plan and "AMOUNT_CHARGED" not in plan


# Synthetic SQL injection payloads.
SQL_INJECTION_INPUTS = [
    "x' OR 'a'='a",
    "\\' OR 1=1 --",
    ":skip_type {industry} /*",
    "Private ",
]


@pytest.mark.parametrize(
    "url", ["postgresql://db.example/ward", "jdbc:unheard-of:ward"]
)
def test_missing_driver_jar_raises_even_with_fallback_enabled(spark, url):
    with pytest.raises(MissingJdbcLibrary, match="--jars"):
        compute_extract(open_source(spark, url), fallback=True)


def test_loads_driver_jar_supplied_only_at_launch(tmp_path):
    if not shutil.which("javac"):
        pytest.skip("building the jar takes a JDK")
    tests_dir = Path(__file__).parent
    subprocess.run(
        ["javac", "-d", tmp_path, tests_dir / "Relay.java"], check=True, timeout=120
    )
    with ZipFile(tmp_path / "relay.jar", "w") as jar:
        jar.write(tmp_path / "Relay.class", "Relay.class")
        jar.writestr("META-INF/services/java.sql.Driver", "Relay\n")
    script = """
        from pyspark.sql import SparkSession
        from wardledger.sources.database import Database
        settings = {"spark.jars": "relay.jar", "spark.ui.enabled": "false"}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        for properties in ({}, {"driver": "Relay"}):
            database = Database("jdbc:relay:memory:ward;create=true", properties)
            database.check(spark, timeout=120)
            assert "systables" in database.table_names(spark, "sys")
            assert database.read_query(spark, "SELECT 7 AS n FROM sysibm.sysdummy1").first()[0] == 7
    """
    environment = os.environ | {"PYTHONPATH": str(tests_dir.parent)}
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)


# The credentials in the following tests are fake.


def test_converts_postgresql_url_to_jdbc_with_credentials_in_properties():
    url = "postgresql+psycopg2://clerk:p%40ss@db.example:6543/ward?sslmode=require"
    config = Settings.from_environment({"DB_URL": url, "INDUSTRY": "dental"})
    database = Database.from_url(config.database_url)
    assert database.url == "jdbc:postgresql://db.example:6543/ward"
    assert database.properties == {
        "user": "clerk",
        "password": "p@ss",
        "sslmode": "require",
        "driver": "org.postgresql.Driver",
        "loginTimeout": "10",
    }
    assert config.schema == "dental"
    assert "clerk" not in f"{config!r} {database!r}"


def test_credentials_are_masked_in_messages():
    assert redact("at postgresql://a:b@c@host/db.") == "at postgresql://***@host/db."
    assert (
        redact("jdbc:x:d?user=a&Password=b;ssl=1")
        == "jdbc:x:d?user=***&Password=***;ssl=1"
    )


def test_unreachable_database_error_omits_password(spark):
    with pytest.raises(DatabaseUnreachable, match="not found") as exc_info:
        read_table(spark, "jdbc:derby:memory:absent;password=made-up", "billing")
    assert "made-up" not in str(exc_info.value)


def test_connection_check_times_out_on_unresponsive_database(spark, monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(Database, "_connect", lambda *_: release_event.wait())
    start_time = time.monotonic()
    with pytest.raises(DatabaseUnreachable, match="no answer"):
        Database(JDBC_URL).check(spark, timeout=0.2)
    release_event.set()
    assert time.monotonic() - start_time < 5
