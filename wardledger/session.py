"""SparkSession setup for the CLI. Jobs use whichever session the caller passes in."""

from __future__ import annotations

from pyspark.sql import SparkSession


def start_session() -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("wardledger")
    # Disable the Spark UI because query plans and SQL text can identify patients.
    return builder.config("spark.ui.enabled", "false").getOrCreate()
