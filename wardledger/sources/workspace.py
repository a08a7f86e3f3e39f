"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so a job that loses one rereads it instead of
starting over.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardledger.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="wardledger-")
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, used as a job's default output location."""
    return f"{get_shared_folder(spark)}/wardledger/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside a new folder that is deleted when the application exits."""
    folder = new_output_path(spark, "scratch")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, this gives column pruning and accurate size statistics for later joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects aggregate metrics during the next action.

    Call this immediately before the action: a downstream sort would process the rows twice.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """``materialize`` the DataFrame and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving row order and arbitrary column names and types."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
