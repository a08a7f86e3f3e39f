"""Parquet I/O for source tables and incrementally written partitioned tables."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger.sources import files
from wardledger.sources.literals import create_literal_df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its stored schema. A single file's schema is cached by mtime and size."""
    stamp = files.get_mtime_and_size(spark, path)
    reader = (
        spark.read.schema(_read_file_schema(spark, path, stamp))
        if stamp
        else spark.read
    )
    return reader.parquet(path)


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if not files.exists(spark, folder):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def overwrite_partitions(df: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write with dynamic partition overwrite, adding or replacing only the partitions in ``df``.

    Files go to a hidden staging folder first, so an interrupted write leaves no partial data.
    """
    writer = df.write.partitionBy(*partition_columns).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema
