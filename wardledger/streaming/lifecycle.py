"""Helpers to start streaming queries, write micro-batch results and replay tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardledger.schemas import TABLE_SCHEMAS
from wardledger.sources import files
from wardledger.sources.parquet import read_parquet_or_empty
from wardledger.sources.tables import FolderSource, Source, conform_to_schema
from wardledger.sources.versioned import VersionedTable

DEFAULT_BATCHES = 3

_CHECKPOINT_FOLDER = "checkpoint"

# State without a watermark outgrows the heap, so default to the disk-backed RocksDB state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"5 minutes"``), else ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(_STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition has a state store, and the default 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _temporary_conf_defaults(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/{_CHECKPOINT_FOLDER}"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def apply_deltas(
    table: VersionedTable,
    deltas_df: DataFrame,
    version: int,
    *,
    remove_if: Column | None = None,
) -> None:
    """Add the deltas to the previous version's running totals and upsert them as ``version``."""
    key = struct(*table.keys)
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in table.schema
        if field.name not in table.keys
    ]
    with cached(deltas_df.groupBy(*table.keys).agg(*sum_exprs)) as net_deltas_df:
        changed_keys_df = net_deltas_df.select(key.alias("_moved"))
        current_df = table.read(version - 1).join(
            changed_keys_df, key == col("_moved"), "semi"
        )
        updated_df = (
            current_df.unionByName(net_deltas_df).groupBy(*table.keys).agg(*sum_exprs)
        )
        table.upsert(updated_df, version, remove_if=remove_if)


def replay_as_stream(
    source: Source,
    table_name: str,
    folder: str,
    batches: int = DEFAULT_BATCHES,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay selected columns of a stored table as a stream of about ``batches`` micro-batches.

    A Parquet folder is streamed in place and must be append-only. Any other table is staged in the
    job's ``arrivals`` folder, where each run appends the new rows. A job can't switch between the
    two modes, because its checkpoint records the files it has already read.
    """
    spark = source.spark
    staging_path = f"{folder}/arrivals/{table_name}"
    path = source.path_of(table_name) if isinstance(source, FolderSource) else None
    is_staged = files.exists(spark, staging_path)
    if path and not files.get_mtime_and_size(spark, path) and not is_staged:
        stored_df = source.as_stored(table_name)
    elif is_staged or not files.exists(spark, f"{folder}/{_CHECKPOINT_FOLDER}"):
        path = staging_path
        stored_df = _stage_new_rows(
            source.table(table_name), columns, staging_path, batches
        )
    else:
        raise ValueError(
            f"{table_name} was a folder of files when the job in {folder} began"
        )
    files_per_batch = max(1, round(len(stored_df.inputFiles()) / batches))
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(
        stored_df.schema
    )
    return conform_to_schema(
        reader.parquet(path), TABLE_SCHEMAS.get(table_name)
    ).select(*columns)


def _stage_new_rows(
    df: DataFrame, columns: Sequence[str], folder: str, num_files: int
) -> DataFrame:
    """Stage new rows, targeting at least ``num_files`` files, and return all staged rows.

    The first column is the key. If a run is interrupted, the next one appends the remaining rows.
    """
    spark, key = df.sparkSession, df.columns[0]
    projected_df = df.select(*dict.fromkeys([key, *df.select(*columns).columns]))
    new_df = projected_df.join(
        read_parquet_or_empty(spark, folder, projected_df.schema)
        .select(key)
        .distinct(),
        key,
        "anti",
    )
    if (new_count := new_df.count()) or not files.exists(spark, folder):
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(new_count / num_files)
        ).parquet(folder, "append")
    return read_parquet_or_empty(spark, folder, projected_df.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
