"""Pack many small records into a few binary rows for shuffling.

Spark's per-row overhead outweighs a record of about a dozen bytes, so each task batches its records
by destination shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wardledger.llm.arrays import concat_text_bytes, find_run_boundaries
from wardledger.llm.corpus import compute_num_tasks

PACKED_SCHEMA = "shard INT, records BINARY"

_ROW_BYTES = 8192


def pack_records(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack a record array into ``PACKED_SCHEMA`` rows, preserving order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    record_size = records.itemsize
    offsets = np.union1d(
        find_run_boundaries(shards),
        np.arange(0, len(shards), _ROW_BYTES // record_size),
    )
    buffers = [
        (offsets * record_size).astype(np.int32),
        records.view(f"V{record_size}").take(order).view(np.uint8),
    ]
    rows = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {"shard": shards[offsets[:-1]].astype(np.int32), "records": rows}
    )


def group_by_shard(df: DataFrame, shards: int) -> GroupedData:
    """Group by ``shard``, assigning shards to tasks round-robin to avoid hash partitioning skew."""
    return df.repartitionById(compute_num_tasks(df, shards), "shard").groupBy("shard")


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into a record array."""
    buffers = [
        concat_text_bytes(chunk)[0] for chunk in table["records"].chunks if len(chunk)
    ]
    return np.frombuffer(b"".join(buffers), dtype)


def build_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a record array from the given fields. Omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
