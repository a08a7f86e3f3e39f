"""An incremental suffix array index for finding long substring matches between texts.

Each batch gets a suffix array, which is matched against the arrays of earlier batches. Those are
stored LSM-style in levels of 1, 2, 4, ... batches. Two levels of equal size merge into the next,
so both the number of levels and the number of rewrites per suffix are logarithmic.

The arrays are sparse (Grabowski and Raniszewski, "Sampling the suffix array with minimizers"). Each
window of ``min_length`` bytes selects one suffix based only on its content, and only the selected
suffixes are sorted, by their first ``sort_key_length`` bytes. Equal windows select suffixes with
equal sort keys, so no match is missed. All arrays are co-partitioned, with one task per shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when
from pyspark.sql.types import StructType

from wardledger.llm import arrays
from wardledger.llm.corpus import select_texts_with_id, shuffles_released
from wardledger.llm.packing import (
    PACKED_SCHEMA,
    group_by_shard,
    pack_records,
    build_record_array,
    assign_shards,
    unpack_records,
)
from wardledger.operators.stacking import union_by_name
from wardledger.sources import files
from wardledger.sources.parquet import read_parquet_or_empty

# Bytes of text, summed over all batches, whose suffixes fit comfortably in one task.
BYTES_PER_SHARD = 8 << 20

# The suffix at byte offset ``place`` was selected by ``windows`` consecutive windows, the first of
# which starts ``lead`` bytes before it. ``anchor`` is the hash of its sort key. A null anchor marks
# windows that are already confirmed duplicates.
MATCHES_SCHEMA = (
    "anchor BIGINT, doc_id BIGINT, place INT, lead SMALLINT, windows SMALLINT"
)

_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("place", "i4"),
    ("lead", "i2"),
    ("windows", "i2"),
]
_ALONE, _FIRST_OF_SEVERAL, _FOLLOWER, _REPEAT = range(4)
_MAX_RUN_LENGTH = 1 << 14
_ROLE_NEW = 0
_WINDOWS_PER_BATCH = 1 << 15


def sort_key_length(min_length: int) -> int:
    """Return the length of a suffix's sort key in bytes. Shorter keys give sparser arrays."""
    return min(32, max(8, min_length // 3))


class SuffixIndex:
    """A suffix index in a directory accessible to all executors. Reopening the directory resumes it.

    ``shards`` is fixed for the lifetime of the index; allow one per ``BYTES_PER_SHARD`` of expected
    text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, shards: int, min_length: int = 100
    ):
        if not 8 <= min_length <= _MAX_RUN_LENGTH:
            raise ValueError(f"min_length must be from 8 to {_MAX_RUN_LENGTH}")
        self.spark = spark
        self.shards = shards
        self.min_length = min_length
        layout = f"length-{min_length}-shards-{shards}"
        if other_layouts := set(files.list_names(spark, folder, "length-*")) - {layout}:
            raise ValueError(
                f"{folder} holds an index with other settings: {other_layouts.pop()}"
            )
        self.folder = f"{folder}/{layout}"
        self.batches = 0
        while files.is_complete(spark, self._step(self.batches + 1)):
            self.batches += 1
        self._own_levels: set[int] = set()

    def levels(self) -> dict[int, int]:
        """Return each level's size in batches, keyed by the batch that completed it, smallest first."""
        sizes, batch_id = {}, self.batches
        while batch_id:
            sizes[batch_id] = batch_id & -batch_id
            batch_id -= sizes[batch_id]
        return sizes

    def add(self, documents: DataFrame) -> None:
        """Index a batch, record its matches and merge it in. It is committed only once fully written."""
        if files.is_complete(self.spark, self.folder):
            raise ValueError(f"the index in {self.folder} is closed")
        batch_id = self.batches + 1
        levels_to_merge = [
            level
            for level, size in self.levels().items()
            if size < batch_id & -batch_id
        ]
        # A retried task must produce the same chunks, because they determine each suffix's shard.
        texts = select_texts_with_id(documents).sortWithinPartitions("doc_id")
        runs = texts.mapInArrow(
            partial(_build_sorted_runs, min_length=self.min_length, shards=self.shards),
            PACKED_SCHEMA,
        )
        inputs = {
            level: self._read(level, "level", PACKED_SCHEMA) for level in self.levels()
        }
        inputs[_ROLE_NEW] = runs
        combined = union_by_name(
            [df.withColumn("level", lit(level)) for level, df in inputs.items()]
        )
        dtype = _suffix_dtype(self.min_length)
        scanned = group_by_shard(combined, self.shards).applyInArrow(
            lambda shard: _scan_and_merge(shard, dtype, levels_to_merge),
            f"{PACKED_SCHEMA}, {MATCHES_SCHEMA}",
        )
        kind = when(isnull("records"), "match").otherwise("level")
        with shuffles_released(self.spark):
            writer = scanned.withColumn("kind", kind).write.partitionBy("kind")
            writer.parquet(self._step(batch_id), mode="overwrite", compression="zstd")
        self.batches = batch_id
        self._own_levels.add(batch_id)
        self._discard(levels_to_merge)

    def matches(self) -> DataFrame:
        """Return every selected suffix that shares its sort key with another, as ``MATCHES_SCHEMA``.

        A suffix appears again for each later batch that matches it.
        """
        return union_by_name(
            [
                self._read(batch_id, "match", MATCHES_SCHEMA)
                for batch_id in range(self.batches + 1)
            ]
        )

    def close(self) -> None:
        """Delete the levels this instance wrote and reject further batches. Matches are retained."""
        files.mark_complete(self.spark, self.folder)
        self._discard(self.levels())

    def _step(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id}"

    def _read(self, batch_id: int, kind: str, schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        return read_parquet_or_empty(
            self.spark, f"{self._step(batch_id)}/kind={kind}", schema
        )

    def _discard(self, levels: Iterable[int]) -> None:
        for level in self._own_levels.intersection(levels):
            fs, path = files.resolve_hadoop_path(
                self.spark, f"{self._step(level)}/kind=level"
            )
            fs.delete(path, True)
            self._own_levels.remove(level)


def _suffix_dtype(min_length: int) -> np.dtype:
    return np.dtype(
        [("head", f"S{sort_key_length(min_length)}"), *_LOCATION_FIELDS, ("role", "u1")]
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array for each chunk of text and partition it across the shards.

    A suffix whose windows all equal its predecessor's is marked as a duplicate locally. Of the
    remaining suffixes that share a sort key within a chunk, only the first must be partitioned by
    that key. The rest are spread across shards, so a very frequent passage does not cause skew.
    """
    for batch in batches:
        for chunk in arrays.chunks(batch["text"], 4 * arrays.CHUNK_BYTES):
            content, bounds = arrays.concat_text_bytes(batch["text"][chunk])
            if len(content) < min_length:
                continue
            doc_ids = batch["doc_id"][chunk].to_numpy()
            selected, starts = _select_minimizer_suffixes(
                content, bounds, doc_ids, min_length
            )
            order = np.argsort(selected["head"], kind="stable")
            is_duplicate = _equals_previous_suffix(
                selected.take(order), starts[order], content, min_length
            )
            suffixes = selected.take(order[~is_duplicate])
            key_bounds = arrays.find_run_boundaries(suffixes["head"])
            suffixes["role"] = _FOLLOWER
            suffixes["role"][key_bounds[:-1]] = np.where(
                np.diff(key_bounds) > 1, _FIRST_OF_SEVERAL, _ALONE
            )

            records = np.concatenate(
                [
                    suffixes,
                    _to_duplicate_runs(selected.take(np.sort(order[is_duplicate]))),
                ]
            )
            location_hashes = arrays.mix_bits(records["doc_id"] + records["place"])
            partition_keys = np.where(
                records["role"] >= _FOLLOWER, location_hashes, _hash_anchors(records)
            )
            yield pack_records(records, assign_shards(partition_keys, shards))


def _equals_previous_suffix(
    suffixes: np.ndarray, starts: np.ndarray, content: bytes, min_length: int
) -> np.ndarray:
    """Flag each sorted suffix whose predecessor has identical windows and occurs earlier in the corpus."""
    current, previous = suffixes[1:], suffixes[:-1]
    is_candidate = (current["doc_id"] > previous["doc_id"]) | (
        current["place"] > previous["place"]
    )
    for field in ("head", "lead", "windows"):
        is_candidate &= current[field] == previous[field]
    rows = np.flatnonzero(is_candidate) + 1
    uint64_view = arrays.sliding_uint64_view(content)
    max_offsets = suffixes["windows"].astype(np.int64) + min_length - 9
    for offset in range(0, max_offsets.max(initial=0) + 8, 8):
        read_offsets = np.minimum(offset, max_offsets[rows])
        rows = rows[
            uint64_view[starts[rows] + read_offsets]
            == uint64_view[starts[rows - 1] + read_offsets]
        ]
    return np.isin(np.arange(len(suffixes)), rows, kind="table")


def _to_duplicate_runs(suffixes: np.ndarray) -> np.ndarray:
    """Return one record per contiguous run of windows. ``suffixes`` must be in text order."""
    starts = suffixes["place"] - suffixes["lead"]
    offsets = arrays.counts_to_offsets(suffixes["windows"])
    run_bounds = arrays.find_run_boundaries(
        suffixes["doc_id"], starts - offsets[:-1], starts // _MAX_RUN_LENGTH
    )
    return build_record_array(
        suffixes.dtype,
        doc_id=suffixes["doc_id"][run_bounds[:-1]],
        place=starts[run_bounds[:-1]],
        windows=np.diff(offsets[run_bounds]),
        role=_REPEAT,
    )


def _select_minimizer_suffixes(
    content: bytes, bounds: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer suffixes and the offset in ``content`` of each one's first window.

    Each window selects the leftmost suffix whose first eight bytes have the lowest hash.
    """
    key_length = sort_key_length(min_length)
    minimizers = _find_minimizer_positions(
        arrays.sliding_uint64_view(content), min_length - key_length + 1
    )
    start_limits = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
    splits = np.sort(
        np.concatenate([arrays.find_run_boundaries(minimizers), bounds, start_limits]),
        kind="stable",
    )
    splits = splits[arrays.find_run_boundaries(splits)[:-1]]
    doc_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
    valid_runs = np.flatnonzero(splits[:-1] < start_limits[doc_indices])
    starts = splits[valid_runs]
    doc_indices = doc_indices[valid_runs]
    positions = minimizers[starts].astype(np.int64)
    sort_keys = sliding_window_view(np.frombuffer(content, np.uint8), key_length)[
        positions
    ]
    suffixes = build_record_array(
        _suffix_dtype(min_length),
        head=sort_keys.view(f"S{key_length}").ravel(),
        doc_id=doc_ids[doc_indices],
        place=positions - bounds[doc_indices],
        lead=positions - starts,
        windows=splits[valid_runs + 1] - starts,
    )
    return suffixes, starts


def _find_minimizer_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``width`` values."""
    positions = np.empty(len(values) - width + 1, np.uint32)
    for start in range(0, len(positions), _WINDOWS_PER_BATCH):
        keys = (
            values[start : start + _WINDOWS_PER_BATCH + width - 1] * arrays.GOLDEN_RATIO
        )
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            keys = np.minimum(keys[:-step], keys[step:])
            current_width += step
        positions[start : start + len(keys)] = keys
    return positions


def _scan_and_merge(
    shard: pa.Table, dtype: np.dtype, levels_to_merge: list[int]
) -> pa.Table:
    """Return one shard of the new level, plus that shard's suffixes that share a sort key.

    A level stores one suffix per sort key not already present in an older level.
    """

    def unpack_level(level: int) -> np.ndarray:
        return unpack_records(shard.filter(pc.field("level") == level), dtype)

    incoming = unpack_level(_ROLE_NEW)
    is_local_match = incoming["role"] >= _FOLLOWER
    suffixes = _sort_suffixes(incoming[~is_local_match])
    bounds = arrays.find_run_boundaries(suffixes["head"])
    first_per_key = suffixes[bounds[:-1]]
    counts = np.diff(bounds)

    match_arrays = [incoming[is_local_match]]
    arrays_to_merge = []
    is_indexed = np.zeros(len(first_per_key), bool)
    for level in sorted(set(pc.unique(shard["level"]).to_pylist()) - {_ROLE_NEW}):
        existing = _sort_suffixes(unpack_level(level))
        found, positions = arrays.lookup_sorted(
            np.ascontiguousarray(existing["head"]), first_per_key["head"]
        )
        is_indexed[found] = True
        match_arrays.append(existing[positions])
        if level in levels_to_merge:
            arrays_to_merge.append(existing)
    match_arrays.append(
        suffixes[
            np.repeat(is_indexed | (counts > 1), counts) | (suffixes["role"] != _ALONE)
        ]
    )

    merged = _sort_suffixes(
        np.concatenate([*arrays_to_merge, first_per_key[~is_indexed]])
    )
    matches = np.concatenate(match_arrays)
    columns = {
        name: np.ascontiguousarray(matches[name]) for name, _ in _LOCATION_FIELDS
    }
    anchors = pa.array(
        _hash_anchors(matches).view(np.int64), mask=matches["role"] == _REPEAT
    )
    tables = [
        pa.table(pack_records(merged, np.full(len(merged), shard["shard"][0].as_py()))),
        pa.table({"anchor": anchors, **columns}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their key bytes. The stable sort takes advantage of presorted runs."""
    return suffixes.take(np.argsort(suffixes["head"], kind="stable"))


def _hash_anchors(suffixes: np.ndarray) -> np.ndarray:
    sort_keys = suffixes["head"]
    starts = np.arange(len(sort_keys)) * sort_keys.itemsize
    return arrays.hash_spans(sort_keys.tobytes(), starts, starts + sort_keys.itemsize)
