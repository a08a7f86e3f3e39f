"""Keyed state for streaming jobs, bucketed so that a small batch reads only a subset of it."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from wardledger.operators.changes import get_latest_per_key
from wardledger.operators.joins import prefilter_by_keys
from wardledger.schemas import BOOLEAN, LONG, layout
from wardledger.sources import files
from wardledger.sources.literals import create_literal_df

_STATE_METADATA_SCHEMA = layout(_version=LONG, _removed=BOOLEAN)

# Maps each bucket's partition name to the folders that hold its data.
BucketManifest = dict[str, list[str]]


@dataclass(frozen=True)
class BucketedState:
    """Parquet-backed state with one row per ``key``, bucketed by ranges of the ``bucket_by`` id.

    Updates cluster on recent ids, so a batch affects few buckets and reads only those. Each bucket
    is compacted independently once it has ``max_parts`` parts. A key must never change buckets.

    Each version has a manifest of every bucket's folders and is visible only once committed. A
    retried batch completes its version, or skips it if already committed. Null is a valid key.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    bucket_by: str
    ids_per_bucket: int = 1 << 14
    buckets: int = 4096
    max_parts: int = 8

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        versions = map(
            int, reversed(files.list_names(self.spark, self.folder, "[0-9]*"))
        )
        return next(filter(self._is_complete, versions), -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full state as of ``version`` (default: latest)."""
        manifest = self._contents(self.latest_version() if version is None else version)
        return self._current(self._parts(manifest, manifest))

    def near(self, df: DataFrame, version: int) -> DataFrame:
        """Return a superset of the rows at ``version`` whose ``bucket_by`` value is in ``df``."""
        manifest = self._contents(version)
        affected_buckets = (
            df.select(self._bucket()).distinct().collect() if manifest else []
        )
        parts_df = self._parts(
            manifest, (f"bucket={bucket}" for (bucket,) in affected_buckets)
        )
        # Wrap the id in a struct to make the comparison null-safe.
        join_key = struct(self.bucket_by).alias("_id")
        return self._current(
            prefilter_by_keys(
                parts_df.select("*", join_key), df.select(join_key), "_id"
            )
        )

    def upsert(
        self, df: DataFrame, version: int, *, remove_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``df`` on top of the previous version, deleting rows that match ``remove_if``.

        Returns the input rows read back from storage, so the caller need not recompute them.
        """
        if not self._is_complete(version):
            self._write(df, version, "changes", lit(remove_if).eqNullSafe(True))
            self._complete(version)
        changed_buckets = self._written(version, "changes")
        return self._parts(changed_buckets, changed_buckets).select(self.schema.names)

    def _complete(self, version: int) -> None:
        """Add a version's changes to the manifest, compact buckets at ``max_parts``, and commit."""
        manifest, changed_buckets = self._contents(version - 1), self._written(
            version, "changes"
        )
        for bucket, folders in changed_buckets.items():
            manifest[bucket] = manifest.get(bucket, []) + folders
        if buckets_to_compact := [
            bucket
            for bucket in changed_buckets
            if len(manifest[bucket]) >= self.max_parts
        ]:
            compacted_df = self._current(self._parts(manifest, buckets_to_compact))
            self._write(compacted_df, version, "compacted", lit(False))
            manifest |= dict.fromkeys(buckets_to_compact, []) | self._written(
                version, "compacted"
            )
        files.write_text(self.spark, self._list_of(version), json.dumps(manifest))
        files.mark_complete(self.spark, f"{self.folder}/{version:012d}")

    def _is_complete(self, version: int) -> bool:
        return files.is_complete(self.spark, f"{self.folder}/{version:012d}")

    def _bucket(self) -> Column:
        range_index_sql = f"coalesce({self.bucket_by}, 0) DIV {self.ids_per_bucket}"
        return expr(f"pmod({range_index_sql}, {self.buckets})")

    def _list_of(self, version: int) -> str:
        return f"{self.folder}/{version:012d}/buckets.json"

    def _contents(self, version: int) -> BucketManifest:
        if version < 0:
            return {}
        return json.loads(files.read_text(self.spark, self._list_of(version)))

    def _parts(self, manifest: BucketManifest, buckets: Iterable[str]) -> DataFrame:
        storage_schema = StructType([*self.schema, *_STATE_METADATA_SCHEMA])
        paths = [
            f"{self.folder}/{part}/{bucket}"
            for bucket in buckets
            for part in manifest.get(bucket, ())
        ]
        if not paths:
            return create_literal_df(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(*paths)

    def _current(self, parts_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(parts_df, [self.key], "_version")
        return latest_df.filter("NOT _removed").select(self.schema.names)

    def _write(
        self, df: DataFrame, version: int, kind: str, is_removed: Column
    ) -> None:
        metadata_columns = {
            "_version": lit(version).cast(LONG),
            "_removed": is_removed,
            "bucket": self._bucket(),
        }
        cast_columns = (col(field.name).cast(field.dataType) for field in self.schema)
        output_df = (
            df.withColumns(metadata_columns)
            .select(*cast_columns, *metadata_columns)
            .hint("rebalance", "bucket")
        )
        writer = output_df.write.partitionBy("bucket").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.folder}/{version:012d}/{kind}", mode="overwrite")

    def _written(self, version: int, kind: str) -> BucketManifest:
        part = f"{version:012d}/{kind}"
        bucket_names = files.list_names(self.spark, f"{self.folder}/{part}", "bucket=*")
        return {bucket: [part] for bucket in bucket_names}
