"""A keyed Parquet table that stays readable while it is replaced or upserted."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from wardledger.operators.changes import get_latest_per_key
from wardledger.schemas import BOOLEAN, LONG, layout
from wardledger.sources import files
from wardledger.sources.literals import create_literal_df

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<version>\d{12})-(?P<kind>changes|snapshot)-\w+"
)
_CHANGE_METADATA_SCHEMA = layout(_version=LONG, _removed=BOOLEAN)


@dataclass(frozen=True)
class _VersionFolder:
    version: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as versioned folders of full snapshots or changed rows.

    Each write goes to its own folder and is visible only once committed, so an interrupted write
    never corrupts existing data. Rewriting a version, as a replayed micro-batch does, is
    idempotent. Reads merge the changes since the last snapshot, and a new snapshot is written after
    ``max_changes`` change sets. Only upserts require ``keys``. The table assumes a single writer
    and never deletes files.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    max_changes: int = 20

    def latest_version(self) -> int | None:
        commits = self._writes_behind()
        return commits[0].version if commits else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Empty before the first write."""
        commits = self._writes_behind(version)
        if commits and commits[-1].is_snapshot:
            snapshot_df = self.spark.read.schema(self.schema).parquet(
                commits.pop().path
            )
        else:
            snapshot_df = create_literal_df(self.spark, [], self.schema)
        if not commits:
            return snapshot_df
        reader = self.spark.read.schema(
            StructType([*self.schema, *_CHANGE_METADATA_SCHEMA])
        )
        changes_df = reader.parquet(*(commit.path for commit in commits))
        # Wrap the keys in a struct to make the join null-safe.
        key = struct(*self.keys)
        unchanged_df = snapshot_df.join(
            changes_df.select(key.alias("_key")), key == col("_key"), "anti"
        )
        latest_df = (
            get_latest_per_key(changes_df, self.keys, "_version")
            if len(commits) > 1
            else changes_df
        )
        return unchanged_df.unionByName(
            latest_df.filter("NOT _removed").select(self.schema.names)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a snapshot."""
        self._write(df.to(self.schema), self._or_next(version), "snapshot")

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        remove_if: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, deleting rows that match ``remove_if``.

        Returns the input rows read back from storage, so the caller need not recompute them.
        """
        version = self._or_next(version)
        changes_df = df.to(self.schema).withColumns(
            {
                "_version": lit(version).cast(LONG),
                "_removed": lit(remove_if).eqNullSafe(True),
            }
        )
        path = self._write(changes_df, version, "changes")
        if (
            sum(not commit.is_snapshot for commit in self._writes_behind(version))
            >= self.max_changes
        ):
            self.replace(self.read(version), version)
        return self.spark.read.schema(self.schema).parquet(path)

    def superseded_folders(self, keep_from: int) -> list[str]:
        """List the folders a retention job can delete while keeping versions >= ``keep_from``."""
        required_paths = {commit.path for commit in self._writes_behind(keep_from)}
        candidate_paths = (
            write.path for write in self._writes() if write.version <= keep_from
        )
        return sorted(path for path in candidate_paths if path not in required_paths)

    def _or_next(self, version: int | None) -> int:
        if version is not None:
            return version
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        path = f"{self.folder}/{version:012d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        files.mark_complete(self.spark, path)
        return path

    def _writes(self) -> list[_VersionFolder]:
        """List all writes, committed or not, newest first and snapshots first within a version."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            reversed(files.list_names(self.spark, self.folder)),
        )
        return [
            _VersionFolder(
                int(match["version"]),
                match["kind"] == "snapshot",
                f"{self.folder}/{match[0]}",
            )
            for match in matches
            if match
        ]

    def _writes_behind(self, version: int | None = None) -> list[_VersionFolder]:
        """List one committed write per version, from ``version`` back to the last snapshot."""
        commits: dict[int, _VersionFolder] = {}
        for write in self._writes():
            is_newer = version is not None and write.version > version
            if (
                is_newer
                or write.version in commits
                or not files.is_complete(self.spark, write.path)
            ):
                continue
            commits[write.version] = write
            if write.is_snapshot:
                break
        return list(commits.values())
