"""File operations on any Hadoop-compatible file system, such as HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None for a folder or missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob, or an empty list if it is missing."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder, pattern)
    )


def all_names_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether all names in a folder match a glob, without copying them out of the JVM."""
    return len(_list_statuses(spark, folder, pattern)) == len(
        _list_statuses(spark, folder, "*")
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder, excluding its success marker, or 0 if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    marker_size = sum(
        status.getLen() for status in _list_statuses(spark, path, SUCCESS_MARKER)
    )
    return fs.getContentSummary(hadoop_path).getLength() - marker_size


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker, creating the folder if needed."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. The target must not already exist."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{source} could not be moved to {target}")


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique, hidden staging path in the same folder as ``path``, and delete it on exit."""
    staging_path = sibling_path(path, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def sibling_path(path: str, name: str) -> str:
    return posixpath.join(posixpath.dirname(path), name)


def _list_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern))


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    # Use the fully qualified name to avoid a JVM class lookup for each package segment.
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
