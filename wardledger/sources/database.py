"""Parallel reads from a relational database over JDBC."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from contextlib import closing, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import parse_qsl, unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CONNECT_TIMEOUT_SECONDS = 10
DEFAULT_JDBC_PARTITIONS = 8

_FETCH_SIZE = 10_000
_RANGES_PER_PARTITION = 16
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*")
_CREDENTIALS_PATTERN = re.compile(
    r"(?i)(?<=://)[^/\s]+(?=@)|(?:(?<=password=)|(?<=user=))[^&;\s]+"
)


class DatabaseUnreachable(ConnectionError):
    """The database connection was refused or timed out."""


class MissingJdbcLibrary(RuntimeError):
    """No JDBC driver is available for the URL. This is a setup error, not a database failure."""


def validate_identifier(name: str) -> str:
    """Return a schema, table or column name after checking it is safe to interpolate into SQL."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def redact(text: str) -> str:
    """Mask the usernames and passwords of any database URLs in the text."""
    return _CREDENTIALS_PATTERN.sub("***", text)


def build_partition_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """Build SQL predicates that assign each row to exactly one partition, for any ``bounds``.

    Each bound starts a new partition. The first and last are open-ended, and nulls go to the first.
    """
    column, bounds = validate_identifier(column), sorted(
        {int(bound) for bound in bounds}
    )
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


class _Range(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True, repr=False)
class Database:
    """A JDBC URL and its connection properties. Credentials are redacted when printed."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_url(cls, url: str) -> Database:
        """Parse a JDBC URL or a ``postgresql://user:password@host/name`` URL."""
        if url.startswith("jdbc:") and not url.startswith("jdbc:postgresql://"):
            return cls(url)
        parts = urlsplit(url.removeprefix("jdbc:"))
        if parts.scheme.partition("+")[0] not in ("postgres", "postgresql"):
            raise ValueError("a database URL must start with jdbc: or postgresql://")
        credentials = {"user": parts.username, "password": parts.password}
        properties = {
            "driver": "org.postgresql.Driver",
            "loginTimeout": str(CONNECT_TIMEOUT_SECONDS),
            **dict(parse_qsl(parts.query)),
            **{name: unquote(value) for name, value in credentials.items() if value},
        }
        return cls(
            f"jdbc:postgresql://{parts.netloc.rpartition('@')[2]}{parts.path}",
            properties,
        )

    def __repr__(self) -> str:
        return f"Database({redact(self.url)!r})"

    def check(
        self, spark: SparkSession, timeout: float = CONNECT_TIMEOUT_SECONDS
    ) -> None:
        """Raise ``DatabaseUnreachable`` unless a connection opens within ``timeout`` seconds.

        Raise ``MissingJdbcLibrary`` instead if the JDBC driver jar is missing.
        """
        self._connector(spark)
        future: Future[str | None] = Future()

        def try_connect() -> None:
            try:
                self._connect(spark).close()
                future.set_result(None)
            except Exception as error:
                future.set_result(str(getattr(error, "java_exception", error)))

        # Some JDBC drivers ignore timeout settings, so connect in a thread and limit the wait here.
        threading.Thread(target=try_connect, daemon=True).start()
        try:
            error_message = future.result(timeout)
        except TimeoutError:
            error_message = f"no answer within {timeout} seconds"
        if error_message is not None:
            raise DatabaseUnreachable(
                redact(f"cannot reach {self.url}: {error_message}")
            )

    def table_names(self, spark: SparkSession, schema: str) -> list[str]:
        """Return the lowercase names of the tables and views in a schema."""
        self.check(spark)
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            db_schema = (
                schema.upper()
                if metadata.storesUpperCaseIdentifiers()
                else schema.lower()
            )
            tables = metadata.getTables(None, db_schema, "%", None)
            names = []
            while tables.next():
                names.append(tables.getString("TABLE_NAME").lower())
        return names

    def read_table(
        self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table with one connection per predicate, pushing down filters and projections."""
        return self._read(spark, validate_identifier(table), predicates)

    def read_query(
        self, spark: SparkSession, query: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Push a query down to the database, in its native SQL dialect, and read the result.

        Predicates on a result column partition the read, with one connection per predicate.
        """
        return self._read(
            spark, f"({query.strip().removesuffix(';')}\n) answer", predicates
        )

    def even_slices(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        num_partitions: int = DEFAULT_JDBC_PARTITIONS,
    ) -> list[str]:
        """Build predicates on an integer column that split a table into balanced partitions.

        Ids are clustered with large gaps, so equal-width partitions would put nearly all rows on
        one connection. Instead, the database computes a histogram with several buckets per
        partition, and oversized buckets are split recursively.
        """
        table, column = validate_identifier(table), validate_identifier(column)
        aggs = f"MIN({column}) AS low_id, MAX({column}) AS high_id, COUNT({column}) AS num_rows"

        def fetch_ranges(query: str) -> list[_Range]:
            rows = self.read_query(spark, query).collect()
            return sorted(_Range(*map(int, row)) for row in rows if row[2])

        def split_range(bucket: _Range, max_rows: float) -> list[_Range]:
            if bucket.rows <= max_rows or bucket.low == bucket.high:
                return [bucket]
            width = (bucket.high - bucket.low) // (
                num_partitions * _RANGES_PER_PARTITION
            ) + 1
            subranges = fetch_ranges(
                f"SELECT {aggs} FROM ("
                f"SELECT {column}, FLOOR((CAST({column} AS DECIMAL(20)) - ({bucket.low})) / {width})"
                f" AS piece FROM {table} WHERE {column} BETWEEN {bucket.low} AND {bucket.high}"
                ") numbered GROUP BY piece"
            )
            return [
                leaf
                for subrange in subranges
                for leaf in split_range(subrange, max_rows)
            ]

        lower_bounds: dict[int, int] = {}
        for full_range in fetch_ranges(f"SELECT {aggs} FROM {table}"):
            target_rows = full_range.rows / num_partitions
            cumulative_rows = 0
            for bucket in split_range(
                full_range, max(target_rows / 2, _RANGES_PER_PARTITION)
            ):
                lower_bounds.setdefault(
                    math.floor(cumulative_rows / target_rows), bucket.low
                )
                cumulative_rows += bucket.rows
        return build_partition_predicates(column, list(lower_bounds.values())[1:])

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self._connector(spark).connect(self.url, properties)

    def _connector(self, spark: SparkSession) -> JavaObject:
        """Load the ``java.sql.Driver`` for the URL using the session's jar class loader.

        Java's ``DriverManager`` cannot see jars added with ``--jars`` or ``--packages``.
        """
        loader = spark._jsparkSession.sharedState().jarClassLoader()
        with suppress(Py4JJavaError):
            if class_name := self.properties.get("driver"):
                return loader.loadClass(class_name).newInstance()
            driver_class = loader.loadClass("java.sql.Driver")
            for driver in spark._jvm.java.util.ServiceLoader.load(
                driver_class, loader
            ).iterator():
                if driver.acceptsURL(self.url):
                    return driver
        raise MissingJdbcLibrary(
            f"no JDBC library opens {redact(self.url)}; add its jar with --jars or --packages"
        )

    def _read(
        self, spark: SparkSession, relation: str, predicates: Sequence[str] | None
    ) -> DataFrame:
        # Without a fetch size, the PostgreSQL driver loads an entire partition at once.
        properties = {"fetchsize": str(_FETCH_SIZE), **self.properties}
        properties["driver"] = self._connector(spark).getClass().getName()
        predicate_list = list(predicates) if predicates else None
        return spark.read.jdbc(
            self.url, relation, predicates=predicate_list, properties=properties
        )
