"""Read source tables from any supported backend and conform them to their declared schemas."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from wardledger.functions.text import quoted_col
from wardledger.schemas import MONEY, TABLE_SCHEMAS
from wardledger.settings import DEFAULT_SCHEMA
from wardledger.sources import files
from wardledger.sources.database import (
    DEFAULT_JDBC_PARTITIONS,
    Database,
    validate_identifier,
)
from wardledger.sources.parquet import read_parquet
from wardledger.sources.workspace import materialize

CATALOG = "catalog:"

_DATABASE_URL_PATTERN = re.compile(r"jdbc:|postgres(ql)?(\+\w+)?://")
_PARQUET_SUFFIX = ".parquet"


class Source(ABC):
    """Lazy access to the tables in one schema. A missing table raises only when requested."""

    def __init__(self, spark: SparkSession, schema: str = DEFAULT_SCHEMA):
        self.spark = spark
        self.schema = validate_identifier(schema)

    def table(self, name: str, *, all_columns: bool = False) -> DataFrame:
        """Read a table and cast its columns to the declared schema, if there is one.

        Undeclared columns are dropped unless ``all_columns`` is set, so they cannot affect job
        output. Missing declared columns are not added, so a job that needs one fails.
        """
        return conform_to_schema(
            self.as_stored(name), TABLE_SCHEMAS.get(name), all_columns=all_columns
        )

    def derived(self, build_fn: Callable[[Source], DataFrame]) -> DataFrame:
        """Build a derived DataFrame used by several jobs. Subclasses may cache the result."""
        return build_fn(self)

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored columns and types unchanged."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of the tables available to SQL queries."""


class FolderSource(Source):
    """Parquet tables at ``<root>/<schema>/<table>.parquet``.

    Tables in the default schema may also be stored directly under the root.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = DEFAULT_SCHEMA):
        super().__init__(spark, schema)
        self.root = root.rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self._folder()}/{name}{_PARQUET_SUFFIX}"

    def as_stored(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path_of(name))

    def table_names(self) -> list[str]:
        names = files.list_names(self.spark, self._folder(), f"*{_PARQUET_SUFFIX}")
        return [name.removesuffix(_PARQUET_SUFFIX) for name in names]

    def _folder(self) -> str:
        schema_folder = f"{self.root}/{self.schema}"
        use_root = self.schema == DEFAULT_SCHEMA and not files.exists(
            self.spark, schema_folder
        )
        return self.root if use_root else schema_folder


class CatalogSource(Source):
    """Tables in the session's catalog. Bucketed tables keep their bucketing."""

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{name}")

    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.schema)
        return [table.name for table in tables if not table.isTemporary]


class DatabaseSource(Source):
    """Tables in a relational database, each read in ``slices`` parallel key-range partitions."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        schema: str = DEFAULT_SCHEMA,
        slices: int = DEFAULT_JDBC_PARTITIONS,
    ):
        super().__init__(spark, schema)
        self.database = database
        self.slices = slices
        self._conditions: dict[str, list[str] | None] = {}

    def as_stored(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        self.database.check(self.spark)
        if table not in self._conditions:
            self._conditions[table] = self._slices_of(table)
        return self.database.read_table(self.spark, table, self._conditions[table])

    def table_names(self) -> list[str]:
        return self.database.table_names(self.spark, self.schema)

    def _slices_of(self, table: str) -> list[str] | None:
        """Build partition predicates on the first integer column, the table's key by convention."""
        for field in self.database.read_table(self.spark, table).schema:
            if isinstance(field.dataType, IntegralType):
                return self.database.even_slices(
                    self.spark, table, field.name, self.slices
                )
        return None


class DataFrameSource(Source):
    """Caller-supplied DataFrames, keyed by table name."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        schema: str = DEFAULT_SCHEMA,
    ):
        super().__init__(spark, schema)
        self.frames = frames

    def as_stored(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise LookupError(f"schema {self.schema} has no table {name}")
        return self.frames[name]

    def table_names(self) -> list[str]:
        return list(self.frames)


class SharedSource(Source):
    """A source wrapper that materializes each derived DataFrame once for all steps of a run."""

    def __init__(self, source: Source):
        super().__init__(source.spark, source.schema)
        self.source = source
        self._stored: dict[Callable, DataFrame] = {}

    def derived(self, build_fn: Callable[[Source], DataFrame]) -> DataFrame:
        if build_fn not in self._stored:
            self._stored[build_fn] = materialize(build_fn(self))
        return self._stored[build_fn]

    def as_stored(self, name: str) -> DataFrame:
        return self.source.as_stored(name)

    def table_names(self) -> list[str]:
        return self.source.table_names()


Location = Source | Database | Mapping[str, DataFrame] | str | os.PathLike


def open_source(
    spark: SparkSession, location: Location, schema: str | None = None
) -> Source:
    """Return a ``Source`` for a folder, database URL, ``"catalog:"`` or mapping of DataFrames."""
    if isinstance(location, Source):
        if schema not in (None, location.schema):
            raise ValueError(
                f"the source is open on schema {location.schema}, not {schema}"
            )
        return location
    schema = schema or DEFAULT_SCHEMA
    if isinstance(location, Database):
        return DatabaseSource(spark, location, schema)
    if isinstance(location, Mapping):
        return DataFrameSource(spark, location, schema)
    uri = os.fspath(location)
    if uri == CATALOG:
        return CatalogSource(spark, schema)
    if _DATABASE_URL_PATTERN.match(uri):
        return DatabaseSource(spark, Database.from_url(uri), schema)
    return FolderSource(spark, uri, schema)


def read_table(
    spark: SparkSession, location: Location, name: str, *, all_columns: bool = False
) -> DataFrame:
    return open_source(spark, location).table(name, all_columns=all_columns)


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    source = open_source(spark, location)
    return [source.table(name) for name in names]


def conform_to_schema(
    df: DataFrame, target_schema: StructType | None, *, all_columns: bool = False
) -> DataFrame:
    """Align column order, name casing and types with ``target_schema``.

    Extra columns are kept only if ``all_columns`` is set. Money columns with a decimal scale above
    2 keep their stored type, so they are rounded only after aggregation.
    """
    if target_schema is None or df.schema == target_schema:
        return df
    fields_by_name = {field.name.lower(): field for field in df.schema}
    columns = []
    for target in target_schema:
        if actual := fields_by_name.pop(target.name, None):
            col = quoted_col(actual.name)
            is_compatible = _is_compatible_type(actual.dataType, target.dataType)
            columns.append(
                (col if is_compatible else col.cast(target.dataType)).alias(target.name)
            )
    extras = (
        [quoted_col(field.name) for field in fields_by_name.values()]
        if all_columns
        else []
    )
    return df.select(*columns, *extras)


def _is_compatible_type(actual: DataType, target: DataType) -> bool:
    is_high_scale_money = (
        target == MONEY and isinstance(actual, DecimalType) and actual.scale > 2
    )
    return actual == target or is_high_scale_money
