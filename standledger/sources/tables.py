"""Table sources backed by Parquet folders, Spark catalog schemas or DataFrames."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from standledger.errors import InputError
from standledger.functions.columns import select_columns, quote
from standledger.session import ThreadSafeCache
from standledger.sources.files import ClusterPath, working_folder
from standledger.sources.schemas import FIXED_DIMENSIONS, FLAT_TABLES, flat_classifiers

#: Files that may hold a union of small tables, with ``source_table`` as the discriminator column.
UNION_TABLES = {
    "smalldimensions": tuple(FIXED_DIMENSIONS),
    "raw_areas": ("raw_ages", "raw_disturbances", "raw_errors"),
}

#: A DataFrame, or a callable that builds one lazily.
Table = DataFrame | Callable[[], DataFrame]


def resolve_table(table: Table) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


class TableSource(ABC):
    """A collection of tables keyed by lowercase name. Tables are opened lazily on read."""

    #: Whether the tables are stored as Parquet, in which case ``folders`` returns their paths.
    is_parquet = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of all tables, including empty ones."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Open a table that is known to exist."""

    def read(self, name: str) -> DataFrame:
        if name not in self.names():
            available = ", ".join(self.names()) or "no tables"
            raise InputError(f"table {name} is missing; the source has {available}")
        return self._open(name)

    def folders(self, name: str) -> list[str]:
        """Return the storage paths of a Parquet table."""
        raise NotImplementedError

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self._open(name) for name in self.names()}


class DataFrameSource(TableSource):
    """A source backed by caller-supplied DataFrames or callables that build them."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, Table]):
        super().__init__(spark)
        self._frames = {name.lower(): table for name, table in tables.items()}

    def names(self) -> list[str]:
        return list(self._frames)

    def _open(self, name: str) -> DataFrame:
        return resolve_table(self._frames[name])


class StagedSource(TableSource):
    """A wrapper that stages a slow source's tables as temporary Parquet on first read.

    Each source row is then read only once, regardless of how many reports use it.
    """

    is_parquet = True

    def __init__(self, source: TableSource):
        super().__init__(source.spark)
        self._source = source
        self._folder = working_folder(source.spark, "staged")
        self._copies = ThreadSafeCache()

    def names(self) -> list[str]:
        return self._source.names()

    def folders(self, name: str) -> list[str]:
        self._open(name)
        return [f"{self._folder}/{name}"]

    def _open(self, name: str) -> DataFrame:
        return self._copies.get(
            name, lambda: self._folder.keep(name, self._source.read(name))
        )


class CatalogSchema(TableSource):
    """The tables and views of one schema in Spark's catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark)
        self._schema = ".".join(map(quote, schema.split(".")))

    @cached_property
    def _tables(self) -> dict[str, str]:
        tables = self.spark.catalog.listTables(self._schema)
        return {
            table.name.lower(): table.name for table in tables if not table.isTemporary
        }

    def names(self) -> list[str]:
        return list(self._tables)

    def _open(self, name: str) -> DataFrame:
        return self.spark.table(f"{self._schema}.{quote(self._tables[name])}")


class ParquetFolder(TableSource):
    """A folder with one Parquet file or subfolder per table, named with or without ``.parquet``."""

    is_parquet = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._paths = list_table_paths(spark, path, ".parquet")
        self._stack_of = {
            table: union_name
            for union_name, tables in UNION_TABLES.items()
            for table in tables
            if union_name in self._paths and table not in self._paths
        }
        self._files = ThreadSafeCache()

    def names(self) -> list[str]:
        return [name for name in self._paths if name not in UNION_TABLES] + list(
            self._stack_of
        )

    def folders(self, name: str) -> list[str]:
        return [self._paths[self._stack_of.get(name, name)]]

    def _open(self, name: str) -> DataFrame:
        (path,) = self.folders(name)
        df = self._files.get(path, lambda: self.spark.read.parquet(path))
        return extract_table(df, name) if name in self._stack_of else df


def list_table_paths(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """Map each table in a folder to its path, skipping hidden files and other file types."""
    children = ClusterPath(spark, folder).children()
    paths = {
        child.lower().removesuffix(suffix): f"{folder}/{child}" for child in children
    }
    return {
        name: path
        for name, path in paths.items()
        if "." not in name and name[:1] != "_"
    }


def extract_table(union_df: DataFrame, table: str) -> DataFrame:
    """Select one table's rows and columns from a union of tables."""
    columns = [name for name in union_df.columns if name.lower() != "source_table"]
    if len(columns) == len(union_df.columns):
        raise InputError(f"the file that stacks {table} lacks the column source_table")
    return select_columns(
        union_df.where(f"source_table = '{table}'"), _get_table_columns(table, columns)
    )


def _get_table_columns(table: str, columns: Sequence[str]) -> list[str]:
    if table in FIXED_DIMENSIONS:
        return [name for name in columns if name.lower() in FIXED_DIMENSIONS[table]]
    if table == "raw_disturbances":
        return [name for name in columns if name.lower() not in ("module", "error")]
    classifiers = flat_classifiers(columns)
    return [
        name
        for name in columns
        if name.lower() in FLAT_TABLES[table] or name in classifiers
    ]
