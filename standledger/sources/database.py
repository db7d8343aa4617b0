"""Read runs from and publish tables to a relational database over JDBC.

The database's JDBC jar must be on the classpath of the Spark driver and the executors.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from standledger.errors import StoreError
from standledger.session import run_concurrently
from standledger.sources.tables import TableSource

log = logging.getLogger(__name__)

#: Default limit on concurrent JDBC connections for reading or writing one table.
MAX_CONNECTIONS = 8

_STAGING_PREFIX = "incoming_"
_COPY_ATTEMPTS = 3
_HISTOGRAM_BINS = 1024
_HISTOGRAM_LEVELS = 3


class Database(TableSource):
    """A database schema. Its name is lowercased, and existing names match case-insensitively.

    Args:
        connections: Maximum number of concurrent connections for reading or writing one table.
        batch_size: Rows fetched or written per database round trip.
        properties: Additional JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        *,
        connections: int = MAX_CONNECTIONS,
        batch_size: int = 10_000,
        properties: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.url = url
        self.schema = schema.lower() if schema else None
        self.connections = connections
        self._properties = dict(properties or {})
        self._options = {"fetchsize": str(batch_size), "batchsize": str(batch_size)}
        self._options.update(self._properties)
        self._look_around()

    def names(self) -> list[str]:
        return [name for name in self._tables if not name.startswith(_STAGING_PREFIX)]

    def replace(self, tables: Mapping[str, DataFrame]) -> Database:
        """Create or replace the given tables, creating the schema if needed.

        Rows are loaded into staging tables, which are then swapped in within a single transaction.
        An interrupted load therefore leaves the target tables unchanged and is safe to retry.
        Other tables are not affected.
        """
        if self.schema and not self._schema_exists:
            self._execute(f"CREATE SCHEMA {self._quote(self.schema)}")
        for name, df in tables.items():
            self._write(df.limit(0), _STAGING_PREFIX + name, "overwrite")
        run_concurrently(
            self.spark,
            {name: partial(self._fill, name, tables[name]) for name in tables},
        )

        self._look_around()
        swap_statements = []
        for name in tables:
            if name.lower() in self._tables:
                swap_statements.append(
                    f"DROP TABLE {self._qualified(self._tables[name.lower()])}"
                )
            swap_statements.append(self._rename(_STAGING_PREFIX + name, name))
        self._execute(*swap_statements)
        self._look_around()
        return self

    def _open(self, name: str) -> DataFrame:
        table = self._qualified(self._tables[name])
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table, properties=self._options
        )
        predicates = self._shares(table, unpartitioned_df.schema)
        if not predicates:
            return unpartitioned_df
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def _shares(self, table: str, schema: StructType) -> list[str]:
        """Build JDBC partition predicates that together match every row exactly once.

        The predicates are ranges over the first integer column, so they can use an index. IDs form
        widely spaced clusters, so the ranges are balanced by row count rather than by width.
        """
        integer_columns = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        if self.connections == 1 or not integer_columns:
            return []
        key = self._quote(integer_columns[0])
        bins = self._histogram(table, key)
        rows_per_partition = sum(count for *_, count in bins) / self.connections
        bounds = []
        cumulative_rows = 0
        for low, _, count in bins:
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(low)
            cumulative_rows += count
        if not bounds:
            return []
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _histogram(self, table: str, key: str) -> list[tuple[int, ...]]:
        """Return sorted (min key, max key, row count) bins, subdividing oversized ones."""
        stats_sql = "SELECT MIN(k), MAX(k), COUNT(k) FROM"
        bins = self._integers(f"{stats_sql} (SELECT {key} AS k FROM {table}) keyed")
        rows_per_partition = bins[0][2] / self.connections
        for _ in range(_HISTOGRAM_LEVELS):
            for low, high, count in [
                b for b in bins if b[2] > rows_per_partition and b[0] < b[1]
            ]:
                width = (high - low) // _HISTOGRAM_BINS + 1
                binned_sql = (
                    f"SELECT {key} AS k, FLOOR({key} / {width}) AS b FROM {table}"
                )
                range_sql = f"{binned_sql} WHERE {key} BETWEEN {low} AND {high}"
                bins.remove((low, high, count))
                bins += self._integers(f"{stats_sql} ({range_sql}) keyed GROUP BY b")
        return sorted(b for b in bins if b[2])

    def _fill(self, name: str, df: DataFrame) -> None:
        """Load a staging table, reloading it if a retried task has written duplicate rows."""
        staging_table = _STAGING_PREFIX + name
        expected_count = df.count()
        for attempt in range(_COPY_ATTEMPTS):
            self._write(df, staging_table, "overwrite" if attempt else "append")
            if self._row_count(staging_table) == expected_count:
                log.info("copied %d rows of %s", expected_count, name)
                return
        raise StoreError(f"the copy of {name} doesn't have its {expected_count} rows")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, self._qualified(table), mode, self._options)

    def _row_count(self, table: str) -> int:
        return self._integers(f"SELECT COUNT(*) FROM {self._qualified(table)}")[0][0]

    def _integers(self, query: str) -> list[tuple[int, ...]]:
        """Run a query with a small, integer-only result set and return its rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getLong, column_indexes)))
            return rows

    def _execute(self, *commands: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for command in commands:
                    statement.executeUpdate(command)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _look_around(self) -> None:
        """Refresh the schema's exact name and its table list from the database metadata."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            self._quote_mark = metadata.getIdentifierQuoteString()
            schemas = _fetch_column_values(metadata.getSchemas(), "TABLE_SCHEM")
            matching_schemas = [
                name for name in schemas if name.lower() == (self.schema or "").lower()
            ]
            self._schema_exists = bool(matching_schemas)
            if matching_schemas and self.schema not in matching_schemas:
                self.schema = matching_schemas[0]
            schema_pattern = self.schema or connection.getSchema()
            tables = metadata.getTables(None, schema_pattern, "%", None)
            self._tables = {}
            while tables.next():
                is_table = tables.getString("TABLE_TYPE") in (
                    "TABLE",
                    "PARTITIONED TABLE",
                    "VIEW",
                )
                if is_table and tables.getString("TABLE_SCHEM") == schema_pattern:
                    name = tables.getString("TABLE_NAME")
                    self._tables[name.lower()] = name

    def _connect(self) -> closing[JavaObject]:
        return closing(_connect(self.spark, self.url, self._properties))

    def _rename(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return (
                f"RENAME TABLE {self._qualified(old_name)} TO {self._quote(new_name)}"
            )
        return (
            f"ALTER TABLE {self._qualified(old_name)} RENAME TO {self._quote(new_name)}"
        )

    def _qualified(self, table: str) -> str:
        return ".".join(self._quote(name) for name in (self.schema, table) if name)

    def _quote(self, name: str) -> str:
        quote_char = self._quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database for testing the database jobs locally.

    The database opens no port, so it is only visible to this process. It is dropped on exit.
    """
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield url
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _fetch_column_values(result_set: JavaObject, column: str) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    return values
