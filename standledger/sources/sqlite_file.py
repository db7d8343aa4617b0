"""Read a run from the SQLite file produced by a single-machine simulation."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from standledger.errors import InputError
from standledger.session import parallelism
from standledger.sources.schemas import AMOUNT, ID, TEXT
from standledger.sources.tables import TableSource

#: Maps substrings of a declared type to Spark types, following SQLite's type affinity rules.
_AFFINITIES = {"INT": ID, "CHAR": TEXT, "CLOB": TEXT, "TEXT": TEXT}

#: Minimum row size, used with the file size to cap the number of ranges when row IDs are sparse.
_MIN_ROW_BYTES = 6


class SqliteFile(TableSource):
    """A table source backed by a SQLite file, which must be at the same path on every executor.

    The file is opened read-only. Tasks read disjoint row ID ranges directly, so no JDBC jar is
    needed and each row is read once.
    """

    def __init__(self, spark: SparkSession, path: str, rows_per_range: int = 250_000):
        super().__init__(spark)
        if not Path(path).is_file():
            raise InputError(f"SQLite file {path} doesn't exist")
        self._uri = f"{Path(path).resolve().as_uri()}?mode=ro"
        self._rows_per_range = rows_per_range
        self._most_rows = Path(path).stat().st_size // _MIN_ROW_BYTES + 1
        tables = self._ask("SELECT name FROM sqlite_master WHERE type = 'table'")
        self._tables = {
            name.lower(): name for (name,) in tables if not name.startswith("sqlite_")
        }

    def names(self) -> list[str]:
        return list(self._tables)

    def _open(self, name: str) -> DataFrame:
        table = _quote(self._tables[name])
        columns = self._ask(
            "SELECT name, type FROM pragma_table_info(?)", self._tables[name]
        )
        schema = StructType(
            [StructField(c, self._type(table, c, dtype)) for c, dtype in columns]
        )
        return self._scan(table, ", ".join(map(_quote, schema.names)), schema)

    def _scan(self, table: str, projection: str, schema: StructType) -> DataFrame:
        """Scan a table in parallel, using equal-width ranges between its min and max row IDs."""
        uri = self._uri
        rows_per_range = self._rows_per_range
        arrow_schema = to_arrow_schema(schema)
        # SQLite only avoids a full table scan if min and max are queried separately.
        [(min_id,)] = self._ask(f"SELECT min(_rowid_) FROM {table}")
        [(max_id,)] = self._ask(f"SELECT max(_rowid_) FROM {table}")
        span = 0 if min_id is None else max_id - min_id + 1
        num_ranges = -(-min(span, self._most_rows) // rows_per_range)
        query = f"SELECT {projection} FROM {table} WHERE _rowid_ BETWEEN ? AND ?"

        # Nested functions are pickled by value, so executors don't need this package installed.
        def read_ranges(batches):
            import pyarrow as pa

            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for index in (
                    index for batch in batches for index in batch[0].to_pylist()
                ):
                    start, end = (
                        min_id + span * index // num_ranges,
                        min_id + span * (index + 1) // num_ranges,
                    )
                    cursor = connection.execute(query, (start, end - 1))
                    while rows := cursor.fetchmany(rows_per_range):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        num_partitions = max(1, min(num_ranges, parallelism(self.spark)))
        return self.spark.range(num_ranges, numPartitions=num_partitions).mapInArrow(
            read_ranges, schema
        )

    def _type(self, table: str, column: str, declared_type: str) -> DataType:
        if not declared_type:
            projection = f"DISTINCT typeof({_quote(column)})"
            schema = StructType().add("kind", TEXT)
            storage_classes = self._scan(table, projection, schema).distinct().collect()
            return (
                TEXT
                if ("text",) in storage_classes
                else AMOUNT if ("real",) in storage_classes else ID
            )
        matches = (
            dtype
            for keyword, dtype in _AFFINITIES.items()
            if keyword in declared_type.upper()
        )
        return next(matches, AMOUNT)

    def _ask(self, query: str, *params: object) -> list[tuple]:
        with closing(sqlite3.connect(self._uri, uri=True)) as connection:
            return connection.execute(query, params).fetchall()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
