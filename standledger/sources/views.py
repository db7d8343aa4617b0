"""Register stored tables in the Spark catalog as views or external tables over their folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote as url_quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from standledger.errors import StoreError
from standledger.functions.columns import sql_literal, quote, quote_all
from standledger.session import run_concurrently

#: The table property that identifies the store that owns a catalog entry.
_OWNER_PROPERTY = "standledger.store"


class ExternalTable(NamedTuple):
    """A Parquet folder and its ``columns`` as DDL. Unlike a view, creating it runs no Spark job."""

    path: str
    columns: str


def select_from_folders(
    root: str, folders: Sequence[str], columns: Sequence[str]
) -> str:
    """Build SQL that selects ``columns`` from one or more Parquet folders under ``root``."""
    path = (
        f"{root}/{folders[0]}"
        if len(folders) == 1
        else f"{root}/{{{','.join(folders)}}}"
    )
    select_exprs = (f"{column} AS {column}" for column in quote_all(columns))
    return f"SELECT {', '.join(select_exprs)} FROM parquet.{quote(path)}"


def empty_select_sql(schema: StructType) -> str:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


class ViewRegistry:
    """A store's catalog entries in one schema. Tables not created by a store are never modified."""

    def __init__(self, spark: SparkSession, schema: str, store_path: str):
        self.spark = spark
        self._schema = quote(schema)
        self._owner = url_quote(store_path, safe="/:")

    def existing(self) -> set[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._schema}").collect()
        return {table.tableName for table in tables if not table.isTemporary}

    def create(self, queries: Mapping[str, str | ExternalTable]) -> None:
        """Create or replace catalog entries, including any owned by another store."""
        to_replace = self.existing() & queries.keys()
        if conflicts := sorted(name for name in to_replace if not self._owner_of(name)):
            raise StoreError(
                f"{self._schema} has tables of its own named {', '.join(conflicts)}"
            )

        def create_entry(name: str) -> None:
            query = queries[name]
            properties = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}')"
            if name in to_replace and (
                isinstance(query, ExternalTable) or not self._is_view(name)
            ):
                self._drop(name)
            if isinstance(query, ExternalTable):
                table_ddl = f"{self._qualified(name)} ({query.columns}) USING parquet"
                self.spark.sql(
                    f"CREATE TABLE {table_ddl} LOCATION {sql_literal(query.path)} {properties}"
                )
            else:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self._qualified(name)} {properties} AS {query}"
                )

        run_concurrently(
            self.spark, {name: partial(create_entry, name) for name in queries}
        )

    def drop(self, names: Iterable[str]) -> None:
        """Drop the given entries if this store owns them. Data files are not deleted."""
        for name in self.existing().intersection(names):
            if self._owner_of(name) == self._owner:
                self._drop(name)

    def _drop(self, name: str) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if self._is_view(name) else 'TABLE'} {self._qualified(name)}"
        )

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(self._qualified(name)).tableType == "VIEW"

    def _owner_of(self, name: str) -> str | None:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified(name)}"
        ).collect()
        return dict(properties).get(_OWNER_PROPERTY)

    def _qualified(self, name: str) -> str:
        return f"{self._schema}.{quote(name)}"
