"""Resolve a user-supplied path or URI to a table source."""

from __future__ import annotations

from pyspark.sql import SparkSession

from standledger.errors import InputError
from standledger.sources.csv_folders import CsvFolder
from standledger.sources.database import MAX_CONNECTIONS, Database
from standledger.sources.files import ClusterPath
from standledger.sources.sqlite_file import SqliteFile
from standledger.sources.store import TableStore
from standledger.sources.tables import (
    CatalogSchema,
    ParquetFolder,
    StagedSource,
    TableSource,
)

Source = TableSource | str


def open_source(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> TableSource:
    """Open ``jdbc:URL``, ``sqlite:FILE``, ``catalog:SCHEMA``, ``csv:FOLDER`` or a Parquet folder.

    ``schema`` is lowercased and selects a database schema, or the subfolder of that name if one
    exists. A folder written by an earlier job is read as of its latest commit. Each database
    table is read using at most ``connections`` JDBC connections.
    """
    if isinstance(source, TableSource):
        return source
    schema = schema.lower() if schema else None
    if source.startswith("jdbc:"):
        return StagedSource(Database(spark, source, schema, connections=connections))
    if source.startswith("sqlite:"):
        return StagedSource(SqliteFile(spark, source.removeprefix("sqlite:")))
    if source.startswith("catalog:"):
        return CatalogSchema(
            spark, source.removeprefix("catalog:") or schema or "default"
        )

    folder = ClusterPath(spark, source.removeprefix("csv:"))
    if not folder.exists():
        raise InputError(f"folder {folder} doesn't exist")
    if schema and (folder / schema).exists():
        folder = folder / schema
    if source.startswith("csv:"):
        return CsvFolder(spark, str(folder))
    if any(name.startswith("version-") for name in folder.children()):
        return TableStore(spark, str(folder)).completed()
    return ParquetFolder(spark, str(folder))
