"""A directory of Parquet tables that are committed together atomically.

::

    target/
        version-000003-5c1f.../v_flux_indicators/part-...parquet
        version-000003-5c1f.../v_pool_indicators/part-...parquet
        _commits/000003.json

A job writes to a new version folder and then adds a small commit file listing the folders that
make up each table. Readers use the latest commit, so partial writes are never visible, the
previous tables stay readable while a job runs, and a retry cannot duplicate rows. Folders from
earlier jobs are never deleted; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from standledger.errors import StoreError
from standledger.functions.columns import select_columns, quote, union_all
from standledger.functions.labels import batch_table_name
from standledger.session import run_concurrently
from standledger.sources.files import ClusterPath, ManagedFolder
from standledger.sources.tables import Table, TableSource, resolve_table
from standledger.sources.views import (
    ExternalTable,
    ViewRegistry,
    select_from_folders,
    empty_select_sql,
)

log = logging.getLogger(__name__)

#: In a batch store, the table that lists each completed ``batch``, the report ``part`` that
#: contains it, the ``rules`` it was compiled with and the ``columns`` of each of its reports.
COMPLETED = "completed_batches"

#: Tables with this prefix are persisted for later jobs and hidden from table listings.
_INTERNAL_PREFIX = "r_"

#: A table with this column is partitioned by it on write.
SUBFOLDER = "_subfolder"


@dataclass
class StoredTable:
    """A table's schema and the folder of each of its parts, relative to the store root.

    ``filters`` holds a SQL predicate for each part in which only some rows are still valid.
    """

    schema: dict
    parts: dict[str, str]
    filters: dict[str, str] = field(default_factory=dict)


@dataclass
class Commit:
    """A full snapshot of a store. Number 0 is the empty store before the first commit."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {
            folder for table in self.tables.values() for folder in table.parts.values()
        }


def partition_by_batch(report_df: DataFrame) -> DataFrame:
    """Add a partition column derived from ``batch`` and rebalance on it to avoid small files."""
    keyed_df = select_columns(
        report_df, report_df.columns, **{SUBFOLDER: "coalesce(string(batch), 'null')"}
    )
    return keyed_df.hint("rebalance", SUBFOLDER)


class TableStore(TableSource):
    """The tables at ``path``, as of the latest commit when the store was opened or last written."""

    is_parquet = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = ClusterPath(spark, path)
        self.head = self._newest_commit()

    def names(self) -> list[str]:
        return [
            name for name in self.head.tables if not name.startswith(_INTERNAL_PREFIX)
        ]

    def completed(self) -> TableStore:
        """Return this store, or raise ``StoreError`` if it has no commits."""
        if not self.head.number:
            raise StoreError(f"no job has completed in {self.path}")
        return self

    def require_notes(self, **expected: object) -> None:
        """Raise ``StoreError`` if the tables were committed with different settings."""
        for key, value in expected.items():
            if self.head.notes.get(key, value) != value:
                raise StoreError(
                    f"the tables in {self.path} were made with different {key}"
                )

    def read_parts(self, name: str, parts: Iterable[str]) -> DataFrame:
        """Read the given parts of a table. Missing parts are treated as empty."""
        return self.read_table(self.head.tables[name], parts)

    def read_table(
        self, table: StoredTable, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read some or all parts of a table that may not be committed yet."""
        schema = StructType.fromJson(table.schema)
        paths_by_filter = defaultdict(list)
        for part in table.parts if parts is None else table.parts.keys() & parts:
            paths_by_filter[table.filters.get(part)].append(
                f"{self.path}/{table.parts[part]}"
            )
        scans = []
        for condition, paths in paths_by_filter.items():
            df = self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
            scans.append(df.where(condition) if condition else df)
        return union_all(scans) if scans else self.spark.sql(empty_select_sql(schema))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read Parquet directly."""
        return [
            f"{self.path}/{folder}" for folder in self.head.tables[name].parts.values()
        ]

    def new_version(self) -> ManagedFolder:
        """Return the folder for the next commit's files, invisible to readers until committed."""
        return ManagedFolder(self.path, f"version-{self.head.number + 1:06d}")

    def write(
        self, version: ManagedFolder, tables: Mapping[str, Table]
    ) -> dict[str, StoredTable]:
        """Write full tables to a version folder concurrently, without committing them."""

        def write_table(name: str) -> StoredTable:
            df = resolve_table(tables[name])
            partition_col = SUBFOLDER if SUBFOLDER in df.columns else None
            df.write.parquet(f"{version}/{name}", partitionBy=partition_col)
            log.info("wrote %s/%s", version, name)
            schema = StructType(
                [column for column in df.schema if column.name != partition_col]
            )
            return StoredTable(
                schema.jsonValue(), {version.name: f"{version.name}/{name}"}
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def commit(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping | None = None,
        extends: bool = False,
    ) -> None:
        """Commit ``tables`` as the store's entire contents and update its catalog entries.

        Entries for replaced tables are dropped first, so that readers never see a mix of old and
        new rows. If the commit only ``extends`` the tables, their entries stay available.
        """
        commit = Commit(self.head.number + 1, dict(tables), dict(notes or {}))
        commit_file = self._commit_file(commit.number)
        registries = self._registered()
        before, after = (
            self._queries(c) if registries else {} for c in (self.head, commit)
        )
        if not (extends or commit_file.exists()):
            for registry in registries:
                registry.drop(
                    name for name in before if before[name] != after.get(name)
                )
        try:
            commit_file.create(json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise StoreError(
                f"another job has changed {self.path}; run this one again"
            ) from error
        self.head = commit
        for registry in registries:
            unchanged = {
                name
                for name in registry.existing()
                if before.get(name) == after.get(name)
            }
            registry.create({name: after[name] for name in after.keys() - unchanged})

    def replace(
        self, tables: Mapping[str, Table], notes: Mapping | None = None
    ) -> TableStore:
        """Replace the store's entire contents with ``tables``."""
        self.commit(self.write(self.new_version(), tables), notes)
        return self

    def register(self, schema: str) -> None:
        """Register the tables in a Spark catalog schema and keep them in sync on later commits.

        A batch store gets one entry per batch and report, such as ``v_flux_indicators_7``.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
        registry = ViewRegistry(self.spark, schema, self.path.qualified())
        queries = self._queries(self.head)
        registry.drop(registry.existing() - queries.keys())
        registry.create(queries)
        if not (marker := self.path / f"_schemas/{schema.lower()}").exists():
            marker.create("")

    def is_registered(self) -> bool:
        """Return whether the tables are registered in any catalog schema."""
        return bool(self._registered())

    def unused_folders(self) -> list[str]:
        """List version folders that no current table references, for archiving or deletion."""
        referenced = {folder.split("/")[0] for folder in self.head.folders()}
        versions = [
            name for name in self.path.children() if name.startswith("version-")
        ]
        return [f"{self.path}/{name}" for name in versions if name not in referenced]

    def _open(self, name: str) -> DataFrame:
        return self.read_table(self.head.tables[name])

    def _registered(self) -> list[ViewRegistry]:
        schemas = [
            name for name in (self.path / "_schemas").children() if "." not in name
        ]
        existing = [
            name for name in schemas if self.spark.catalog.databaseExists(quote(name))
        ]
        return [
            ViewRegistry(self.spark, name, self.path.qualified()) for name in existing
        ]

    def _queries(self, commit: Commit) -> dict[str, str | ExternalTable]:
        """Map each of a commit's catalog names to its view SQL or external table."""
        build_select = partial(select_from_folders, self.path.qualified())
        tables = commit.tables
        if COMPLETED in tables:
            return self._batch_queries(tables)
        queries = {}
        for name, table in tables.items():
            if not name.startswith(_INTERNAL_PREFIX):
                schema = StructType.fromJson(table.schema)
                folders = sorted(table.parts.values())
                queries[name] = (
                    build_select(folders, schema.names)
                    if folders
                    else empty_select_sql(schema)
                )
        return queries

    def _batch_queries(
        self, tables: Mapping[str, StoredTable]
    ) -> dict[str, str | ExternalTable]:
        """Map each per-batch table name to its partition or a filtered view over shared files."""
        root = self.path.qualified()

        @cache
        def list_partitions(folder: str) -> set[str] | None:
            children = (self.path / folder).children()
            return (
                None
                if any(child.endswith(".parquet") for child in children)
                else set(children)
            )

        @cache
        def get_schema_and_ddl(name: str, *columns: str) -> tuple[StructType, str]:
            data_types = {
                f.name.lower(): f.dataType
                for f in StructType.fromJson(tables[name].schema)
            }
            schema = StructType(
                [StructField(column, data_types[column.lower()]) for column in columns]
            )
            return schema, ", ".join(
                f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema
            )

        def build_query(
            batch: int | None, part: str, name: str, columns: list[str]
        ) -> str | ExternalTable:
            folder = tables[name].parts[part]
            partition = f"{SUBFOLDER}={json.dumps(batch)}"
            if list_partitions(folder) is None:
                batch_filter = "batch IS NULL" if batch is None else f"batch = {batch}"
                return f"{select_from_folders(root, [folder], columns)} WHERE {batch_filter}"
            schema, ddl = get_schema_and_ddl(name, *columns)
            if partition in list_partitions(folder):
                return ExternalTable(f"{root}/{folder}/{partition}", ddl)
            return empty_select_sql(schema)

        return {
            batch_table_name(name, row.batch): build_query(
                row.batch, row.part, name, columns
            )
            for row in self.read_table(tables[COMPLETED]).toLocalIterator()
            for name, columns in row.columns.items()
        }

    def _commit_file(self, number: int) -> ClusterPath:
        return self.path / f"_commits/{number:06d}.json"

    def _newest_commit(self) -> Commit:
        files = (self.path / "_commits").children()
        numbers = [
            int(name.removesuffix(".json")) for name in files if name.endswith(".json")
        ]
        if not numbers:
            return Commit()
        record = json.loads(self._commit_file(max(numbers)).read_text())
        tables = {
            name: StoredTable(**table) for name, table in record["tables"].items()
        }
        return Commit(record["number"], tables, record["notes"])
