"""Incrementally updated tables whose merge cost does not grow with table size.

A delivery only changes the *groups* (year, stratum and land class) that it has rows for. Groups are
ordered by year, then by a hash of their leading classifier, and split into range *partitions* of
bounded size. A work unit or year therefore spans few partitions, and only those are rewritten. New
partitions and the delivery record are committed atomically, so a delivery is applied exactly once
even if a job is interrupted and retried.

A group's hash determines whether it is a partition boundary. Partitions therefore split as groups
arrive, without counting or rebalancing, and are independent of delivery order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, select_columns, row_hash, union_all
from standledger.session import run_concurrently, parallelism
from standledger.sources.files import Materializer, ManagedFolder
from standledger.sources.store import StoredTable, TableStore

#: Name of the partition column, which is also the partition folder prefix.
PARTITION_COLUMN = "_part"

#: Average number of groups per partition. Each group has a few hundred report rows.
GROUPS_PER_PARTITION = 2_000

#: Average number of partitions that each task aggregates and writes in a large merge.
_PARTITIONS_PER_TASK = 4


@dataclass(frozen=True)
class Increment:
    """New rows to merge into a stored table.

    ``sums`` maps each measure to its aggregate expression; all other columns form the null-safe
    merge key. If ``sums`` is ``None``, the rows are appended without aggregation.
    """

    rows: DataFrame
    sums: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Update:
    """The changes that a delivery makes to a set of co-partitioned tables.

    ``derive`` computes derived tables from the updated partitions. Its inputs include
    ``PARTITION_COLUMN``, which it must preserve if it changes a row's group. ``everywhere`` forces
    a full refresh, for changes that also affect groups without new rows. ``appended`` holds rows
    to append without merging.
    """

    increments: Mapping[str, Increment]
    derive: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]] | None = None
    everywhere: bool = False
    appended: Mapping[str, DataFrame] = field(default_factory=dict)

    def stored(self, materialize: Materializer) -> Update:
        """Return a copy with the increments materialized, since they are read twice."""
        materialized = {
            name: replace(inc, rows=materialize(name, inc.rows))
            for name, inc in self.increments.items()
        }
        return replace(self, increments=materialized)


def get_report_group_columns(classifiers: Sequence[str]) -> list[str]:
    """Return the grouping columns shared by all stratum-level reports and their roll-ups."""
    return ["year", *classifiers, "unfccc_land_class"]


class IncrementalTables:
    """The tables of a store, partitioned on the ``group`` columns for incremental updates."""

    def __init__(
        self,
        store: TableStore,
        group: Sequence[str],
        groups_per_part: int | None = None,
    ):
        self.store = store
        partition_size = (
            store.head.notes.get("groups_per_part")
            or groups_per_part
            or GROUPS_PER_PARTITION
        )
        self._layout = {"group": list(group), "groups_per_part": partition_size}
        store.require_notes(**self._layout)
        self._position = F.expr(_position(group))
        self._own_parts: dict[str, ManagedFolder] = {}

    def add(self, updates: Sequence[Update], metadata: Mapping[str, object]) -> None:
        """Apply one delivery's updates and commit them atomically with its metadata."""
        store = self.store
        previous = self.store.head
        version = self.store.new_version()
        tables = dict(previous.tables)
        boundaries = dict(previous.notes.get("part_starts", {}))
        for update in updates:
            first_table = next(iter(update.increments))
            stale_partitions, boundaries[first_table] = self._locate(
                update, boundaries.get(first_table)
            )
            tables |= self._apply(
                update, version, stale_partitions, boundaries[first_table]
            )
        metadata = {
            **previous.notes,
            **self._layout,
            "part_starts": boundaries,
            **metadata,
        }
        store.commit(tables, metadata, extends=True)
        self._remove_own_parts_except(previous.folders() | store.head.folders())

    def _locate(
        self, update: Update, boundaries: list[int] | None
    ) -> tuple[set[str] | None, list[int]]:
        """Return the partitions to rewrite (``None`` for all) and the updated lower boundaries."""
        old_boundaries = boundaries or [0]
        groups_df = union_all(
            select_columns(inc.rows, self._layout["group"])
            for inc in update.increments.values()
        )
        is_boundary = (
            F.pmod(F.xxhash64(self._position), F.lit(self._layout["groups_per_part"]))
            == 0
        )
        boundary_col = F.when(is_boundary, self._position)
        affected = (
            self._with_part(groups_df, old_boundaries)
            .select(PARTITION_COLUMN, boundary_col)
            .distinct()
            .collect()
        )
        stale_partitions = {str(old_boundaries[index]) for index, _ in affected}
        new_boundaries = sorted(
            {*old_boundaries, *(start for _, start in affected if start is not None)}
        )
        return (
            stale_partitions if boundaries and not update.everywhere else None
        ), new_boundaries

    def _apply(
        self,
        update: Update,
        version: ManagedFolder,
        stale_partitions: set[str] | None,
        boundaries: list[int],
    ) -> dict[str, StoredTable]:
        store = self.store
        stored_tables = self.store.head.tables

        def get_unchanged_partitions(name: str) -> dict[str, str]:
            partitions = (
                stored_tables[name].parts
                if name in stored_tables and stale_partitions is not None
                else {}
            )
            return {
                key: folder
                for key, folder in partitions.items()
                if key not in stale_partitions
            }

        def merge_increment(name: str, increment: Increment) -> DataFrame:
            df = increment.rows
            unchanged = get_unchanged_partitions(name)
            if name in stored_tables:
                df = store.read_parts(
                    name, stored_tables[name].parts.keys() - unchanged
                ).unionByName(df)
            if increment.sums is None:
                return df
            # Few rows share a key, so partial aggregation before the shuffle would waste memory.
            num_partitions = max(1, len(boundaries) - len(unchanged))
            num_tasks = min(
                num_partitions,
                max(parallelism(store.spark), num_partitions // _PARTITIONS_PER_TASK),
            )
            df = self._with_part(df, boundaries).repartition(
                num_tasks, PARTITION_COLUMN
            )
            return aggregate(df, df.drop(*increment.sums).columns, **increment.sums)

        write = partial(self._write, version, boundaries)
        aggregated = {
            name for name, inc in update.increments.items() if inc.sums is not None
        }
        new_tables = write(
            {
                name: merge_increment(name, inc)
                for name, inc in update.increments.items()
            },
            aggregated,
        )
        if update.derive:
            updated_dfs = {
                name: self._with_part(store.read_table(new_tables[name]), boundaries)
                for name in new_tables
            }
            new_tables |= write(update.derive(updated_dfs))
        for name, table in new_tables.items():
            table.parts |= get_unchanged_partitions(name)
        for name, table in store.write(version, update.appended).items():
            existing = stored_tables.get(name, table)
            new_tables[name] = replace(existing, parts=existing.parts | table.parts)
        return new_tables

    def _write(
        self,
        version: ManagedFolder,
        boundaries: list[int],
        tables: Mapping[str, DataFrame],
        prepartitioned: Collection[str] = (),
    ) -> dict[str, StoredTable]:
        """Write partitioned tables. Those named in ``prepartitioned`` need no further shuffle."""

        def write_table(name: str) -> StoredTable:
            folder, df = version.path / name, tables[name]
            df = (
                df
                if PARTITION_COLUMN in df.columns
                else self._with_part(df, boundaries)
            )
            df = (
                df if name in prepartitioned else df.hint("rebalance", PARTITION_COLUMN)
            )
            df.write.partitionBy(PARTITION_COLUMN).parquet(str(folder))
            partitions = {
                str(
                    boundaries[int(child.removeprefix(f"{PARTITION_COLUMN}="))]
                ): f"{version.name}/{name}/{child}"
                for child in folder.children()
                if child.startswith(PARTITION_COLUMN)
            }
            self._own_parts.update(dict.fromkeys(partitions.values(), version))
            return StoredTable(df.drop(PARTITION_COLUMN).schema.jsonValue(), partitions)

        return run_concurrently(
            self.store.spark, {name: partial(write_table, name) for name in tables}
        )

    def _with_part(self, df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
        """Add each row's partition index, found by binary search over ``boundaries``."""
        splits = [-math.inf, *map(float, boundaries), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol=PARTITION_COLUMN
        )
        bucketed_df = bucketizer.transform(df.withColumn("_position", self._position))
        return select_columns(
            bucketed_df,
            df.columns,
            **{PARTITION_COLUMN: f"int({PARTITION_COLUMN}) - 1"},
        )

    def _remove_own_parts_except(self, retained_folders: set[str]) -> None:
        """Delete this writer's superseded partitions so long-running streams don't fill the disk."""
        for folder in set(self._own_parts) - retained_folders:
            self._own_parts.pop(folder).remove(folder.partition("/")[2])


def _position(group: Sequence[str]) -> str:
    """Return SQL for a group's sort key, limited to 52 bits so a double represents it exactly."""
    label_columns = [name for name in group if name != "year"]
    year_expr = "pmod(coalesce(year, 0), 256L)" if "year" in group else "0L"
    leading_hash = f"pmod({row_hash(label_columns[:1])}, {1 << 24})"
    group_hash = f"pmod({row_hash(group)}, {1 << 20})"
    return f"shiftleft({year_expr}, 44) + shiftleft({leading_hash}, 20) + {group_hash}"
