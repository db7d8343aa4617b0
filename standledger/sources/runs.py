"""Access to a simulation run's validated input tables and land classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame

from standledger.errors import InputError
from standledger.functions.columns import quote
from standledger.functions.labels import EVENT_AGE_COLUMNS, state_columns
from standledger.session import ThreadSafeCache, run_concurrently
from standledger.sources import schemas
from standledger.sources.files import broadcast_if_small
from standledger.sources.tables import TableSource

#: Internal column identifying which batch of a distributed run a row belongs to.
BATCH_COLUMN = "_batch"


class Run(ABC):
    """Exposes a run's tables by name, as in ``run["fluxes"]``, validating each on first access."""

    def __init__(self, source: TableSource):
        self.source = source
        self.spark = source.spark
        self._tables = ThreadSafeCache()

    def __getitem__(self, table: str) -> DataFrame:
        return self._tables.get(
            table, lambda: self._conform(table, self.source.read(table))
        )

    def __contains__(self, table: str) -> bool:
        return table in self.source.names()

    def open(self, tables: Iterable[str]) -> Self:
        """Open and validate the given tables concurrently."""
        run_concurrently(
            self.spark, {table: partial(self.__getitem__, table) for table in tables}
        )
        return self

    @property
    def state(self) -> list[str]:
        """The columns that identify a state: year, classifiers, land class and age range."""
        return state_columns(self.classifiers)

    @property
    @abstractmethod
    def classifiers(self) -> list[str]:
        """The run-specific classifier columns, in source column order."""

    @abstractmethod
    def check(self) -> Self:
        """Validate all tables eagerly to fail fast on invalid input."""

    @abstractmethod
    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """Validate a table and conform its core columns to their declared names and types."""


class StarRun(Run):
    """A run in a star schema, with fact tables referencing locations, pools and events by ID."""

    @cached_property
    def classifiers(self) -> list[str]:
        columns = self.source.read("classifiersetdimension").columns
        return schemas.validate_classifier_names(
            [
                name
                for name in columns
                if name.lower() not in ("id", "jobid", BATCH_COLUMN)
            ]
        )

    @property
    def scope(self) -> list[str]:
        """The batch key columns, or an empty list if the run is not compiled per batch."""
        return get_batch_keys(self["classifiersetdimension"])

    def fixed_dimension(self, table: str) -> DataFrame:
        """Return a model-defined dimension table, with a broadcast hint if its files are small."""
        return self._tables.get(
            (table, "hinted"), lambda: broadcast_if_small(self[table])
        )

    def check(self) -> Self:
        missing = [table for table in schemas.STAR_TABLES if table not in self]
        if missing:
            raise InputError(f"the star run lacks the table(s) {', '.join(missing)}")
        return self.open(schemas.STAR_TABLES)

    def tables(self) -> dict[str, DataFrame]:
        self.check()
        return {table: self[table] for table in schemas.STAR_TABLES}

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        if table == "classifiersetdimension":
            df = _cast_classifiers_to_string(df, self.classifiers)
        return schemas.conform_to_schema(table, df, schemas.STAR_TABLES[table])


class FlatRun(Run):
    """A run in the flat layout, consisting of up to five denormalized tables."""

    @property
    def present(self) -> list[str]:
        """The names of the flat tables in this run, including empty tables."""
        return [table for table in schemas.FLAT_TABLES if table in self]

    @cached_property
    def classifiers(self) -> list[str]:
        """The classifier columns of ``raw_ages``, falling back to the first available table.

        A column such as ``Area`` is treated as a classifier, unless the core column ``area`` is
        missing, in which case it is used as that column.
        """
        table = next(iter(self.present), "raw_ages")
        columns = self.source.read(table).columns
        if table == "raw_ages":
            missing = schemas.FLAT_TABLES[table].keys() - columns
            classifier_names = [
                name
                for name in schemas.age_classifiers(columns)
                if name.lower() not in missing
            ]
        else:
            classifier_names = schemas.flat_classifiers(columns)
        return schemas.validate_classifier_names(classifier_names)

    @property
    def event_labels(self) -> list[str]:
        """The disturbance label columns, including run-specific ones but excluding age columns."""
        table = "raw_fluxes" if "raw_fluxes" in self else "raw_disturbances"
        excluded_columns = {
            *EVENT_AGE_COLUMNS,
            "from_pool",
            "to_pool",
            "flux_tc",
            "area",
        }
        return [name for name in self[table].columns if name not in excluded_columns]

    def check(self) -> Self:
        self.open(self.present)
        if "raw_disturbances" in self:
            schemas.require_columns(
                "raw_disturbances", self["raw_disturbances"], self.event_labels
            )
        return self

    def tables(self) -> dict[str, DataFrame]:
        self.check()
        return {table: self[table] for table in self.present}

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        core_columns = {
            **schemas.FLAT_TABLES[table],
            **dict.fromkeys(self.classifiers, schemas.TEXT),
        }
        if table == "raw_errors":
            # Error records are only passed through, so all of their columns are optional.
            columns = {name.lower() for name in df.columns}
            core_columns = {
                name: dtype
                for name, dtype in core_columns.items()
                if name.lower() in columns
            }
        return schemas.conform_to_schema(
            table,
            _cast_classifiers_to_string(df, self.classifiers),
            core_columns,
            keep_decimals=True,
        )


def get_batch_keys(*dfs: DataFrame) -> list[str]:
    """Return ``[BATCH_COLUMN]`` if every DataFrame has that column, otherwise an empty list."""
    return [BATCH_COLUMN] if all(BATCH_COLUMN in df.columns for df in dfs) else []


def _cast_classifiers_to_string(df: DataFrame, classifiers: list[str]) -> DataFrame:
    casts = {
        name: df[quote(name)].cast("string")
        for name, dtype in df.dtypes
        if name in classifiers and dtype != "string"
    }
    return df.withColumns(casts) if casts else df
