"""Driver-side representation of a resolved catalogue, used to build report expressions."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Container, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession

from standledger.catalogue.formats import default_catalogue, read_catalogue
from standledger.catalogue.resolve import ANY, resolve
from standledger.catalogue.validation import find_validation_errors
from standledger.errors import CatalogueError

log = logging.getLogger(__name__)

Layout = Literal["star", "flat"]


@dataclass(frozen=True)
class PoolGroup:
    """A pool collection that matches the pools in ``members``, or all pools if ``is_any``."""

    members: frozenset[str]
    is_any: bool = False

    def __contains__(self, pool: str | None) -> bool:
        return self.is_any or pool in self.members

    def widened(self) -> PoolGroup:
        """Return a copy that treats an ``Any`` member as a wildcard, as flat flux rules do."""
        return PoolGroup(self.members, self.is_any or ANY in self.members)


@dataclass(frozen=True)
class Indicator:
    id: int
    name: str


@dataclass(frozen=True)
class FluxRule(Indicator):
    """Carbon transferred from ``source`` to ``sink`` by annual processes, disturbances or both."""

    source: PoolGroup
    sink: PoolGroup
    annual: bool
    disturbance: bool


@dataclass(frozen=True)
class PoolRule(Indicator):
    """Total carbon stock in ``pools``."""

    pools: PoolGroup


@dataclass(frozen=True)
class Formula(Indicator):
    """A signed sum of other indicators. Each term is a name and a sign (1 or -1)."""

    terms: tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class Rules:
    """The valid entries of one catalogue. ``Rules()`` is the empty catalogue."""

    fluxes: tuple[FluxRule, ...] = ()
    flux_collections: tuple[Formula, ...] = ()
    stock_changes: Mapping[Layout, tuple[Formula, ...]] = field(
        default_factory=lambda: {"star": (), "flat": ()}
    )
    pool_indicators: tuple[PoolRule, ...] = ()

    @classmethod
    def of(cls, catalogue_df: DataFrame) -> Rules:
        """Build rules from a catalogue table, which must have exactly one row."""
        rows = resolve(catalogue_df).take(2)
        if len(rows) != 1:
            raise CatalogueError(
                f"expected one catalogue, but got {'several' if rows else 'none'}"
            )
        row = rows[0]
        return cls(
            fluxes=tuple(
                _build_flux_rule(rule_id, entry)
                for rule_id, entry in enumerate(row.fluxes, 1)
            ),
            flux_collections=tuple(
                Formula(
                    rule_id, entry.name, tuple((member, 1) for member in entry.members)
                )
                for rule_id, entry in enumerate(row.flux_collections, 1)
            ),
            stock_changes={
                layout: tuple(
                    Formula(rule_id, entry.name, tuple(map(tuple, entry[layout])))
                    for rule_id, entry in enumerate(row.stock_changes, 1)
                )
                for layout in ("star", "flat")
            },
            pool_indicators=tuple(
                PoolRule(rule_id, entry.name, _build_pool_group(entry.pools))
                for rule_id, entry in enumerate(row.pool_indicators, 1)
            ),
        )

    def stock_changes_of_fluxes(self, layout: Layout) -> tuple[Formula, ...]:
        """Return the stock changes with each collection expanded into its flux indicators."""
        members = {
            collection.name: collection.terms for collection in self.flux_collections
        }

        def expand_collections(change: Formula) -> Formula:
            terms = (
                (flux, sign) for name, sign in change.terms for flux, _ in members[name]
            )
            return replace(change, terms=tuple(terms))

        return tuple(map(expand_collections, self.stock_changes[layout]))

    def fingerprint(self) -> str:
        """Return a SHA-256 hash for checking that stored reports were built with the same rules."""
        return hashlib.sha256(
            json.dumps(asdict(self), default=sorted).encode()
        ).hexdigest()

    def only(self, *names: str) -> Rules:
        """Return only the named stock changes and pool indicators, plus their dependencies."""
        changes = {
            layout: _filter_by_name(rules, names)
            for layout, rules in self.stock_changes.items()
        }
        collections = _filter_by_name(
            self.flux_collections, _get_term_names(changes["star"])
        )
        fluxes = _filter_by_name(self.fluxes, _get_term_names(collections))
        return Rules(
            fluxes, collections, changes, _filter_by_name(self.pool_indicators, names)
        )


#: A job's catalogue argument: rules, a JSON file path, or ``None`` for the default.
Catalogue = Rules | str | None


def load_rules(
    spark: SparkSession, path: str | None = None, strict: bool = False
) -> Rules:
    """Load rules from the default catalogue, or from a JSON file that replaces it entirely.

    Validation errors are logged and their rules skipped; ``strict`` raises ``CatalogueError``.
    """
    if path is None:
        return Rules.of(default_catalogue(spark))
    catalogue_df = read_catalogue(spark, path)
    errors = [
        f"{error.section} {error.name!r}: {error.problem} {error.target!r}"
        for error in find_validation_errors(catalogue_df).collect()
    ]
    if errors:
        message = f"catalogue {path} has faults: {'; '.join(sorted(errors))}"
        if strict:
            raise CatalogueError(message)
        log.warning(message)
    return Rules.of(catalogue_df)


def as_rules(spark: SparkSession, catalogue: Catalogue) -> Rules:
    return catalogue if isinstance(catalogue, Rules) else load_rules(spark, catalogue)


def _filter_by_name(rules: tuple, names: Container[str]) -> tuple:
    return tuple(rule for rule in rules if rule.name in names)


def _get_term_names(formulas: Iterable[Formula]) -> set[str]:
    return {name for formula in formulas for name, _ in formula.terms}


def _build_flux_rule(rule_id: int, entry: Row) -> FluxRule:
    pool_groups = _build_pool_group(entry.source), _build_pool_group(entry.sink)
    cause_flags = {"annual": False in entry.causes, "disturbance": True in entry.causes}
    return FluxRule(rule_id, entry.name, *pool_groups, **cause_flags)


def _build_pool_group(collection: Row) -> PoolGroup:
    return PoolGroup(frozenset(collection.members), collection.is_any)
