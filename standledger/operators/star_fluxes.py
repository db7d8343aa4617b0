"""Aggregate a star run's flux rows into flux indicators, flux collections and stock changes.

The positive-only filter is non-linear, so it must be applied at exactly the *flux group* grain
(indicator, state and cause), before any roll-up or netting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from standledger.catalogue.rules import Rules
from standledger.functions.columns import select_columns, union_all
from standledger.functions.labels import CAUSE_COLUMNS, state_columns
from standledger.operators import dimensions as dims
from standledger.operators import routing
from standledger.operators.density import per_hectare
from standledger.operators.star_options import StarOptions
from standledger.operators.totals import IndicatorTotals
from standledger.sources.files import is_broadcastable
from standledger.sources.runs import StarRun, get_batch_keys

#: Non-null event join key. A null-safe join couldn't reuse the shuffle from aggregating by event id.
_EVENT_KEY = {
    "_event_id": "coalesce(disturbancedimid, 0)",
    "_annual": "disturbancedimid IS NULL",
}


def aggregate_flux_groups(
    run: StarRun, locations: DataFrame, fluxes: DataFrame, rules: Rules
) -> IndicatorTotals:
    """Sum flux rows by indicator, state and cause, without filtering on sign.

    The totals are wide, so when ``locations`` is too large to broadcast, dimensions are joined to
    the ids alone first. Joining that result to the totals then reuses the aggregation's shuffle.
    """

    def sum_fluxes(df: DataFrame, keys: Sequence[str]) -> IndicatorTotals:
        mask_words = routing.indicator_mask_sql(
            rules.fluxes, "disturbancedimid IS NOT NULL"
        )
        with_masks = routing.add_pool_masks_by_id(df, rules.fluxes, run)
        return IndicatorTotals.of_facts(
            with_masks, keys, "fluxvalue", rules.fluxes, mask_words
        )

    id_columns = ["locationdimid", "disturbancedimid"]
    if get_batch_keys(fluxes) or is_broadcastable(locations):
        enriched = with_state_and_cause(
            run, locations, sum_fluxes(fluxes, [*get_batch_keys(fluxes), *id_columns])
        )
        return enriched.by(enriched.keys)

    states = dims.states(run, locations)
    annual_labels = select_columns(
        states, states.columns, disturbancedimid="bigint(NULL)"
    )
    disturbance_ids = (
        select_columns(fluxes, id_columns)
        .where("disturbancedimid IS NOT NULL")
        .distinct()
    )
    labels = union_all(
        [_labelled(run, locations, disturbance_ids), annual_labels], fill_missing=True
    )
    join_keys = ["locationdimid", *_EVENT_KEY]
    group_keys = [*run.scope, *run.state, *CAUSE_COLUMNS]
    totals_by_id = sum_fluxes(
        select_columns(fluxes, fluxes.columns, **_EVENT_KEY), join_keys
    )
    enriched = totals_by_id.frame.join(
        select_columns(labels, ["locationdimid", *group_keys], **_EVENT_KEY), join_keys
    )
    return totals_by_id.with_frame(enriched).by(group_keys)


def with_state_and_cause(
    run: StarRun, locations: DataFrame, totals_by_id: IndicatorTotals
) -> IndicatorTotals:
    """Join state and cause to totals keyed by location and event id, dropping invalid locations."""
    enriched = _labelled(run, locations, totals_by_id.frame)
    return totals_by_id.with_frame(enriched, [*run.scope, *run.state, *CAUSE_COLUMNS])


def _labelled(run: StarRun, locations: DataFrame, df: DataFrame) -> DataFrame:
    with_states = dims.lookup_location(run, df, dims.states(run, locations))
    return dims.lookup_event(with_states, dims.get_event_causes(run))


@dataclass(frozen=True)
class FluxAccounts:
    """Derives totals and reports from full-run, merged or streaming flux groups."""

    groups: IndicatorTotals
    classifiers: Sequence[str]
    rules: Rules
    options: StarOptions = StarOptions()

    def indicator_totals(self) -> IndicatorTotals:
        """Return the flux groups, applying the positive-only filter if enabled."""
        return self.groups.above_zero() if self.options.positive_only else self.groups

    def collection_totals(self, keys: Sequence[str]) -> IndicatorTotals:
        """Aggregate flux collections by any subset of the flux group keys."""
        return self._as_reported(self.indicator_totals()).combine(
            self.rules.flux_collections, keys
        )

    def stock_change_totals(self, keys: Sequence[str]) -> IndicatorTotals:
        """Aggregate stock changes by any subset of the flux group keys."""
        if not self.options.rounded:
            return self.indicator_totals().combine(
                self.rules.stock_changes_of_fluxes("star"), keys
            )
        collections = self.collection_totals(list(dict.fromkeys([*self._state, *keys])))
        return collections.compacted().combine(self.rules.stock_changes["star"], keys)

    def indicators(self) -> DataFrame:
        df = self.groups.rows("flux_tc", id_as="flux_indicator_id")
        if self.options.positive_only:
            df = df.where("flux_tc > 0")
        labels = [
            *self.classifiers,
            "unfccc_land_class",
            "indicator",
            "year",
            *CAUSE_COLUMNS,
            "age_range",
        ]
        return self.options.report(df, ["flux_indicator_id", *labels], "flux_tc")

    def aggregates(self) -> DataFrame:
        id_column = "flux_indicator_collection_id"
        df = self.collection_totals(self._state).rows("flux_tc", id_as=id_column)
        labels = [id_column, "indicator", *state_columns(self.classifiers)]
        return self.options.report(df, labels, "flux_tc")

    def stock_changes(self) -> DataFrame:
        df = self.stock_change_totals(self._state).rows("flux_tc")
        labels = [
            "indicator",
            *self.classifiers,
            "unfccc_land_class",
            "year",
            "age_range",
        ]
        return self.options.report(df, labels, "flux_tc")

    def indicator_density(self, areas: DataFrame) -> DataFrame:
        return per_hectare(
            self._as_reported(self.indicator_totals()).by(self._year), areas
        )

    def aggregate_density(self, areas: DataFrame) -> DataFrame:
        return per_hectare(self._yearly(self.collection_totals), areas)

    def stock_change_density(self, areas: DataFrame) -> DataFrame:
        return per_hectare(self._yearly(self.stock_change_totals), areas)

    @property
    def _state(self) -> list[str]:
        return [key for key in self.groups.keys if key not in CAUSE_COLUMNS]

    @property
    def _year(self) -> list[str]:
        return [*get_batch_keys(self.groups.frame), "year"]

    def _as_reported(self, totals: IndicatorTotals) -> IndicatorTotals:
        """Apply the report precision, so that the next stage sums the values as reported."""
        return totals.compacted() if self.options.rounded else totals

    def _yearly(
        self, aggregate_by: Callable[[Sequence[str]], IndicatorTotals]
    ) -> IndicatorTotals:
        if self.options.rounded:
            return aggregate_by(self._state).compacted().by(self._year)
        return aggregate_by(self._year)
