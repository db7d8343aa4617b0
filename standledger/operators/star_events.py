"""Build the disturbance reports for a star run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from standledger.functions.amounts import ratio
from standledger.functions.columns import aggregate, select_columns
from standledger.functions.labels import (
    CAUSE_COLUMNS,
    EVENT_AGE_COLUMNS,
    previous_columns,
)
from standledger.operators import dimensions as dims
from standledger.operators.star_options import StarOptions
from standledger.sources.files import Materializer, keep_nothing
from standledger.sources.runs import StarRun
from standledger.sources.schemas import validate_classifier_names


class Events:
    """A run's disturbance events at its valid ``locations``.

    Every output needs each event's type and previous state, so ``keep`` can materialize that join.
    """

    def __init__(
        self, run: StarRun, locations: DataFrame, keep: Materializer = keep_nothing
    ):
        self.run = run
        self._states = dims.states(run, locations)
        self._labelled = keep(
            "r_event", dims.with_previous_state(run, dims.events(run), locations)
        )

    def placed(self) -> DataFrame:
        """Return events of known type with valid previous and current locations, and both states."""
        return dims.lookup_location(self.run, self._labelled, self._states)

    def transfers(self, group_by: Sequence[str]) -> DataFrame:
        """Sum the disturbance ``flux_tc`` between known pools by the given columns."""
        fluxes = dims.with_pool_names(
            self.run, self._fluxes(["poolsrcdimid", "pooldstdimid"])
        )
        return aggregate(fluxes, [*self.run.scope, *group_by], flux_tc="sum(flux_tc)")

    def total_disturbed_areas(self, options: StarOptions) -> DataFrame:
        labels = self._transition()
        df = aggregate(self.placed(), [*self.run.scope, *labels], dist_area="sum(area)")
        return options.report(df, labels, "dist_area")

    def disturbance_indicators(self, options: StarOptions) -> DataFrame:
        labels = [*self._transition(), *EVENT_AGE_COLUMNS.values()]
        keys = [*self.run.scope, *labels]
        measures = {"dist_area": "sum(area)", "dist_carbon": "sum(flux_tc)"}
        if options.disturbance_area == "per_module":
            df = aggregate(self._fluxes(["moduleinfodimid"]), keys, **measures)
        else:
            validate_classifier_names(self.run.classifiers, "events")
            event_measures = {"area": "max(area)", "flux_tc": "sum(flux_tc)"}
            events = aggregate(
                self._fluxes([]), [*keys, "disturbancedimid"], **event_measures
            )
            df = aggregate(events, keys, events="count(*)", **measures)
            labels.append("events")
        report = options.report(df, labels, *measures)
        return select_columns(
            report, report.columns, dist_carbon_per_ha=ratio("dist_carbon", "dist_area")
        )

    def disturbance_fluxes(self, options: StarOptions) -> DataFrame:
        labels = [
            *self._transition(),
            *EVENT_AGE_COLUMNS.values(),
            "from_pool",
            "to_pool",
        ]
        return options.report(self.transfers(labels), labels, "flux_tc")

    def _transition(self) -> list[str]:
        classifiers = self.run.classifiers
        land_classes = ["unfccc_land_class", "unfccc_land_class_previous"]
        return [
            *classifiers,
            *previous_columns(classifiers),
            *land_classes,
            "year",
            *CAUSE_COLUMNS,
        ]

    def _fluxes(self, id_columns: list[str]) -> DataFrame:
        """Sum disturbance fluxes after spin-up by location, event and ``id_columns``.

        Includes the previous and current states. The current state comes from the flux's
        location, which may differ from the event's.
        """
        event_fluxes = self.run["fluxes"].where("disturbancedimid IS NOT NULL")
        totals_by_id = dims.sum_by_ids(
            event_fluxes,
            ["locationdimid", "disturbancedimid", *id_columns],
            flux_tc="sum(fluxvalue)",
        )
        with_states = dims.lookup_location(
            self.run, totals_by_id, self._states.where("year > 0")
        )
        events = self._labelled.drop("locationdimid")
        return dims.lookup_event(with_states, events, "inner").withColumnsRenamed(
            EVENT_AGE_COLUMNS
        )
