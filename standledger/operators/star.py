"""Build the twelve reports for a star-schema run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from standledger.catalogue.rules import Rules
from standledger.functions.columns import aggregate
from standledger.operators import dimensions as dims
from standledger.operators import routing
from standledger.operators.simulation_errors import aggregate_error_areas
from standledger.operators.star_events import Events
from standledger.operators.star_fluxes import FluxAccounts, aggregate_flux_groups
from standledger.operators.star_options import StarOptions
from standledger.operators.totals import IndicatorTotals, mask_words_sql
from standledger.session import ThreadSafeCache
from standledger.sources.files import Materializer, keep_nothing
from standledger.sources.runs import StarRun, get_batch_keys
from standledger.sources.schemas import validate_classifier_names


class StarReports:
    """Builds the reports of one star run as lazy DataFrames.

    Several reports share the valid locations, events, flux groups or areas. Jobs that write many
    reports pass ``keep`` to materialize these intermediate tables, so each is computed only once.
    """

    def __init__(
        self,
        run: StarRun,
        rules: Rules,
        options: StarOptions = StarOptions(),
        keep: Materializer = keep_nothing,
    ):
        self.run = run
        self.rules = rules
        self.options = options
        self._keep = keep
        self._shared = ThreadSafeCache()

    def all(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the report builders, keyed by table name."""
        return {
            "v_flux_indicators": self.flux_indicators,
            "v_flux_indicator_aggregates": self.flux_aggregates,
            "v_stock_change_indicators": self.stock_changes,
            "v_flux_indicators_density": self.flux_density,
            "v_flux_indicator_aggregates_density": self.flux_aggregate_density,
            "v_stock_change_indicators_density": self.stock_change_density,
            "v_pool_indicators": self.pool_indicators,
            "v_age_indicators": self.age_indicators,
            "v_error_indicators": self.error_indicators,
            "v_disturbance_indicators": self.disturbance_indicators,
            "v_total_disturbed_areas": self.total_disturbed_areas,
            "v_disturbance_fluxes": self.disturbance_fluxes,
        }

    def only(self, *indicators: str) -> StarReports:
        """Return reports restricted to the named stock changes and pool indicators."""
        return StarReports(self.run, self.rules.only(*indicators), self.options)

    # Reports

    def flux_indicators(self) -> DataFrame:
        """Return carbon flux by flux indicator, state and disturbance type."""
        return self.accounts().indicators()

    def flux_aggregates(self) -> DataFrame:
        """Roll up flux indicators into flux collections, across disturbance types."""
        return self.accounts().aggregates()

    def stock_changes(self) -> DataFrame:
        """Return net carbon stock changes, such as NBP, as signed sums of flux collections."""
        return self.accounts().stock_changes()

    def flux_density(self) -> DataFrame:
        """Return each flux indicator's yearly landscape total, in tonnes and per hectare."""
        return self.accounts().indicator_density(self.age_indicators())

    def flux_aggregate_density(self) -> DataFrame:
        """Return each flux collection's yearly landscape total, in tonnes and per hectare."""
        return self.accounts().aggregate_density(self.age_indicators())

    def stock_change_density(self) -> DataFrame:
        """Return each stock change's yearly landscape total, in tonnes and per hectare."""
        return self.accounts().stock_change_density(self.age_indicators())

    def pool_indicators(self) -> DataFrame:
        """Return carbon stocks after spin-up, by pool indicator and state."""
        df = self.pool_totals(self._state).rows("pool_tc", id_as="indicator_id")
        labels = [
            *self.run.classifiers,
            "unfccc_land_class",
            "indicator",
            "year",
            "age_range",
        ]
        return self.options.report(df, ["indicator_id", *labels], "pool_tc")

    def age_indicators(self) -> DataFrame:
        """Return area after spin-up by state, using the location's age range."""
        df = self._shared.get(
            "areas", lambda: self._keep("r_area", self.areas(self._state))
        )
        return self.options.report(df, self.run.state, "area")

    def error_indicators(self) -> DataFrame:
        """Return the area affected by each simulation error, by year and stratum."""
        own_area = self.options.error_area == "location"
        if own_area:
            validate_classifier_names(self.run.classifiers, "locations")
        df = aggregate_error_areas(self.run, self.locations(), own_area)
        labels = ["year", *self.run.classifiers, "module", "error"]
        return self.options.report(
            df, [*labels, "locations"] if own_area else labels, "area"
        )

    def disturbance_indicators(self) -> DataFrame:
        """Return the area and carbon flux of events with fluxes, by state transition."""
        return self.events().disturbance_indicators(self.options)

    def total_disturbed_areas(self) -> DataFrame:
        """Return the total disturbed area, including events with no carbon flux."""
        return self.events().total_disturbed_areas(self.options)

    def disturbance_fluxes(self) -> DataFrame:
        """Return pool-to-pool transfers caused by disturbances, by state transition."""
        return self.events().disturbance_fluxes(self.options)

    # Intermediate results that analyses can use without building the final reports

    def locations(self) -> DataFrame:
        """Return the valid locations with their labels and per-location area."""
        return self._shared.get(
            "locations",
            lambda: self._keep("r_location", dims.get_valid_locations(self.run)),
        )

    def events(self) -> Events:
        """Return the run's disturbance events with their types and previous states."""
        return self._shared.get(
            "events", lambda: Events(self.run, self.locations(), self._keep)
        )

    def accounts(self) -> FluxAccounts:
        """Return the run's flux groups and the totals derived from them."""

        def build_accounts() -> FluxAccounts:
            groups = aggregate_flux_groups(
                self.run, self.locations(), self.run["fluxes"], self.rules
            )
            materialized = groups.with_frame(self._keep("r_flux_groups", groups.frame))
            return FluxAccounts(
                materialized, self.run.classifiers, self.rules, self.options
            )

        return self._shared.get("accounts", build_accounts)

    def pool_totals(self, keys: Sequence[str]) -> IndicatorTotals:
        """Sum each pool indicator's carbon after spin-up by the given state columns."""
        rules = self.rules.pool_indicators
        pools = self.run["pools"]
        masks = routing.build_pool_mask_lookup(
            self.run, "poolid", "_held", [rule.pools for rule in rules]
        )
        location_totals = IndicatorTotals.of_facts(
            dims.lookup(pools, masks, "poolid"),
            [*get_batch_keys(pools), "locationdimid"],
            "poolvalue",
            rules,
            mask_words_sql("_held", rules),
        )
        return location_totals.with_frame(self._after_spinup(location_totals.frame)).by(
            keys
        )

    def areas(self, keys: Sequence[str]) -> DataFrame:
        """Sum the simulated ``area`` after spin-up by the given state columns."""
        location_areas = self._after_spinup(dims.sum_area_by_location(self.run))
        return aggregate(location_areas, keys, area="sum(area)")

    @property
    def _state(self) -> list[str]:
        return [*self.run.scope, *self.run.state]

    def _after_spinup(self, location_totals: DataFrame) -> DataFrame:
        states = dims.states(self.run, self.locations()).where("year > 0")
        return dims.lookup(location_totals, states, "locationdimid")
