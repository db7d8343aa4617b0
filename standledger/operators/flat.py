"""The nine reports of a run in the flat layout.

Unlike the star-schema reports, these include spin-up years and do not filter totals by sign.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.catalogue.rules import PoolGroup, Rules
from standledger.functions.columns import aggregate, join_on, select_columns
from standledger.functions.labels import EVENT_AGE_COLUMNS, IS_DISTURBANCE
from standledger.operators import routing
from standledger.operators.density import per_hectare
from standledger.operators.totals import IndicatorTotals, mask_words_sql, pool_mask
from standledger.session import ThreadSafeCache
from standledger.sources.files import Materializer, keep_nothing
from standledger.sources.runs import FlatRun

_AGE_COLUMNS = {
    report_name: raw_name for raw_name, report_name in EVENT_AGE_COLUMNS.items()
}


class FlatReports:
    """Builds the reports of one flat run as lazy DataFrames.

    Three reports derive from the flux totals. A job that writes them all passes ``keep`` to
    materialize this intermediate table, so that it is computed only once.
    """

    def __init__(self, run: FlatRun, rules: Rules, keep: Materializer = keep_nothing):
        self.run = run
        self.rules = rules
        self._keep = keep
        self._shared = ThreadSafeCache()

    def all(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the builder of each reporting table whose inputs exist. All require ``raw_ages``."""
        event_tables = ["raw_disturbances", "raw_fluxes"]
        reports = {
            "v_flux_indicators": (self.flux_indicators, ["raw_fluxes"]),
            "v_flux_indicator_aggregates": (self.flux_aggregates, ["raw_fluxes"]),
            "v_stock_change_indicators": (self.stock_changes, ["raw_fluxes"]),
            "v_pool_indicators": (self.pool_indicators, ["raw_pools"]),
            "v_age_indicators": (self.age_indicators, []),
            "v_error_indicators": (self.error_indicators, ["raw_errors"]),
            "v_disturbance_fluxes": (self.disturbance_fluxes, event_tables),
            "v_disturbance_indicators": (self.disturbance_indicators, event_tables),
            "v_total_disturbed_areas": (
                self.total_disturbed_areas,
                ["raw_disturbances"],
            ),
        }
        return {
            name: builder
            for name, (builder, inputs) in reports.items()
            if all(table in self.run for table in ["raw_ages", *inputs])
        }

    # Intermediate totals that analyses can reuse without building report rows

    def flux_totals(self) -> IndicatorTotals:
        """Return flux indicator totals by state, disturbance type and code."""

        def compute() -> IndicatorTotals:
            totals = self.sum_fluxes(
                [*self.run.state, "disturbance_type", "disturbance_code"]
            )
            return totals.with_frame(self._keep("r_flux_groups", totals.frame))

        return self._shared.get("flux totals", compute)

    def sum_fluxes(self, keys: Sequence[str], where: str = "true") -> IndicatorTotals:
        """Sum flux indicators by ``keys``. Coarse groupings are safe, as there is no sign filter."""
        rules = self.rules.fluxes
        fluxes_with_masks = routing.add_pool_masks_by_name(
            self.run["raw_fluxes"].where(where), rules
        )
        mask_words = routing.indicator_mask_sql(rules, IS_DISTURBANCE)
        return IndicatorTotals.of_facts(
            fluxes_with_masks, keys, "flux_tc", rules, mask_words
        )

    def stock_change_totals(self, keys: Sequence[str]) -> IndicatorTotals:
        return self.sum_fluxes(keys).combine(
            self.rules.stock_changes_of_fluxes("flat"), keys
        )

    def pool_totals(self) -> IndicatorTotals:
        """Return pool indicator totals by state, leaving spin-up years unchanged."""
        rules = self.rules.pool_indicators
        membership_mask = pool_mask(
            "pool", [PoolGroup(rule.pools.members) for rule in rules]
        )
        pools_with_mask = self.run["raw_pools"].withColumn("_held", membership_mask)
        return IndicatorTotals.of_facts(
            pools_with_mask,
            self.run.state,
            "pool_tc",
            rules,
            mask_words_sql("_held", rules),
        )

    def event_carbon(self, flux_report: DataFrame | None = None) -> DataFrame:
        """Sum the carbon moved by disturbances as ``flux_tc``, by all labels except the pools.

        Pass a materialized ``disturbance_fluxes`` as ``flux_report`` to avoid scanning all fluxes.
        """
        flux_report = self.disturbance_fluxes() if flux_report is None else flux_report
        fluxes = flux_report.withColumnsRenamed(_AGE_COLUMNS)
        return aggregate(
            fluxes, [*self.run.event_labels, *EVENT_AGE_COLUMNS], flux_tc="sum(flux_tc)"
        )

    # Reports

    def flux_indicators(self) -> DataFrame:
        """Return carbon fluxes by flux indicator, state and disturbance type."""
        return self.flux_totals().rows("flux_tc")

    def flux_aggregates(self) -> DataFrame:
        """Aggregate flux indicators into flux collections, across disturbance types."""
        totals = self._to_combine().combine(self.rules.flux_collections, self.run.state)
        return totals.rows("flux_tc")

    def stock_changes(self) -> DataFrame:
        """Compute net carbon stock changes, such as NBP, as signed sums of flux collections."""
        formulas = self.rules.stock_changes_of_fluxes("flat")
        return self._to_combine().combine(formulas, self.run.state).rows("flux_tc")

    def stock_change_density(self) -> DataFrame:
        """Compute yearly stock changes per hectare, as for a star run. Not one of the nine reports."""
        simulated_ages = self.run["raw_ages"].where("year > 0")
        return per_hectare(self.stock_change_totals(["year"]), simulated_ages)

    def spinup_year(self) -> DataFrame:
        """Return one row with the year before the first simulated year, or 0 if there is none."""
        simulated_ages = self.run["raw_ages"].where("year > 0")
        return simulated_ages.selectExpr("coalesce(min(year) - 1, 0) AS spinup_year")

    def pool_indicators(self) -> DataFrame:
        """Return carbon stocks by pool indicator and state. Each spin-up year keeps its own row."""
        return assign_spinup_year(
            self.pool_totals().rows("pool_tc"), self.spinup_year().scalar()
        )

    def age_indicators(self) -> DataFrame:
        """Return the ``raw_ages`` rows, with the initial state mapped to its calendar year."""
        ages = self.run["raw_ages"]
        columns = ["year", *(name for name in ages.columns if name != "year")]
        return assign_spinup_year(
            select_columns(ages, columns), self.spinup_year().scalar()
        )

    def error_indicators(self) -> DataFrame:
        """Return the simulation errors unchanged."""
        return self.run["raw_errors"]

    def disturbance_fluxes(self) -> DataFrame:
        """Return the flux rows caused by disturbances, with the age ranges before and after."""
        fluxes = self.run["raw_fluxes"].where(IS_DISTURBANCE)
        return select_columns(
            fluxes,
            [c for c in fluxes.columns if c not in EVENT_AGE_COLUMNS],
            **_AGE_COLUMNS,
        )

    def disturbance_indicators(self, flux_report: DataFrame | None = None) -> DataFrame:
        """Return the area, carbon and carbon per hectare of each disturbance record with fluxes."""
        disturbances = self.run["raw_disturbances"]
        return match_events(
            disturbances, self.event_carbon(flux_report), self.run.event_labels
        )

    def total_disturbed_areas(self) -> DataFrame:
        """Sum the disturbed area, including events that moved no carbon."""
        return aggregate(
            self.run["raw_disturbances"], self.run.event_labels, dist_area="sum(area)"
        )

    def _to_combine(self) -> IndicatorTotals:
        """Reuse the flux totals if materialization is enabled; otherwise sum by state in one shuffle."""
        return (
            self.sum_fluxes(self.run.state)
            if self._keep is keep_nothing
            else self.flux_totals()
        )


def assign_spinup_year(df: DataFrame, spinup_year: Column) -> DataFrame:
    """Replace years of 0 or less with the calendar year of the initial state."""
    return df.withColumn(
        "year", F.when(F.col("year") <= 0, spinup_year).otherwise(F.col("year"))
    )


def match_events(
    disturbances: DataFrame, flux_totals: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Join each disturbance record to the full flux total for its labels and age ranges.

    The join is null-safe on labels, but a null age range never matches.
    """
    return select_columns(
        join_on(disturbances, flux_totals, labels, ids=list(EVENT_AGE_COLUMNS)),
        labels,
        **_AGE_COLUMNS,
        dist_area="area",
        dist_carbon="flux_tc",
        dist_carbon_per_ha="try_divide(flux_tc, area)",
    )
