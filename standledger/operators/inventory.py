"""Tables for greenhouse gas inventories: gases, land-use change and disturbance effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from standledger.functions.amounts import ratio, total
from standledger.functions.columns import aggregate, join_on, select_columns
from standledger.functions.labels import (
    CAUSE_COLUMNS,
    EVENT_AGE_COLUMNS,
    IS_DISTURBANCE,
    IS_EMISSION,
    IS_HARVEST,
)
from standledger.operators.star import StarReports
from standledger.sources.runs import FlatRun

#: Molar mass (g/mol) of each gas and of carbon. Each gas has one carbon atom per molecule.
MOLAR_MASS = {"CO2": 44, "CH4": 16, "CO": 28}
CARBON_MOLAR_MASS = 12

#: Methane's 100-year global warming potential (GWP), relative to carbon dioxide.
METHANE_WARMING_POTENTIAL = 28.0

_CARBON_LOSS_AGGREGATES = {
    "emitted_tc": total("flux_tc", IS_EMISSION),
    "harvested_tc": total("flux_tc", IS_HARVEST),
}


def compute_gas_emissions(
    run: FlatRun, methane_gwp: float = METHANE_WARMING_POTENTIAL
) -> DataFrame:
    """Compute tonnes of each gas and of CO2 equivalent, by year, land class and cause.

    Carbon monoxide is reported but excluded from the CO2 equivalent.
    """
    emissions = select_columns(
        run["raw_fluxes"].where(f"year > 0 AND {IS_EMISSION}"),
        ["year", "unfccc_land_class", "to_pool", "flux_tc"],
        cause=f"if({IS_DISTURBANCE}, disturbance_type, 'Annual Process')",
    )
    gas_mass_exprs = {}
    for gas, molar_mass in MOLAR_MASS.items():
        carbon_total = total("flux_tc", f"to_pool = '{gas}'")
        gas_mass_exprs[f"{gas.lower()}_t"] = (
            f"double({carbon_total}) * {molar_mass} / {CARBON_MOLAR_MASS}"
        )
    gas_totals = aggregate(
        emissions, ["year", "unfccc_land_class", "cause"], **gas_mass_exprs
    )
    return gas_totals.selectExpr("*", f"co2_t + ch4_t * {float(methane_gwp)} AS co2e_t")


def compute_emission_factors(run: FlatRun, group_keys: Sequence[str]) -> DataFrame:
    """Compute carbon emitted and harvested per disturbed hectare, by type, ``group_keys`` and previous age."""
    keys = ["disturbance_type", *group_keys, "age_range_previous"]
    disturbance_filter = f"year > 0 AND {IS_DISTURBANCE}"
    areas = aggregate(
        run["raw_disturbances"].where(disturbance_filter), keys, dist_area=total("area")
    )
    carbon_losses = _with_outflow_areas(
        areas, run["raw_fluxes"].where(disturbance_filter), keys
    )
    per_hectare_exprs = {
        f"{name}_per_ha": ratio(name, "dist_area") for name in _CARBON_LOSS_AGGREGATES
    }
    return select_columns(
        carbon_losses, carbon_losses.columns, **per_hectare_exprs
    ).withColumnsRenamed(EVENT_AGE_COLUMNS)


def compute_land_class_transitions(reports: StarReports) -> DataFrame:
    """Compute the yearly land-use change matrix: area, share of the previous class, and carbon lost."""
    keys = ["year", "unfccc_land_class_previous", "unfccc_land_class"]
    events = reports.events().placed().where("year > 0")
    areas = aggregate(events, keys, dist_area=total("area"))
    previous_class_total = (
        "sum(dist_area) OVER (PARTITION BY year, unfccc_land_class_previous)"
    )
    shares = select_columns(
        areas, areas.columns, share=ratio("dist_area", previous_class_total)
    )
    return _with_outflow_areas(
        shares, reports.events().transfers([*keys, "to_pool"]), keys
    )


def disturbance_matrices(reports: StarReports) -> DataFrame:
    """Compute pool-to-pool transfers by disturbance type, in tonnes and as a share of source outflow."""
    transfers = reports.events().transfers([*CAUSE_COLUMNS, "from_pool", "to_pool"])
    total_outflow = (
        f"sum(flux_tc) OVER (PARTITION BY {', '.join(CAUSE_COLUMNS)}, from_pool)"
    )
    return select_columns(
        transfers, transfers.columns, share=ratio("flux_tc", total_outflow)
    )


def stock_change_by_cause(reports: StarReports) -> DataFrame:
    """Return yearly stock changes by disturbance type; annual processes have a null type."""
    return (
        reports.accounts().stock_change_totals(["year", *CAUSE_COLUMNS]).rows("flux_tc")
    )


def _with_outflow_areas(
    areas: DataFrame, fluxes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    carbon_losses = aggregate(
        fluxes.where(f"{IS_EMISSION} OR {IS_HARVEST}"), keys, **_CARBON_LOSS_AGGREGATES
    )
    zero_fill_exprs = {name: f"coalesce({name}, 0)" for name in _CARBON_LOSS_AGGREGATES}
    return select_columns(
        join_on(areas, carbon_losses, keys, "left"), areas.columns, **zero_fill_exprs
    )
