"""Carbon and area balance checks for a run, and reconciliation of differences between reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from standledger.functions.amounts import TOLERANCE, total
from standledger.functions.columns import (
    aggregate,
    join_on,
    select_columns,
    quote,
    union_all,
)
from standledger.functions.labels import CAUSE_COLUMNS, IS_DISTURBANCE, previous_columns
from standledger.functions.years import previous_year_value
from standledger.operators import dimensions as dims
from standledger.operators import routing
from standledger.operators.batches import batched
from standledger.operators.star import StarReports
from standledger.operators.star_fluxes import with_state_and_cause
from standledger.operators.totals import IndicatorTotals, indicator_name
from standledger.sources.runs import BATCH_COLUMN, FlatRun, StarRun

#: An accounting identity: a stock change and the signed stock changes that must sum to it.
Identity = tuple[str, Mapping[str, int]]

#: Identities implied by the definitions in the built-in catalogue.
DEFAULT_IDENTITIES: dict[str, Identity] = {
    "nep": ("NEP", {"NPP": 1, "Rh": -1}),
    "nbp": ("NBP", {"NEP": 1, "Disturbance Losses": -1}),
    "ecosystem": (
        "Delta Total Ecosystem",
        {"Delta Total Biomass": 1, "Delta Total DOM": 1},
    ),
    "gases": (
        "Total Emissions",
        {"Total CO2 Emissions": 1, "Total CO Emissions": 1, "Total CH4 Emissions": 1},
    ),
    "harvest": (
        "Total Harvest (Biomass + Snags)",
        {"Total Harvest (Biomass)": 1, "Total Harvest (Snags)": 1},
    ),
}


def check_accounting_identities(
    reports: StarReports, identities: Mapping[str, Identity] = DEFAULT_IDENTITIES
) -> DataFrame:
    """Check the identities for every state with a stock change, and count violations by year."""
    totals = reports.accounts().stock_change_totals(reports.run.state)

    def signed_sum_sql(terms: Mapping[str, int]) -> str:
        return " + ".join(
            f"{sign} * coalesce({totals.amount(name)}, 0)"
            for name, sign in terms.items()
        )

    identity_structs = ", ".join(
        f"('{name}' AS identity, {signed_sum_sql({left: 1})} AS left_tc, {signed_sum_sql(right)} AS right_tc)"
        for name, (left, right) in identities.items()
    )
    reported_df = totals.frame.where(f"array_max({totals.amounts()}) IS NOT NULL")
    return aggregate(
        reported_df.selectExpr("year", f"inline(array({identity_structs}))"),
        ["identity", "year"],
        states="count(*)",
        violations=f"count_if(abs(left_tc - right_tc) > {TOLERANCE})",
        left_tc="sum(left_tc)",
        right_tc="sum(right_tc)",
    )


def check_pool_mass_balance(run: StarRun) -> DataFrame:
    """Compare each pool's yearly stock change with its inflow minus outflow, per batch."""
    stack_args = "pooldstdimid, fluxvalue, 0D, poolsrcdimid, 0D, fluxvalue"
    flows_df = run["fluxes"].selectExpr(
        "locationdimid", f"stack(2, {stack_args}) AS (pool_id, inflow, outflow)"
    )
    stocks_df = select_columns(
        run["pools"],
        ["locationdimid"],
        pool_id="poolid",
        stock="coalesce(poolvalue, 0)",
    )
    pool_dim_df = dims.dimension(run, "pooldimension", "pool_id")
    entries_df = flows_df.unionByName(stocks_df, allowMissingColumns=True).join(
        pool_dim_df, "pool_id", "left_semi"
    )
    sum_exprs = {name: f"sum({name})" for name in ("stock", "inflow", "outflow")}
    locations_df = dims.get_valid_locations(batched(run)).where("year > 0")
    location_batches_df = select_columns(
        locations_df, ["locationdimid", "year"], batch=BATCH_COLUMN
    )
    yearly_df = aggregate(
        aggregate(entries_df, ["locationdimid", "pool_id"], **sum_exprs).join(
            location_batches_df, "locationdimid"
        ),
        ["batch", "pool_id", "year"],
        stock="sum(stock)",
        inflow_tc=total("inflow"),
        outflow_tc=total("outflow"),
    )
    changes_df = select_columns(
        yearly_df,
        ["batch", "pool_id", "year"],
        stock_change_tc=f"stock - {previous_year_value('stock', ['batch', 'pool_id'])}",
        inflow_tc="inflow_tc",
        outflow_tc="outflow_tc",
    )
    return changes_df.where("stock_change_tc IS NOT NULL").selectExpr(
        "*",
        f"abs(stock_change_tc - (inflow_tc - outflow_tc)) <= {TOLERANCE} AS balanced",
    )


def check_area_conservation(run: FlatRun) -> DataFrame:
    """Check whether recorded transitions account for each stratum's year-over-year area change."""
    current_cols = {name: quote(name) for name in run.classifiers}
    prev_cols = dict(
        zip(run.classifiers, map(quote, previous_columns(run.classifiers)))
    )
    ages_df = run["raw_ages"].where("year > 0")
    unchanged_expr = " AND ".join(
        [
            "true",
            *(f"{current_cols[name]} <=> {prev_cols[name]}" for name in current_cols),
        ]
    )
    transitions_df = run["raw_disturbances"].where(f"NOT ({unchanged_expr})")

    balance_terms = {
        "area_before": (ages_df, "year + 1", current_cols),
        "area_after": (ages_df, "year", current_cols),
        "area_in": (transitions_df, "year", current_cols),
        "area_out": (transitions_df, "year", prev_cols),
    }
    balance_df = aggregate(
        union_all(
            select_columns(
                df, ["area"], year=year_expr, **stratum_cols, _entry=f"'{name}'"
            )
            for name, (df, year_expr, stratum_cols) in balance_terms.items()
        ),
        ["year", *run.classifiers],
        **{name: total("area", f"_entry = '{name}'") for name in balance_terms},
        _simulated="bool_or(_entry IN ('area_before', 'area_after'))",
    )
    years_df = ages_df.select("year").distinct()
    consecutive_years_df = years_df.join(
        select_columns(years_df, [], year="year + 1"), "year", "left_semi"
    )
    return select_columns(
        balance_df.where("_simulated").join(consecutive_years_df, "year", "left_semi"),
        ["year", *run.classifiers, *balance_terms],
        balanced=f"abs(area_after - (area_before + area_in - area_out)) <= {TOLERANCE}",
    )


def measure_sign_filter_loss(reports: StarReports) -> DataFrame:
    """Summarise the groups and carbon kept and dropped by ``flux_tc > 0``, by indicator and year."""
    return aggregate(
        reports.accounts().groups.rows("flux_tc"),
        ["indicator", "year"],
        kept_groups="count_if(flux_tc > 0)",
        dropped_groups="count_if(flux_tc <= 0 OR flux_tc IS NULL)",
        kept_tc=total("flux_tc", "flux_tc > 0"),
        dropped_tc=total("flux_tc", "flux_tc <= 0"),
    )


def find_fluxless_disturbances(reports: StarReports) -> DataFrame:
    """Summarise events with no fluxes, which count towards total but not effective disturbed area."""
    flux_events_df = select_columns(
        reports.run["fluxes"], ["disturbancedimid"], _moved_carbon="true"
    ).distinct()
    return aggregate(
        reports.events().placed().join(flux_events_df, "disturbancedimid", "left"),
        ["year", *CAUSE_COLUMNS],
        events="count(*)",
        dist_area=total("area"),
        fluxless_events="count_if(_moved_carbon IS NULL)",
        fluxless_area=total("area", "_moved_carbon IS NULL"),
    )


def reconcile_layouts(reports: StarReports) -> DataFrame:
    """Compare a star run's stock changes per state with those computed by the flat layout rules."""
    state_cols = reports.run.state
    star_totals = reports.accounts().stock_change_totals(state_cols)
    flat_totals = _stock_changes_by_flat_rules(reports)
    # The flat rules match every pool that the star rules do, so a left join keeps every state.
    joined_df = join_on(
        select_columns(flat_totals.frame, state_cols, _flat=flat_totals.amounts()),
        select_columns(star_totals.frame, state_cols, _star=star_totals.amounts()),
        state_cols,
        "left",
    )
    pairs_df = joined_df.selectExpr(
        "year", "_star", "posexplode(_flat) AS (place, flat)"
    ).selectExpr("year", "place", "flat", "_star[place] AS star")
    summary_df = aggregate(
        pairs_df.where("star IS NOT NULL OR flat IS NOT NULL"),
        ["place", "year"],
        states="count(*)",
        differing_states=f"count_if(abs(coalesce(star, 0) - coalesce(flat, 0)) > {TOLERANCE})",
        star_tc=total("star"),
        flat_tc=total("flat"),
    )
    indicator_col = indicator_name(flat_totals.indicators, "place").alias("indicator")
    return summary_df.select(indicator_col, *summary_df.columns[1:])


def _stock_changes_by_flat_rules(reports: StarReports) -> IndicatorTotals:
    """Compute stock changes as if the run were in the flat layout, without converting each row.

    The flat layout identifies disturbances by type name, so change types are applied after the
    totals have been labelled.
    """
    run, rules = reports.run, reports.rules.fluxes
    with_masks_df = routing.add_pool_masks_by_name(
        dims.with_pool_names(run, run["fluxes"], "left"), rules
    )
    id_cols = ["locationdimid", "disturbancedimid"]
    totals_by_id = IndicatorTotals.of_facts(
        with_masks_df, id_cols, "fluxvalue", rules, routing.pool_pair_mask_sql(rules)
    )
    labelled_totals = with_state_and_cause(run, reports.locations(), totals_by_id)
    flux_totals = labelled_totals.restrict(
        routing.cause_mask_sql(rules, IS_DISTURBANCE)
    )
    return flux_totals.combine(reports.rules.stock_changes_of_fluxes("flat"), run.state)
