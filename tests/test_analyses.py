"""Test balances, inventory tables and trends on the sample data against hand-calculated values."""

from standledger import FlatReports, StarReports
from standledger.operators import balances, inventory, trends
from tests import sample
from tests.compare import assert_same_rows
from tests.sample import (
    AIR,
    ANNUAL,
    BURNT,
    CO2,
    DIEBACK,
    FIRE,
    GROWN,
    MERCH,
    SOIL,
    SPINUP,
)

STAR_FLUXES = sample.STAR_ROWS["fluxes"]
FLAT_FLUXES = sample.FLAT_ROWS["raw_fluxes"]


def make_star_reports(star, **tables):
    return StarReports(sample.star_run(star.run.spark, **tables), star.rules)


def make_flat_reports(flat, **tables):
    return FlatReports(sample.flat_run(flat.run.spark, **tables), flat.rules)


def test_accounting_identities_allow_1kg_tolerance_and_treat_missing_terms_as_zero(
    spark,
):
    changes = {"Net": {"+": ["In"], "-": ["Out"]}, "Gain": {"+": ["In"]}}
    fluxes = [
        (2, 1, None, AIR, MERCH, 5.0),
        (2, 1, None, SOIL, CO2, 0.0005),
        (4, 1, 1, SOIL, CO2, 0.002),
    ]
    reports = StarReports(
        sample.star_run(spark, fluxes=fluxes),
        sample.rules(spark, stock_changes=changes),
    )
    assert_same_rows(
        balances.check_accounting_identities(
            reports, {"lossless": ("Net", {"Gain": 1})}
        ),
        [("lossless", 2001, 1, 0, 4.9995, 5), ("lossless", 2002, 1, 1, -0.002, 0)],
    )


def test_pool_mass_balance_compares_only_consecutive_years_within_batch(spark):
    pools = [*sample.STAR_ROWS["pools"], (5, SOIL, None), (2, 99, 1.0), (5, 99, 1.0)]
    run = sample.star_run(
        spark, pools=pools, fluxes=[*STAR_FLUXES, (5, 1, None, SOIL, None, 30.0)]
    )
    assert_same_rows(
        balances.check_pool_mass_balance(run),
        [(1, MERCH, 2002, 56 - 72, -3, 40, False), (1, SOIL, 2002, -30, 0, 30, True)],
    )


def test_area_conservation_requires_transition_for_stratum_change(flat):
    assert_same_rows(
        balances.check_area_conservation(flat.run),
        [
            (2002, "Pine", 10, 2, 0, 8, True),
            (2002, None, 0, 8, 8, 0, True),
            (2003, "Pine", 2, 0, 0, 0, False),
            (2003, None, 8, 10, 0, 0, False),
        ],
    )


def test_sign_filter_drops_negative_zero_and_null_groups(star):
    fluxes = [
        *STAR_FLUXES,
        (1, 1, None, AIR, MERCH, 0.0),
        (4, 1, None, AIR, MERCH, None),
    ]
    assert_same_rows(
        balances.measure_sign_filter_loss(make_star_reports(star, fluxes=fluxes)).where(
            "indicator = 'Growth'"
        ),
        [
            ("Growth", 0, 0, 1, 0, 0),
            ("Growth", 2001, 1, 0, 20, 0),
            ("Growth", 2002, 0, 2, 0, -3),
        ],
    )


def test_disturbance_with_any_flux_row_is_not_fluxless(star):
    events = [*sample.STAR_ROWS["disturbancedimension"], (3, 5, 3, 2, None)]
    fluxes = [*STAR_FLUXES, (None, None, 3, None, None, None)]
    assert_same_rows(
        balances.find_fluxless_disturbances(
            make_star_reports(star, disturbancedimension=events, fluxes=fluxes)
        ),
        [(2002, 1, "Fire", 1, 8, 0, 0), (2002, 2, "Insect", 2, 2, 1, 2)],
    )


def test_layout_reconciliation_reports_mismatch_for_negative_totals(star):
    assert_same_rows(
        balances.reconcile_layouts(star),
        [
            ("Net", 2001, 1, 0, 15, 15),
            ("Net", 2002, 2, 1, -40, -43),
        ],
    )


def test_gas_emissions_scale_by_molar_mass_and_treat_empty_type_as_annual(flat):
    fluxes = [
        (*GROWN, *ANNUAL, None, "CO2", 3.0),
        (*GROWN, None, None, None, "", 0, "Peat", "CH4", 3.0),
        (*BURNT, *FIRE, "Peat", "CO", 3.0),
        (*BURNT, *FIRE, "Peat", "co2", 9.0),
        (*SPINUP, *ANNUAL, "Peat", "CO2", 9.0),
    ]
    assert_same_rows(
        inventory.compute_gas_emissions(make_flat_reports(flat, raw_fluxes=fluxes).run),
        [
            (2001, "FL", "Annual Process", 11, 4, 0, 11 + 4 * 28),
            (2002, "CL", "Fire", 0, 0, 7, 0),
        ],
    )


def test_emission_factors_count_each_flux_once_and_are_null_without_area(flat):
    records = [
        (*BURNT, *FIRE, 8.0),
        (*BURNT, *FIRE, 8.0),
        (*DIEBACK, *sample.INSECT, None),
    ]
    assert_same_rows(
        inventory.compute_emission_factors(
            make_flat_reports(flat, raw_disturbances=records).run, ["species"]
        ),
        [
            ("Fire", None, "20+", 16, 16, 24, 1, 1.5),
            ("Insect", "Pine", "20+", 0, 0, 0, None, None),
        ],
    )


def test_transitions_include_unchanged_land_class(star):
    assert_same_rows(
        inventory.compute_land_class_transitions(star),
        [(2002, "FL", "CL", 8, 0.8, 16, 24), (2002, "FL", "FL", 2, 0.2, 0, 0)],
    )


def test_disturbance_matrix_shares_are_null_when_transfers_sum_to_zero(star):
    fluxes = [*STAR_FLUXES, (5, 1, 2, SOIL, CO2, 2.0), (5, 1, 2, SOIL, MERCH, -2.0)]
    assert_same_rows(
        inventory.disturbance_matrices(make_star_reports(star, fluxes=fluxes)),
        [
            (1, "Fire", "SoftwoodMerch", "CO2", 16, 0.4),
            (1, "Fire", "SoftwoodMerch", "Products", 24, 0.6),
            (2, "Insect", "MediumSoil", "CO2", 2, None),
            (2, "Insect", "MediumSoil", "SoftwoodMerch", -2, None),
        ],
    )


def test_unknown_disturbance_is_grouped_with_annual_processes(star):
    reports = make_star_reports(
        star, fluxes=[*STAR_FLUXES, (2, 1, 99, SOIL, CO2, 15.0)]
    )
    assert_same_rows(
        inventory.stock_change_by_cause(reports),
        [
            ("Net", 2001, None, None, 0),
            ("Net", 2002, 1, "Fire", -40),
        ],
    )


def test_five_year_rolling_mean_spans_calendar_years_and_skips_gaps(flat):
    amounts = {0: 99.0, 2001: 9.0, 2002: None, 2005: 3.0, 2006: 6.0}
    fluxes = [
        (year, None, "FL", "20+", *ANNUAL, "Atmosphere", "SoftwoodMerch", amount)
        for year, amount in amounts.items()
    ]
    result = trends.cumulative_stock_change(
        make_flat_reports(flat, raw_fluxes=fluxes), ["species"]
    )
    assert_same_rows(
        result.drop("indicator", "species"),
        [
            (2001, 9, 9, 9),
            (2002, 0, 9, 4.5),
            (2005, 3, 12, 4),
            (2006, 6, 18, 3),
        ],
    )


def test_scenario_comparison_includes_only_strata_with_land_in_both_runs(star, flat):
    unmatched_row = (
        2001,
        "Fir",
        "FL",
        "20+",
        *ANNUAL,
        "Atmosphere",
        "SoftwoodMerch",
        1.0,
    )
    scenario = make_flat_reports(
        flat, raw_fluxes=[*FLAT_FLUXES[1:3], FLAT_FLUXES[5], unmatched_row]
    )
    assert_same_rows(
        trends.scenario_comparison(star, scenario, ["species"]).drop("indicator"),
        [
            ("Pine", 2001, 15, 3, -12, -12),
            ("Pine", 2002, 0, -3, -3, -15),
            (None, 2002, -40, 0, 40, 40),
        ],
    )


def test_pool_density_change_requires_previous_year(star):
    reports = make_star_reports(
        star, pools=[*sample.STAR_ROWS["pools"], (5, SOIL, 40.0), (6, SOIL, None)]
    )
    assert_same_rows(
        trends.pool_density(reports, ["species"]).drop("indicator"),
        [
            (2001, "Pine", 150, 10, 15, None),
            (2002, "Pine", 40, 2, 20, 5),
            (2002, None, 56, 8, 7, None),
            (2003, None, None, 10, None, None),
        ],
    )


def test_grouping_level_distinguishes_subtotal_from_null_label(star):
    assert_same_rows(
        trends.stock_change_subtotals(star, ["species"]).drop("indicator"),
        [
            (2001, 0, None, 15, 10, 1.5),
            (2001, 1, "Pine", 15, 10, 1.5),
            (2002, 0, None, -40, 10, -4),
            (2002, 1, None, -40, 8, -5),
        ],
    )


def test_age_structure_sorts_numerically_and_excludes_land_without_age(star):
    reports = make_star_reports(
        star, ageclassdimension=[(1, 100, -1), (2, 20, 39), (3, -1, -1)]
    )
    assert_same_rows(
        trends.age_structure(reports, []),
        [
            (2001, "100+", 100, 10, 1, 1),
            (2002, "100+", 100, 2, 0.2, 0.2),
            (2002, "20-39", 20, 8, 0.8, 1),
        ],
    )


def test_top_sources_ranks_ties_equally_and_computes_shares_over_all_sources(star):
    losses = {1: 4.0, 2: 2.5, 3: 2.5, 4: 1.0}
    reports = make_star_reports(
        star,
        classifiersetdimension=[(n, 1, f"s{n}") for n in losses],
        locationdimension=[(n, n, 1, 1, 1, 1.0) for n in losses],
        fluxes=[(n, 1, None, SOIL, CO2, loss) for n, loss in losses.items()],
    )
    assert_same_rows(
        trends.top_sources(reports, "Net", top=2),
        [
            (2001, "s1", 1, -4, 0.4),
            (2001, "s2", 2, -2.5, 0.25),
            (2001, "s3", 2, -2.5, 0.25),
        ],
    )


def test_densities_divide_by_total_area_and_keep_years_without_fluxes(star, flat):
    assert_same_rows(
        star.flux_aggregate_density(),
        [
            ("In", 2001, 20, 2),
            ("Out", 2001, 5, 0.5),
            ("Out", 2002, 40, 4),
            (None, 2003, 0, 0),
        ],
    )
    assert_same_rows(
        flat.stock_change_density(),
        [
            ("Net", 2001, 15, 1.5),
            ("Net", 2002, -43, -4.3),
            (None, 2003, 0, 0),
        ],
    )
