"""Test the flat reports on the sample data against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from standledger import FlatReports, StarReports
from tests import sample
from tests.compare import assert_same_rows
from tests.sample import ANNUAL, BURNT, DIEBACK, CROPLAND, FIRE, GROWN, SPINUP

FIRE_EVENT = (2002, None, "CL", "Pine", "FL", "Fire", 1)
GROWTH = ("Atmosphere", "SoftwoodMerch")


def test_flux_reports_keep_negative_totals(flat):
    assert_same_rows(
        flat.flux_indicators(),
        [
            ("Growth", *GROWN, None, None, 20),
            ("Growth", *DIEBACK, None, None, -3),
            ("Emit", *GROWN, None, None, 5),
            ("Emit", *BURNT, "Fire", 1, 16),
            ("Harvest", *BURNT, "Fire", 1, 24),
        ],
    )
    assert_same_rows(
        flat.flux_aggregates(),
        [
            ("In", *GROWN, 20),
            ("In", *DIEBACK, -3),
            ("Out", *GROWN, 5),
            ("Out", *BURNT, 40),
        ],
    )
    assert_same_rows(
        flat.stock_changes(),
        [("Net", *GROWN, 15), ("Net", *DIEBACK, -3), ("Net", *BURNT, -40)],
    )


def test_initial_state_is_dated_one_year_before_simulation_start(flat):
    initial = (2000, *SPINUP[1:])
    assert_same_rows(
        flat.pool_indicators(),
        [("Total", *initial, 100), ("Total", *GROWN, 150), ("Total", *BURNT, 56)],
    )
    assert_same_rows(
        flat.age_indicators(),
        [
            (*initial, 10),
            (*GROWN, 6),
            (*GROWN, 4),
            (*BURNT, 8),
            (*DIEBACK, 2),
            (*CROPLAND, 10),
        ],
    )


def test_distinct_spinup_years_are_not_merged(spark, rules):
    pools = [(year, *SPINUP[1:], "MediumSoil", 1.0) for year in (0, -1, None)]
    report = FlatReports(
        sample.flat_run(spark, raw_pools=pools), rules
    ).pool_indicators()
    assert_same_rows(
        report.select("year", "pool_tc"), [(2000, 1), (2000, 1), (None, 1)]
    )


@pytest.mark.parametrize("ages", [[], [(*SPINUP, 1.0), (None, *SPINUP[1:], 1.0)]])
def test_spinup_year_defaults_to_zero_without_simulated_years(spark, rules, ages):
    assert_same_rows(
        FlatReports(sample.flat_run(spark, raw_ages=ages), rules).spinup_year(), [(0,)]
    )


def test_disturbance_reports(flat):
    insect_event = (2002, "Pine", "FL", "Pine", "FL", "Insect", 2)
    assert_same_rows(
        flat.disturbance_indicators(), [(*FIRE_EVENT, "20+", "0-19", 8, 40, 5)]
    )
    assert_same_rows(
        flat.total_disturbed_areas(), [(*FIRE_EVENT, 8), (*insect_event, 2)]
    )
    assert_same_rows(
        flat.disturbance_fluxes(),
        [
            (*FIRE_EVENT, "SoftwoodMerch", "CO2", 16, "20+", "0-19"),
            (*FIRE_EVENT, "SoftwoodMerch", "Products", 24, "20+", "0-19"),
        ],
    )


def test_each_disturbance_record_joins_to_full_flux_total_unless_age_is_null(
    spark, rules
):
    null_age_key = (*BURNT[:3], None, *FIRE)
    run = sample.flat_run(
        spark,
        raw_disturbances=[
            (*BURNT, *FIRE, 8.0),
            (*BURNT, *FIRE, 0.0),
            (*null_age_key, 1.0),
        ],
        raw_fluxes=[
            *sample.FLAT_ROWS["raw_fluxes"],
            (*null_age_key, "Peat", "CO2", 1.0),
        ],
    )
    report = FlatReports(run, rules).disturbance_indicators()
    assert_same_rows(report.select(report.columns[-3:]), [(8, 40, 5), (0, 40, None)])


def test_null_and_empty_disturbance_types_are_annual_but_grouped_separately(
    spark, rules
):
    fluxes = [
        (*GROWN, None, None, None, kind, None, *GROWTH, 1.0) for kind in (None, "", " ")
    ]
    report = FlatReports(
        sample.flat_run(spark, raw_fluxes=fluxes), rules
    ).flux_indicators()
    assert_same_rows(report.select("disturbance_type", "flux_tc"), [(None, 1), ("", 1)])


def test_group_with_only_null_amounts_has_null_total(spark, rules):
    run = sample.flat_run(spark, raw_fluxes=[(*GROWN, *ANNUAL, *GROWTH, None)])
    assert_same_rows(FlatReports(run, rules).flux_aggregates(), [("In", *GROWN, None)])


def test_any_wildcard_matches_all_pools_for_fluxes_but_none_for_stocks(spark):
    rules = sample.rules(
        spark,
        pool_collections={"Open": ["Any"]},
        fluxes={"All": {"source": "Combined", "from": "Any", "to": "Open"}},
        pool_indicators={"Everything": "Any"},
    )
    fluxes = [
        (*GROWN, *ANNUAL, None, "Moss", 1.0),
        (*GROWN, *ANNUAL, "Peat", None, 2.0),
    ]
    reports = FlatReports(sample.flat_run(spark, raw_fluxes=fluxes), rules)
    assert_same_rows(
        reports.flux_indicators().select("indicator", "flux_tc"), [("All", 3)]
    )
    assert reports.pool_indicators().isEmpty()


def test_collection_with_both_signs_cancels_in_star_and_uses_first_sign_in_flat(
    spark, star, flat
):
    rules = sample.rules(spark, stock_changes={"Both": {"-": ["Out"], "+": ["Out"]}})
    for reports, expected in [
        (StarReports(star.run, rules), [(2001, 0), (2002, 0)]),
        (FlatReports(flat.run, rules), [(2001, -5), (2002, -40)]),
    ]:
        assert_same_rows(reports.stock_changes().select("year", "flux_tc"), expected)


def test_extra_columns_are_passed_through(spark, rules):
    tables = sample.flat_tables(spark)
    extended_tables = {
        name: tables[name].withColumn("map.sheet", F.lit("092F"))
        for name in ("raw_fluxes", "raw_disturbances", "raw_errors")
    }
    reports = FlatReports(sample.flat_run(spark, **extended_tables), rules)
    for build_report in (
        reports.disturbance_fluxes,
        reports.disturbance_indicators,
        reports.error_indicators,
    ):
        assert build_report().first()["map.sheet"] == "092F"
    assert "map.sheet" not in reports.flux_indicators().columns


def test_decimal_amounts_preserve_precision_and_scale(spark, rules):
    growth = "123456789012345678901234.000000000003"
    emission = "0.000000000001"
    fluxes_df = sample.table(spark, "raw_fluxes", sample.FLAT_ROWS["raw_fluxes"][1:3])
    amount = (
        F.when(F.col("to_pool") == "CO2", emission)
        .otherwise(growth)
        .cast("decimal(38, 12)")
    )
    run = sample.flat_run(spark, raw_fluxes=fluxes_df.withColumn("flux_tc", amount))
    changes_df = FlatReports(run, rules).stock_changes()
    assert dict(changes_df.dtypes)["flux_tc"] == "decimal(38,12)"
    assert_same_rows(
        changes_df, [("Net", *GROWN, Decimal("123456789012345678901234.000000000002"))]
    )


def test_supports_more_indicators_than_fit_in_one_bitmask_word(spark):
    indices = range(70)
    rules = sample.rules(
        spark,
        pool_collections={f"c{n}": [f"p{n}"] for n in indices},
        fluxes={
            f"f{n}": {"source": "Combined", "from": f"c{n}", "to": "Any"}
            for n in indices
        },
        flux_collections={f"g{n}": [f"f{n}", f"f{69 - n}"] for n in indices},
    )
    values = {0: 1.0, 62: 2.0, 63: None, 69: 8.0}
    fluxes = [(*GROWN, *ANNUAL, f"p{n}", "CO2", value) for n, value in values.items()]
    report = FlatReports(
        sample.flat_run(spark, raw_fluxes=fluxes), rules
    ).flux_aggregates()
    positive_totals = [("g0", 9), ("g69", 9), ("g62", 2), ("g7", 2)]
    expected = [*positive_totals, ("g63", None), ("g6", None)]
    assert_same_rows(report.select("indicator", "flux_tc"), expected)

    run = sample.star_run(
        spark,
        pooldimension=[(n, f"p{n}") for n in indices],
        fluxes=[(2, 1, None, n, 0, value) for n, value in values.items()],
    )
    report = StarReports(run, rules).flux_aggregates()
    assert_same_rows(report.select("indicator", "flux_tc"), positive_totals)
