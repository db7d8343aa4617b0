"""Test star-schema reports for the sample landscape against hand-calculated values."""

import pytest

from standledger import InputError, Rules, StarOptions, StarReports
from standledger.operators import dimensions
from tests import sample
from tests.compare import assert_same_rows, collect_rows
from tests.sample import AIR, BURNT, CO2, DIEBACK, CROPLAND, GROWN, MERCH, PRODUCTS

FIRE = (None, "Pine", "CL", "FL", 2002, 1, "Fire")


def amounts(report_df):
    return report_df.select("indicator", "year", "flux_tc")


def test_duplicate_classifier_sets_are_grouped_into_one_stand(star):
    areas_df = dimensions.with_stand_area(star.run, star.locations())
    assert_same_rows(
        areas_df.select("locationdimid", "age_range", "area"),
        [
            (1, "20+", 10),
            (2, "20+", 10),
            (3, "20+", 10),
            (4, "0-19", 8),
            (5, "20+", 2),
            (6, "N/A", 10),
        ],
    )


def test_flux_indicators(star):
    assert_same_rows(
        star.flux_indicators(),
        [
            (1, "Pine", "FL", "Growth", 2001, None, None, "20+", 20),
            (2, "Pine", "FL", "Emit", 2001, None, None, "20+", 5),
            (2, None, "CL", "Emit", 2002, 1, "Fire", "0-19", 16),
            (3, None, "CL", "Harvest", 2002, 1, "Fire", "0-19", 24),
        ],
    )


def test_flux_aggregates(star):
    expected = [(1, "In", *GROWN, 20), (2, "Out", *GROWN, 5), (2, "Out", *BURNT, 40)]
    assert_same_rows(star.flux_aggregates(), expected)


def test_stock_change_treats_missing_term_as_zero(star):
    expected = [
        ("Net", "Pine", "FL", 2001, "20+", 15),
        ("Net", None, "CL", 2002, "0-19", -40),
    ]
    assert_same_rows(star.stock_changes(), expected)


def test_pool_and_age_indicators_exclude_spinup(star):
    assert_same_rows(
        star.pool_indicators(),
        [
            (1, "Pine", "FL", "Total", 2001, "20+", 150),
            (1, None, "CL", "Total", 2002, "0-19", 56),
        ],
    )
    assert_same_rows(
        star.age_indicators(),
        [(*GROWN, 10), (*BURNT, 8), (*DIEBACK, 2), (*CROPLAND, 10)],
    )


def test_densities_are_sorted_and_include_years_without_fluxes(star):
    assert collect_rows(star.flux_density()) == [
        (None, 2003, 0, 0),
        ("Emit", 2001, 5, 0.5),
        ("Emit", 2002, 16, 1.6),
        ("Growth", 2001, 20, 2),
        ("Harvest", 2002, 24, 2.4),
    ]


def test_density_is_zero_for_zero_area_and_omitted_without_area_rows(spark, rules):
    reports = StarReports(sample.star_run(spark, agearea=[(2, 1, 0.0)]), rules)
    assert_same_rows(reports.stock_change_density(), [("Net", 2001, 15, 0)])


def test_disturbed_area_is_counted_per_module_unless_per_event_is_set(star):
    assert_same_rows(
        star.disturbance_indicators(), [(*FIRE, "20+", "0-19", 16, 40, 2.5)]
    )
    per_event = StarReports(
        star.run, star.rules, StarOptions(disturbance_area="per_event")
    )
    assert_same_rows(
        per_event.disturbance_indicators(), [(*FIRE, "20+", "0-19", 1, 8, 40, 5)]
    )


def test_events_without_fluxes_only_count_in_total_disturbed_area(star):
    insects = ("Pine", "Pine", "FL", "FL", 2002, 2, "Insect")
    assert_same_rows(star.total_disturbed_areas(), [(*FIRE, 8), (*insects, 2)])
    assert_same_rows(
        star.disturbance_fluxes(),
        [
            (*FIRE, "20+", "0-19", "SoftwoodMerch", "CO2", 16),
            (*FIRE, "20+", "0-19", "SoftwoodMerch", "Products", 24),
        ],
    )


def test_error_area_sums_stand_area_per_link_unless_location_mode_is_set(star):
    failed = (2001, "Pine", "growth", "no curve")
    unused = (None, None, "decay", "unused")
    assert_same_rows(star.error_indicators(), [(*failed, 20), (*unused, None)])
    per_location = StarReports(star.run, star.rules, StarOptions(error_area="location"))
    assert_same_rows(
        per_location.error_indicators(), [(*failed, 2, 10), (*unused, 0, None)]
    )


@pytest.mark.parametrize(
    ("positive_only", "expected"),
    [
        (True, [("Net", 2001, 2)]),
        (False, [("Net", 2001, 2), ("Net", 2002, 0), ("Net", 2003, None)]),
    ],
)
def test_positive_only_filter_applies_after_aggregation(
    spark, rules, positive_only, expected
):
    values = [(2, 5.0), (3, -3.0), (5, 3.0), (5, -3.0), (6, None)]
    run = sample.star_run(
        spark, fluxes=[(loc_id, 1, None, AIR, MERCH, v) for loc_id, v in values]
    )
    reports = StarReports(run, rules, StarOptions(positive_only=positive_only))
    assert_same_rows(amounts(reports.stock_changes()), expected)


def test_unmatched_event_id_is_treated_as_disturbance_with_null_type(spark, rules):
    reports = StarReports(
        sample.star_run(spark, fluxes=[(4, 1, 99, MERCH, PRODUCTS, 7.0)]), rules
    )
    indicators_df = reports.flux_indicators().select(
        "indicator", "disturbance_type", "flux_tc"
    )
    assert_same_rows(indicators_df, [("Harvest", None, 7)])
    assert reports.disturbance_indicators().isEmpty()


def test_any_wildcard_only_matches_pools_in_pool_dimension(spark, rules):
    fluxes = [(4, 1, 1, source_pool, PRODUCTS, 1.0) for source_pool in (None, 99, CO2)]
    reports = StarReports(sample.star_run(spark, fluxes=fluxes), rules)
    assert_same_rows(amounts(reports.flux_indicators()), [("Harvest", 2002, 1)])


def test_location_with_null_age_bound_is_dropped_with_its_facts(spark, rules):
    run = sample.star_run(
        spark, ageclassdimension=[(1, 20, None), (2, 0, 19), (3, -1, -1)]
    )
    assert_same_rows(
        amounts(StarReports(run, rules).stock_changes()), [("Net", 2002, -40)]
    )


def test_age_indicators_use_location_age_class(spark, rules):
    run = sample.star_run(spark, agearea=[(2, 2, 6.0), (2, 99, 1.0), (2, None, 1.0)])
    assert_same_rows(StarReports(run, rules).age_indicators(), [(*GROWN, 6)])


def test_rounding_applies_after_positive_filter_and_at_every_stage(spark, rules):
    fluxes = [
        (2, 1, None, AIR, MERCH, 1e-7),
        (4, 1, 1, MERCH, CO2, 4e-7),
        (4, 1, 1, MERCH, PRODUCTS, 4e-7),
        (6, 1, None, AIR, MERCH, 16777217.0),
    ]
    run = sample.star_run(spark, fluxes=fluxes)
    changes_df = StarReports(
        run, rules, StarOptions(precision="rounded")
    ).stock_changes()
    assert dict(changes_df.dtypes)["flux_tc"] == "float"
    assert_same_rows(
        amounts(changes_df),
        [("Net", 2001, 0), ("Net", 2002, 0), ("Net", 2003, 16777216)],
    )


@pytest.mark.parametrize(
    "names", [[], ["a.b", "a b", "name", "back`tick", "Batch", "Events"]]
)
def test_reports_support_special_classifier_names_or_no_classifiers(
    spark, rules, names
):
    sets_df = sample.star_tables(spark)["classifiersetdimension"]
    sets_df = sets_df.select("id", *(sets_df.species.alias(name) for name in names))
    reports = StarReports(sample.star_run(spark, classifiersetdimension=sets_df), rules)
    for name, build in reports.all().items():
        assert name.endswith("_density") or set(names) <= set(build().columns)
    assert_same_rows(
        amounts(reports.stock_changes()), [("Net", 2001, 15), ("Net", 2002, -40)]
    )
    assert reports.total_disturbed_areas().columns[len(names) : 2 * len(names)] == [
        f"{name}_previous" for name in names
    ]


def test_classifier_name_colliding_with_report_column_is_rejected(spark):
    sets_df = sample.frame(spark, "id bigint, Indicator string", [])
    with pytest.raises(InputError, match="Indicator"):
        sample.star_run(spark, classifiersetdimension=sets_df).check()


def test_empty_catalogue_produces_empty_reports_with_same_schema(star):
    empty_reports = StarReports(star.run, Rules())
    for name in ("v_flux_indicators", "v_stock_change_indicators", "v_pool_indicators"):
        report_df = empty_reports.all()[name]()
        assert report_df.dtypes == star.all()[name]().dtypes
        assert report_df.isEmpty()


def test_invalid_option_value_is_rejected():
    with pytest.raises(ValueError, match="precision must be one of double, rounded"):
        StarOptions(precision="exact")
