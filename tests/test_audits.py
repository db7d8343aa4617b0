"""Test audits and rule tables on the sample data against hand-calculated values."""

import pytest

from standledger import FlatReports
from standledger.catalogue import from_document, resolve
from standledger.operators import distributions, simulation_errors
from standledger.sources.schemas import age_classifiers
from tests import sample
from tests.compare import assert_same_rows
from tests.sample import AIR, ANNUAL, CO2, GROWN, MERCH, SOIL

#: A catalogue with duplicates, nulls, case variants, unknown names and a sign conflict.
MALFORMED_CATALOGUE = {
    "pool_collections": {
        "Gas": ["CO2", "CO2", "co2", None],
        "Soil": ["MediumSoil"],
        "None": [],
    },
    "fluxes": {
        "Broken": {"source": "Sometimes", "from": "Soil", "to": "Gas"},
        "Void": {"source": "Disturbance", "from": "None", "to": "Any"},
        "Decay": {"source": "combined", "from": "SOIL", "to": "gas"},
    },
    "flux_collections": {"Empty": [], "Out": ["Decay", "Decay", "decay", "Broken"]},
    "stock_changes": {"Both": {"-": ["Out", "Out", "out"], "+": ["Out"]}},
    "pool_indicators": {"Lost": "Nowhere", "Ground": "soil"},
}


@pytest.fixture
def untidy(spark):
    return from_document(spark, "untidy", MALFORMED_CATALOGUE)


def test_rule_tables_skip_unknown_references_and_deduplicate(spark, untidy):
    pools_df = sample.table(
        spark, "pooldimension", [(1, "CO2"), (2, "MediumSoil"), (3, None)]
    )
    expected = {
        resolve.resolve_pool_membership(untidy, pools_df): [
            ("Gas", 1, "CO2"),
            ("Soil", 2, "MediumSoil"),
            ("Any", 1, "CO2"),
            ("Any", 2, "MediumSoil"),
            ("Any", 3, None),
        ],
        resolve.resolve_flux_routes(untidy, pools_df): [
            ("Decay", 2, 1, False, 2),
            ("Decay", 2, 1, True, 2),
        ],
        resolve.resolve_flux_membership(untidy): [("Out", "Decay", 2, 2)],
        resolve.resolve_stock_change_terms(untidy): [
            ("star", "Both", "Out", 1),
            ("star", "Both", "Out", -1),
            ("flat", "Both", "Out", -1),
        ],
        resolve.resolve_pool_indicators(untidy, pools_df): [
            ("Ground", 2, 1, "MediumSoil")
        ],
    }
    for df, rows in expected.items():
        assert_same_rows(df.drop("catalogue"), rows)


def test_error_messages_are_grouped_by_first_line_with_numbers_masked(spark):
    errors = [
        (2003, "Pine", "growth", " No curve 17 É\nat line 4", 1.0),
        (2001, None, "growth", "no CURVE 2048 É ", None),
        (None, "Fir", None, None, None),
    ]
    assert_same_rows(
        simulation_errors.aggregate_error_patterns(
            sample.table(spark, "raw_errors", errors), "species"
        ),
        [
            ("growth", "no curve # É", 2, 1, 2001, 2003, 1),
            (None, None, 1, 1, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("peers", "expected"), [(20, [(2001, 9.5, 20, 1, 3)]), (19, [])]
)
def test_outliers_require_value_outside_iqr_fence_and_min_group_size(
    spark, rules, peers, expected
):
    values = [9.5, 9.0, -5.0, *[1.0, 3.0] * 9][:peers]
    states = [(year, "Pine", "FL", "20+") for year in range(2001, 2001 + peers)]
    fluxes = [
        (*state, *ANNUAL, "Atmosphere", "SoftwoodMerch", 2 * n)
        for state, n in zip(states, values)
    ]
    run = sample.flat_run(
        spark, raw_fluxes=fluxes, raw_ages=[(*state, 2.0) for state in states]
    )
    outliers_df = distributions.find_flux_outliers(
        FlatReports(run, rules), ["age_range"]
    )
    assert_same_rows(outliers_df.select("year", *outliers_df.columns[-4:]), expected)
