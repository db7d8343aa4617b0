"""Test the default catalogue's main indicators against the transfers that define them.

Each transfer type is assigned one tonne in a unique year, so any incorrect pool is detected.
"""

from itertools import product

import pytest

from standledger import FlatReports, StarReports, load_rules
from tests import sample
from tests.compare import assert_same_rows

WOOD_TYPES = ("Softwood", "Hardwood")
SHOOTS = {wood + part for wood in WOOD_TYPES for part in ("Merch", "Foliage", "Other")}
ROOTS = {wood + part for wood in WOOD_TYPES for part in ("CoarseRoots", "FineRoots")}
SNAGS = {wood + part for wood in WOOD_TYPES for part in ("StemSnag", "BranchSnag")}
SOILS = {
    f"{layer}Ground{decay_rate}Soil"
    for layer in ("Above", "Below")
    for decay_rate in ("VeryFast", "Fast", "Slow")
}
LIVE = SHOOTS | ROOTS
DEAD = SNAGS | SOILS | {"MediumSoil"}
GASES = {"CO2", "CH4", "CO"}
POOLS = sorted(LIVE | DEAD | GASES | {"Atmosphere", "Products", "Peat", "co2"})

#: Maps each year to a (source, sink, is_disturbance) tuple.
TRANSFERS = dict(enumerate(product(POOLS, POOLS, (False, True)), 1))


def stock_changes(source, sink, is_disturbance):
    growth = source == "Atmosphere" and sink in LIVE and not is_disturbance
    emission = source in LIVE | DEAD and sink in GASES
    harvest = source in LIVE | DEAD and sink == "Products" and is_disturbance
    decay = emission and source in DEAD and not is_disturbance
    biomass_to_dom = source in LIVE and sink in DEAD
    loss = emission + harvest
    return {
        "NPP": growth,
        "Rh": decay,
        "NEP": growth - decay,
        "NBP": growth - loss,
        "Disturbance Losses": loss - decay,
        "Delta Total Biomass": growth - biomass_to_dom - loss * (source in LIVE),
        "Delta Total DOM": biomass_to_dom - loss * (source in DEAD),
        "Total Emissions": emission,
        "Total CH4 Emissions": emission and sink == "CH4",
        "Total Harvest (Biomass + Snags)": harvest,
    }


EXPECTED = [
    (name, year, float(tonnes))
    for year, transfer in TRANSFERS.items()
    for name, tonnes in stock_changes(*transfer).items()
    if tonnes
]


@pytest.fixture(scope="module")
def built_in(spark):
    return load_rules(spark)


def test_nbp_per_hectare_is_growth_minus_emissions_and_harvest(spark, built_in):
    run = sample.star_run(
        spark,
        pooldimension=list(enumerate(POOLS)),
        datedimension=[(year, year) for year in TRANSFERS],
        locationdimension=[(year, 1, year, 1, 1, 4.0) for year in TRANSFERS],
        agearea=[(year, 1, 4.0) for year in TRANSFERS],
        fluxes=[
            (
                year,
                1,
                1 if is_disturbance else None,
                POOLS.index(source),
                POOLS.index(sink),
                1.0,
            )
            for year, (source, sink, is_disturbance) in TRANSFERS.items()
        ],
    )
    densities_df = StarReports(run, built_in).only("NBP").stock_change_density()
    expected = [(*row, row[2] / 4) for row in EXPECTED if row[0] == "NBP"]
    assert_same_rows(densities_df.where("indicator IS NOT NULL"), expected)


def test_each_transfer_contributes_only_to_expected_stock_changes(spark, built_in):
    fluxes = [
        (
            year,
            *sample.GROWN[1:],
            *(sample.FIRE if is_disturbance else sample.ANNUAL),
            source,
            sink,
            1.0,
        )
        for year, (source, sink, is_disturbance) in TRANSFERS.items()
    ]
    rules = built_in.only(*{name for name, _, _ in EXPECTED})
    changes_df = FlatReports(
        sample.flat_run(spark, raw_fluxes=fluxes), rules
    ).stock_changes()
    assert_same_rows(changes_df.select("indicator", "year", "flux_tc"), EXPECTED)


def test_each_pool_contributes_only_to_expected_stocks(spark, built_in):
    members = {
        "Total Ecosystem": LIVE | DEAD,
        "Total Biomass": LIVE,
        "Aboveground Biomass": SHOOTS,
        "Belowground Biomass": ROOTS,
        "Total Snag Biomass": SNAGS,
        "Deadwood": SNAGS | {"MediumSoil", "BelowGroundFastSoil"},
        "Litter": {pool for pool in SOILS if pool.startswith("Above")},
    }
    run = sample.flat_run(
        spark, raw_pools=[(2001, pool, "FL", "20+", pool, 1.0) for pool in POOLS]
    )
    stocks_df = FlatReports(run, built_in.only(*members)).pool_indicators()
    expected = [(name, pool) for name, pools in members.items() for pool in pools]
    assert_same_rows(stocks_df.select("indicator", "species"), expected)
