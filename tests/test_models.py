"""Test growth curves, the disturbance classifier and clustering with NumPy and held-out events."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from standledger.models import disturbance_types, growth, kmeans, profiles
from standledger.operators.balances import check_pool_mass_balance
from standledger.queries import analysis
from standledger.queries.project import Project
from standledger.queries.statements import load_statement
from standledger.sources.files import scratch_folder
from tests import sample
from tests.compare import assert_same_rows, connect_duckdb, collect_rows


def test_growth_curves_match_fit_on_unaggregated_observations(spark, odd_project):
    densities = connect_duckdb(odd_project).sql(
        f"""SELECT species, age_range, area, pool_tc_per_ha
            FROM ({load_statement("state_densities")}) WHERE indicator = 'Tree carbon'"""
    )
    observations = defaultdict(list)
    for species, age_range, area, density in densities.fetchall():
        if bounds := re.fullmatch(r"(\d+)-(\d+)", age_range):
            observations[species].append(
                ((int(bounds[1]) + int(bounds[2])) / 2, area, density)
            )

    expected = []
    for species, rows in observations.items():
        ages, areas, values = np.array(rows).T
        coeffs = np.polyfit(ages, values, min(2, len(set(ages)) - 1), w=np.sqrt(areas))
        for age in set(ages):
            mask = ages == age
            observed = np.average(values[mask], weights=areas[mask])
            expected.append(
                (species, age, int(mask.sum()), observed, np.polyval(coeffs, age))
            )
    assert_same_rows(analysis.growth_curve_fit(spark, odd_project), expected)


def test_fit_recovers_coefficients_of_quadratic_linear_and_constant_curves(spark):
    curves = {
        "oak": ((3, 2, -0.01), (10, 30, 50, 90)),
        "fir": ((1, 2, 0), (5, 9)),
        None: ((4, 0, 0), (7,)),
    }
    rows = [
        (name, float(age), float(age % 7 + 1), float(a + b * age + c * age**2))
        for name, ((a, b, c), ages) in curves.items()
        for age in ages
    ]
    schema = "species string, age double, area double, observed_tc_per_ha double"
    fit_df = growth.fit_quadratic_curves(sample.frame(spark, schema, rows), ["species"])
    coeffs_df = fit_df.select("species", "intercept", "linear", "quadratic").distinct()
    assert_same_rows(
        coeffs_df, [(name, *coeffs) for name, (coeffs, _) in curves.items()]
    )


def test_type_model_predicts_held_out_events_and_is_deterministic(
    spark, odd_project, target, settings
):
    store = disturbance_types.suggest_types(
        Project(spark, odd_project).star_run, target
    )
    predictions = collect_rows(store.read("predictions"))
    labels = connect_duckdb(odd_project).sql(
        f"""SELECT DISTINCT disturbancedimid, disturbance_code
            FROM fluxes LEFT JOIN ({load_statement("typed_events")}) USING (disturbancedimid)
            WHERE disturbancedimid IS NOT NULL"""
    )
    assert_same_rows(
        [(event, label) for event, _, label, _ in predictions], labels.fetchall()
    )

    correct = [
        label == predicted
        for _, split, label, predicted in predictions
        if split == "test"
    ]
    assert len(correct) >= 50
    assert np.mean(correct) >= 0.9
    assert store.head.notes["test_accuracy"] == pytest.approx(np.mean(correct))
    train_labels = {label for _, split, label, _ in predictions if split == "train"}
    assert {predicted for *_, predicted in predictions} <= train_labels
    assert PipelineModel.load(store.head.notes["model"]).stages

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(analysis.disturbance_type_model(spark, odd_project), predictions)


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        ([], [(1, "unlabelled", None, None), (9, "unlabelled", None, None)]),
        ([(1, 4, 2, 1, 8.0)], [(1, "train", 1, 1), (9, "unlabelled", None, 1)]),
    ],
    ids=["no training events", "one type"],
)
def test_type_model_handles_empty_or_single_class_training_set(
    spark, target, events, expected
):
    fluxes = [*sample.STAR_ROWS["fluxes"], (None, None, 9, None, None, None)]
    run = sample.star_run(spark, disturbancedimension=events, fluxes=fluxes)
    assert_same_rows(
        disturbance_types.suggest_types(run, target).read("predictions"), expected
    )


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_project, target, settings
):
    stocks = connect_duckdb(medium_project).sql(
        """SELECT (forest_unit, eco_zone, species), pool, sum(pool_tc) FROM raw_pools
           WHERE year = (SELECT max(year) FROM raw_pools) AND pool IS NOT NULL AND pool_tc > 0
           GROUP BY ALL"""
    )
    pool_totals = {
        (stratum, pool): amount for stratum, pool, amount in stocks.fetchall()
    }
    pools = sorted({pool for _, pool in pool_totals})

    store = profiles.cluster_profiles(Project(spark, medium_project).flat_run, target)
    result = collect_rows(store.read("strata"))
    assert {row[:3] for row in result} == {stratum for stratum, _ in pool_totals}
    totals, clusters, distances = np.array([row[3:] for row in result]).T
    amounts = np.array(
        [[pool_totals.get((row[:3], pool), 0) for pool in pools] for row in result]
    )
    assert amounts.sum(axis=1) == pytest.approx(totals)

    shares = amounts / totals[:, None]
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distance_matrix = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert distance_matrix[
        np.arange(len(result)), clusters.astype(int)
    ] == pytest.approx(distances)
    assert np.mean(distance_matrix.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(distances**2) <= np.sum((shares - shares.mean(axis=0)) ** 2) / 2
    expected = [
        (c, pool, centroids[c, i]) for c in range(6) for i, pool in enumerate(pools)
    ]
    assert_same_rows(store.read("cluster_profiles"), expected)

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(analysis.carbon_profile_clusters(spark, medium_project), result)


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(
    spark, target
):
    stocks = {"a": (1, 3), "b": (2, 6), None: (5, 0), "d": (1, 1)}
    rows = [
        (2001, species, "FL", "0-19", pool, float(amount))
        for species, amounts in stocks.items()
        for pool, amount in zip(("Moss", "Peat"), amounts)
    ]
    store = profiles.cluster_profiles(sample.flat_run(spark, raw_pools=rows), target)
    clusters = dict(collect_rows(store.read("strata").select("species", "cluster_id")))
    assert set(clusters.values()) == {0, 1, 2} and clusters["a"] == clusters["b"]


def test_clustering_separates_strata_despite_pool_hash_collision(spark, target):
    names_df = spark.range(2000).selectExpr("concat('rare', id) AS pool")
    colliding = names_df.where("pmod(hash(pool), 64) = 0 AND xxhash64(pool) < 0").take(
        2
    )
    rows = [
        (2001, name, "FL", "0-19", f"p{pool}", 1.0)
        for name in "abcd"
        for pool in range(64)
    ]
    rows += [
        (2001, name, "FL", "0-19", row.pool, 64.0)
        for name, row in zip("abcd", colliding * 2)
    ]
    store = profiles.cluster_profiles(sample.flat_run(spark, raw_pools=rows), target)
    strata_df = store.read("strata")
    clusters = dict(collect_rows(strata_df.select("species", "cluster_id")))
    assert clusters["a"] == clusters["c"] != clusters["b"] == clusters["d"]
    assert_same_rows(strata_df.select("cluster_id", "distance"), [(0, 0), (1, 0)] * 2)


def test_empty_clusters_are_filled_with_farthest_profiles(spark):
    rows = [([0.0], 1), ([0.1], 1), ([0.9], 1), ([0.9], 1), ([0.2], 1)]
    assignments_df = sample.frame(spark, "profile array<double>, cluster_id int", rows)
    with scratch_folder(spark, "test") as scratch:
        result = collect_rows(
            kmeans.fill_empty_clusters(assignments_df, 2, scratch.keep)
        )
    assert sorted(result) == [
        ([0.0], 1),
        ([0.1], 1),
        ([0.2], 1),
        ([0.9], 0),
        ([0.9], 0),
    ]


def test_poorly_separated_profiles_cluster_optimally_and_store_unexplained_variance(
    spark, target
):
    shares = np.random.default_rng(3).dirichlet(np.full(30, 0.7), size=9)
    rows = [
        (2001, f"s{s}", "FL", "0-19", f"p{p}", share)
        for (s, p), share in np.ndenumerate(shares)
    ]
    store = profiles.cluster_profiles(
        sample.flat_run(spark, raw_pools=rows), target, clusters=3
    )

    def inertia(labels):
        groups = [shares[np.array(labels) == cluster] for cluster in set(labels)]
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    best = min(
        inertia((0, *labels)) for labels in product(range(3), repeat=8)
    ) / inertia([0] * 9)
    assert best > 0.5 and store.head.notes["unexplained"] == pytest.approx(best)


def test_mass_balance_and_models_scale_to_thousands_of_pools(spark, tmp_path):
    pools = range(2500)
    events = range(1, 200)
    star_run = sample.star_run(
        spark,
        pooldimension=[(pool, f"p{pool}") for pool in pools],
        pools=[
            (location, pool, amount)
            for pool in pools
            for location, amount in ((2, 1.0), (5, 3.0))
        ],
        disturbancedimension=[(event, 6, 2, 1 + event % 2, 1.0) for event in events],
        fluxes=[(5, 1, None, None, pool, 2.0) for pool in pools[1:]]
        + [(6, 1, event, 2400 + event % 2, event, 1.0) for event in events],
    )
    balance_counts_df = check_pool_mass_balance(star_run).groupBy("balanced").count()
    assert_same_rows(balance_counts_df, [(True, 2499), (False, 1)])
    types_store = disturbance_types.suggest_types(star_run, f"{tmp_path}/types")
    assert types_store.head.notes["test_accuracy"] == 1

    stocks = [
        (2001, name, "FL", "0-19", f"p{pool}", 1.0) for name in "ab" for pool in pools
    ]
    stocks += [
        (2001, name, "FL", "0-19", f"p{pool}", 1.0)
        for name, pool in zip("cdd", (1, 1, 2499))
    ]
    store = profiles.cluster_profiles(
        sample.flat_run(spark, raw_pools=stocks), f"{tmp_path}/clusters", 2
    )
    distances_df = store.read("strata").select("species", "distance")
    assert_same_rows(
        distances_df, [("a", 0), ("b", 0), ("c", 0.125**0.5), ("d", 0.125**0.5)]
    )
