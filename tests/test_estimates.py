"""Test sketches, quantiles and weighted sampling against exact results."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest

from standledger import FlatRun, open_source
from standledger.operators import distributions, previews
from standledger.plans.screening import quarantine_unmatched_facts, store_flux_sample
from standledger.queries import analysis, quality
from standledger.queries.statements import load_statement
from standledger.sources.csv_folders import write_csv
from tests import sample
from tests.compare import assert_same_rows, connect_duckdb, collect_rows


def test_approx_density_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_project
):
    groups = connect_duckdb(odd_project).sql(
        f"""SELECT (indicator, year), list_sort(list(pool_tc_per_ha))
            FROM ({load_statement("state_densities")}) GROUP BY ALL"""
    )
    exact = dict(groups.fetchall())
    result = collect_rows(analysis.approx_carbon_density_quantiles(spark, odd_project))
    assert len(result) == 5 * len(exact)
    for indicator, year, percentile, state_count, value in result:
        values = exact[indicator, year]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.01 * state_count + 1
        assert state_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= state_count * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_report_sizes_are_within_five_percent(spark, odd_project):
    exact = sorted(
        connect_duckdb(odd_project).sql(load_statement("exact_report_sizes")).fetchall()
    )
    estimated = sorted(collect_rows(quality.approx_report_sizes(spark, odd_project)))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(estimated_row[2:], exact_row[2:])
        )


@pytest.mark.parametrize("accuracy", [50, 3000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    sizes = (1, 2, 4, 50, 51, 52, 77, 100, 101, 102, 103)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(5003)],
        "ties": [float(rng.randrange(3)) for _ in range(2000)],
        **{f"size {n}": [rng.random() for _ in range(n)] for n in sizes},
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    fractions = {"low": 0.25, "high": 0.75, "top": 1.0}
    df = sample.frame(spark, "name string, x double", rows)
    result = distributions.compute_exact_quantiles(
        df, ["name"], "x", fractions, "n", accuracy
    )
    expected = [
        (
            name,
            len(xs),
            *(sorted(xs)[math.ceil(len(xs) * f) - 1] for f in fractions.values()),
        )
        for name, xs in groups.items()
    ]
    assert_same_rows(result, expected)


def assert_sample_within_tolerance(yearly_stats):
    for year, row_count, exact, sample_count, estimate, abs_total in yearly_stats:
        assert (
            row_count < 2000 or 0.05 * row_count <= sample_count <= 0.15 * row_count
        ), year
        assert abs(estimate - exact) <= 16 * abs_total / math.sqrt(row_count), year


def test_weighted_sample_is_accurate_and_independent_of_partitioning(
    spark, odd_project, settings
):
    exact = (
        connect_duckdb(odd_project)
        .sql(
            "SELECT year, count(*), sum(flux_tc), sum(abs(flux_tc)) FROM raw_fluxes GROUP BY ALL"
        )
        .fetchall()
    )
    result = collect_rows(quality.weighted_flux_sample(spark, odd_project))
    assert_same_rows([row[:3] for row in result], [row[:3] for row in exact])
    abs_totals = {row[0]: row[3] for row in exact}
    assert_sample_within_tolerance((*row, abs_totals[row[0]]) for row in result)

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(quality.weighted_flux_sample(spark, odd_project), result)


def test_duplicates_are_sampled_independently_and_large_flux_is_always_included(
    spark, target
):
    small_row, large_row = (
        (*sample.GROWN, *sample.ANNUAL, "A", "B", amount) for amount in (1.0, 1e6)
    )
    store = store_flux_sample(
        sample.flat_run(spark, raw_fluxes=[small_row] * 5000 + [large_row]), target
    )
    sample_df = store.read("flux_sample")
    assert (*large_row, 1.0) in collect_rows(sample_df)
    yearly_stats = collect_rows(
        previews.sample_accuracy(sample_df, store.read("yearly_totals"))
    )
    assert_sample_within_tolerance((*row, row[2]) for row in yearly_stats)


def test_sample_is_independent_of_file_name_format_and_row_order(
    spark, tmp_path, target
):
    rows = [
        (*sample.GROWN, *sample.ANNUAL, "A", "B", float(n % 700)) for n in range(2000)
    ]
    write_csv(sample.table(spark, "raw_fluxes", rows), f"{tmp_path}/text/raw_fluxes")
    sample.table(spark, "raw_fluxes", rows[::-1]).write.parquet(
        f"{tmp_path}/files/raw_fluxes"
    )
    first_sample, *other_samples = (
        collect_rows(
            store_flux_sample(FlatRun(open_source(spark, source)), target).read(
                "flux_sample"
            )
        )
        for source in (
            f"csv:{tmp_path}/text",
            f"csv:{tmp_path}/text",
            f"{tmp_path}/files",
        )
    )
    assert 100 < len(first_sample) < 300
    for other_sample in other_samples:
        assert_same_rows(other_sample, first_sample)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 22], ids=["salted", "broadcast"])
def test_quarantined_rows_are_unchanged_and_tagged_with_missing_dimension(
    spark, target, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("standledger.sources.files.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("standledger.plans.screening._BUSY_ROWS", 1)
    locations = [(1, 1, 1, 1, 1, 1.0), (2, 9, None, 1, 1, 1.0), (3, 2, 1, 1, None, 1.0)]
    pools = [(location_id, 1, 5.0) for location_id in (1, 2, 3, 3, 99, None)]
    run = sample.star_run(spark, locationdimension=locations, pools=pools)
    statuses = [
        "no_classifier_set",
        "no_age_class",
        "no_age_class",
        "no_location",
        "no_location",
    ]
    expected = [(*row, status) for row, status in zip(pools[1:], statuses)]
    assert_same_rows(quarantine_unmatched_facts(run, target).read("pools"), expected)
