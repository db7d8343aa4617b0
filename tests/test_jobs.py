"""End-to-end tests for compiling, converting, exporting and publishing runs."""

import json
from collections import Counter
from pathlib import Path

import pytest

from standledger import (
    TableStore,
    merge_disturbances,
    merge_fluxes,
)
from standledger.cli import main
from standledger.sources.csv_folders import write_csv
from standledger.sources.database import Database, embedded_database
from tests import sample
from tests.compare import assert_same_rows, collect_rows
from tests.sample import ANNUAL, BURNT, DIEBACK, GROWN

FLUX_REPORTS = {
    "v_flux_indicators",
    "v_flux_indicator_aggregates",
    "v_stock_change_indicators",
}
EVENT_REPORTS = {"v_disturbance_fluxes", "v_disturbance_indicators"}
NET = [("Net", *GROWN, 15), ("Net", *DIEBACK, -3), ("Net", *BURNT, -40)]


@pytest.fixture
def catalogue_file(tmp_path):
    path = tmp_path / "catalogue.json"
    path.write_text(json.dumps(sample.CATALOGUE))
    return str(path)


def test_cli_compiles_and_publishes_star_run(spark, star, target, catalogue_file):
    with embedded_database(spark) as url:
        Database(spark, url, "run").replace(sample.star_tables(spark))
        args = [url, target, "--source-schema", "Run", "--catalogue", catalogue_file]
        assert (
            main(["compile-star", *args, "--publish", url, "--publish-schema", "Out"])
            == 0
        )
        published = Database(spark, url, "out")
        assert (
            set(published.names())
            == set(TableStore(spark, target).names())
            == set(star.all())
        )
        assert_same_rows(
            published.read("v_stock_change_indicators"), star.stock_changes()
        )


def test_cli_compiles_csv_files(spark, tmp_path, target, catalogue_file, capsys):
    for name, df in sample.flat_tables(spark).items():
        write_csv(df, f"{tmp_path}/run/{name}")
    source = f"csv:{tmp_path}/run"
    assert (
        main(["compile-flat", "Run A", source, target, "--catalogue", catalogue_file])
        == 0
    )
    assert main(["tables", f"{target}/run a"]) == 0
    table_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert len(table_paths) == 9
    assert_same_rows(spark.read.parquet(table_paths["v_stock_change_indicators"]), NET)


def test_cli_reports_missing_input_tables(spark, tmp_path, target, capsys):
    assert main(["compile-star", str(tmp_path), target]) == 1
    assert "lacks the table(s)" in capsys.readouterr().err


def test_printed_default_catalogue_passes_validation(spark, tmp_path, capsys):
    assert main(["default-catalogue"]) == 0
    (tmp_path / "own.json").write_text(capsys.readouterr().out)
    assert main(["check-catalogue", str(tmp_path / "own.json")]) == 0


def growth(spark, *rows):
    fluxes = [
        (*state, *ANNUAL, "Atmosphere", "SoftwoodMerch", amount)
        for state, amount in rows
    ]
    return sample.table(spark, "raw_fluxes", fluxes)


def test_interrupted_merge_can_be_retried_and_rewrites_only_affected_partition(
    spark, flat, target, monkeypatch
):
    merge_fluxes(
        spark, flat.run["raw_fluxes"], target, "first", flat.rules, groups_per_part=1
    )
    before = set(TableStore(spark, target).folders("v_flux_indicators"))
    late_df = growth(spark, (BURNT, 1.0))
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", sample.stop)
        with pytest.raises(sample.Stopped):
            merge_fluxes(spark, late_df, target, "late", flat.rules)
    assert merge_fluxes(spark, late_df, target, "late", flat.rules)

    store = TableStore(spark, target)
    assert_same_rows(
        store.read("v_stock_change_indicators"), [*NET[:2], ("Net", *BURNT, -39)]
    )
    assert (
        len(before) == 3 and len(before & set(store.folders("v_flux_indicators"))) == 2
    )


def test_rows_rewritten_per_work_unit_or_year_do_not_grow_with_report_size(
    spark, tmp_path
):
    rules = sample.rules(spark, flux_collections={}, stock_changes={})

    def make_fluxes(units, years):
        return growth(
            spark,
            *(
                ((year, f"u{unit}", "FL", "20+"), 1.0)
                for unit in units
                for year in years
            ),
        )

    def merge_and_count_written(target, name, df):
        merge_fluxes(spark, df, target, name, rules, groups_per_part=10)
        latest_version = max(Path(target).glob("version-*"))
        return spark.read.parquet(f"{latest_version}/v_flux_indicators").count()

    # Partition sizes vary, so even the smaller report needs dozens for a meaningful average.
    mean_costs, years = [], range(2001, 2007)
    for n in (100, 1000):
        target = f"{tmp_path}/{n}"
        assert (
            merge_and_count_written(target, "first", make_fluxes(range(n), years))
            == 6 * n
        )
        stored_df = TableStore(spark, target).read("v_flux_indicators")
        rows = collect_rows(stored_df.select("species", "_metadata.file_path"))
        rows_per_file = Counter(file for _, file in rows)
        cost_by_unit = Counter()
        for unit, file in set(rows):
            cost_by_unit[unit] += rows_per_file[file]
        assert (
            merge_and_count_written(target, "one unit", make_fluxes([3], years))
            == cost_by_unit["u3"]
        )
        mean_costs.append(cost_by_unit.total() / n)
    assert mean_costs[1] <= 1.5 * mean_costs[0] and mean_costs[1] <= 160
    assert (
        merge_and_count_written(target, "one year", make_fluxes(range(1000), [2003]))
        <= 1100
    )
    totals_df = (
        TableStore(spark, target)
        .read("v_flux_indicators")
        .selectExpr("count(*)", "sum(flux_tc)")
    )
    assert_same_rows(totals_df, [(6000, 7006)])
