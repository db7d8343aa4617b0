"""Test the physical plan properties that large runs depend on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from standledger import StarReports, merge_fluxes
from standledger.functions.salting import SALT_COLUMN, find_hot_keys, salted
from standledger.operators import convert, dimensions
from standledger.operators.star_events import Events
from standledger.queries import analysis, flat, star
from standledger.queries.project import BUILT_IN, INDICATOR_REPORTS, Project
from standledger.queries.statements import load_statement
from standledger.sources.files import scratch_folder
from standledger.sources.runs import BATCH_COLUMN
from tests import sample
from tests.compare import assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

#: AQE size thresholds, lowered so that a few thousand rows count as a large partition.
EAGER_SKEW_HANDLING = {
    **NO_BROADCASTS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

#: The JVM doesn't JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def max_method_code_size(code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


@pytest.mark.parametrize(
    ("query", "amount"),
    [(star.stock_changes, "fluxvalue"), (flat.flat_stock_changes, "flux_tc")],
)
def test_all_indicators_share_one_column_pruned_scan(
    spark, small_project, plan, query, amount
):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan(query(spark, small_project)))
    (columns,) = [scan for scan in scans if amount in scan]
    assert "moduleinfodimid" not in columns and "_previous" not in columns


def test_filters_are_pushed_down_to_parquet_scan(spark, small_project, plan):
    plan_text = plan(star.disturbance_fluxes(spark, small_project), "formatted")
    assert re.search(r"PushedFilters: \[.*IsNotNull\(disturbancedimid\)", plan_text)
    plan_text = plan(analysis.gas_emissions_by_cause(spark, small_project), "formatted")
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(year,0\).*In\(to_pool", plan_text
    )


def test_reports_stay_in_jvm_and_only_broadcast_fixed_dimensions(
    spark, small_project, plan, settings
):
    settings(NO_BROADCASTS)
    project = Project(spark, small_project)
    for build in [*project.star().all().values(), *project.flat().all().values()]:
        plan_text = plan(build())
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoop|Window", plan_text
        )
        for broadcast in plan_text.split("BroadcastExchange")[1:]:
            assert (
                "source_table" in re.search(r"FileScan parquet \[.*?\]", broadcast)[0]
            )


def test_codegen_for_default_catalogue_is_within_jit_limit(
    spark, small_project, plan, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    project = Project(spark, small_project)
    rounded = project.star(catalogue=BUILT_IN, precision="rounded")
    for reports in (
        project.star(catalogue=BUILT_IN),
        project.flat(catalogue=BUILT_IN),
        rounded,
    ):
        for build in (
            reports.flux_indicators,
            reports.flux_aggregates,
            reports.stock_changes,
        ):
            assert max_method_code_size(plan(build(), "codegen")) < JIT_LIMIT


def test_codegen_for_large_catalogue_is_within_jit_limit(
    spark, small_project, plan, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rule = {"source": "Combined", "from": "Eco", "to": "Gas"}
    rules = sample.rules(spark, fluxes={f"flux {n}": rule for n in range(85)})
    report_df = StarReports(
        Project(spark, small_project).star_run, rules
    ).flux_indicators()
    assert max_method_code_size(plan(report_df, "codegen")) < JIT_LIMIT


def test_event_join_spreads_null_key_annual_fluxes_across_partitions(spark, settings):
    settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    annual_df = spark.range(8000).selectExpr(
        "id AS locationdimid", "if(id < 0, id, NULL) disturbancedimid"
    )
    events_df = spark.range(8000).selectExpr(
        "id AS disturbancedimid", "'Fire' AS disturbance_type"
    )
    df = dimensions.lookup_event(annual_df, events_df)
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("disturbance_type")
    )
    assert all(
        total < 1500 and matched == 0 for _, total, matched in counts_df.collect()
    )


def test_events_with_hot_location_key_are_salted(spark, settings):
    settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    run = sample.star_run(
        spark, disturbancedimension=[(n, 4, 2, 1, 1.0) for n in range(8000)]
    )
    events_df = Events(run, dimensions.get_valid_locations(run)).placed()
    sizes = [
        row["count"]
        for row in events_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 1500


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 500, NULL, id % 100) AS key")
    lookup_df = spark.range(5, 200).selectExpr("id AS key", "-id AS label")
    left, right = salted(
        df, lookup_df, "key", find_hot_keys(df, "key", min_rows=10), deal_by="id"
    )
    assert left.where(f"{SALT_COLUMN} > 0").select("key").distinct().count() == 64
    joined_df = left.join(right, ["key", SALT_COLUMN], "left").drop(SALT_COLUMN)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_aqe_splits_hot_location_key_not_detected_from_events(
    spark, rules, plan, settings
):
    settings(EAGER_SKEW_HANDLING)
    fluxes_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 4, id + 10) AS locationdimid",
        "1L AS moduleinfodimid",
        "id AS disturbancedimid",
        f"{sample.MERCH}L AS poolsrcdimid",
        f"{sample.CO2}L AS pooldstdimid",
        "1D AS fluxvalue",
    )
    report_df = StarReports(
        sample.star_run(spark, fluxes=fluxes_df), rules
    ).stock_changes()
    assert [row.flux_tc for row in report_df.collect()] == [-10_000]
    assert re.search(r"SortMergeJoin\(skew=true\) \[locationdimid", plan(report_df))


def test_aqe_splits_skewed_partition_in_stand_area_join(spark, plan, settings):
    settings(EAGER_SKEW_HANDLING)
    locations_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS locationdimid",
        "if(id % 3 = 0, NULL, string(id)) AS species",
        "2001 AS year",
        "'FL' AS unfccc_land_class",
        "0 AS age_class_start",
        "19 AS age_class_end",
        "1D AS area",
    )
    areas_df = dimensions.with_stand_area(sample.star_run(spark), locations_df)
    assert {row.area for row in areas_df.collect()} == {1, 10_000}
    assert "SortMergeJoin(skew=true)" in plan(areas_df)


def test_top_sources_use_partial_window_group_limit(spark, small_project, plan):
    plan_text = plan(analysis.top_carbon_sources(spark, small_project))
    assert re.search("WindowGroupLimit .*Partial", plan_text)


@pytest.mark.parametrize("query", [flat.flat_flux_aggregates, flat.flat_stock_changes])
def test_standalone_flat_aggregation_shuffles_once(spark, small_project, plan, query):
    assert plan(query(spark, small_project)).count("Exchange") == 1


def test_disturbance_reports_reuse_materialized_previous_location_join(
    spark, small_project, plan
):
    with scratch_folder(spark, "test") as scratch:
        reports = Project(spark, small_project).star(keep=scratch.keep).all()
        for name in (
            "v_disturbance_indicators",
            "v_total_disturbed_areas",
            "v_disturbance_fluxes",
        ):
            assert not re.search(r"Join.*previouslocationdimid", plan(reports[name]()))


def test_ids_reused_across_batches_are_not_treated_as_hot_keys(spark, monkeypatch):
    ids = spark.range(60_000).selectExpr(
        f"id div 100 AS {BATCH_COLUMN}", "id % 100 AS locationdimid"
    )
    columns = (
        f"locationdimid AS {name}"
        for name in ("id", "previouslocationdimid", "disturbancetypedimid")
    )
    events_df = ids.selectExpr("*", *columns, "1D AS area")
    join_sides = []

    def spy_salted(*args, **kwargs):
        join_sides[:] = salted(*args, **kwargs)
        return join_sides

    monkeypatch.setattr(dimensions, "salted", spy_salted)
    run = sample.star_run(spark, disturbancedimension=events_df)
    joined_df = dimensions.lookup_location(
        run, events_df.withColumnRenamed("id", "disturbancedimid"), ids
    )
    assert joined_df.count() == join_sides[1].count() == 60_000


def test_conversion_skips_label_shuffle_for_single_location_state(
    spark, plan, settings
):
    settings(NO_BROADCASTS)
    run = sample.star_run(spark, pools=[(4, sample.MERCH, 1.0), (4, sample.MERCH, 2.0)])
    pools_df = convert.raw_pools(run, dimensions.get_valid_locations(run))
    assert [tuple(row) for row in pools_df.collect()] == [
        (*sample.BURNT, "SoftwoodMerch", 3)
    ]
    assert not re.search(r"Exchange hashpartitioning\(_state#\d+, pool", plan(pools_df))


def test_conversion_merges_partial_sums_for_hot_and_same_state_locations(
    spark, monkeypatch
):
    monkeypatch.setattr(convert, "_BUSY_ROWS", 50)
    fluxes_df = spark.range(400, numPartitions=4).selectExpr(
        "CASE WHEN id < 20 THEN 2 + id % 2 WHEN id < 30 THEN 5 ELSE 4 END AS locationdimid",
        "1L AS moduleinfodimid",
        "if(id % 3 = 0, 99L, NULL) AS disturbancedimid",
        f"{sample.AIR}L AS poolsrcdimid",
        "id + 100 AS pooldstdimid",
        "1D AS fluxvalue",
    )
    run = sample.star_run(spark, fluxes=fluxes_df)
    totals = {sample.GROWN: 20, sample.DIEBACK: 10, sample.BURNT: 370}
    assert_same_rows(
        convert.raw_fluxes(run, dimensions.get_valid_locations(run)),
        [
            (*state, *sample.ANNUAL, "Atmosphere", None, total)
            for state, total in totals.items()
        ],
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the latest DataFrame written to Parquet, keyed by output directory name."""
    captured = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **kwargs):
        captured[path.rpartition("/")[2]] = writer._df
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def assert_sorted_before_explode(store, written, plan):
    for name in INDICATOR_REPORTS:
        assert "Sort" not in plan(written[name]).split("Generate")[0]
        for file in store.read(name).inputFiles():
            batches = [row.batch for row in store.spark.read.parquet(file).collect()]
            assert batches == sorted(batches)


def test_merge_aggregates_only_after_repartitioning(
    spark, rules, target, written, plan
):
    for delivery in ("first", "late"):
        merge_fluxes(
            spark, sample.flat_run(spark)["raw_fluxes"], target, delivery, rules, 1
        )
    post_shuffle, pre_shuffle = plan(written["v_flux_indicators"]).split("Exchange")
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle


def test_flux_totals_are_not_reshuffled_for_label_join(spark, rules, plan, settings):
    settings(NO_BROADCASTS)
    fluxes = [
        (4, 1, event, sample.MERCH, sample.CO2, 1.0) for event in (None, 0, 0, 1, 99)
    ]
    events = [(0, 4, 2, 2, 1.0), (1, 4, 2, 1, 1.0)]
    run = sample.star_run(spark, fluxes=fluxes, disturbancedimension=events)
    report_df = StarReports(run, rules).flux_indicators()
    shuffles = re.findall(
        r"\) Exchange\nInput .*(bit_or|_seen0)#", plan(report_df, "formatted")
    )
    assert len(shuffles) == 2
    assert_same_rows(
        report_df.select("disturbance_code", "flux_tc"),
        [(None, 2.0), (2, 2.0), (1, 1.0)],
    )


def test_only_locations_with_errors_are_joined_to_stands(star, plan, settings):
    settings(NO_BROADCASTS)
    last_join = re.search(r"Join .*", plan(star.error_indicators()))[0]
    assert "age_class_start" in last_join
