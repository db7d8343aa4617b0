"""Analytical queries over the project's runs: inventories, trends, graphs and fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.functions.columns import union_all
from standledger.models import disturbance_types, growth, profiles
from standledger.operators import distributions, fate, graphs, inventory, trends
from standledger.operators.flat import FlatReports
from standledger.operators.summaries import compute_control_totals
from standledger.queries.project import (
    BUILT_IN,
    FLUX_TABLES,
    INDICATOR_REPORTS,
    SPECIES,
    UNIT,
    ZONE,
    Project,
)
from standledger.session import run_concurrently
from standledger.sources.files import working_folder


def default_indicator_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly total of every indicator in the built-in catalogue, for both runs."""
    return _compute_totals_for_both_runs(
        Project(spark, folder), BUILT_IN, INDICATOR_REPORTS
    )


def any_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly totals for the ``wildcard`` catalogue, whose ``Any`` differs by layout."""
    report_names = ["v_flux_indicators", "v_stock_change_indicators"]
    totals = _compute_totals_for_both_runs(
        Project(spark, folder), "wildcard", report_names
    )
    return totals.withColumnRenamed("total", "flux_tc")


def scenario_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the flat scenario run with the star baseline run, by forest unit."""
    project = Project(spark, folder)
    baseline = project.star(*FLUX_TABLES, "agearea")
    scenario = FlatReports(project.flat_run, baseline.rules)
    return trends.scenario_comparison(baseline, scenario, [UNIT])


def stock_change_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each yearly stock change into annual processes and disturbance types."""
    return inventory.stock_change_by_cause(Project(spark, folder).star(*FLUX_TABLES))


def land_class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly land-use change matrix of the star run."""
    reports = Project(spark, folder).star(*FLUX_TABLES, catalogue=None)
    return inventory.compute_land_class_transitions(reports)


def disturbance_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed pool-to-pool carbon transfer matrix for each disturbance type."""
    return inventory.disturbance_matrices(
        Project(spark, folder).star(*FLUX_TABLES, catalogue=None)
    )


def disturbance_emission_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon emitted and harvested per disturbed hectare, by type, zone and age."""
    return inventory.compute_emission_factors(Project(spark, folder).flat_run, [ZONE])


def gas_emissions_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return the greenhouse gas inventory table of the flat run."""
    return inventory.compute_gas_emissions(Project(spark, folder).flat_run)


def pool_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon stocks per hectare by zone and species, with the year-over-year change."""
    return trends.pool_density(
        Project(spark, folder).star("pools", "agearea"), [ZONE, SPECIES]
    )


def stock_change_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stock changes by zone, forest unit and species, including landscape totals."""
    reports = Project(spark, folder).star(*FLUX_TABLES, "agearea")
    return trends.stock_change_subtotals(reports, [ZONE, UNIT, SPECIES])


def cumulative_stock_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly stock changes per forest unit, with a running total and a five-year mean."""
    return trends.cumulative_stock_change(
        Project(spark, folder).flat("raw_fluxes"), [UNIT]
    )


def age_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age-class distribution by zone and year."""
    return trends.age_structure(
        Project(spark, folder).star("agearea", catalogue=None), [ZONE]
    )


def top_carbon_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten strata with the largest carbon loss in each year."""
    return trends.top_sources(Project(spark, folder).star(*FLUX_TABLES), "Net balance")


def approx_carbon_density_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of carbon stocks per hectare across the landscape."""
    return distributions.compute_density_quantiles(
        Project(spark, folder).star("pools", "agearea")
    )


def disturbance_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each chain of consecutive disturbances back to its undisturbed root location."""
    return graphs.trace_disturbance_chains(
        Project(spark, folder).star_run["disturbancedimension"]
    )


def linked_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Group the classifier sets that exchange land and therefore must be balanced together."""
    run = Project(spark, folder).star_run
    run.open(["classifiersetdimension", "locationdimension", "disturbancedimension"])
    return graphs.group_linked_strata(run)


def carbon_fate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final destinations of each pool's carbon, by zone."""
    return fate.compute_carbon_fate(Project(spark, folder).flat_run, [ZONE])


def growth_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed and fitted tree carbon per hectare, by species and age."""
    project = Project(spark, folder)
    reports = project.star("pools", "agearea")
    target = project.target("growth-curves")
    return growth.store_growth_curves(reports, "Tree carbon", [SPECIES], target).read(
        "curves"
    )


def disturbance_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each event's disturbance type from its carbon transfers."""
    project = Project(spark, folder)
    run = project.star_run.open([*FLUX_TABLES, "pooldimension"])
    return disturbance_types.suggest_types(run, project.target("type-model")).read(
        "predictions"
    )


def carbon_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster strata into six forest types by their carbon distribution across pools."""
    project = Project(spark, folder)
    return profiles.cluster_profiles(project.flat_run, project.target("clusters")).read(
        "strata"
    )


def _compute_totals_for_both_runs(
    project: Project, catalogue: str, report_names: Sequence[str]
) -> DataFrame:
    spark = project.spark
    star = project.star(
        *FLUX_TABLES, catalogue=catalogue, keep=working_folder(spark, "star").keep
    )
    flat = FlatReports(project.flat_run, star.rules, working_folder(spark, "flat").keep)

    def compute_totals(layout: str, builders: dict) -> DataFrame:
        reports = {name: builders[name]() for name in report_names}
        summary = compute_control_totals(reports, ["indicator", "year"])
        return summary.select(F.lit(layout).alias("layout"), "*")

    layouts = {"star": star, "flat": flat}
    tasks = {
        layout: partial(compute_totals, layout, reports.all())
        for layout, reports in layouts.items()
    }
    return union_all(run_concurrently(spark, tasks).values())
