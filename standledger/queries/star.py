"""Queries for the individual reports of the project's star run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standledger.functions.columns import select_columns
from standledger.operators import dimensions
from standledger.queries.project import BUILT_IN, FLUX_TABLES, Project


def nbp_per_hectare(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landscape's yearly net carbon balance (NBP), in tonnes and per hectare."""
    reports = Project(spark, folder).star(*FLUX_TABLES, "agearea", catalogue=BUILT_IN)
    return reports.only("NBP").stock_change_density().where("indicator IS NOT NULL")


def stand_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stand's area, grouping locations by classifiers, year, land class and ages."""
    run = Project(spark, folder).star(catalogue=None).run
    stands = dimensions.compute_stand_areas(run, dimensions.enrich_locations(run))
    return stands.withColumnRenamed("unfccc_land_class", "land_class")


def location_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid location with its dimension labels and the total area of its stand."""
    reports = Project(spark, folder).star(catalogue=None)
    return select_columns(
        dimensions.with_stand_area(reports.run, reports.locations()),
        ["locationdimid", *reports.run.classifiers, "year"],
        land_class="unfccc_land_class",
        age_range="age_range",
        area="area",
    )


def flux_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon flux by flux indicator, state and disturbance type."""
    return Project(spark, folder).star(*FLUX_TABLES).flux_indicators()


def flux_indicators_all_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flux indicators including non-positive totals, such as dieback."""
    return (
        Project(spark, folder).star(*FLUX_TABLES, positive_only=False).flux_indicators()
    )


def flux_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon flux by flux collection and state."""
    return Project(spark, folder).star(*FLUX_TABLES).flux_aggregates()


def stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return net carbon stock changes by state."""
    return Project(spark, folder).star(*FLUX_TABLES).stock_changes()


def flux_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly flux indicators for the whole landscape, in tonnes and per hectare."""
    return Project(spark, folder).star(*FLUX_TABLES, "agearea").flux_density()


def flux_aggregate_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly flux collection totals for the whole landscape, in tonnes and per hectare."""
    return Project(spark, folder).star(*FLUX_TABLES, "agearea").flux_aggregate_density()


def stock_change_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly stock changes for the whole landscape, in tonnes and per hectare."""
    return Project(spark, folder).star(*FLUX_TABLES, "agearea").stock_change_density()


def pool_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon stocks by pool indicator and state."""
    return Project(spark, folder).star("pools").pool_indicators()


def age_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return simulated area by state."""
    return Project(spark, folder).star("agearea", catalogue=None).age_indicators()


def disturbance_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return disturbed area and carbon, counting each event's area once per reporting module."""
    return (
        Project(spark, folder)
        .star(*FLUX_TABLES, catalogue=None)
        .disturbance_indicators()
    )


def disturbance_indicators_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return disturbed area and carbon, counting each event's area only once."""
    project = Project(spark, folder)
    reports = project.star(*FLUX_TABLES, catalogue=None, disturbance_area="per_event")
    return reports.disturbance_indicators()


def total_disturbed_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return total disturbed area, including events with no carbon flux."""
    reports = Project(spark, folder).star("disturbancedimension", catalogue=None)
    return reports.total_disturbed_areas()


def disturbance_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return pool-to-pool transfers caused by disturbances, with the states before and after."""
    return (
        Project(spark, folder).star(*FLUX_TABLES, catalogue=None).disturbance_fluxes()
    )


def error_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area of the stands in which each simulation error occurred."""
    return (
        Project(spark, folder)
        .star("locationerrordimension", catalogue=None)
        .error_indicators()
    )


def error_indicators_own_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area affected by errors, counting each failed location's own area once."""
    project = Project(spark, folder)
    reports = project.star(
        "locationerrordimension", catalogue=None, error_area="location"
    )
    return reports.error_indicators()
