"""Queries for the individual reports of the project's flat run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standledger.queries.project import Project


def flat_spinup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar year assigned to the run's initial state."""
    return Project(spark, folder).flat(catalogue=None).spinup_year()


def flat_flux_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon flux by flux indicator, state and disturbance type."""
    return Project(spark, folder).flat("raw_fluxes").flux_indicators()


def flat_flux_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon flux by flux collection and state."""
    return Project(spark, folder).flat("raw_fluxes").flux_aggregates()


def flat_stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return net carbon stock changes by state."""
    return Project(spark, folder).flat("raw_fluxes").stock_changes()


def flat_stock_change_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly stock changes for the whole landscape, in tonnes and per hectare."""
    return Project(spark, folder).flat("raw_fluxes").stock_change_density()


def flat_pool_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return carbon stocks by pool indicator and state, including the initial state."""
    return Project(spark, folder).flat("raw_pools").pool_indicators()


def flat_age_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return simulated area, with the initial state mapped to its calendar year."""
    return Project(spark, folder).flat(catalogue=None).age_indicators()


def flat_error_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return simulation errors and the area affected by each."""
    return Project(spark, folder).flat(catalogue=None).error_indicators()


def flat_disturbance_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return pool-to-pool transfers caused by disturbances, with the states before and after."""
    return Project(spark, folder).flat(catalogue=None).disturbance_fluxes()


def flat_disturbance_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area, carbon and carbon per hectare of each disturbance record."""
    return Project(spark, folder).flat(catalogue=None).disturbance_indicators()


def flat_total_disturbed_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return total disturbed area, including events with no carbon flux."""
    return Project(spark, folder).flat(catalogue=None).total_disturbed_areas()
