"""Queries that validate the project's catalogues and resolve them into rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standledger.catalogue import resolve
from standledger.catalogue.validation import find_validation_errors
from standledger.queries.project import Project


def catalogue_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalogue errors that would cause rules to be silently dropped."""
    project = Project(spark, folder)
    return find_validation_errors(
        project.catalogues(), project.star_run["pooldimension"]
    )


def pool_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run's pools in each pool collection of each catalogue."""
    project = Project(spark, folder)
    return resolve.resolve_pool_membership(
        project.catalogues(), project.star_run["pooldimension"]
    )


def flux_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source pools, sink pools and causes that each flux indicator matches."""
    project = Project(spark, folder)
    return resolve.resolve_flux_routes(
        project.catalogues(), project.star_run["pooldimension"]
    )


def flux_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flux indicators in each flux collection."""
    return resolve.resolve_flux_membership(Project(spark, folder).catalogues())


def stock_change_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed flux collections of each stock change, for both layouts."""
    return resolve.resolve_stock_change_terms(Project(spark, folder).catalogues())


def pool_indicator_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run's pools that each pool indicator sums."""
    project = Project(spark, folder)
    return resolve.resolve_pool_indicators(
        project.catalogues(), project.star_run["pooldimension"]
    )
