"""Data quality queries: input audits and carbon accounting checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standledger.operators import (
    audits,
    balances,
    distributions,
    previews,
    simulation_errors,
)
from standledger.plans import screening
from standledger.queries.project import BUILT_IN, FLUX_TABLES, UNIT, ZONE, Project
from standledger.sources import schemas


def star_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each foreign key of the star run for null and orphaned values."""
    return audits.broken_keys(Project(spark, folder).star_run.check())


def flat_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each flat table by year for duplicates, invalid amounts and rows with no land area."""
    return audits.repeats_and_gaps(Project(spark, folder).flat_run)


def quarantine_unplaced_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine star facts with no valid location, and summarize what the reports exclude."""
    project = Project(spark, folder)
    run = project.star(*audits.LOCATED_FACTS, catalogue=None).run
    return screening.quarantine_unmatched_facts(run, project.target("quarantine")).read(
        "summary"
    )


def classifier_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the classifiers of both runs and the values that reports can be filtered by."""
    project = Project(spark, folder)
    star_run = project.star_run
    ages_df = project.source.read("raw_ages")
    return audits.classifier_values(
        {
            "star": (star_run["classifiersetdimension"], star_run.classifiers),
            "flat": (ages_df, schemas.age_classifiers(ages_df.columns)),
        }
    )


def uncovered_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    """Find carbon transfers in the star run that match none of a catalogue's indicators."""
    project = Project(spark, folder)
    return audits.uncovered_fluxes(project.star_run, project.catalogues())


def sign_filter_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the carbon that star reports exclude by dropping groups with non-positive totals."""
    return balances.measure_sign_filter_loss(Project(spark, folder).star(*FLUX_TABLES))


def accounting_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the built-in catalogue's accounting identities hold in every state."""
    reports = Project(spark, folder).star(*FLUX_TABLES, catalogue=BUILT_IN)
    return balances.check_accounting_identities(reports)


def layout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find where the star and flat rules produce different stock changes for the star run."""
    return balances.reconcile_layouts(Project(spark, folder).star(*FLUX_TABLES))


def pool_mass_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each pool's yearly change equals its inflow minus outflow, per work unit."""
    reports = Project(spark, folder).star("fluxes", "pools", catalogue=None)
    return balances.check_pool_mass_balance(reports.run)


def area_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the flat run for area gained or lost without a recorded transition."""
    return balances.check_area_conservation(Project(spark, folder).flat_run)


def fluxless_disturbances(spark: SparkSession, folder: str) -> DataFrame:
    """Report the star run's disturbance events with no carbon flux, by year and type."""
    return balances.find_fluxless_disturbances(
        Project(spark, folder).star(*FLUX_TABLES, catalogue=None)
    )


def error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Group the flat run's error messages by pattern, with the area affected by each."""
    return simulation_errors.aggregate_error_patterns(
        Project(spark, folder).flat_run["raw_errors"], UNIT
    )


def flux_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find states whose flux per hectare is an outlier for their zone and age range."""
    reports = Project(spark, folder).flat("raw_fluxes")
    return distributions.find_flux_outliers(reports, [ZONE, "age_range"])


def approx_report_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the output row count for each flux indicator of the flat run."""
    reports = Project(spark, folder).flat("raw_fluxes")
    return previews.estimate_report_sizes(reports.run, reports.rules)


def weighted_flux_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Store a weighted 10% sample of flat flux rows and compare its estimates with exact totals."""
    project = Project(spark, folder)
    store = screening.store_flux_sample(project.flat_run, project.target("flux-sample"))
    return previews.sample_accuracy(
        store.read("flux_sample"), store.read("yearly_totals")
    )
