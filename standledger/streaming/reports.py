"""Streaming reports for a running simulation.

Each function starts a streaming query that updates the tables at ``target`` after every
micro-batch. Once all rows have arrived, the report matches the batch-compiled one, regardless of
how the rows were split into files or the order in which they arrived.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from standledger.catalogue.rules import Rules
from standledger.functions.amounts import total
from standledger.functions.columns import aggregate
from standledger.functions.labels import IS_DISTURBANCE
from standledger.operators.dimensions import get_valid_locations
from standledger.operators.flat import FlatReports, assign_spinup_year
from standledger.operators.star_fluxes import FluxAccounts, aggregate_flux_groups
from standledger.operators.star_options import StarOptions
from standledger.plans.incremental import build_event_matching_update
from standledger.plans.live_tables import (
    PARTITION_COLUMN,
    Increment,
    IncrementalTables,
    Update,
    get_report_group_columns,
)
from standledger.sources.files import scratch_folder, working_folder
from standledger.sources.runs import FlatRun, StarRun
from standledger.sources.store import TableStore
from standledger.sources.tables import UNION_TABLES, DataFrameSource
from standledger.streaming.deliveries import (
    AVAILABLE_NOW,
    Trigger,
    follow,
    union_streams,
    split_micro_batch,
)

Tables = Mapping[str, DataFrame]


def stream_flat_fluxes(
    fluxes: DataFrame, rules: Rules, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update ``v_flux_indicators`` from a stream of ``raw_fluxes`` rows."""
    streams = {"raw_fluxes": fluxes}
    tables = _open_incremental_tables(streams, target)

    def process_batch(batch_df: DataFrame, notes: Mapping) -> None:
        batch_totals = FlatReports(
            split_micro_batch(batch_df, streams), rules
        ).flux_totals()

        def build_reports(state: Tables) -> Tables:
            return {
                "v_flux_indicators": batch_totals.with_frame(state["flux_totals"]).rows(
                    "flux_tc"
                )
            }

        _merge_micro_batch(
            tables,
            Update(
                {"flux_totals": Increment(batch_totals.frame, batch_totals.roll_up)},
                build_reports,
            ),
            notes,
        )

    return follow(
        union_streams(streams),
        tables.store,
        process_batch,
        trigger,
        _build_settings("flat fluxes", rules),
    )


def stream_star_stock_changes(
    fluxes: DataFrame,
    run: StarRun,
    rules: Rules,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    options: StarOptions = StarOptions(),
) -> StreamingQuery:
    """Incrementally update ``v_stock_change_indicators`` from a star schema ``fluxes`` stream.

    The dimensions of ``run`` are static. Flux totals are stored before filtering for positive
    values, so that a later negative row can retract a group and a later positive one restore it.
    """
    tables = IncrementalTables(
        TableStore(run.spark, target), get_report_group_columns(run.classifiers)
    )
    locations = working_folder(run.spark, "stream").keep(
        "locations", get_valid_locations(run)
    )

    def process_batch(batch_df: DataFrame, notes: Mapping) -> None:
        batch_totals = aggregate_flux_groups(run, locations, batch_df, rules)

        def build_reports(state: Tables) -> Tables:
            groups = batch_totals.with_frame(state["flux_totals"])
            accounts = FluxAccounts(groups, run.classifiers, rules, options)
            return {"v_stock_change_indicators": accounts.stock_changes()}

        _merge_micro_batch(
            tables,
            Update(
                {"flux_totals": Increment(batch_totals.frame, batch_totals.roll_up)},
                build_reports,
            ),
            notes,
        )

    settings = {
        **_build_settings("star stock changes", rules),
        "options": asdict(options),
    }
    return follow(fluxes, tables.store, process_batch, trigger, settings)


def stream_flat_pools(
    pools: DataFrame,
    ages: DataFrame,
    rules: Rules,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``v_pool_indicators`` from ``raw_pools`` and ``raw_ages`` streams.

    Totals are stored by their raw year. When an earlier first year arrives, the year of the
    spin-up rows is recomputed across the whole report.
    """
    streams = {"raw_ages": ages, "raw_pools": pools}
    tables = _open_incremental_tables(streams, target)

    def process_batch(batch_df: DataFrame, notes: Mapping) -> None:
        run = split_micro_batch(batch_df, streams)
        stored_first_year = tables.store.head.notes.get("first_year")
        batch_first_year = (
            run["raw_ages"].where("year > 0").selectExpr("min(year)").first()[0]
        )
        first_year = min(
            filter(None, [stored_first_year, batch_first_year]), default=None
        )
        batch_totals = FlatReports(run, rules).pool_totals()

        def build_reports(state: Tables) -> Tables:
            report_df = batch_totals.with_frame(
                state["pool_totals"], [PARTITION_COLUMN, *batch_totals.keys]
            ).rows("pool_tc")
            return {
                "v_pool_indicators": assign_spinup_year(
                    report_df, F.lit((first_year or 1) - 1)
                )
            }

        increments = {
            "pool_totals": Increment(batch_totals.frame, batch_totals.roll_up)
        }
        update = Update(
            increments, build_reports, everywhere=first_year != stored_first_year
        )
        _merge_micro_batch(tables, update, {**notes, "first_year": first_year})

    return follow(
        union_streams(streams),
        tables.store,
        process_batch,
        trigger,
        _build_settings("flat pools", rules),
    )


def stream_disturbances(
    disturbances: DataFrame,
    fluxes: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update ``v_disturbance_indicators`` from ``raw_disturbances`` and ``raw_fluxes`` streams.

    Both sides of the join are stored, so either may arrive first and late fluxes update existing
    report rows.
    """
    streams = {
        "raw_fluxes": fluxes.where(IS_DISTURBANCE),
        "raw_disturbances": disturbances,
    }
    tables = _open_incremental_tables(streams, target)

    def process_batch(batch_df: DataFrame, notes: Mapping) -> None:
        _merge_micro_batch(
            tables,
            build_event_matching_update(split_micro_batch(batch_df, streams)),
            notes,
        )

    return follow(
        union_streams(streams),
        tables.store,
        process_batch,
        trigger,
        _build_settings("flat disturbances"),
    )


def stream_progress(
    areas: DataFrame, unit_col: str, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the ``progress`` table from a stream of the ``raw_areas`` union table.

    For each value of the classifier ``unit_col``, it reports the number of completed years and the
    area that was simulated, disturbed and lost to errors.
    """
    tables = IncrementalTables(TableStore(areas.sparkSession, target), [unit_col])
    agg_exprs = {
        "simulated_area": total("area", "source_table = 'raw_ages'"),
        "disturbed_area": total("area", "source_table = 'raw_disturbances'"),
        "failed_area": total("area", "source_table = 'raw_errors'"),
        "error_rows": "count_if(source_table = 'raw_errors')",
    }
    rollup_exprs = {name: f"sum({name})" for name in agg_exprs}

    def build_reports(state: Tables) -> Tables:
        year_exprs = {
            "years_done": "count_if(done)",
            "last_year": "max(year) FILTER (WHERE done)",
        }
        return {
            "progress": aggregate(
                state["unit_years"], [unit_col], **year_exprs, **rollup_exprs
            )
        }

    def process_batch(batch_df: DataFrame, notes: Mapping) -> None:
        batch_totals = aggregate(
            batch_df,
            [unit_col, "year"],
            done="bool_or(source_table = 'raw_ages')",
            **agg_exprs,
        )
        increments = {
            "unit_years": Increment(
                batch_totals, {"done": "bool_or(done)", **rollup_exprs}
            )
        }
        _merge_micro_batch(tables, Update(increments, build_reports), notes)

    valid_areas = areas.where(
        (F.col("year") > 0) & F.col("source_table").isin(*UNION_TABLES["raw_areas"])
    )
    return follow(
        valid_areas, tables.store, process_batch, trigger, _build_settings("progress")
    )


def _merge_micro_batch(
    tables: IncrementalTables, update: Update, notes: Mapping
) -> None:
    """Merge a micro-batch's totals, materializing them first to avoid rescanning its files."""
    with scratch_folder(tables.store.spark, "delivery") as staging_folder:
        tables.add([update.stored(staging_folder.keep)], notes)


def _open_incremental_tables(streams: Tables, target: str) -> IncrementalTables:
    spark = next(iter(streams.values())).sparkSession
    run = FlatRun(DataFrameSource(spark, streams)).check()
    return IncrementalTables(
        TableStore(spark, target), get_report_group_columns(run.classifiers)
    )


def _build_settings(stream_name: str, rules: Rules = Rules()) -> dict[str, str]:
    return {"layout": f"stream of {stream_name}", "rules": rules.fingerprint()}
