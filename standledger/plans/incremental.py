"""Incrementally merge late-arriving deliveries into the stored reports of a flat run.

Each delivery updates all affected reports in the target in a single commit, without recompiling.
Earlier deliveries are not reread, and an interrupted merge is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from standledger.catalogue.rules import Catalogue, Rules, as_rules
from standledger.errors import InputError, StoreError
from standledger.functions.columns import select_columns
from standledger.functions.labels import EVENT_AGE_COLUMNS
from standledger.operators.flat import FlatReports, match_events
from standledger.plans.live_tables import (
    Increment,
    IncrementalTables,
    Update,
    get_report_group_columns,
)
from standledger.sources.files import scratch_folder
from standledger.sources.opening import Source, open_source
from standledger.sources.runs import FlatRun
from standledger.sources.store import TableStore
from standledger.sources.tables import DataFrameSource

log = logging.getLogger(__name__)

#: State tables of all disturbance records and flux totals, for joining to late-arriving rows.
EVENT_RECORDS = "r_event_records"
EVENT_CARBON = "r_event_carbon"

_FLUXES, _EVENTS = "flux", "disturbance"
_FLUX_AGGREGATIONS = {"flux_tc": "sum(flux_tc)"}


def merge_fluxes(
    spark: SparkSession,
    fluxes: DataFrame,
    target: str,
    delivery_id: str,
    catalogue: Catalogue = None,
    groups_per_part: int | None = None,
) -> bool:
    """Upsert a delivery of flat flux rows into the three flux reports at ``target``.

    Amounts are added to rows with matching keys, and new keys are inserted. ``target`` may be empty
    or contain a compiled flat run, in which case its disturbance reports are also updated. Returns
    ``False`` without making changes if ``delivery_id`` has already been merged.
    """
    run = FlatRun(DataFrameSource(spark, {"raw_fluxes": fluxes}))
    return _merge_delivery(
        run, TableStore(spark, target), delivery_id, catalogue, _FLUXES, groups_per_part
    )


def merge_disturbances(
    spark: SparkSession,
    source: Source,
    target: str,
    delivery_id: str,
    catalogue: Catalogue = None,
    groups_per_part: int | None = None,
) -> bool:
    """Upsert a source's ``raw_fluxes`` and ``raw_disturbances`` into the disturbance reports.

    Either table may be missing: unmatched rows are retained and joined when the other side arrives.
    ``target`` may be empty or contain a compiled flat run, in which case its flux reports are also
    updated and ``catalogue`` must match the one used to build them. Returns ``False`` if
    ``delivery_id`` has already been merged.
    """
    input_source = open_source(spark, source)
    names = [
        name
        for name in ("raw_fluxes", "raw_disturbances")
        if name in input_source.names()
    ]
    if not names:
        raise InputError("the delivery has neither raw_fluxes nor raw_disturbances")
    run = FlatRun(
        DataFrameSource(spark, {name: input_source.read(name) for name in names})
    )
    return _merge_delivery(
        run, TableStore(spark, target), delivery_id, catalogue, _EVENTS, groups_per_part
    )


def build_event_matching_update(run: FlatRun) -> Update:
    """Build an update that stores new records and flux totals, then rematches affected records."""

    def derive_indicators(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        matched_df = match_events(
            tables[EVENT_RECORDS], tables[EVENT_CARBON], run.event_labels
        )
        return {"v_disturbance_indicators": matched_df}

    carbon = Increment(FlatReports(run, Rules()).event_carbon(), _FLUX_AGGREGATIONS)
    return Update(
        {EVENT_RECORDS: Increment(select_event_records(run)), EVENT_CARBON: carbon},
        derive_indicators,
    )


def select_event_records(run: FlatRun) -> DataFrame:
    return select_columns(
        run["raw_disturbances"], [*run.event_labels, *EVENT_AGE_COLUMNS, "area"]
    )


def _merge_delivery(
    run: FlatRun,
    store: TableStore,
    delivery_id: str,
    catalogue: Catalogue,
    report_type: str,
    groups_per_part: int | None,
) -> bool:
    applied_ids = store.head.notes.get("deliveries", [])
    stored_tables = store.head.tables
    if delivery_id in applied_ids:
        log.info("delivery %s is already part of %s", delivery_id, store.path)
        return False
    has_state = {
        _FLUXES: "v_flux_indicators" in stored_tables,
        _EVENTS: EVENT_RECORDS in stored_tables,
    }
    if not has_state[report_type] and stored_tables.keys() & {
        "v_flux_indicators",
        "v_disturbance_fluxes",
    }:
        raise StoreError(
            f"{store.path} didn't keep its earlier fluxes for {report_type} reports"
        )

    metadata = {"layout": "flat"}
    rules = (
        as_rules(run.spark, catalogue)
        if has_state[_FLUXES] or report_type == _FLUXES
        else None
    )
    if rules is not None:
        metadata["rules"] = rules.fingerprint()
    store.require_notes(**metadata)
    if "v_disturbance_fluxes" in stored_tables and not has_state[_EVENTS]:
        log.warning(
            "the disturbance reports in %s won't include delivery %s",
            store.path,
            delivery_id,
        )
        metadata["stale"] = ["v_disturbance_fluxes", "v_disturbance_indicators"]

    target_tables = IncrementalTables(
        store, get_report_group_columns(run.check().classifiers), groups_per_part
    )
    with scratch_folder(run.spark, "delivery") as scratch:
        updates = []
        if rules is not None and "raw_fluxes" in run:
            updates.append(_build_flux_update(FlatReports(run, rules, scratch.keep)))
        if has_state[_EVENTS] or report_type == _EVENTS:
            updates.append(
                _build_event_update(_fill_missing_event_tables(run), store).stored(
                    scratch.keep
                )
            )
        target_tables.add(
            updates, {**metadata, "deliveries": [*applied_ids, delivery_id]}
        )
    return True


def _build_flux_update(reports: FlatReports) -> Update:
    increment_dfs = {
        "v_flux_indicators": reports.flux_indicators(),
        "v_flux_indicator_aggregates": reports.flux_aggregates(),
        "v_stock_change_indicators": reports.stock_changes(),
    }
    return Update(
        {name: Increment(df, _FLUX_AGGREGATIONS) for name, df in increment_dfs.items()}
    )


def _build_event_update(run: FlatRun, store: TableStore) -> Update:
    reports = FlatReports(run, Rules())
    update = build_event_matching_update(run)
    areas = Increment(reports.total_disturbed_areas(), {"dist_area": "sum(dist_area)"})
    increments = {**update.increments, "v_total_disturbed_areas": areas}
    if (
        "v_disturbance_fluxes" in store.names()
        and EVENT_CARBON not in store.head.tables
    ):
        # A compiled run has no flux totals yet, so backfill them from its disturbance flux report.
        backfill_df = reports.event_carbon(store.read("v_disturbance_fluxes"))
        increments[EVENT_CARBON] = Increment(
            reports.event_carbon().union(backfill_df), _FLUX_AGGREGATIONS
        )
    appended = {"v_disturbance_fluxes": reports.disturbance_fluxes()}
    return replace(update, increments=increments, appended=appended)


def _fill_missing_event_tables(run: FlatRun) -> FlatRun:
    """Return the run with an empty placeholder for a missing flux or disturbance table."""
    tables = run.tables()
    label_columns = [*run.event_labels, *EVENT_AGE_COLUMNS]
    if "raw_disturbances" not in tables:
        tables["raw_disturbances"] = select_columns(
            tables["raw_fluxes"].limit(0), label_columns, area="flux_tc"
        )
    elif "raw_fluxes" not in tables:
        null_pools = dict.fromkeys(["from_pool", "to_pool"], "string(NULL)")
        tables["raw_fluxes"] = select_columns(
            tables["raw_disturbances"].limit(0),
            label_columns,
            **null_pools,
            flux_tc="area",
        )
    return FlatRun(DataFrameSource(run.spark, tables))
