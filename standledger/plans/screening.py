"""Quarantine facts that reports would drop, and sample flux rows for exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, join_on, quote_all
from standledger.functions.salting import SALT_COLUMN, find_hot_keys, salted
from standledger.operators import audits, previews
from standledger.sources.files import (
    broadcast_if_small,
    is_broadcastable,
    scratch_folder,
)
from standledger.sources.runs import FlatRun, StarRun
from standledger.sources.store import TableStore

_BUSY_ROWS = 1_000


def quarantine_unmatched_facts(run: StarRun, target: str) -> TableStore:
    """Store each fact table's rows that lack a valid location, adding only a ``status`` column.

    The ``summary`` table has row counts and total amounts by table and status. Facts are first
    aggregated by location id, so the full rows are only joined to the small set of invalid ids.
    """
    with scratch_folder(run.spark, "quarantine") as scratch:
        location_totals = scratch.keep("by_location", audits.facts_by_location(run))
        invalid_ids = scratch.keep("faulty", audits.unplaced_ids(location_totals))
        tables = {
            name: find_unmatched_facts(run[name], location_totals, invalid_ids)
            for name in audits.LOCATED_FACTS
        }
        tables["summary"] = aggregate(
            location_totals,
            ["table_name", "status"],
            row_count="sum(row_count)",
            amount="sum(amount)",
        )
        return TableStore(run.spark, target).replace(tables)


def find_unmatched_facts(
    facts: DataFrame, location_totals: DataFrame, invalid_ids: DataFrame
) -> DataFrame:
    """Return the facts whose location id is in ``invalid_ids``, with that id's ``status``.

    If ``invalid_ids`` is too large to broadcast, the join must avoid skew: valid hot keys are
    filtered out at the scan, null keys bypass the join, and invalid hot keys are salted.
    """
    if is_broadcastable(invalid_ids):
        return join_on(facts, F.broadcast(invalid_ids), ["locationdimid"])
    valid_hot_keys, invalid_hot_keys = (
        find_hot_keys(
            location_totals.where(condition),
            "locationdimid",
            _BUSY_ROWS,
            weight="row_count",
        )
        for condition in ("status = 'placed'", "status != 'placed'")
    )
    candidates_df = facts.where(
        ~F.array_contains(valid_hot_keys, F.col("locationdimid"))
    )
    salted_dfs = salted(
        candidates_df,
        invalid_ids,
        "locationdimid",
        invalid_hot_keys,
        ", ".join(quote_all(facts.columns)),
    )
    null_key_df = facts.where("locationdimid IS NULL").withColumn(
        "status", F.lit("no_location")
    )
    return (
        join_on(*salted_dfs, ids=["locationdimid", SALT_COLUMN])
        .drop(SALT_COLUMN)
        .unionByName(null_key_df)
    )


def store_flux_sample(run: FlatRun, target: str) -> TableStore:
    """Store a weighted 10% sample of flux rows as ``flux_sample``, plus exact ``yearly_totals``."""
    fluxes = run["raw_fluxes"]
    with scratch_folder(run.spark, "sample") as scratch:
        yearly_totals = scratch.keep("years", previews.yearly_flux_totals(fluxes))
        sample = previews.weighted_sample(fluxes, broadcast_if_small(yearly_totals))
        tables = {"flux_sample": sample, "yearly_totals": yearly_totals}
        return TableStore(run.spark, target).replace(tables)
