"""Convert a star-schema run to the flat layout, so both layouts can share tools and archives.

Dimension ids are resolved to labels, and rows are aggregated by those labels. Facts at invalid
locations are dropped. Any other unmatched id yields null labels, so no carbon at a valid location
is lost. Each function takes the run's valid ``locations``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, select_columns, quote_all
from standledger.functions.labels import previous_columns
from standledger.functions.salting import SALT_COLUMN, find_hot_keys, salted
from standledger.operators import dimensions as dims
from standledger.operators.simulation_errors import aggregate_error_areas
from standledger.session import parallelism
from standledger.sources.runs import StarRun

_BUSY_ROWS = 20_000

#: Target number of fact rows per task, so that its aggregation fits in memory.
_ROWS_PER_TASK = 1_000_000


def raw_fluxes(run: StarRun, locations: DataFrame) -> DataFrame:
    """Build the flat flux table, joining only the small disturbance subset to the events."""
    fluxes = run["fluxes"]
    id_columns = ["locationdimid", "poolsrcdimid", "pooldstdimid"]
    annual_fluxes = select_columns(
        fluxes.where("disturbancedimid IS NULL"), id_columns, flux_tc="fluxvalue"
    )

    disturbance_fluxes = fluxes.where("disturbancedimid IS NOT NULL")
    event_totals = aggregate(
        disturbance_fluxes, [*id_columns, "disturbancedimid"], flux_tc="sum(fluxvalue)"
    )
    event_labels = select_columns(
        _enrich_events(run, locations),
        ["disturbancedimid"],
        _change=_pack_labels(_change(run)),
    )
    enriched_fluxes = dims.lookup_event(event_totals, event_labels).drop(
        "disturbancedimid"
    )

    all_fluxes = annual_fluxes.unionByName(enriched_fluxes, allowMissingColumns=True)
    add_pool_names = partial(dims.with_pool_names, run, how="left")
    keys = ["from_pool", "to_pool"]
    states = _build_state_structs(run, locations)
    totals = _sum_by_state(
        fluxes, all_fluxes, states, add_pool_names, ["_change", *keys], "flux_tc"
    )
    return totals.select("_state.*", "_change.*", *keys, "flux_tc")


def raw_pools(run: StarRun, locations: DataFrame) -> DataFrame:
    pools = select_columns(
        run["pools"], ["locationdimid", "poolid"], pool_tc="poolvalue"
    )
    pool_names = dims.dimension(run, "pooldimension", "poolid", pool="poolname")
    add_pool_names = partial(dims.lookup, table=pool_names, key="poolid", how="left")
    totals = _sum_by_state(
        pools,
        pools,
        _build_state_structs(run, locations),
        add_pool_names,
        ["pool"],
        "pool_tc",
    )
    return totals.select("_state.*", "pool", "pool_tc")


def raw_ages(run: StarRun, locations: DataFrame) -> DataFrame:
    areas_with_state = dims.lookup(
        dims.sum_area_by_location(run), dims.states(run, locations), "locationdimid"
    )
    return aggregate(areas_with_state, run.state, area="sum(area)")


def raw_disturbances(run: StarRun, locations: DataFrame) -> DataFrame:
    events_with_state = dims.lookup_location(
        run, _enrich_events(run, locations), dims.states(run, locations)
    )
    return aggregate(events_with_state, [*run.state, *_change(run)], area="sum(area)")


def raw_errors(run: StarRun, locations: DataFrame) -> DataFrame:
    """Build the flat error table using each failing location's own area."""
    return aggregate_error_areas(run, locations, own_area=True).drop("locations")


#: Maps each flat table name to its conversion function.
CONVERSIONS = {
    "raw_fluxes": raw_fluxes,
    "raw_pools": raw_pools,
    "raw_ages": raw_ages,
    "raw_disturbances": raw_disturbances,
    "raw_errors": raw_errors,
}


def _change(run: StarRun) -> list[str]:
    labels = [name for name in run.state if name != "year"]
    return [*previous_columns(labels), "disturbance_type", "disturbance_code"]


def _enrich_events(run: StarRun, locations: DataFrame) -> DataFrame:
    return dims.with_previous_state(run, dims.events(run, "left"), locations, "left")


def _sum_by_state(
    source_df: DataFrame,
    facts: DataFrame,
    states: DataFrame,
    add_labels: Callable[[DataFrame], DataFrame],
    keys: list[str],
    amount: str,
) -> DataFrame:
    """Sum facts derived from ``source_df`` by ``_state`` and ``keys``, after applying ``add_labels``.

    Few facts share all labels, so they are shuffled by location as narrow id rows, without
    pre-aggregation. Where this co-locates all facts of a state, their sums are final. Only the
    remaining states need a second shuffle, which includes their labels.
    """
    spark = facts.sparkSession
    join_keys = ["locationdimid", SALT_COLUMN]
    agg_exprs = {amount: f"sum({amount})"}
    num_partitions = max(parallelism(spark), source_df.count() // _ROWS_PER_TASK)
    (hot_ids,) = (
        spark.range(1)
        .select(find_hot_keys(source_df, "locationdimid", _BUSY_ROWS))
        .first()
    )
    hot_keys = F.lit(hot_ids).cast("array<bigint>")
    salted_dfs = salted(
        facts, states, "locationdimid", hot_keys, deal_by="spark_partition_id()"
    )
    salted_facts, salted_states = (
        df.repartition(num_partitions, *join_keys) for df in salted_dfs
    )
    salted_facts = add_labels(salted_facts)
    salted_states = salted_states.hint("shuffle_hash")

    # A single sum prevents predicate pushdown to the facts, so both branches reuse the same shuffle.
    is_colocated = (
        F.col("_others")
        + F.array_contains(hot_keys, F.col("locationdimid")).cast("int")
        == 0
    )
    colocated_totals = aggregate(salted_facts, [*join_keys, *keys], **agg_exprs).join(
        salted_states.where(is_colocated), join_keys
    )
    reshuffled_totals = aggregate(
        salted_facts.join(salted_states.where(~is_colocated), join_keys),
        ["_state", *keys],
        **agg_exprs,
    )
    return select_columns(colocated_totals, reshuffled_totals.columns).union(
        reshuffled_totals
    )


def _build_state_structs(run: StarRun, locations: DataFrame) -> DataFrame:
    """Return each location's ``_state`` and the count of other locations sharing it (``_others``)."""
    states = select_columns(
        locations, ["locationdimid"], _state=_pack_labels(run.state)
    )
    shared_states = aggregate(states, ["_state"], _others="count(*) - 1").where(
        "_others > 0"
    )
    return states.join(shared_states, "_state", "left").fillna({"_others": 0})


def _pack_labels(labels: list[str]) -> str:
    """Build SQL for a struct of labels, which Spark copies and compares as a unit; null if all are null."""
    all_null = " AND ".join(f"{label} IS NULL" for label in quote_all(labels))
    return f"if({all_null}, NULL, struct({', '.join(quote_all(labels))}))"
