"""Map flux rows to the flux indicators they contribute to.

A row matches an indicator when its source pool is in the source collection, its sink pool is in
the sink collection and its change type matches. Each condition is a bitmask, so one scan covers
all indicators without row fan-out or a lookup table of pool pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from standledger.catalogue.rules import FluxRule, PoolGroup
from standledger.operators.dimensions import dimension, lookup
from standledger.operators.totals import pack_bitmask, mask_words_sql, pool_mask
from standledger.sources.runs import StarRun


def add_pool_masks_by_name(fluxes: DataFrame, rules: Sequence[FluxRule]) -> DataFrame:
    """Add bitmasks for ``from_pool`` and ``to_pool``. A wildcard matches any name, even null."""
    return fluxes.withColumns(
        {
            "_source": pool_mask(
                "from_pool", [rule.source.widened() for rule in rules]
            ),
            "_sink": pool_mask("to_pool", [rule.sink.widened() for rule in rules]),
        }
    )


def add_pool_masks_by_id(
    fluxes: DataFrame, rules: Sequence[FluxRule], run: StarRun
) -> DataFrame:
    """Add bitmasks by pool id. A wildcard only matches pools in the run's pool dimension."""
    sources = build_pool_mask_lookup(
        run, "poolsrcdimid", "_source", [rule.source for rule in rules]
    )
    sinks = build_pool_mask_lookup(
        run, "pooldstdimid", "_sink", [rule.sink for rule in rules]
    )
    return lookup(lookup(fluxes, sources, "poolsrcdimid"), sinks, "pooldstdimid")


def build_pool_mask_lookup(
    run: StarRun, key: str, mask_column: str, groups: Sequence[PoolGroup]
) -> DataFrame:
    """Return the id (``key``) and bitmask (``mask_column``) of each pool in any of ``groups``."""
    pools = dimension(run, "pooldimension", key, _pool="poolname")
    pool_masks = pools.withColumn(mask_column, pool_mask("_pool", groups))
    return pool_masks.where(f"array_max({mask_column}) > 0").drop("_pool")


def pool_pair_mask_sql(rules: Sequence[FluxRule]) -> list[str]:
    """Return SQL per mask word for the indicators matching a row's source and sink masks."""
    pairs = zip(mask_words_sql("_source", rules), mask_words_sql("_sink", rules))
    return [f"{source} & {sink}" for source, sink in pairs]


def cause_mask_sql(rules: Sequence[FluxRule], is_disturbance: str) -> list[str]:
    """Return SQL per mask word for the indicators matching a row's change type."""
    pairs = zip(
        pack_bitmask(rule.disturbance for rule in rules),
        pack_bitmask(rule.annual for rule in rules),
    )
    return [
        f"if({is_disturbance}, {disturbance}L, {annual}L)"
        for disturbance, annual in pairs
    ]


def indicator_mask_sql(rules: Sequence[FluxRule], is_disturbance: str) -> list[str]:
    """Return SQL per mask word for the indicators matching a row's pool masks and change type."""
    pairs = zip(pool_pair_mask_sql(rules), cause_mask_sql(rules, is_disturbance))
    return [f"{pools} & {cause}" for pools, cause in pairs]
