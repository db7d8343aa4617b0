"""Trace carbon through a run's transfers to its absorbing pools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from standledger.functions.columns import aggregate, quote_all
from standledger.sources.runs import FlatRun


def compute_carbon_fate(run: FlatRun, group_keys: Sequence[str]) -> DataFrame:
    """Compute the ``share`` of each pool's carbon ending in each absorbing pool, by ``group_keys``.

    A group's *edges* are the pairs of pools with a positive net transfer. Carbon leaves a pool
    in proportion to its outgoing edge weights, until it reaches a pool with no outgoing edges.
    This is an absorbing Markov chain, which is solved exactly, cycles included. Spark first
    aggregates the fluxes into edges, so a group has one row per pool pair regardless of run size.
    """
    group_keys = list(group_keys)
    transfers = run["raw_fluxes"].where("year > 0 AND from_pool != to_pool")
    edges = aggregate(
        transfers, [*group_keys, "from_pool", "to_pool"], flux_tc="double(sum(flux_tc))"
    )

    # A nested function is serialized by value, so the executors don't need this package.
    def solve_absorbing_chain(group_pdf):
        import numpy as np
        import pandas as pd

        pools, pool_indices = np.unique(
            group_pdf[["from_pool", "to_pool"]].to_numpy(), return_inverse=True
        )
        flow_matrix = np.zeros((len(pools), len(pools)))
        flow_matrix[tuple(pool_indices.reshape(-1, 2).T)] = group_pdf["flux_tc"]
        outflow = flow_matrix.sum(axis=1)
        absorbing_pools = np.flatnonzero(outflow == 0)

        min_steps = np.zeros((len(pools), len(absorbing_pools)), dtype="int32")
        frontier = flow_matrix[:, absorbing_pools] > 0
        while frontier.any():
            min_steps[frontier] = min_steps.max() + 1
            frontier = (flow_matrix @ frontier > 0) & (min_steps == 0)

        # Exclude pools that cannot reach an absorbing pool, as they would make the system singular.
        start_pools = np.flatnonzero(min_steps.any(axis=1))
        transition_probs = flow_matrix[start_pools] / outflow[start_pools, None]
        shares = np.linalg.solve(
            np.eye(len(start_pools)) - transition_probs[:, start_pools],
            transition_probs[:, absorbing_pools],
        )
        start_idx, end_idx = np.nonzero(min_steps[start_pools])
        return pd.DataFrame(
            {
                **{name: group_pdf[name].iloc[0] for name in group_keys},
                "start_pool": pools[start_pools[start_idx]],
                "end_pool": pools[absorbing_pools[end_idx]],
                "share": shares[start_idx, end_idx],
                "min_steps": min_steps[start_pools[start_idx], end_idx],
            }
        )

    key_schema = "".join(f"{name} string, " for name in quote_all(group_keys))
    schema = (
        key_schema + "start_pool string, end_pool string, share double, min_steps int"
    )
    return (
        edges.where("flux_tc > 0")
        .groupBy(*quote_all(group_keys))
        .applyInPandas(solve_absorbing_chain, schema)
    )
