"""Graph algorithms over disturbances: event chains, and connected strata that exchange land.

Both jobs are iterative. Each iteration writes its result to the cluster's checkpoint directory, so
query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from standledger.functions.columns import aggregate, join_on, select_columns
from standledger.operators.dimensions import lookup_location
from standledger.sources.files import working_folder
from standledger.sources.runs import StarRun

#: No shortest path is this long, so a path that reaches this depth must contain a cycle.
_INFINITE_DEPTH = 2**48


def trace_disturbance_chains(disturbances: DataFrame) -> DataFrame:
    """Trace each disturbed location to the nearest undisturbed one, giving ``depth`` and ``origin_id``.

    Ties are broken by the smallest origin id. Both columns are null if no origin is reachable,
    as in a closed cycle. Non-branching segments are skipped by pointer doubling, so a chain of n
    events takes about log2(n) iterations.
    """
    edges = select_columns(
        disturbances, [], node="locationdimid", start="previouslocationdimid"
    )
    edges = edges.where("node != start").distinct()
    disturbed_nodes = edges.select("node").distinct()
    # In each row, `node` is `depth` hops from `via`, or from `origin_id` if `via` is null.
    routes = select_columns(
        join_on(
            edges,
            select_columns(disturbed_nodes, [], start="node", via="node"),
            ["start"],
            "left",
        ),
        ["node", "via"],
        depth="1L",
        origin_id="if(via IS NULL, start, NULL)",
        improved="via IS NULL",
    )
    routes = _iterate_until_converged("chains", routes, _extend_paths, _paths_converged)
    nearest_origins = aggregate(
        routes.where("via IS NULL"), ["node"], best="min((depth, origin_id))"
    )
    return disturbed_nodes.join(nearest_origins, "node", "left").selectExpr(
        "node AS locationdimid", "int(best.depth) AS depth", "best.origin_id"
    )


def group_linked_strata(run: StarRun) -> DataFrame:
    """Group classifier sets into regions that exchange no land with each other.

    Sets are connected by equal classifier values, or by a disturbance that moved land from one to
    the other. ``region_id`` is the region's smallest set id and ``region_sets`` its set count.
    """
    classifier_sets = select_columns(
        run["classifiersetdimension"], ["id", *run.classifiers], _all="true"
    )
    group_keys = run.classifiers or ["_all"]
    strata = join_on(
        classifier_sets,
        aggregate(classifier_sets, group_keys, _stratum="min(id)"),
        group_keys,
    )
    strata = select_columns(strata, [], classifiersetdimid="id", node="_stratum")
    strata = working_folder(run.spark, "strata").keep("sets", strata)

    locations = run["locationdimension"].select("id", "classifiersetdimid")
    location_strata = locations.join(strata, "classifiersetdimid")
    endpoint_keys = {"a": "locationdimid", "b": "previouslocationdimid"}
    edges = select_columns(
        run["disturbancedimension"], endpoint_keys.values(), disturbancedimid="id"
    )
    for endpoint, key in endpoint_keys.items():
        edges = lookup_location(
            run,
            edges,
            select_columns(location_strata, [], **{key: "id", endpoint: "node"}),
            key,
        )
    regions = select_columns(
        strata.join(connected_components(edges), "node", "left"),
        ["classifiersetdimid"],
        region_id="coalesce(root, node)",
    )
    region_sizes = aggregate(regions, ["region_id"], region_sets="count(*)")
    return join_on(regions, region_sizes, ["region_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, label each ``node`` with its component's smallest node as ``root``.

    Roots themselves have no row. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges.
    """
    oriented_edges = select_columns(
        edges.where("a != b"), [], node="greatest(a, b)", root="least(a, b)"
    )
    return _iterate_until_converged(
        "components", oriented_edges.distinct(), _apply_star_steps, _is_star_forest
    )


def _iterate_until_converged(
    job_name: str,
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    work_dir = working_folder(state.sparkSession, job_name)
    for iteration in count():
        state = work_dir.keep(f"pass-{iteration}", state)
        if iteration:
            work_dir.remove(f"pass-{iteration - 1}")
        if has_converged(state):
            return state
        state = step(state)


def _extend_paths(routes: DataFrame) -> DataFrame:
    """Propagate each node's nearest origin to the nodes that point to it, and compress those paths.

    A ``via`` pointer to a node with no pointers of its own is resolved and dropped. A pointer to
    a node with exactly one skips over that node.
    """
    via_nodes = aggregate(
        routes,
        ["node"],
        best="min((depth, origin_id)) FILTER (WHERE via IS NULL)",
        links="count(via)",
        next_via="max(via)",
        next_depth="max(depth) FILTER (WHERE via IS NOT NULL)",
    ).withColumnRenamed("node", "via")
    extended_routes = join_on(
        routes.where("via IS NOT NULL"), via_nodes, ["via"]
    ).selectExpr(
        "node",
        """inline(array(
            (bigint(NULL) AS via, depth + best.depth AS depth, best.origin_id AS origin_id),
            (if(links = 1, next_via, via) AS via,
             CASE links WHEN 0 THEN NULL WHEN 1 THEN depth + next_depth ELSE depth END AS depth,
             bigint(NULL) AS origin_id)))""",
    )
    valid_routes = extended_routes.where(
        f"depth < {_INFINITE_DEPTH} AND NOT via <=> node"
    )
    columns = ["node", "via", "depth", "origin_id"]
    candidates = select_columns(
        valid_routes, columns, improved="via IS NULL"
    ).unionByName(
        select_columns(routes.where("via IS NULL"), columns, improved="false")
    )
    shortest_routes = aggregate(
        candidates, ["node", "via"], best="min((depth, origin_id, improved))"
    )
    return shortest_routes.select("node", "via", "best.*")


def _paths_converged(routes: DataFrame) -> bool:
    return routes.selectExpr("count(via) = 0 OR count_if(improved) = 0").first()[0]


def _apply_star_steps(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to its minimum neighbour."""

    def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
        return aggregate(edges_df, ["node"], smallest="min(root)")

    root_min_neighbours = get_min_neighbours(edges).withColumnRenamed("node", "root")
    large_star = select_columns(
        join_on(edges, root_min_neighbours, ["root"], "left"),
        ["node"],
        root="coalesce(smallest, root)",
    )
    small_star = join_on(large_star, get_min_neighbours(large_star), ["node"])
    return select_columns(
        small_star, [], node="if(root = smallest, node, root)", root="smallest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (is_leaf, id)")
    violation_flags = aggregate(
        endpoints, ["id"], tangled="count(*) > 1 AND max(is_leaf) = 1"
    )
    return violation_flags.where("tangled").isEmpty()
