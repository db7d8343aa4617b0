"""Test disturbance chains, regions and carbon fate against Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np

from standledger.operators import fate, graphs
from standledger.queries import analysis
from standledger.sources.files import ManagedFolder
from tests import sample
from tests.compare import assert_same_rows, connect_duckdb


def reference_chains(edges):
    edges = {(src, dst) for src, dst in edges if None not in (src, dst) and src != dst}
    destinations = {dst for _, dst in edges}
    visited, depth = {}, 0
    frontier = {src: src for src, _ in edges if src not in destinations}
    while frontier:
        depth, origins_by_node = depth + 1, defaultdict(list)
        for src, dst in edges:
            if src in frontier and dst not in visited:
                origins_by_node[dst].append(frontier[src])
        frontier = {dst: min(origins) for dst, origins in origins_by_node.items()}
        visited |= {dst: (depth, origin) for dst, origin in frontier.items()}
    return [(dst, *visited.get(dst, (None, None))) for dst in destinations]


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_carbon_fate(edges):
    """Compute carbon fate by raising the pool transition matrix to the power 2 ** 40."""
    pools = sorted({pool for edge in edges for pool in edge[:2]})
    transfers = np.zeros((len(pools), len(pools)), dtype=np.longdouble)
    for source, sink, amount in edges:
        transfers[pools.index(source), pools.index(sink)] = amount
    is_absorbing = transfers.sum(axis=1) == 0
    limit = transfers + np.diag(is_absorbing)
    for _ in range(40):
        limit /= limit.sum(axis=1, keepdims=True)
        limit = limit @ limit
    walks = [
        np.linalg.matrix_power(transfers > 0, steps) for steps in range(len(pools))
    ]
    return [
        (
            src,
            dst,
            float(limit[i, j]),
            next(n for n, walk in enumerate(walks) if walk[i, j]),
        )
        for i, src in enumerate(pools)
        for j, dst in enumerate(pools)
        if is_absorbing[j] and not is_absorbing[i] and any(walk[i, j] for walk in walks)
    ]


def chains(spark, edges):
    schema = "previouslocationdimid bigint, locationdimid bigint"
    return graphs.trace_disturbance_chains(sample.frame(spark, schema, edges))


def test_chains_handle_merges_cycles_and_invalid_edges(spark):
    randrange = random.Random(3).randrange
    random_edges = [(randrange(-150, 150), randrange(-150, 150)) for _ in range(400)]
    closed_cycle = [(901, 902), (902, 903), (903, 901), (903, 904)]
    tied_paths = [(802, 803), (801, 804), (803, 805), (804, 805), (804, 805)]
    edges = [
        *random_edges,
        *closed_cycle,
        *tied_paths,
        (None, 700),
        (700, None),
        (701, 701),
    ]
    assert_same_rows(chains(spark, edges), reference_chains(edges))


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls, original_keep = [], ManagedFolder.keep
    monkeypatch.setattr(
        ManagedFolder, "keep", lambda *args: calls.append(1) or original_keep(*args)
    )
    edges = [(n, n + 1) for n in range(1000)]
    assert_same_rows(chains(spark, edges), [(n, n, 0) for n in range(1, 1001)])
    assert len(calls) <= 12


def test_connected_components_of_random_graph_long_path_and_hub(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [*zip(path, path[1:]), *((5000, leaf) for leaf in range(2000, 2100))]
    roots_df = graphs.connected_components(
        sample.frame(spark, "a bigint, b bigint", edges)
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(roots_df, expected)


def test_project_disturbance_chains_match_reference(spark, odd_project):
    edges = connect_duckdb(odd_project).sql(
        "SELECT previouslocationdimid, locationdimid FROM disturbancedimension"
    )
    assert_same_rows(
        analysis.disturbance_chains(spark, odd_project),
        reference_chains(edges.fetchall()),
    )


def test_project_linked_strata_match_reference(spark, odd_project):
    edges = connect_duckdb(odd_project).sql(
        """SELECT id, min(id) OVER (PARTITION BY forest_unit, eco_zone, species)
           FROM classifiersetdimension
           UNION
           SELECT a.classifiersetdimid, b.classifiersetdimid
           FROM disturbancedimension
           JOIN locationdimension a ON a.id = locationdimid
           JOIN locationdimension b ON b.id = previouslocationdimid
           WHERE a.classifiersetdimid IN (SELECT id FROM classifiersetdimension)
             AND b.classifiersetdimid IN (SELECT id FROM classifiersetdimension)"""
    )
    regions = reference_connected_components(edges.fetchall())
    sizes = Counter(regions.values())
    expected = [(member, region, sizes[region]) for member, region in regions.items()]
    assert_same_rows(analysis.linked_strata(spark, odd_project), expected)


def test_carbon_fate_handles_open_and_closed_cycles(spark):
    edges = [("A", "B", 2.0), ("A", "CO2", 1.0), ("A", "X", 1.0), ("B", "A", 1.0)]
    closed_cycle = [("X", "Y", 1.0), ("Y", "X", 1.0)]
    ignored_edges = [
        ("A", "A", 9.0),
        ("A", None, 9.0),
        ("B", "CO2", -1.0),
        ("CO2", "A", None),
    ]
    rows = [
        (*sample.BURNT, *sample.ANNUAL, *edge)
        for edge in edges + closed_cycle + ignored_edges
    ]
    rows += [(*sample.GROWN, *sample.ANNUAL, *edge) for edge in closed_cycle]
    result = fate.compute_carbon_fate(
        sample.flat_run(spark, raw_fluxes=rows), ["species"]
    )
    assert_same_rows(result, [(None, "A", "CO2", 0.5, 1), (None, "B", "CO2", 0.5, 2)])


def test_project_carbon_fate_matches_reference(spark, odd_project):
    zones = connect_duckdb(odd_project).sql(
        """SELECT eco_zone, list((from_pool, to_pool, amount))
           FROM (SELECT eco_zone, from_pool, to_pool, sum(flux_tc) AS amount FROM raw_fluxes
                 WHERE year > 0 AND from_pool <> to_pool GROUP BY ALL)
           WHERE amount > 0 GROUP BY ALL"""
    )
    expected = [
        (zone, *row)
        for zone, edges in zones.fetchall()
        for row in reference_carbon_fate(edges)
    ]
    assert_same_rows(analysis.carbon_fate(spark, odd_project), expected)
