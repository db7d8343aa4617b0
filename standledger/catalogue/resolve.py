"""Resolve name references in catalogues and expand catalogues into rule tables.

Pool collections and change types are matched case-insensitively; other names must match exactly.
Entries with unknown or ambiguous references are skipped, and the remaining entries are numbered
from 1 in file order. The ``validation`` module reports what is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from standledger.functions.columns import select_columns
from standledger.functions.text import lower

#: The built-in wildcard collection that matches every pool.
ANY = "Any"

#: Maps each change type to the ``is_disturbance`` values that it matches.
CHANGE_TYPES = """map('annual process', array(false),
                      'disturbance', array(true),
                      'combined', array(false, true))"""


def resolve(catalogues_df: DataFrame) -> DataFrame:
    """Resolve name references to their definitions and drop invalid entries.

    Stock change terms are resolved per layout. A collection listed under both signs cancels out
    in ``star`` and keeps only its first sign in ``flat``.
    """
    with_wildcard_df = select_columns(
        catalogues_df,
        ["catalogue", "fluxes", "flux_collections", "stock_changes", "pool_indicators"],
        pool_collections=f"""concat(
            array(struct(
                '{ANY}' AS name, '{ANY.lower()}' AS lowered,
                true AS is_any, CAST(array() AS array<string>) AS members)),
            transform(pool_collections, c -> struct(
                c.name AS name, {lower("c.name")} AS lowered,
                false AS is_any, {_distinct_non_null("c.members")} AS members)))""",
    )
    valid_df = select_columns(
        with_wildcard_df,
        ["catalogue", "pool_collections", "flux_collections"],
        fluxes=f"""filter(
            transform(fluxes, f -> struct(
                f.name AS name,
                try_element_at({CHANGE_TYPES}, {lower("f.change_type")}) AS causes,
                {_find_pool_collection("f.from_collection")} AS source,
                {_find_pool_collection("f.to_collection")} AS sink)),
            f -> f.causes IS NOT NULL AND f.source IS NOT NULL AND f.sink IS NOT NULL)""",
        pool_indicators=f"""filter(
            transform(pool_indicators, p -> struct(
                p.name AS name, {_find_pool_collection("p.pool_collection")} AS pools)),
            p -> p.pools IS NOT NULL)""",
        stock_changes="""transform(stock_changes, s -> struct(s.name AS name, transform(
            array_distinct(filter(
                coalesce(s.terms, array()),
                t -> t.sign IN ('+', '-') AND array_contains(flux_collections.name, t.collection))),
            t -> (t.collection AS collection, if(t.sign = '+', 1, -1) AS add_sub)) AS terms))""",
    )
    return select_columns(
        valid_df,
        ["catalogue", "pool_collections", "fluxes", "pool_indicators"],
        flux_collections=f"""transform(flux_collections, c -> struct(
            c.name AS name, array_intersect({_distinct_non_null("c.members")}, fluxes.name) AS members))""",
        stock_changes="""transform(stock_changes, s -> struct(
            s.name AS name,
            s.terms AS star,
            filter(s.terms, (t, place) ->
                array_position(s.terms.collection, t.collection) = place + 1) AS flat))""",
    )


def resolve_pool_membership(catalogues_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Map each pool collection, including ``Any``, to its pools (``id, poolname``) in a run."""
    collections_df = _explode_entries(catalogues_df, "pool_collections")
    return select_columns(
        _join_pools(collections_df, "entry", pools_df, "pool"),
        ["catalogue"],
        collection="entry.name",
        pool_id="pool.id",
        poolname="pool.poolname",
    ).distinct()


def resolve_flux_routes(catalogues_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Expand each flux indicator into its combinations of source pool, sink pool and cause."""
    sources_df = _join_pools(
        _explode_entries(catalogues_df, "fluxes"), "entry.source", pools_df, "source"
    )
    return _join_pools(sources_df, "entry.sink", pools_df, "sink").selectExpr(
        "catalogue",
        "entry.name AS indicator",
        "source.id AS from_pool_id",
        "sink.id AS to_pool_id",
        "explode(entry.causes) AS is_disturbance",
        "place + 1 AS flux_indicator_id",
    )


def resolve_flux_membership(catalogues_df: DataFrame) -> DataFrame:
    """Map each flux collection to its flux indicators."""
    collections_df = _explode_entries(catalogues_df, "flux_collections")
    return collections_df.selectExpr(
        "*", "explode(entry.members) AS indicator"
    ).selectExpr(
        "catalogue",
        "entry.name AS collection",
        "indicator",
        "place + 1 AS flux_indicator_collection_id",
        "int(array_position(fluxes.name, indicator)) AS flux_indicator_id",
    )


def resolve_stock_change_terms(catalogues_df: DataFrame) -> DataFrame:
    """Return the signed flux collections of each stock change for both layouts."""
    by_layout_df = _explode_entries(catalogues_df, "stock_changes").selectExpr(
        "catalogue",
        "entry.name AS indicator",
        "explode(map('star', entry.star, 'flat', entry.flat)) AS (layout, terms)",
    )
    return by_layout_df.selectExpr("catalogue", "layout", "indicator", "inline(terms)")


def resolve_pool_indicators(catalogues_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Map each pool indicator to the pools that it sums in a run."""
    indicators_df = _explode_entries(catalogues_df, "pool_indicators")
    return select_columns(
        _join_pools(indicators_df, "entry.pools", pools_df, "pool"),
        ["catalogue"],
        indicator="entry.name",
        pool_id="pool.id",
        indicator_id="place + 1",
        poolname="pool.poolname",
    )


def _explode_entries(catalogues_df: DataFrame, section: str) -> DataFrame:
    return resolve(catalogues_df).selectExpr(
        "*", f"posexplode({section}) AS (place, entry)"
    )


def _join_pools(
    entries_df: DataFrame, collection_col: str, pools_df: DataFrame, alias: str
) -> DataFrame:
    """Join each entry to the pools in its collection.

    Each pool gets two join keys, its name and the wildcard, so this can run as an equi-join.
    """
    wildcard_key = "(true AS _any, '' AS _name)"
    member_keys = (
        f"transform({collection_col}.members, m -> (false AS _any, m AS _name))"
    )
    keyed_entries_df = entries_df.selectExpr(
        "*",
        f"inline(if({collection_col}.is_any, array({wildcard_key}), {member_keys}))",
    )
    keyed_pools_df = pools_df.selectExpr(
        f"struct(id, poolname) AS {alias}",
        f"inline(array({wildcard_key}, (false AS _any, poolname AS _name)))",
    )
    return keyed_entries_df.join(keyed_pools_df, ["_any", "_name"]).drop(
        "_any", "_name"
    )


def _distinct_non_null(array_expr: str) -> str:
    return (
        f"array_distinct(filter(coalesce({array_expr}, array()), m -> m IS NOT NULL))"
    )


def _find_pool_collection(name_expr: str) -> str:
    """Build SQL for a case-insensitive pool collection lookup; null if unknown or ambiguous."""
    matches_expr = f"filter(pool_collections, c -> c.lowered = {lower(name_expr)})"
    return f"if(size({matches_expr}) = 1, {matches_expr}[0], NULL)"
