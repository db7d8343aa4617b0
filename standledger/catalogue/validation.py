"""Detect catalogue errors that would cause rules to be dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from standledger.catalogue.formats import get_entry_targets
from standledger.catalogue.resolve import ANY, CHANGE_TYPES
from standledger.functions.columns import select_columns, union_all
from standledger.functions.text import lower

_ENTRY_KEYS = ["catalogue", "section", "name"]

_PROBLEM_EXPR = f"""CASE
    WHEN section = 'pool_collections' THEN NULL
    WHEN section = 'flux_collections'
        THEN if(array_contains(flux_names, target), NULL, 'unknown_flux')
    WHEN section = 'stock_changes'
        THEN if(array_contains(flux_collection_names, target), NULL, 'unknown_flux_collection')
    WHEN role = 'source'
        THEN if(map_contains_key({CHANGE_TYPES}, {lower("target")}), NULL, 'unknown_change_type')
    ELSE CASE size(filter(pool_collection_names, known -> {lower("known")} = {lower("target")}))
        WHEN 0 THEN 'unknown_collection' WHEN 1 THEN NULL ELSE 'ambiguous_collection' END
    END"""


def find_validation_errors(
    catalogues_df: DataFrame, pools_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per entry (``catalogue, section, name``), ``problem`` and invalid ``target``.

    If a run's pool dimension is given, pool collection members missing from it are reported as
    ``absent_pool``. This is only informational, since one catalogue is shared by many models.
    """
    targets_df = get_entry_targets(catalogues_df).selectExpr(
        *_ENTRY_KEYS, "inline(targets)"
    )
    defined_names_df = select_columns(
        catalogues_df,
        ["catalogue"],
        pool_collection_names=f"array_append(pool_collections.name, '{ANY}')",
        flux_names="fluxes.name",
        flux_collection_names="flux_collections.name",
    )
    invalid_sign_expr = (
        "section = 'stock_changes' AND (role IS NULL OR role NOT IN ('+', '-'))"
    )
    errors_expr = f"""inline(array(
        ({_PROBLEM_EXPR} AS problem, target AS target),
        (if({invalid_sign_expr}, 'unknown_sign', NULL) AS problem, role AS target)))"""
    error_dfs = [
        targets_df.join(defined_names_df, "catalogue").selectExpr(
            *_ENTRY_KEYS, errors_expr
        )
    ]
    if pools_df is not None:
        members_df = targets_df.where("section = 'pool_collections'")
        missing_pools_df = members_df.join(
            pools_df.selectExpr("poolname AS target"), "target", "left_anti"
        )
        error_dfs.append(
            select_columns(
                missing_pools_df, _ENTRY_KEYS, problem="'absent_pool'", target="target"
            )
        )
    return union_all(error_dfs).where("problem IS NOT NULL").distinct()
