"""Aggregate the errors logged by the simulation and the area they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from standledger.functions.columns import aggregate, select_columns, quote
from standledger.functions.text import lower_ascii
from standledger.operators import dimensions as dims
from standledger.operators.dimensions import lookup, sum_by_ids
from standledger.sources.runs import BATCH_COLUMN, StarRun, get_batch_keys


def aggregate_error_areas(
    run: StarRun, locations: DataFrame, own_area: bool
) -> DataFrame:
    """Sum the area affected by a star run's errors by year, stratum, module and message.

    Each location-error link contributes the area of the location's whole stand. With ``own_area``,
    each failing location contributes its own area once instead. Errors with no link, or linked
    to an invalid location, are retained with null location labels and area.
    """
    links = sum_by_ids(
        run["locationerrordimension"],
        ["locationdimid", "errordimid"],
        _links="count(*)",
    )
    links = links.unionByName(
        _find_unlinked_errors(run, links), allowMissingColumns=True
    )
    messages = dims.dimension(
        run, "errordimension", "errordimid", module="module", error="error"
    )
    failures = lookup(links, messages, "errordimid")

    if own_area:
        failures = select_columns(
            failures, [*run.scope, "locationdimid", "module", "error"]
        ).distinct()
        joined = lookup(failures, locations, "locationdimid", "left")
        measures = {"locations": "count(year)", "area": "sum(area)"}
    else:
        joined = lookup(failures, locations, "locationdimid", "left")
        joined = dims.with_stand_area(run, locations, joined)
        measures = {"area": "sum(area * _links)"}
    keys = [*run.scope, "year", *run.classifiers, "module", "error"]
    return aggregate(joined, keys, **measures)


def aggregate_error_patterns(errors: DataFrame, unit_column: str) -> DataFrame:
    """Aggregate a flat run's errors and their affected area by module and message pattern.

    The pattern is the message's first line, with numbers replaced by ``#`` and ASCII lowercased.
    ``unit_column`` is the classifier whose distinct values are counted as ``forest_units``.
    """
    first_line = "substring_index(error, char(10), 1)"
    masked_line = f"regexp_replace({first_line}, '[0-9]+', '#')"
    pattern = f"trim({lower_ascii(masked_line)})"
    return aggregate(
        select_columns(
            errors,
            ["module", "year", "area"],
            pattern=pattern,
            _unit=quote(unit_column),
        ),
        ["module", "pattern"],
        row_count="count(*)",
        forest_units="count(DISTINCT _unit)",
        first_year="min(year)",
        last_year="max(year)",
        area="sum(area)",
    )


def _find_unlinked_errors(run: StarRun, links: DataFrame) -> DataFrame:
    error_dim = run["errordimension"]
    errors = select_columns(error_dim, get_batch_keys(error_dim), errordimid="id")
    if run.scope and not get_batch_keys(error_dim):
        # Replicate a shared error dimension for every batch. Its size is bounded by the model.
        batches = select_columns(
            run["classifiersetdimension"], [BATCH_COLUMN]
        ).distinct()
        batch_error_ids = batches.withColumn(
            "_ids", error_dim.selectExpr("collect_list(id)").scalar()
        )
        errors = batch_error_ids.selectExpr(BATCH_COLUMN, "explode(_ids) AS errordimid")
    linked_ids = select_columns(links, [*run.scope, "errordimid"]).distinct()
    return lookup(errors, linked_ids, "errordimid", "left_anti")
