"""Label columns that describe forest land, and SQL expressions that derive or filter on them.

A *stratum* is one combination of classifier values. A *state* is a stratum in one year,
land class and age range. Years of 0 or less are the simulation's spin-up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

PREVIOUS_SUFFIX = "_previous"

#: Columns that identify the cause of a change; both are null for annual processes in a star run.
CAUSE_COLUMNS = ("disturbance_code", "disturbance_type")

#: Maps the pre- and post-event age range columns to their names in disturbance reports.
EVENT_AGE_COLUMNS = {
    "age_range_previous": "pre_dist_age_range",
    "age_range": "post_dist_age_range",
}

#: A flat row is a disturbance if its type is non-empty, including a whitespace-only type.
IS_DISTURBANCE = "(disturbance_type IS NOT NULL AND disturbance_type != '')"

IS_EMISSION = "to_pool IN ('CO2', 'CH4', 'CO')"
IS_HARVEST = "to_pool = 'Products'"


def state_columns(classifiers: Sequence[str]) -> list[str]:
    return ["year", *classifiers, "unfccc_land_class", "age_range"]


def previous_columns(names: Iterable[str]) -> list[str]:
    """Return the names of the corresponding pre-disturbance columns."""
    return [name + PREVIOUS_SUFFIX for name in names]


def age_range(start: str, end: str) -> str:
    """Return SQL for an age class label: ``20-39``, ``200+`` (end is -1), ``N/A`` (start is -1)."""
    return f"if({start} = -1, 'N/A', concat({start}, if({end} = -1, '+', concat('-', {end}))))"


def batch_table_name(table: str, batch: int | None) -> str:
    """Return a batch's table name: ``fluxes_7``, ``fluxes_m7`` for -7, ``fluxes`` for null."""
    return table if batch is None else f"{table}_{str(batch).replace('-', 'm')}"
