"""Window expressions over tables that have one row per group and year."""

from __future__ import annotations

from collections.abc import Sequence

from standledger.functions.columns import quote_all


def cumulative_year_window(partition_columns: Sequence[str]) -> str:
    """Return a SQL window spec that covers each partition up to and including the current year."""
    return f"PARTITION BY {', '.join(quote_all(partition_columns))} ORDER BY year"


def previous_year_value(value: str, partition_columns: Sequence[str]) -> str:
    """Return SQL for the partition's value in the previous calendar year; null if it has no row."""
    return f"max({value}) OVER ({cumulative_year_window(partition_columns)} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
