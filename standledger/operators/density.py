"""Yearly totals for the whole landscape, in tonnes and per hectare."""

from __future__ import annotations

from pyspark.sql import DataFrame

from standledger.functions.amounts import ratio
from standledger.functions.columns import aggregate, join_on, select_columns
from standledger.operators.totals import IndicatorTotals
from standledger.sources.runs import get_batch_keys


def per_hectare(yearly_totals: IndicatorTotals, area_df: DataFrame) -> DataFrame:
    """Divide each total by its year's total ``area``, ordered by indicator and year.

    Only years in ``area_df`` are reported. A year without totals gets a row with a null indicator.
    """
    yearly_areas = aggregate(area_df, yearly_totals.keys, area="sum(area)")
    key_columns = [*get_batch_keys(area_df), "indicator", "year"]
    return select_columns(
        join_on(
            yearly_areas, yearly_totals.rows("flux_tc"), yearly_totals.keys, "left"
        ),
        key_columns,
        flux_tc="coalesce(flux_tc, 0)",
        flux_tc_per_ha=f"coalesce({ratio('flux_tc', 'area')}, 0)",
    ).orderBy(*key_columns)
