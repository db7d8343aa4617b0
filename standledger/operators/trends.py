"""Analyses of carbon over time, across reporting levels and between runs.

Window functions run on aggregated data, so a partition has at most one row per year or age class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.amounts import ratio, total
from standledger.functions.columns import aggregate, join_on, select_columns, quote_all
from standledger.functions.years import cumulative_year_window, previous_year_value
from standledger.operators.flat import FlatReports
from standledger.operators.star import StarReports


def cumulative_stock_change(reports: FlatReports, group_by: Sequence[str]) -> DataFrame:
    """Return yearly stock changes with a running total and a five-calendar-year rolling mean."""
    totals = reports.stock_change_totals([*group_by, "year"]).where("year > 0")
    keys = ["indicator", *group_by, "year"]
    yearly = select_columns(
        totals.rows("flux_tc"), keys, flux_tc="coalesce(flux_tc, 0)"
    )
    window = cumulative_year_window(["indicator", *group_by])
    return select_columns(
        yearly,
        [*keys, "flux_tc"],
        cumulative_tc=f"sum(flux_tc) OVER ({window})",
        five_year_mean_tc=f"avg(flux_tc) OVER ({window} RANGE 4 PRECEDING)",
    )


def scenario_comparison(
    baseline: StarReports, scenario: FlatReports, group_by: Sequence[str]
) -> DataFrame:
    """Return scenario minus baseline stock changes, for groups and years with land in both runs."""
    keys = [*group_by, "year"]
    baseline_df = baseline.accounts().stock_change_totals(keys).rows("baseline_tc")
    scenario_df = scenario.stock_change_totals(keys).rows("scenario_tc")
    combined = baseline_df.unionByName(scenario_df, allowMissingColumns=True)
    scenario_groups = select_columns(scenario.run["raw_ages"], keys).distinct()
    shared_groups = join_on(baseline.areas(keys), scenario_groups, keys, "left_semi")
    yearly = aggregate(
        join_on(combined, shared_groups, keys, "left_semi"),
        ["indicator", *keys],
        baseline_tc=total("baseline_tc"),
        scenario_tc=total("scenario_tc"),
    )
    window = cumulative_year_window(["indicator", *group_by])
    return select_columns(
        yearly,
        yearly.columns,
        difference_tc="scenario_tc - baseline_tc",
        cumulative_difference_tc=f"sum(scenario_tc - baseline_tc) OVER ({window})",
    )


def pool_density(reports: StarReports, group_by: Sequence[str]) -> DataFrame:
    """Return carbon stocks per hectare and their change from the previous calendar year."""
    keys = ["year", *group_by]
    stocks = reports.pool_totals(keys).with_area(reports.areas(keys), "left")
    densities = select_columns(
        stocks.rows("pool_tc"),
        ["indicator", *keys, "pool_tc", "area"],
        pool_tc_per_ha=ratio("pool_tc", "area"),
    )
    change = "pool_tc_per_ha - " + previous_year_value(
        "pool_tc_per_ha", ["indicator", *group_by]
    )
    return select_columns(densities, densities.columns, change_tc_per_ha=change)


def stock_change_subtotals(reports: StarReports, levels: Sequence[str]) -> DataFrame:
    """Roll up yearly stock changes by each prefix of ``levels``; level 0 is the whole landscape.

    Each subtotal is also reported per hectare of its group's area.
    """
    keys = ["year", *levels]
    totals = reports.accounts().stock_change_totals(keys).where("year > 0")
    with_areas = totals.frame.unionByName(reports.areas(keys), allowMissingColumns=True)
    grouping_sets = [quote_all(keys[: level + 1]) for level in range(len(keys))]
    measures = {
        **totals.roll_up,
        "area": "sum(area)",
        "level": f"{len(levels)} - bit_count(grouping_id())",
    }
    subtotals = with_areas.groupingSets(grouping_sets, *quote_all(keys)).agg(
        *(F.expr(sql).alias(name) for name, sql in measures.items())
    )
    return select_columns(
        totals.with_frame(subtotals, [*keys, "level", "area"]).rows("flux_tc"),
        ["indicator", "year", "level", *levels, "flux_tc", "area"],
        flux_tc_per_ha=ratio("flux_tc", "area"),
    )


def age_structure(reports: StarReports, group_by: Sequence[str]) -> DataFrame:
    """Return the yearly age-class distribution, with the share of area at or above each age."""
    keys = ["year", *group_by, "age_range"]
    age_classes = select_columns(
        reports.areas(keys).where("age_range != 'N/A'"),
        keys,
        start_age="try_cast(regexp_extract(age_range, '^-?[0-9]+', 0) AS int)",
        area="coalesce(area, 0)",
    )
    window = f"PARTITION BY {', '.join(quote_all(['year', *group_by]))}"
    total_area = f"sum(area) OVER ({window})"
    return select_columns(
        age_classes,
        age_classes.columns,
        share=ratio("area", total_area),
        share_at_or_above=ratio(
            f"sum(area) OVER ({window} ORDER BY start_age DESC)", total_area
        ),
    )


def top_sources(reports: StarReports, indicator: str, top: int = 10) -> DataFrame:
    """Return each year's strata with the most negative ``indicator``, and their share of losses.

    Ties share a rank. Spark applies the rank limit within each partition before the shuffle, so
    no single task has to receive all of a year's strata.
    """
    keys = ["year", *reports.run.classifiers]
    totals = reports.only(indicator).accounts().stock_change_totals(keys)
    balances = select_columns(totals.frame, keys, flux_tc=totals.amount(indicator))
    sources = balances.where("year > 0 AND flux_tc < 0")
    ranked = sources.selectExpr(
        "*", "rank() OVER (PARTITION BY year ORDER BY flux_tc) source_rank"
    )
    losses = aggregate(sources, ["year"], _lost="sum(flux_tc)")
    return select_columns(
        ranked.where(F.col("source_rank") <= top).join(losses, "year"),
        [*keys, "source_rank", "flux_tc"],
        share="flux_tc / _lost",
    )
