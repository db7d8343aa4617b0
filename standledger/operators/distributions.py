"""Quantiles and outlier detection for carbon per hectare across the landscape."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from standledger.functions.amounts import ratio
from standledger.functions.columns import aggregate, join_on, select_columns, quote_all
from standledger.functions.labels import IS_DISTURBANCE
from standledger.operators.flat import FlatReports
from standledger.operators.star import StarReports
from standledger.sources.files import broadcast_if_small, working_folder

#: The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_SMALL_GROUP_THRESHOLD = 100


def state_densities(reports: StarReports) -> DataFrame:
    """Return ``pool_tc``, ``area`` and ``pool_tc_per_ha`` by pool indicator and state, where area > 0."""
    state_columns = reports.run.state
    areas = reports.areas(state_columns).where("area > 0")
    pool_totals = (
        reports.pool_totals(state_columns)
        .with_area(areas)
        .rows("pool_tc")
        .where("pool_tc IS NOT NULL")
    )
    return pool_totals.selectExpr("*", "pool_tc / area AS pool_tc_per_ha")


def compute_density_quantiles(
    reports: StarReports,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate percentiles of the states' carbon per hectare, by pool indicator and year."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles = aggregate(
        state_densities(reports),
        ["indicator", "year"],
        states="count(*)",
        percent=f"array({', '.join(map(str, percents))})",
        pool_tc_per_ha=f"percentile_approx(pool_tc_per_ha, array({fractions}), {accuracy})",
    )
    return quantiles.selectExpr(
        "indicator", "year", "states", "inline(arrays_zip(percent, pool_tc_per_ha))"
    ).select("indicator", "year", "percent", "states", "pool_tc_per_ha")


def find_flux_outliers(
    reports: FlatReports,
    peer_keys: Sequence[str],
    min_peers: int = 20,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Find states whose annual flux per hectare is an outlier within their peer group.

    Peers share the indicator and the labels in ``peer_keys``. A value is an outlier if it lies more
    than ``iqr_multiplier`` interquartile ranges outside its peers' quartiles.
    """
    run = reports.run
    work_dir = working_folder(run.spark, "outliers")
    areas = aggregate(run["raw_ages"], run.state, area="sum(area)").where("area > 0")
    annual_totals = reports.sum_fluxes(
        run.state, where=f"year > 0 AND NOT {IS_DISTURBANCE}"
    )
    totals = annual_totals.with_area(areas)
    totals_df = totals.with_frame(work_dir.keep("totals", totals.frame)).rows("flux_tc")
    densities = select_columns(
        totals_df.where("flux_tc IS NOT NULL"),
        ["indicator", *run.state],
        flux_tc_per_ha=ratio("flux_tc", "area"),
    )

    group_keys = ["indicator", *peer_keys]
    fractions = {"lower_quartile": 0.25, "upper_quartile": 0.75}
    quartiles = compute_exact_quantiles(
        densities, group_keys, "flux_tc_per_ha", fractions, count_as="peers"
    )
    eligible_quartiles = work_dir.keep(
        "quartiles", quartiles.where(f"peers >= {int(min_peers)}")
    )
    margin = f"{float(iqr_multiplier)}D * (upper_quartile - lower_quartile)"
    return join_on(densities, broadcast_if_small(eligible_quartiles), group_keys).where(
        f"flux_tc_per_ha < lower_quartile - {margin} OR flux_tc_per_ha > upper_quartile + {margin}"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    count_as: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return each group's size n and, for each fraction, the value at rank ``ceil(n * fraction)``.

    Large groups are never fully sorted. A sketch gives narrow bounds that must contain the
    quantile, and values are clamped to those bounds. This leaves the quantile unchanged, and
    counting by value then reduces the group to the few distinct values within the bounds.
    """
    bounds = aggregate(
        df,
        keys,
        _edges=_quantile_bounds_expr(value_column, list(fractions.values()), accuracy),
    )
    clamped_sql = ", ".join(
        f"least(greatest({value_column}, _edges[{2 * i}]), _edges[{2 * i + 1}])"
        for i in range(len(fractions))
    )
    clamped_df = join_on(df, bounds, keys).selectExpr(
        *quote_all(keys), f"posexplode(array({clamped_sql})) AS (_which, _value)"
    )
    partition_clause = f"PARTITION BY {', '.join(quote_all(keys))}, _which"
    ranked_df = select_columns(
        aggregate(clamped_df, [*keys, "_which", "_value"], _rows="count(*)"),
        [*keys, "_which", "_value"],
        _upto=f"sum(_rows) OVER ({partition_clause} ORDER BY _value)",
        _size=f"sum(_rows) OVER ({partition_clause})",
    )
    quantile_exprs = {
        name: f"min(_value) FILTER (WHERE _which = {i} AND _upto >= _size * {fraction})"
        for i, (name, fraction) in enumerate(fractions.items())
    }
    return aggregate(ranked_df, keys, **{count_as: "max(_size)"}, **quantile_exprs)


def _quantile_bounds_expr(
    value_column: str, fractions: Sequence[float], accuracy: int
) -> str:
    """Build a SQL aggregate returning an array with a lower and upper bound for each quantile.

    The margin must cover the sketch's error plus one row, so smaller groups get a wider one.
    The smallest groups get null bounds, so their values are not clamped.
    """
    size_thresholds = (accuracy, min(accuracy, _SMALL_GROUP_THRESHOLD))
    bounds = [
        f + sign * 3 / size
        for size in size_thresholds
        for f in fractions
        for sign in (-1, 1)
    ]
    percentages = ", ".join(f"{min(max(bound, 0), 1)}D" for bound in bounds)
    sketch = f"percentile_approx({value_column}, array({percentages}), {accuracy})"
    bounds_per_tier = 2 * len(fractions)
    cases = (
        f"WHEN count(*) > {size} THEN slice({sketch}, {tier * bounds_per_tier + 1}, {bounds_per_tier})"
        for tier, size in enumerate(size_thresholds)
    )
    return f"CASE {' '.join(cases)} END"
