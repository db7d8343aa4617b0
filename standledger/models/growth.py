"""Growth curves (carbon per hectare by age) for validating a run against its yield tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from standledger.functions.columns import aggregate, select_columns, quote_all
from standledger.operators.distributions import state_densities
from standledger.operators.star import StarReports
from standledger.sources.files import scratch_folder
from standledger.sources.store import TableStore


def compute_observed_growth(
    reports: StarReports, indicator: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute a pool indicator's area-weighted mean density at each bounded age range's midpoint."""
    densities_df = state_densities(reports.only(indicator))
    bound_exprs = [
        f"double(substring_index(age_range, '-', {side}))" for side in (1, -1)
    ]
    midpoints_df = select_columns(
        densities_df.where("age_range RLIKE '^[0-9]+-[0-9]+$'"),
        [*group_cols, "area", "pool_tc"],
        age=f"({' + '.join(bound_exprs)}) / 2",
    )
    return aggregate(
        midpoints_df,
        [*group_cols, "age"],
        observations="count(*)",
        area="sum(area)",
        observed_tc_per_ha="sum(pool_tc) / sum(area)",
    )


def fit_quadratic_curves(
    observed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit each group's density as a quadratic function of age using area-weighted least squares.

    Adds ``fitted_tc_per_ha`` and the group's ``intercept``, ``linear`` and ``quadratic``
    coefficients. Per-age means give the same curve as individual observations, so each group has
    one row per age class. The fit projects onto orthogonal polynomials, which is more numerically
    stable than solving the normal equations. Two ages give a linear fit, and one gives a constant.
    """
    window = f"OVER (PARTITION BY {', '.join(quote_all(group_cols))})"

    def projection_coef_sql(value: str, basis: str, degree: int) -> str:
        coef = f"sum(area * {value} * {basis}) {window} / sum(area * {basis} * {basis}) {window}"
        return f"if(count(*) {window} > {degree}, {coef}, 0)"

    steps = [
        {
            "_centre": projection_coef_sql("age", "1", 0),
            "_level": projection_coef_sql("observed_tc_per_ha", "1", 0),
        },
        {"_line": "age - _centre", "_rest": "observed_tc_per_ha - _level"},
        {
            "_slope": projection_coef_sql("_rest", "_line", 1),
            "_spread": projection_coef_sql("_line * _line", "1", 0),
            "_tilt": projection_coef_sql("_line * _line", "_line", 1),
        },
        {"_bow": "_line * (_line - _tilt) - _spread"},
        {"quadratic": projection_coef_sql("(_rest - _slope * _line)", "_bow", 2)},
    ]
    fit_df = observed_df
    for step in steps:
        fit_df = select_columns(fit_df, fit_df.columns, **step)
    return select_columns(
        fit_df,
        observed_df.columns,
        fitted_tc_per_ha="_level + _slope * _line + quadratic * _bow",
        intercept="_level - _slope * _centre + quadratic * (_centre * (_centre + _tilt) - _spread)",
        linear="_slope - quadratic * (2 * _centre + _tilt)",
        quadratic="quadratic",
    )


def store_growth_curves(
    reports: StarReports, indicator: str, group_cols: Sequence[str], output_path: str
) -> TableStore:
    """Store the observed and fitted ``curves`` and each group's ``coefficients``."""
    spark = reports.run.spark
    with scratch_folder(spark, "growth") as scratch:
        fit_df = scratch.keep(
            "fit",
            fit_quadratic_curves(
                compute_observed_growth(reports, indicator, group_cols), group_cols
            ),
        )
        curves_df = select_columns(
            fit_df,
            [
                *group_cols,
                "age",
                "observations",
                "observed_tc_per_ha",
                "fitted_tc_per_ha",
            ],
        )
        coefficients_df = select_columns(
            fit_df, [*group_cols, "intercept", "linear", "quadratic"]
        ).distinct()
        return TableStore(spark, output_path).replace(
            {"curves": curves_df, "coefficients": coefficients_df}
        )
