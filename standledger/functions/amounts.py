"""SQL expressions for arithmetic on carbon (tonnes) and area (hectares)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, DecimalType

#: Maximum absolute difference, in tonnes or hectares, allowed when reconciling two amounts.
TOLERANCE = 0.001


def total(amount: str, where: str | None = None) -> str:
    """Return SQL for an optionally filtered sum that defaults to 0 instead of null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for double-precision division; null if an operand is null or the divisor is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def round_to_float(amount: str) -> str:
    """Return SQL that rounds to six decimals (half away from zero) and casts to a 32-bit float."""
    return f"float(round({amount}, 6))"


def signed_sum(terms: Sequence[tuple[str, int]], data_type: DataType) -> str:
    """Return SQL that adds and subtracts columns with the null semantics of ``sum``.

    Nulls are skipped, and the result is null if all columns are null. ``terms`` pairs each column
    with 1 or -1. Intermediate decimals are cast to precision 37, because Spark reduces the scale
    when an addition would need a precision above 38.
    """
    if not terms:
        return f"CAST(NULL AS {data_type.simpleString()})"
    cast_template = (
        f"CAST({{}} AS DECIMAL(37, {data_type.scale}))"
        if isinstance(data_type, DecimalType)
        else "{}"
    )
    sum_expr = "0"
    for column, sign in terms:
        operand = cast_template.format(f"coalesce({column}, 0)")
        sum_expr = cast_template.format(
            f"{sum_expr} {'+' if sign > 0 else '-'} {operand}"
        )
    columns = ", ".join(dict.fromkeys(column for column, _ in terms))
    return f"if(coalesce({columns}) IS NULL, NULL, {sum_expr})"
