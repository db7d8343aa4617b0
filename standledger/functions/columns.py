"""Helpers to select, group and join by column names that are only known at runtime.

Each run defines its own classifier columns, whose names may contain dots, spaces or backticks.
Internal columns start with an underscore, which is not allowed for classifiers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_columns(
    frame: DataFrame, names: Iterable[str], /, **derived: str
) -> DataFrame:
    """Select the named columns, followed by SQL expressions aliased to their keyword names."""
    return frame.selectExpr(*quote_all(names), *_alias_expressions(derived))


def aggregate(frame: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates aliased to their keyword names."""
    return frame.groupBy(*quote_all(keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    frames = list(frames)
    if len(frames) <= 1:
        return frames[0]
    halves = frames[: len(frames) // 2], frames[len(frames) // 2 :]
    return DataFrame.unionByName(
        *(union_all(half, fill_missing) for half in halves), fill_missing
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    null_safe_keys: Sequence[str] = (),
    how: str = "inner",
    *,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Join on columns with the same name, keeping the left copy of each join key.

    ``null_safe_keys`` are compared with ``<=>``. ``ids`` use ``=``, so a null id never matches.
    """
    right_aliases = {
        name: f"_key{index}" for index, name in enumerate([*ids, *null_safe_keys])
    }
    conditions = [f"{quote(name)} = {right_aliases[name]}" for name in ids]
    conditions += [
        f"{quote(name)} <=> {right_aliases[name]}" for name in null_safe_keys
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def row_hash(names: Iterable[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit row hash that distinguishes ``(null, 'a')`` from ``('a', null)``."""
    hash_args = [f", {column}, {column} IS NULL" for column in quote_all(names)]
    return f"xxhash64({seed}{''.join(hash_args)})"


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quote(name)}" for name, sql in expressions.items()]
