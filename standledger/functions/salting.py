"""Key salting for skewed joins, where a few hot keys may account for a large share of the rows.

Rows with a hot key are distributed across salt buckets, and the matching lookup row is replicated
for every bucket. Other keys are not split. The result is the same as that of an unsalted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate

SALT_COLUMN = "_salt"

_NUM_SALT_BUCKETS = 1024
_MAX_SALTED_KEYS = 64


def find_hot_keys(
    rows: DataFrame, key_expr: str, min_rows: int, weight: str = "1"
) -> Column:
    """Return a scalar subquery listing the most frequent keys with more than ``min_rows`` rows.

    ``key_expr`` and ``weight`` are SQL expressions for a row's key and the row count it represents.
    """
    counts = aggregate(
        rows.selectExpr(f"{key_expr} AS id", f"{weight} AS n"), ["id"], n="sum(n)"
    )
    hot_keys = counts.where(f"id IS NOT NULL AND n > {min_rows}")
    top_keys = hot_keys.orderBy(F.desc("n"), "id").limit(_MAX_SALTED_KEYS)
    return top_keys.selectExpr("collect_list(id)").scalar()


def salted(
    rows: DataFrame, table: DataFrame, key: str, hot_keys: Column, deal_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, for use as an additional join key.

    The salt is a hash of the SQL expression ``deal_by``, which should vary within a hot ``key``.
    """
    is_hot_key = F.array_contains(hot_keys, F.expr(key))
    salt = F.when(
        is_hot_key, F.expr(f"hash({deal_by}) & {_NUM_SALT_BUCKETS - 1}")
    ).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot_key, _NUM_SALT_BUCKETS - 1).otherwise(0))
    return rows.withColumn(SALT_COLUMN, salt), table.withColumn(
        SALT_COLUMN, F.explode(salts)
    )
