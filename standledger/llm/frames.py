"""DataFrame helpers with bounded resource use on large or skewed data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.llm.workers import map_batches

#: Maximum size of a broadcast lookup table, estimated from its row count.
BROADCAST_BYTES = 24 << 20

#: Join keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = 100_000

#: Maximum number of salted keys. Any key beyond this limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    row_bytes: int = 48,
) -> DataFrame:
    """Join ``rows`` to a materialised lookup table with at most ``row_bytes`` per row.

    A small table is broadcast. Otherwise both sides are shuffled, and skewed keys are salted
    with a hash of the ``spread_by`` column.
    """
    keys = list(keys)
    if table.count() * row_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), keys, how)

    salt_col = unique_column_name(rows, "salt")
    hot_keys = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias(salt_col)
    )
    hot_keys = (
        hot_keys.where(F.col(salt_col) > 1)
        .orderBy(F.desc(salt_col), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted_rows = rows.join(F.broadcast(hot_keys), keys, "left")
    salted_rows = salted_rows.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), n_salts)
    )
    salted_table = table.join(F.broadcast(hot_keys), keys, "left")
    salted_table = salted_table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_table, [*keys, salt_col], how).drop(salt_col)


def sample_approx(frame: DataFrame, rows: int, by: str) -> DataFrame:
    """Return a deterministic sample of about ``rows`` rows, or all of ``frame`` if it fits."""
    total = frame.count()
    return (
        frame
        if total <= rows
        else frame.where(F.pmod(F.xxhash64(by), F.lit(total)) < rows)
    )


def sample_at_most(frame: DataFrame, rows: int, by: str) -> DataFrame:
    """Return a deterministic sample of at most ``rows`` rows, which is safe to collect."""
    return frame.orderBy(F.xxhash64(by)).limit(rows)


def map_groups(
    frame: DataFrame,
    key: str,
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by an integer key and apply ``func`` to sorted batches of complete groups.

    Many small groups share a batch to avoid one Python call per group. The caller must ensure
    that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            if keys[-1] != pending_key:
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                if pending or last_group_start:
                    yield from func(
                        pa.concat_batches([*pending, batch[:last_group_start]])
                    )
                pending = []
                pending_key = keys[-1]
                batch = batch[last_group_start:]
            pending.append(batch)
        if pending:
            yield from func(pa.concat_batches(pending))

    ordered = frame.repartition(key).sortWithinPartitions(key, *order)
    return map_batches(ordered, process_partition, schema)
