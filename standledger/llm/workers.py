"""Memory management for Python workers, which are reused across tasks and run outside the JVM."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Size limit in bytes for the Arrow batches that Spark sends to Python workers.
BATCH_BYTES = 900_000

Batches = Iterator[pa.RecordBatch]


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES``, unless it is already configured.

    Text batches reach Spark's default limit of 64 MB, and each task holds several copies of one.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so one job's peak usage doesn't carry over to later jobs."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, releasing unused memory after each partition."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    use_small_batches(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``, to cut per-call costs."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
