"""Stream incoming files and apply each micro-batch to stored tables exactly once.

Any file may contain any year, so late data is always accepted and no watermark could evict a
group's state. Running totals are therefore kept in the stored tables, where users can query
them, rather than duplicated in Spark's state store.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from standledger.functions.columns import select_columns, union_all
from standledger.sources.runs import FlatRun
from standledger.sources.store import TableStore
from standledger.sources.tables import DataFrameSource

log = logging.getLogger(__name__)

#: Options for ``DataStreamWriter.trigger``. ``AVAILABLE_NOW`` processes available data, then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

#: Merges a micro-batch into the store and records the given notes in the same commit.
BatchHandler = Callable[[DataFrame, Mapping[str, object]], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a folder and its subfolders as a stream.

    Files must appear atomically, e.g. via a rename. They are processed regardless of age, since a
    work unit may deliver a file days after writing it.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def follow(
    stream: DataFrame,
    store: TableStore,
    batch_handler: BatchHandler,
    trigger: Trigger,
    settings: Mapping[str, object],
) -> StreamingQuery:
    """Start or resume a checkpointed query that passes each micro-batch to ``batch_handler``.

    After a failure, Spark replays the unfinished micro-batch. The batch ID is committed with its
    rows, so an already committed batch is skipped. Restarting with different ``settings`` or a
    lost checkpoint raises an error to prevent incorrect totals.
    """
    checkpoint = store.path / "_stream"
    store.require_notes(**settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        store.require_notes(checkpoint=query_id)
        if batch_id <= store.head.notes.get("micro_batch", -1):
            log.info("micro-batch %d is already part of %s", batch_id, store.path)
            return
        batch_handler(
            batch_df, {**settings, "checkpoint": query_id, "micro_batch": batch_id}
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint)
    )
    return writer.trigger(**trigger).start()


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several flat table streams so that one query and one commit cover them all."""
    tagged = [
        stream.withColumn("source_table", F.lit(name))
        for name, stream in streams.items()
    ]
    return union_all(tagged, fill_missing=True)


def split_micro_batch(batch_df: DataFrame, streams: Mapping[str, DataFrame]) -> FlatRun:
    """Split a micro-batch of ``union_streams(streams)`` into a run with the original tables."""
    tables = {
        name: select_columns(
            batch_df.where(F.col("source_table") == name), stream.columns
        )
        for name, stream in streams.items()
    }
    return FlatRun(DataFrameSource(batch_df.sparkSession, tables))
