"""Path utilities for Hadoop-compatible file systems, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.session import is_local

#: Maximum total file size for a dimension table to get a broadcast hint.
BROADCAST_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_FILES = 64

#: Materializes a named intermediate table and returns the stored copy, like ``ManagedFolder.keep``.
Materializer = Callable[[str, DataFrame], DataFrame]


class ClusterPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self._text.rstrip('/')}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string: a JVM call per entry is slow for thousands of entries.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._text)


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that this library deletes.

    As a context manager, it holds a job's intermediate tables and is deleted on exit.
    """

    def __init__(self, parent: ClusterPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = parent / self.name

    def __str__(self) -> str:
        return str(self.path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def keep(self, name: str, frame: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Materialize a table as Parquet in this folder, append ``extra_dfs``, and read it back.

        The result is computed once, survives executor loss, and has size statistics that let Spark
        choose between a broadcast join and a shuffle join.
        """
        path = f"{self.path}/{name}"
        frame.write.parquet(path)
        for extra_df in extra_dfs:
            frame.limit(0).unionByName(extra_df).write.parquet(path, mode="append")
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete this folder, or only ``child`` if given."""
        target = self.path / child if child else self.path
        target._system.delete(target._path, True)

    def remove_at_exit(self) -> None:
        self.path._system.mkdirs(self.path._path)
        self.path._system.deleteOnExit(self.path._path)


def keep_nothing(name: str, frame: DataFrame) -> DataFrame:
    """No-op ``Materializer`` for a single lazy result, which needs no intermediate tables."""
    return frame


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = ManagedFolder(
            ClusterPath(spark, f"file://{tempfile.gettempdir()}"), "standledger"
        )
        temp_folder.remove_at_exit()
        sc.setCheckpointDir(str(temp_folder))
        checkpoint_dir = sc.getCheckpointDir()
    return ManagedFolder(ClusterPath(spark, checkpoint_dir), purpose)


def working_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a scratch folder for tables that back lazy results. It is deleted when Spark exits."""
    folder = scratch_folder(spark, purpose)
    folder.remove_at_exit()
    return folder


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is file-backed and within the broadcast size and file count limits."""
    files = table.inputFiles()
    sizes = (ClusterPath(table.sparkSession, unquote(file)).size() for file in files)
    return 0 < len(files) <= MAX_BROADCAST_FILES and sum(sizes) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small file-backed table; otherwise let Spark plan the join."""
    return F.broadcast(table) if is_broadcastable(table) else table
