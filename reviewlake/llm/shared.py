"""Intermediate tables and task-written files in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import ensure_checkpoint_dir


BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts that a Python worker gets at a time.
BATCH_ROWS = 1_000


def prefer_small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in small batches, unless the session chose a size itself."""
    if spark.conf.get(BATCH_ROWS_KEY) == "10000":  # Spark's default, meant for short rows
        spark.conf.set(BATCH_ROWS_KEY, BATCH_ROWS)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, below the session's checkpoint directory."""
    prefer_small_batches(spark)
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once, stored as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class ShardWriter:
    """Writes one task's binary output as files of bounded size.

    File names carry the task attempt, so a repeated or speculative attempt never touches
    another's files. Each finished file is reported to the caller, which keeps the reports of
    successful attempts only; files of lost attempts are left out by joining with them.
    """

    def __init__(self, folder: str, suffix: str, max_bytes: int):
        from pyarrow import fs

        uri = re.sub("^file:/+", "file:///", folder)
        self._fs, self._path = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
        self._fs.create_dir(self._path, recursive=True)
        task = TaskContext.get()
        self.partition = task.partitionId()
        self._stem, self._suffix, self._max = f"part-{self.partition:05d}-{task.taskAttemptId()}", suffix, max_bytes
        self._out, self._size, self.number, self.name = None, 0, 0, None

    def write(self, data: bytes) -> None:
        if self._out is None:
            self.name = f"{self._stem}-{self.number:04d}{self._suffix}"
            self._out, self._size = self._fs.open_output_stream(f"{self._path}/{self.name}", compression=None), 0
        self._out.write(data)
        self._size += len(data)

    @property
    def open(self) -> bool:
        return self._out is not None

    @property
    def full(self) -> bool:
        return self._size >= self._max

    def close(self) -> None:
        """End the current file; the next write starts another."""
        if self._out is not None:
            self._out.close()
            self._out, self._size, self.number = None, 0, self.number + 1
