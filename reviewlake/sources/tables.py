"""Staged input tables and the folder of tables a job run writes.

``read_table`` reads one staged table (``<dir>/<name>.parquet``) with only the
columns a plan selects; Catalyst prunes the rest at the Parquet scan.

``TableStore`` gives each job run its own folder ``<root>/<job>/<run_id>`` and
writes each table there once. A table counts as written when Spark's commit
marker ``_SUCCESS`` is present, so a run started again with the same ``run_id``
skips tables it already wrote and redoes only unfinished ones: a restart neither
loses nor repeats work. A new run never touches an older run's folder; readers
always take the tables of the run they were handed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import new_run_id, output_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _located(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isFile()


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers n of the folders ``batch=<n>`` in ``folder`` whose write was committed."""
    fs, found = _located(spark, f"{folder}/batch=*/_SUCCESS")
    return [int(status.getPath().getParent().getName().removeprefix("batch=")) for status in fs.globStatus(found) or ()]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself wrote."""
    fs, found = _located(spark, folder)
    fs.delete(found, True)


def input_fingerprint(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """Short text that changes when a file of these tables is added, removed or replaced."""
    seen = []
    for name in names:
        fs, found = _located(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
        files = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(found))
        # Reading a file may change its time of access.
        seen.append(re.sub(r"access_time=\d+", "", files))
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:20]


class TableStore:
    """Parquet tables written by one run of one job."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None, root: str | None = None):
        self.spark = spark
        self.job = job
        self.run_id = run_id or new_run_id()
        self.folder = f"{(root or output_root(spark)).rstrip('/')}/{job}/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def bind(self, fingerprint: str) -> TableStore:
        """Tie this run to its input, so that it can't be resumed on another."""
        fs, mark = _located(self.spark, f"{self.folder}/_input={fingerprint}")
        others = fs.globStatus(_located(self.spark, f"{self.folder}/_input=*")[1]) or ()
        if any(o.getPath().getName() != mark.getName() for o in others):
            raise ValueError(f"run {self.run_id} of {self.job} was started on other input; start a new run")
        fs.mkdirs(mark)
        return self

    def is_written(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name) + "/_SUCCESS")

    def write(self, df: DataFrame | Callable[[], DataFrame], name: str,
              sort_within: list[str] | None = None, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` unless this run already wrote it; return the stored table.

        Give a function for a table whose plan itself runs jobs: it is called only if the table is missing.
        ``sort_within`` orders rows inside each file, so Parquet min/max statistics
        let later filters on those columns skip row groups. ``partition_by`` gives each value of a column a folder.
        """
        if not self.is_written(name):
            df = df() if callable(df) else df
            out = df.sortWithinPartitions(*sort_within) if sort_within else df
            # The folder belongs to this run; "overwrite" only replaces an unfinished
            # attempt of this same table in this same run.
            writer = out.write.mode("overwrite")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
