"""Stream sources and idempotent micro-batch sinks.

Every micro-batch is written to its own folder ``batch=<id>``. When a stopped
query is restarted from its checkpoint, Spark replays an unfinished batch with
the same id and its folder is rewritten with the same rows, so a batch is never
lost or counted twice. Upsert tables keep one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlake.sources.tables import complete_batches, is_file, path_exists, remove_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the JVM heap,
    unless the session chose a provider itself."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder into which files arrive, or a single file.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):  # a stream reads folders, so take the folder and this one name
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches written to ``folder`` (an empty table when none were)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch")


class UpsertTable:
    """A table with one row per key, replaced as a whole by each micro-batch that changes it.

    Batch n writes version n from the last version before n, so a replayed batch gives the same table.
    Readers take the newest complete version. A version is removed once two newer ones are complete, if this
    object wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: T.StructType):
        self.spark, self.folder, self.keys, self.schema = spark, folder, keys, schema
        self._own: list[int] = []

    def _version(self, before: int | None = None) -> DataFrame:
        done = [n for n in complete_batches(self.spark, self.folder) if before is None or n < before]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/batch={max(done)}")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*self.schema.fieldNames())
        kept = self._version(before=batch_id).join(rows.select(*self.keys), self.keys, "left_anti")
        write_batch(kept.unionByName(rows), self.folder, batch_id)
        self._own.append(batch_id)
        for old in self._own[:-2]:
            remove_folder(self.spark, f"{self.folder}/batch={old}")
        del self._own[:-2]

    def read(self) -> DataFrame:
        return self._version()
