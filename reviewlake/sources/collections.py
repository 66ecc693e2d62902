"""Document collections: star tables exported as flat JSON-lines folders and read back
with their declared schemas (a null field is simply absent from its document)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_collection(df: DataFrame, path: str) -> None:
    """Write one collection into a folder of the caller's run; writing again replaces only an
    unfinished attempt of that same folder."""
    df.write.mode("overwrite").json(path)


def read_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of a collection; filters on the result are pushed into the JSON scan."""
    return spark.read.schema(schema).json(path)
