"""Relational stores over JDBC.

``jdbc_reload`` is a full refresh (drop, create with declared column types, load);
``jdbc_append`` adds rows by column name; ``jdbc_scan`` reads a table, optionally
in parallel ranges of a numeric column. Connection settings are always supplied
by the caller. Check ``plans.quality.constraint_violations`` before loading:
DataFrames do not enforce the target's NOT NULL or VARCHAR(n) limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_reload(df: DataFrame, url: str, table: str, column_types: str | None = None,
                properties: dict | None = None, batch_size: int = 10_000) -> None:
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read ``table``; with ``column`` and bounds, ``partitions`` tasks each read one range."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
