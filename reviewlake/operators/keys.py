"""Surrogate keys: number the rows of a dimension 1, 2, ... in the order of its natural key.

A plain ``row_number()`` over an unpartitioned window sorts the whole table in
one task. Here the rows are range-partitioned on the key instead, so every task
sorts one slice; each task numbers its slice locally, and a per-slice offset
(the running total of the slice sizes, one row per slice) is added afterwards.
The numbered slices are checkpointed so that the local numbers and the slice
sizes come from the same materialised rows, even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import ensure_checkpoint_dir

_PART, _MONO, _OFFSET = "_sk_part", "_sk_mono", "_sk_offset"


def surrogate_key(df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` (bigint) numbering the rows 1..n in ``order``.

    ``order`` must be a total order over the rows (a unique natural key), so the
    numbering is the same under any partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    slices = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(slices, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # Consecutive within a partition: (partition index << 33) + position.
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: a bounded table, so the window and the broadcast are cheap.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local_position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFFSET) + local_position + 1).cast("long"))
        .drop(_PART, _MONO, _OFFSET)
    )
