"""Relational helpers: document-style lookups, ordered top-k and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nested_lookup(df: DataFrame, other: DataFrame, local: str, foreign: str, as_: str,
                  sort_by: str | None = None) -> DataFrame:
    """Attach every row of ``other`` whose ``foreign`` equals ``df[local]`` as an array column.

    Keys compare null-safely, as a document lookup does; a miss gives an empty
    array, never null. ``other`` is grouped by its key first, so the join key of
    the (large) left side is unique on the right and no left row is multiplied.
    The array holds every match, so ``other`` should be a dimension with few rows
    per key (the plans use it with unique keys); to follow many matches per key,
    use ``lookup_unwind``, which yields one row per match instead.
    """
    fields = [F.col(c) for c in other.columns]
    grouped = other.groupBy(F.col(foreign).alias("_lk_key")).agg(
        F.collect_list(F.struct(*fields)).alias("_lk_rows")
    )
    if sort_by:
        grouped = grouped.withColumn(
            "_lk_rows", F.array_sort("_lk_rows", lambda a, b: _compare(a[sort_by], b[sort_by]))
        )
    joined = df.join(grouped, df[local].eqNullSafe(grouped["_lk_key"]), "left")
    empty = F.array().cast(grouped.schema["_lk_rows"].dataType)
    return joined.withColumn(as_, F.coalesce(F.col("_lk_rows"), empty)).drop("_lk_key", "_lk_rows")


def _compare(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), -1).when(b.isNull(), 1) \
        .when(a < b, -1).when(a > b, 1).otherwise(0)


def lookup_unwind(df: DataFrame, other: DataFrame, local: str, foreign: str) -> DataFrame:
    """Lookup followed by one row per match; rows without a match drop out."""
    return df.join(other, df[local].eqNullSafe(other[foreign]), "inner")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; Spark plans this as a per-task top-k plus a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows within each group by ``order`` (1, 2, ... without gaps) and keep ranks <= k.

    The filter on ``row_number`` lets Spark limit each group to ``k`` rows inside
    every map task before the shuffle, so a hot group sends at most ``k`` rows
    per task instead of all of its rows.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
