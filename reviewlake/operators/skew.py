"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of a fact table makes one task read a third of it. Both joins here first find
the hot keys with a cheap, map-side-combined count of the key column: a key is
hot when it holds more than ``share`` of the rows or more than ``rows_per_task`` of
them, so no task gets more of one key than that. The table naming hot keys has at most
``1 / share`` + rows / ``rows_per_task`` rows and is broadcast. Each hot
key gets a number of salts that grows with its rows (one per ``rows_per_task``
rows, at most ``max_salts``). Its rows on the heavier side are spread over those
salts by a hash, and its rows on the lighter side are copied once per salt.
Every other row gets salt 0. One join on (key, salt) follows, so each input is
scanned once and a hot key's work is split over tasks of bounded size. The
result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
ROWS_PER_TASK = 2_000_000
MAX_SALTS = 1024


def _is_hot(rows: Column, total: Column, share: float, rows_per_task: int) -> Column:
    return (rows > F.lit(share) * total) | (rows > F.lit(rows_per_task))


def _salt_count(rows: Column, rows_per_task: int, max_salts: int) -> Column:
    return F.least(F.lit(max_salts), F.greatest(F.lit(1), F.ceil(rows / F.lit(rows_per_task)))).cast("int")


def _salts(count: Column, spread_here: Column, spread: Column) -> Column:
    """Salts of one row: its hashed salt on the heavy side of a hot key, every salt of the key on
    the light side, and 0 for rows of other keys."""
    return (F.when(count.isNull(), F.array(F.lit(0)))
            .when(spread_here, F.array(F.pmod(spread, count.cast("long")).cast("int")))
            .otherwise(F.sequence(F.lit(0), count - 1)))


def join_hot_keys_apart(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                        share: float = HOT_SHARE, how: str = "inner", rows_per_task: int = ROWS_PER_TASK,
                        max_salts: int = MAX_SALTS, salt_by: list[str] | None = None,
                        count_from: DataFrame | None = None) -> DataFrame:
    """Inner, ``left`` or ``left_semi`` join of ``big`` to ``small`` on ``big[big_key] ==
    small[small_key]``, where ``small_key`` is unique in ``small``; a null key finds no partner.
    Each ``big`` row carries one salt and meets at most one copy of its partner, so a left join
    keeps every ``big`` row exactly once.

    Hot keys are counted on ``big`` only; their ``small`` rows (at most one per hot key) are copied
    once per salt, so at most ``max_salts / share`` copies exist. Rows of a hot key are spread by a
    hash of ``salt_by`` (default: all of ``big``'s columns, so project ``big`` to what the join
    needs first).

    Which keys count as hot only balances the work; the result is the same for any choice. So the
    keys may be counted on ``count_from`` (a frame with a ``big_key`` column, such as the raw
    table ``big`` was derived from), which keeps an expensive ``big`` from being computed twice.
    """
    source = count_from if count_from is not None else big
    total = source.groupBy().agg(F.count(F.lit(1)).alias("n")).scalar()
    hot = F.broadcast(
        source.where(F.col(big_key).isNotNull()).groupBy(F.col(big_key).alias("_hot_key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(_is_hot(F.col("_rows"), total, share, rows_per_task))
        .select("_hot_key", _salt_count(F.col("_rows"), rows_per_task, max_salts).alias("_n"))
    )
    spread = F.xxhash64(*[big[c] for c in (salt_by or big.columns)])
    big_salted = big.join(hot, big[big_key] == hot["_hot_key"], "left").select(
        *[big[c] for c in big.columns],
        F.coalesce(F.pmod(spread, F.col("_n").cast("long")).cast("int"), F.lit(0)).alias("_salt_b"))
    small_salted = small.join(hot, small[small_key] == hot["_hot_key"], "left").select(
        *[small[c] for c in small.columns],
        F.explode(_salts(F.col("_n"), F.lit(False), F.lit(0))).alias("_salt_s"))
    cond = (big_salted[big_key] == small_salted[small_key]) & (big_salted["_salt_b"] == small_salted["_salt_s"])
    return big_salted.join(small_salted, cond, how).drop("_salt_b", "_salt_s")


def join_salting_hot_keys(left: DataFrame, right: DataFrame, key: str, left_salt_by: str, right_salt_by: str,
                          share: float = HOT_SHARE, rows_per_task: int = ROWS_PER_TASK,
                          max_salts: int = MAX_SALTS, left_count_from: DataFrame | None = None,
                          right_count_from: DataFrame | None = None) -> DataFrame:
    """Inner join on column ``key`` (present on both sides) where neither side is small.

    A key is hot when its rows on both sides together exceed ``share`` of all rows. For a hot key
    the heavier side is spread by a hash of ``left_salt_by`` / ``right_salt_by`` over salts sized by
    the heavier side's rows, and the lighter side is copied to every salt. As in
    ``join_hot_keys_apart``, keys may be counted on cheaper frames (``left_count_from`` /
    ``right_count_from``, each with a ``key`` column) that the two sides were derived from; the
    result does not depend on it.
    """
    left_keys = left_count_from if left_count_from is not None else left
    right_keys = right_count_from if right_count_from is not None else right
    counts = (
        left_keys.select(F.col(key), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
        .unionByName(right_keys.select(F.col(key), F.lit(0).alias("_l"), F.lit(1).alias("_r")))
        .where(F.col(key).isNotNull())
        .groupBy(key).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    )
    total = counts.groupBy().agg(F.sum(F.col("_l") + F.col("_r")).alias("n")).scalar()
    hot = F.broadcast(
        counts.where(_is_hot(F.col("_l") + F.col("_r"), total, share, rows_per_task)).select(
            key, (F.col("_l") >= F.col("_r")).alias("_left_heavy"),
            _salt_count(F.greatest("_l", "_r"), rows_per_task, max_salts).alias("_n"))
    )
    left_salted = left.join(hot, key, "left").withColumn(
        "_salt", F.explode(_salts(F.col("_n"), F.coalesce("_left_heavy", F.lit(True)), F.xxhash64(left_salt_by)))
    ).drop("_left_heavy", "_n")
    right_salted = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(_salts(F.col("_n"), ~F.coalesce("_left_heavy", F.lit(True)), F.xxhash64(right_salt_by)))
    ).drop("_left_heavy", "_n")
    return left_salted.join(right_salted, [key, "_salt"]).drop("_salt")
