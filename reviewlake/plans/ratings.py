"""Predicted ratings: the mean, plus how far the outlet and the user tend to lie from it.

Both effects are learned from the reviews before a cutoff. Each is a mean deviation drawn towards 0, the more so
the fewer reviews stand behind it. How much follows from the ratings themselves: the spread within groups against the
spread between them. So where outlets' ratings aren't alike, their effects vanish instead of adding noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.dates import valid_time
from reviewlake.operators.skew import join_hot_keys_apart

CUTOFF = "2021-01-01 00:00:00"
#: Prediction where there is no known rating at all: the middle of the scale.
MIDDLE = 3.0


def _effects(left: DataFrame, group: str) -> DataFrame:
    """(group, effect) from rows with ``group`` and ``left``, the part of a rating not explained so far."""
    groups = left.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("left").alias("sum"), F.sum(F.col("left") * F.col("left")).alias("squares"))
    sums = groups.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum("sum").alias("sum"),
        F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum(F.col("sum") * F.col("sum") / F.col("n")).alias("between"),
        F.sum("squares").alias("squares")).first()
    # Variances within and between groups of unequal size, by the method of moments.
    n, count = sums["n"] or 0, sums["groups"]
    if n <= count or count < 2:
        return groups.select(group, F.lit(0.0).alias("effect"))
    within = max(sums["squares"] - sums["between"], 0.0) / (n - count)
    between = (sums["between"] - sums["sum"] ** 2 / n - (count - 1) * within) / (n - sums["n2"] / n)
    effect = F.col("sum") / (F.col("n") + within / between) if between > 0 else F.lit(0.0)
    return groups.select(group, effect.alias("effect"))


def _with_effect(rows: DataFrame, effects: DataFrame, group: str, name: str) -> DataFrame:
    """Add a group's effect, 0 if unknown. A group with a large share of the rows is spread over several tasks."""
    known = effects.select(F.col(group).alias("_group"), F.col("effect").alias(name))
    return join_hot_keys_apart(rows, known, group, "_group", how="left").drop("_group").withColumn(
        name, F.coalesce(name, F.lit(0.0)))


def predict_review_stars(review: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Each review from ``cutoff`` on with the rating predicted from those before it.

    Users and outlets that are null or new have no effect. Predictions lie between the least and greatest known rating.
    """
    once = review.select("review_id", "user_id", "business_id", "stars", valid_time(F.col("date")).alias("time")).where(
        "time IS NOT NULL").dropDuplicates(["review_id"])
    border = F.lit(cutoff).cast("timestamp_ntz")
    known = once.where((F.col("time") < border) & F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    scale = known.agg(F.avg("stars").alias("mean"), F.min("stars").alias("least"), F.max("stars").alias("most")).first()
    mean = MIDDLE if scale["mean"] is None else scale["mean"]
    left = known.select("user_id", "business_id", (F.col("stars") - mean).alias("left"))
    outlets = _effects(left, "business_id").checkpoint()
    rest = _with_effect(left, outlets, "business_id", "outlet").select("user_id", (F.col("left") - F.col("outlet")).alias("left"))
    users = _effects(rest, "user_id").checkpoint()

    later = once.where(F.col("time") >= border).select("review_id", "user_id", "business_id", "stars")
    rated = _with_effect(_with_effect(later, outlets, "business_id", "outlet"), users, "user_id", "user")
    predicted = F.lit(mean) + F.col("outlet") + F.col("user")
    if scale["mean"] is not None:
        predicted = F.greatest(F.lit(scale["least"]), F.least(F.lit(scale["most"]), predicted))
    return rated.select("review_id", "user_id", "business_id", "stars", predicted.alias("predicted"))
