"""Approximate answers for dashboards over very large tables.

Sketches are merged from per-task partial states, so no key's values are ever
gathered in one place: HyperLogLog++ for distinct counts and Greenwald-Khanna
summaries (``percentile_approx``) for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.dates import valid_day

DISTINCT_RSD = 0.01        # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error at most 1/accuracy of the group's rows


def approx_distinct_reviewers_per_brand(review_fact: DataFrame) -> DataFrame:
    return review_fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("reviewers"),
    )


def approx_median_stars_per_location(review_fact: DataFrame) -> DataFrame:
    rated = review_fact.where(F.col("location_id").isNotNull() & F.col("stars").isNotNull())
    return rated.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("stars", 0.5, QUANTILE_ACCURACY).alias("median_stars"),
    )


def approx_review_length_quantiles(review: DataFrame) -> DataFrame:
    rows = review.where(F.col("text").isNotNull()).select(
        F.year(valid_day(F.col("date"))).cast("smallint").alias("year"),
        F.length("text").cast("long").alias("n"),
    ).where(F.col("year").isNotNull())
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select("year", "reviews", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_hot_outlets(review: DataFrame, share: float = 0.01) -> DataFrame:
    """Outlets holding more than ``share`` of all review rows.

    Per-outlet counts are exact (map-side combined, so a hot outlet costs one
    partial count per task); the total is a scalar subquery.
    """
    total = review.groupBy().agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = review.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"))
    return counts.where(F.col("reviews") > F.lit(share) * total)
