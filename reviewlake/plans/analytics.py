"""Serving questions over the star schema.

Each function takes the ``Star`` tables and its parameters and returns one
DataFrame with a fixed schema. Filters run on the (small) dimensions before they
meet the facts, and names are attached after a top-k where the question allows.
Every top-k has a total order, so its rows do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import category_like, category_regex
from reviewlake.operators.relational import nested_lookup, top_k, top_k_per_group
from reviewlake.plans.warehouse import Star

LOCATION_FIELDS = ["location_id", "city", "state", "postal_code"]
FACT_COLUMNS = ["user_id", "business_id", "location_id", "date_id", "stars"]


def most_reviewed_businesses(star: Star, term: str = "restaurant", k: int = 10) -> DataFrame:
    """Top brand-location pairs by review count, among brands whose category text is LIKE the term
    (case-insensitive; wildcards kept) and whose mean rating there is at least 4."""
    brands = star.dim_business.where(category_like(F.col("categories"), term)).select("business_id", "name")
    rows = (
        star.business_location_review_fact.where(F.col("stars") >= 4)
        .join(brands, "business_id")
        .join(star.dim_location, "location_id")
    )
    best = top_k(rows, [F.desc("review_count"), F.desc("stars"), F.asc("business_id"), F.asc("location_id")], k)
    return best.select("name", "city", "state", "review_count", "stars")


def _located_dated_facts(star: Star) -> DataFrame:
    """Review facts with a known location and date; every fact has a known brand."""
    return star.review_fact.join(star.dim_location, "location_id").join(star.dim_date, "date_id")


def busiest_months(star: Star, state: str = "PA") -> DataFrame:
    """Reviews per calendar month in one state (case-insensitive), years pooled, busiest first."""
    facts = _located_dated_facts(star).where(F.lower("state") == state.lower())
    counts = facts.groupBy("month").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc("month")).select("cnt", "month")


def busiest_months_by_state(star: Star) -> DataFrame:
    """busiest_months for every (lower-cased) state at once."""
    facts = _located_dated_facts(star).withColumn("state", F.lower("state"))
    return facts.groupBy("state", "month").agg(F.count(F.lit(1)).alias("cnt"))


def top_reviewers_summary(star: Star, business_name: str = "Bean & Barrel", k: int = 10) -> DataFrame:
    """Users with most reviews of brands named ``business_name`` (ignoring case), from the
    brand-user summary; unknown users drop before the limit."""
    brands = star.dim_business.where(F.lower("name") == business_name.lower()).select("business_id")
    rows = star.business_review_fact.join(brands, "business_id").join(star.dim_user, "user_id")
    order = [F.desc("review_count"), F.asc_nulls_first("name"), F.asc("user_id"), F.asc("business_id")]
    return top_k(rows, order, k).select("name", "review_count", "stars")


def _city_category_facts(star: Star, category: str, city: str) -> DataFrame:
    brands = star.dim_business.where(category_regex(F.col("categories"), category))
    places = star.dim_location.where(F.col("city") == city)
    return star.review_fact.join(places, "location_id").join(brands.select("business_id", "name", "categories"),
                                                           "business_id")


def _brand_means_in_city(facts: DataFrame, group: list[str]) -> DataFrame:
    place = F.struct(*[F.col(c) for c in LOCATION_FIELDS])
    return facts.groupBy(*group, "business_id", "name").agg(
        F.avg("stars").alias("stars"), F.min_by(place, F.col("location_id")).alias("place")
    )


def best_businesses(star: Star, category: str = "Restaurant", city: str = "Merriton", k: int = 5) -> DataFrame:
    """Best brands in a city and category by mean review stars, with the brand's smallest location."""
    means = _brand_means_in_city(_city_category_facts(star, category, city), [])
    best = top_k(means, [F.desc_nulls_last("stars"), F.asc("business_id")], k)
    return best.select(
        F.col("name").alias("business_name"), "stars",
        F.col("place.city").alias("city"), F.col("place.state").alias("state"),
        F.col("place.postal_code").alias("postal_code"),
    )


def best_businesses_per_city(star: Star, category: str = "Restaurant", k: int = 5) -> DataFrame:
    """best_businesses for every city: top-k brands of the category per exact city name."""
    brands = star.dim_business.where(category_regex(F.col("categories"), category)).select("business_id", "name")
    facts = star.review_fact.join(star.dim_location.select("location_id", "city"), "location_id").join(
        brands, "business_id")
    means = facts.groupBy("city", "business_id", "name").agg(F.avg("stars").alias("stars"))
    ranked = top_k_per_group(means, ["city"], [F.desc_nulls_last("stars"), F.asc("business_id")], k)
    return ranked.select("city", "rank", "business_id", F.col("name").alias("business_name"), "stars")


def top_tippers(star: Star, category: str = "Restaurant", k: int = 10) -> DataFrame:
    """Users with most tips across brands of a category, each with the smallest brand id they tipped."""
    brands = star.dim_business.where(category_regex(F.col("categories"), category)).select("business_id")
    tips = star.tips_fact.join(brands, "business_id", "left_semi")
    per_user = tips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("count"), F.min("business_id").alias("business_id")
    )
    best = top_k(per_user, [F.desc("count"), F.asc_nulls_last("user_id")], k)
    named = best.join(star.dim_user.withColumnRenamed("name", "user_name"), "user_id", "left").join(
        star.dim_business.select("business_id", F.col("name").alias("business_name")), "business_id", "left")
    return named.orderBy(F.desc("count"), F.asc_nulls_last("user_id")).select(
        "user_id", "business_id", "count", "user_name", "business_name")


def busiest_months_nested(star: Star, state: str = "PA") -> DataFrame:
    """Reviews per month of facts located in ``state`` (exact); unknown dates form a null month."""
    places = star.dim_location.where(F.col("state") == state).select("location_id")
    facts = star.review_fact.join(places, "location_id", "left_semi")
    dated = facts.join(star.dim_date.select("date_id", "month"), "date_id", "left")
    counts = dated.groupBy("month").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("month")).select("month", "count")


def top_reviewers_fact(star: Star, business_name: str = "Bean & Barrel", k: int = 10) -> DataFrame:
    """Users with most review facts of brands named exactly ``business_name``; unknown users keep a null name."""
    brands = star.dim_business.where(F.col("name") == business_name).select("business_id")
    facts = star.review_fact.join(brands, "business_id", "left_semi")
    counts = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    order = [F.desc("review_count"), F.asc_nulls_last("user_id")]
    best = top_k(counts, order, k)
    named = best.join(star.dim_user.withColumnRenamed("name", "user_name"), "user_id", "left")
    return named.orderBy(*order).select("user_id", "user_name", "review_count")


def top_reviewers_per_brand(star: Star, k: int = 10) -> DataFrame:
    """top_reviewers_fact for every brand: the k users with most facts per brand, ranked."""
    counts = star.business_review_fact.select("business_id", "user_id", "review_count")
    ranked = top_k_per_group(counts, ["business_id"], [F.desc("review_count"), F.asc_nulls_last("user_id")], k)
    named = ranked.join(star.dim_user.withColumnRenamed("name", "user_name"), "user_id", "left")
    return named.select("business_id", "rank", "user_id", "user_name", "review_count")


def sample_businesses(star: Star, k: int = 10) -> DataFrame:
    """The k brands with the smallest ids."""
    return top_k(star.dim_business, [F.asc("business_id")], k).select("business_id", "name", "categories")


def nested_review_facts(star: Star) -> DataFrame:
    """Every review fact with its matching locations nested as a sorted array ([] on a miss)."""
    return nested_lookup(star.review_fact, star.dim_location.select(*LOCATION_FIELDS),
                         "location_id", "location_id", "location", sort_by="location_id")


def sample_reviews_with_location(star: Star, k: int = 5) -> DataFrame:
    """First k review facts in column order, each with its location nested; the lookup runs on k rows only."""
    order = [F.asc_nulls_first(c) for c in FACT_COLUMNS]
    first = top_k(star.review_fact.select(*FACT_COLUMNS), order, k)
    nested = nested_lookup(first, star.dim_location.select(*LOCATION_FIELDS),
                           "location_id", "location_id", "location", sort_by="location_id")
    return nested.orderBy(*order)


def facts_located_in_state(star: Star, state: str = "PA") -> DataFrame:
    """Nested review facts with at least one location element in ``state`` (exact)."""
    return nested_review_facts(star).where(F.exists("location", lambda loc: loc["state"] == state))


def review_location_unwind(star: Star) -> DataFrame:
    """Review facts joined to their location, one row per match; facts without one drop out."""
    return star.review_fact.join(star.dim_location, "location_id").select(
        *FACT_COLUMNS, "city", "state", "postal_code")


def monthly_counts_array_key(star: Star, state: str = "PA") -> DataFrame:
    """Reviews per looked-up month list ([7], or [] for an unknown date) for facts in ``state``."""
    places = star.dim_location.where(F.col("state") == state).select("location_id")
    facts = star.review_fact.join(places, "location_id")
    nested = nested_lookup(facts, star.dim_date.select("date_id", "month"), "date_id", "date_id", "dates")
    months = nested.select(F.transform("dates", lambda d: d["month"]).alias("months"))
    return months.groupBy("months").agg(F.count(F.lit(1)).alias("count"))


def top_rated_in_band(star: Star, category: str = "Restaurant", city: str = "Merriton",
                      low: float = 4.5, high: float = 5.0, k: int = 5) -> DataFrame:
    """Brands of a category whose mean rating in a city lies in (low, high], best first."""
    facts = _city_category_facts(star, category, city)
    means = facts.groupBy("business_id", "name", "categories").agg(F.avg("stars").alias("rating"))
    banded = means.where((F.col("rating") > low) & (F.col("rating") <= high))
    best = top_k(banded, [F.desc("rating"), F.desc("name")], k)
    return best.select("business_id", F.col("name").alias("business_name"),
                       F.col("categories").alias("business_category"), "rating")


def brands_mean_above(star: Star, threshold: float = 4.5) -> DataFrame:
    """Brands whose mean review rating over all their facts exceeds ``threshold`` (a HAVING filter)."""
    means = star.review_fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    kept = means.where(F.col("mean_stars") > threshold)
    return kept.join(star.dim_business.select("business_id", "name"), "business_id").select(
        "business_id", "name", "reviews", "mean_stars")


def tips_of_category_brands(star: Star, pattern: str = "Restaurant") -> DataFrame:
    """Tip facts of brands whose category text matches ``pattern``; a semi-join never duplicates a tip."""
    brands = star.dim_business.where(category_regex(F.col("categories"), pattern)).select("business_id")
    return star.tips_fact.join(brands, "business_id", "left_semi").select(*star.tips_fact.columns)


def city_month_activity(star: Star) -> DataFrame:
    """Reviews, tips and mean review rating per (state, city, year, month) of located, dated facts."""
    reviews = star.review_fact.select("location_id", "date_id", "stars", F.lit(1).alias("r"), F.lit(0).alias("t"))
    tips = star.tips_fact.select("location_id", "date_id", F.lit(None).cast("double").alias("stars"),
                                 F.lit(0).alias("r"), F.lit(1).alias("t"))
    facts = reviews.unionByName(tips).join(star.dim_location, "location_id").join(star.dim_date, "date_id")
    return facts.groupBy("state", "city", "year", "month").agg(
        F.sum("r").cast("long").alias("reviews"), F.sum("t").cast("long").alias("tips"),
        F.avg("stars").alias("mean_stars"))


def summary_consistency(star: Star) -> DataFrame:
    """Per summary: sum of its review counts, the review fact's rows, and its groups."""
    fact_rows = star.review_fact.groupBy().agg(F.count(F.lit(1)).alias("fact_rows"))

    def totals(name: str, table: DataFrame) -> DataFrame:
        return table.groupBy().agg(
            F.sum("review_count").cast("long").alias("summary_reviews"), F.count(F.lit(1)).alias("groups")
        ).select(F.lit(name).alias("summary"), "summary_reviews", "groups")

    both = totals("business_location_review_fact", star.business_location_review_fact).unionByName(
        totals("business_review_fact", star.business_review_fact))
    return both.withColumn("fact_rows", F.lit(fact_rows.scalar())).select(
        "summary", "summary_reviews", "fact_rows", "groups")


def brand_rating_trend(star: Star) -> DataFrame:
    """Per brand and calendar year of dated review facts: reviews and mean rating, to spot chains
    whose ratings drift over time."""
    dated = star.review_fact.join(star.dim_date.select("date_id", "year"), "date_id")
    per_year = dated.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    return per_year.join(star.dim_business.select("business_id", "name"), "business_id").select(
        "business_id", "name", "year", "reviews", "mean_stars")
