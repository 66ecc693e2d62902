"""Star schema over the staged tables.

Staged ``business`` (outlets), ``users``, ``review`` and ``tips`` become:

* ``dim_business`` - one row per brand (all outlets sharing one exact name),
  with the greatest category text among its outlets;
* ``dim_location`` - distinct (state, city, postal_code) of the outlets;
* ``dim_date``     - each calendar day with a review or a tip;
* ``dim_user``     - id and name of each user;
* ``review_fact`` / ``tips_fact`` - one row per review / tip of a known outlet,
  keyed by brand, location and date ids;
* ``business_location_review_fact`` / ``business_review_fact`` - review count and
  unrounded mean rating per (brand, location) and per (brand, user).

Text compares byte-wise (code-point order): case, spaces and accents matter.
Ids number the dimension rows from 1 in natural-key order, so a rebuild of the
same input yields the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.dates import day_parts, valid_day
from reviewlake.operators.keys import surrogate_key
from reviewlake.operators.skew import join_hot_keys_apart
from reviewlake.sources.tables import TableStore, read_table


@dataclass
class Staged:
    business: DataFrame
    users: DataFrame
    review: DataFrame
    tips: DataFrame


def load_staged(spark: SparkSession, tables_dir: str) -> Staged:
    return Staged(*(read_table(spark, tables_dir, name) for name in ("business", "users", "review", "tips")))


def dim_business(business: DataFrame) -> DataFrame:
    """One row per exact outlet name; categories = greatest whole category text (nulls ignored)."""
    brands = business.groupBy("name").agg(F.max("categories").alias("categories"))
    return surrogate_key(brands, [F.col("name")], "business_id").select("business_id", "name", "categories")


def dim_location(business: DataFrame) -> DataFrame:
    """Distinct (state, city, postal_code) with all three parts present; empty text is a value."""
    parts = (
        business.where(F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("postal_code").isNotNull())
        .select("state", "city", "postal_code")
        .distinct()
    )
    keyed = surrogate_key(parts, [F.col("state"), F.col("city"), F.col("postal_code")], "location_id")
    return keyed.select("location_id", "city", "state", "postal_code")


def activity_days(review: DataFrame, tips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid days of reviews and of tips, each as a one-column ``day`` frame."""
    review_days = review.select(valid_day(F.col("date")).alias("day")).where("day IS NOT NULL").distinct()
    tip_days = tips.select(valid_day(F.col("date")).alias("day")).where("day IS NOT NULL").distinct()
    return review_days, tip_days


def dim_date(review: DataFrame, tips: DataFrame) -> DataFrame:
    """Each calendar day with a valid review or tip date, once, numbered in date order."""
    review_days, tip_days = activity_days(review, tips)
    days = review_days.unionByName(tip_days).distinct()
    keyed = surrogate_key(days, [F.col("day")], "date_id")
    day, month, year = day_parts(F.col("day"))
    return keyed.select("date_id", day.alias("day"), month.alias("month"), year.alias("year"))


def dim_user(users: DataFrame) -> DataFrame:
    return users.select("user_id", "name")


def outlet_keys(business: DataFrame, brands: DataFrame, locations: DataFrame) -> DataFrame:
    """Outlet id -> (brand id, location id); location id is null when any part is null.

    An outlet delivered more than once has one row all the same: that with the greatest name, then state, city
    and postal code. So each of its reviews gives one fact, whatever the order of delivery.
    """
    one = business.groupBy("business_id").agg(F.max(F.struct("name", "state", "city", "postal_code")).alias("_row"))
    located = one.select("business_id", "_row.*").join(
        locations.withColumnRenamed("location_id", "_location_id"), ["state", "city", "postal_code"], "left"
    )
    return located.join(brands.select(F.col("business_id").alias("_brand_id"), "name"), "name", "inner").select(
        F.col("business_id").alias("outlet_id"), F.col("_brand_id").alias("brand_id"),
        F.col("_location_id").alias("location_id"),
    )


def _date_keys(dates: DataFrame) -> DataFrame:
    return dates.select(
        F.make_date("year", "month", "day").alias("_day"), F.col("date_id").alias("_date_id")
    )


def _fact_rows(rows: DataFrame, outlets: DataFrame, dates: DataFrame, keep: list[str]) -> DataFrame:
    """Attach brand, location and date ids; rows of unknown or null outlets drop out.

    Only ``keep`` (plus the outlet id and date) is read, so wide text columns a fact
    does not carry never leave the scan.
    """
    with_day = rows.select(*keep, "business_id", valid_day(F.col("date")).alias("_day"))
    # One outlet may draw a large share of all rows: its rows are spread over several tasks.
    keyed = join_hot_keys_apart(with_day, outlets, "business_id", "outlet_id", count_from=rows.select("business_id"))
    return keyed.join(_date_keys(dates), "_day", "left")


def review_fact(review: DataFrame, outlets: DataFrame, dates: DataFrame) -> DataFrame:
    return _fact_rows(review, outlets, dates, ["user_id", "stars"]).select(
        "user_id", F.col("brand_id").alias("business_id"), "location_id",
        F.col("_date_id").alias("date_id"), "stars",
    )


def tips_fact(tips: DataFrame, outlets: DataFrame, dates: DataFrame) -> DataFrame:
    return _fact_rows(tips, outlets, dates, ["user_id", "text", "compliment_count"]).select(
        "user_id", F.col("brand_id").alias("business_id"), "location_id",
        F.col("_date_id").alias("date_id"), "text", "compliment_count",
    )


def brand_location_summary(facts: DataFrame) -> DataFrame:
    """Review count and unrounded mean stars per (brand, location); a null location is a group."""
    return facts.groupBy("business_id", "location_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("stars")
    )


def brand_user_summary(facts: DataFrame) -> DataFrame:
    """Review count and unrounded mean stars per (brand, user); a null user is a group."""
    return facts.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("stars")
    )


STAR_TABLES = (
    "dim_business", "dim_location", "dim_date", "dim_user", "review_fact", "tips_fact",
    "business_location_review_fact", "business_review_fact",
)


class Star:
    """The star schema of one run, each table written once on first use and then read back.

    Facts are always built from the dimensions of the same run, so ids agree.
    """

    def __init__(self, staged: Staged, store: TableStore):
        self.staged = staged
        self.store = store

    @cached_property
    def dim_business(self) -> DataFrame:
        return self.store.write(lambda: dim_business(self.staged.business), "dim_business")

    @cached_property
    def dim_location(self) -> DataFrame:
        return self.store.write(lambda: dim_location(self.staged.business), "dim_location")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.store.write(lambda: dim_date(self.staged.review, self.staged.tips), "dim_date")

    @cached_property
    def dim_user(self) -> DataFrame:
        return self.store.write(lambda: dim_user(self.staged.users), "dim_user")

    @cached_property
    def outlet_keys(self) -> DataFrame:
        return outlet_keys(self.staged.business, self.dim_business, self.dim_location)

    @cached_property
    def review_fact(self) -> DataFrame:
        return self.store.write(lambda: review_fact(self.staged.review, self.outlet_keys, self.dim_date), "review_fact",
                                sort_within=["business_id", "location_id"])

    @cached_property
    def tips_fact(self) -> DataFrame:
        return self.store.write(lambda: tips_fact(self.staged.tips, self.outlet_keys, self.dim_date), "tips_fact",
                                sort_within=["business_id", "location_id"])

    @cached_property
    def business_location_review_fact(self) -> DataFrame:
        return self.store.write(lambda: brand_location_summary(self.review_fact), "business_location_review_fact")

    @cached_property
    def business_review_fact(self) -> DataFrame:
        return self.store.write(lambda: brand_user_summary(self.review_fact), "business_review_fact")

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        return getattr(self, name)
