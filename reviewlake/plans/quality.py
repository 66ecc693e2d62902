"""Validation reports: constraint violations, orphan references, repeated deliveries,
and cross-checks between the summary, fact and graph counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.dates import valid_day
from reviewlake.functions.text import split_list
from reviewlake.schemas import MAX_LENGTHS, NOT_NULL

VIOLATION_SCHEMA = "table string, column string, rule string, violations bigint"


def _rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, condition that breaks it) for each declared limit of a table."""
    checks = [(column, "not_null", F.col(column).isNull()) for column in NOT_NULL.get(table, [])]
    return checks + [(column, "max_length", F.length(column) > limit) for column, limit in MAX_LENGTHS.get(table, {}).items()]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared NOT NULL and VARCHAR(n) limits, per (table, column, rule).

    One aggregate pass per table counts every rule at once; lengths count
    characters and a null never breaks a length rule.
    """
    parts = []
    for table, df in tables.items():
        checks = _rules(table)
        if not checks:
            continue
        counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = F.array(*[
            F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
            for i, (column, rule, _) in enumerate(checks)
        ])
        parts.append(counts.select(F.lit(table).alias("table"), F.inline(rows)))
    report = reduce(DataFrame.unionByName, parts)
    return report.where(F.col("violations") > 0).select("table", "column", "rule", "violations")


def screened(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``broken_rules``, every declared limit that a row breaks as ``column rule``, and ``accepted``."""
    broken = [F.when(F.coalesce(broken, F.lit(False)), f"{column} {rule}") for column, rule, broken in _rules(table)]
    rules = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return df.withColumn("broken_rules", rules).withColumn("accepted", F.size("broken_rules") == 0)


def key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table, repeated, key, rows, keys, conflict) for the rows of each table by their key column, in one pass.

    Each key on several rows has a row of its own; ``conflict`` tells whether its rows differ in any column. All
    other keys of a table together have one row without ``key``. Rows are compared by 128-bit hashes, so a key with
    many copies costs a few numbers per task.
    """
    parts = []
    for table, (df, key) in tables.items():
        # Hashes skip nulls, so where they stand is hashed as well.
        nulls = F.concat(*(F.col(c).isNull().cast("string") for c in df.columns))
        row = F.struct(F.xxhash64(nulls, *df.columns), F.xxhash64(F.lit(1), nulls, *df.columns))
        per_key = df.select(F.col(key).cast("string").alias("key"), row.alias("row")).groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), (F.min("row") != F.max("row")).alias("conflict"))
        repeated = F.col("n") > 1
        parts.append(per_key.groupBy(repeated.alias("repeated"), F.when(repeated, F.col("key")).alias("key"), "conflict").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys")).select(
                F.lit(table).alias("table"), "repeated", "key", "rows", "keys", "conflict"))
    return reduce(DataFrame.unionByName, parts)


def copied_review_texts(review: DataFrame) -> DataFrame:
    """(text, users, reviews, outlets) of texts that at least two users posted alike.

    Texts are compared in lower case, with single spaces. Only the few copied ones are grouped as texts; all others
    are told apart by a hash.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[ \t\n\r]+", " "))
    texts = review.select("review_id", "user_id", "business_id", plain.alias("text")).where("text <> ''").withColumn(
        "hash", F.md5(F.col("text").cast("binary")))
    copied = texts.groupBy("hash").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a < b").select("hash")
    return texts.join(copied, "hash", "left_semi").groupBy("text").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("business_id").alias("outlets")).where("users > 1")


def reviewer_retention(review: DataFrame) -> DataFrame:
    """(cohort, year, cohort_users, active_users): users by the year of their first review, and how many wrote in each year."""
    years = review.select("user_id", F.year(valid_day(F.col("date"))).cast("smallint").alias("year")).where(
        "user_id IS NOT NULL AND year IS NOT NULL")
    per_user = years.groupBy("user_id").agg(F.min("year").alias("cohort"), F.collect_set("year").alias("years"))
    active = per_user.select("cohort", F.explode("years").alias("year")).groupBy("cohort", "year").agg(
        F.count(F.lit(1)).alias("active_users"))
    first = F.max(F.when(F.col("year") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "year", first.alias("cohort_users"), "active_users")


def orphan_references(users: DataFrame, business: DataFrame, review: DataFrame, tips: DataFrame) -> DataFrame:
    """Review and tip rows whose user_id or business_id is null or names no known user/outlet.

    Rows are first counted per distinct id (partial aggregation before the shuffle),
    so the lookup of known ids runs on distinct values, not on every row.
    """
    known = {"user_id": users.select("user_id"), "business_id": business.select("business_id")}
    parts = []
    for table, df in (("review", review), ("tips", tips)):
        for column, ids in known.items():
            per_id = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
            flagged = per_id.join(ids.withColumn("_known", F.lit(True)), column, "left")
            problem = F.when(F.col(column).isNull(), "null").when(F.col("_known").isNull(), "unknown")
            parts.append(
                flagged.where(problem.isNotNull()).groupBy(problem.alias("problem")).agg(
                    F.sum("_rows").cast("long").alias("rows")
                ).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "problem", "rows")
            )
    return reduce(DataFrame.unionByName, parts)


def repeated_review_deliveries(review: DataFrame) -> DataFrame:
    """review_ids delivered in two or more rows, with their number of copies."""
    return review.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def top_reviewers_agreement(star, business: DataFrame, reviews: DataFrame,
                            business_name: str = "Bean & Barrel") -> DataFrame:
    """Per user: reviews of a brand name counted from the summary, the fact and the graph (0 when absent)."""
    brands = star.dim_business.where(F.col("name") == business_name).select("business_id")
    summary = star.business_review_fact.join(brands, "business_id", "left_semi").select(
        "user_id", F.col("review_count").alias("s"), F.lit(0).alias("f"), F.lit(0).alias("g"))
    fact = star.review_fact.join(brands, "business_id", "left_semi").select(
        "user_id", F.lit(0).alias("s"), F.lit(1).alias("f"), F.lit(0).alias("g"))
    outlets = business.where(F.col("name") == business_name).select("business_id")
    graph = reviews.join(outlets, "business_id", "left_semi").select(
        "user_id", F.lit(0).alias("s"), F.lit(0).alias("f"), F.lit(1).alias("g"))
    rows = summary.unionByName(fact).unionByName(graph).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.sum("s").cast("long").alias("summary_count"), F.sum("f").cast("long").alias("fact_count"),
        F.sum("g").cast("long").alias("graph_count"))


def user_activity_profile(users: DataFrame, review: DataFrame, tips: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user: distinct reviews written, tips given, friends listed and mean rating over distinct reviews."""
    distinct_reviews = review.select("review_id", "user_id", "stars").dropDuplicates(["review_id"])
    rows = (
        distinct_reviews.select("user_id", F.lit(1).alias("r"), F.lit(0).alias("t"), F.lit(0).alias("f"), "stars")
        .unionByName(tips.select("user_id", F.lit(0).alias("r"), F.lit(1).alias("t"), F.lit(0).alias("f"),
                                 F.lit(None).cast("double").alias("stars")))
        .unionByName(edges.select(F.col("src").alias("user_id"), F.lit(0).alias("r"), F.lit(0).alias("t"),
                                  F.lit(1).alias("f"), F.lit(None).cast("double").alias("stars")))
    )
    per_user = rows.groupBy("user_id").agg(
        F.sum("r").alias("reviews"), F.sum("t").alias("tips"), F.sum("f").alias("friends"),
        F.avg("stars").alias("mean_stars"))
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("reviews", "tips", "friends")],
        "mean_stars",
    )


def listed_vs_computed_rating(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per outlet: the listed rating and review count beside the ones its staged reviews give
    (distinct review ids, mean of their non-null stars), and the rating gap."""
    distinct_reviews = review.select("review_id", "business_id", "stars").dropDuplicates(["review_id"])
    computed = distinct_reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    rows = business.select("business_id", F.col("stars").alias("listed_stars"),
                           F.col("review_count").alias("listed_reviews")).join(computed, "business_id", "left")
    return rows.select(
        "business_id", "listed_stars", "listed_reviews",
        F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"), "mean_stars",
        (F.col("mean_stars") - F.col("listed_stars")).alias("rating_gap"),
    )


def elite_user_activity(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per elite year: users listed as elite that year, the distinct reviews they wrote in that year
    and their mean rating. Elite lists are comma-separated years; other tokens ('None') are ignored."""
    elite = users.select("user_id", F.explode(split_list(F.col("elite"))).alias("_token")).where(
        F.col("_token").rlike(r"^\d{4}$")).select("user_id", F.col("_token").cast("smallint").alias("year")).distinct()
    reviews = review.select("review_id", "user_id", "stars", "date").dropDuplicates(["review_id"]).select(
        "user_id", F.year(valid_day(F.col("date"))).cast("smallint").alias("year"), "stars").where("year IS NOT NULL")
    per_user_year = reviews.groupBy("user_id", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_sum"), F.count("stars").alias("_rated"))
    rows = elite.join(per_user_year, ["user_id", "year"], "left")
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("elite_users"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("reviews"),
        F.sum("_sum").alias("_sum"), F.sum("_rated").alias("_rated"))
    return agg.select("year", "elite_users", "reviews",
                      F.when(F.col("_rated") > 0, F.col("_sum") / F.col("_rated")).alias("mean_stars"))
