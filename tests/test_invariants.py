"""Invariants of the star schema that hold on any input, checked on the dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows
from reviewlake import jobs


@pytest.fixture(scope="module")
def star(spark):
    return jobs.shared_star(spark, data_dir("odd"))


def test_fact_rows_are_the_rows_of_known_outlets(star):
    known = star.staged.business.select("business_id")
    assert star.review_fact.count() == star.staged.review.join(known, "business_id", "left_semi").count()
    assert star.tips_fact.count() == star.staged.tips.join(known, "business_id", "left_semi").count()


def test_summaries_add_up_to_the_fact(star):
    facts = star.review_fact.count()
    for summary in (star.business_location_review_fact, star.business_review_fact):
        assert summary.agg(F.sum("review_count")).first()[0] == facts


@pytest.mark.parametrize("table, key", [("dim_business", "business_id"), ("dim_location", "location_id"),
                                        ("dim_date", "date_id")])
def test_ids_are_dense_and_follow_the_natural_key(star, table, key):
    dim = star.table(table)
    ids = sorted(r[0] for r in dim.select(key).collect())
    assert ids == list(range(1, len(ids) + 1))
    natural = {"dim_business": ["name"], "dim_location": ["state", "city", "postal_code"],
               "dim_date": ["year", "month", "day"]}[table]
    ordered = [tuple(r) for r in dim.orderBy(key).select(*natural).collect()]
    assert ordered == sorted(ordered)


def test_every_brand_and_location_of_an_outlet_is_found(star):
    facts = star.review_fact
    assert facts.where(F.col("business_id").isNull()).count() == 0
    complete = star.staged.business.where("state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL")
    located = star.staged.review.join(complete.select("business_id"), "business_id", "left_semi").count()
    assert facts.where(F.col("location_id").isNotNull()).count() == located


def test_summary_counts_by_user_match_the_fact(spark, star):
    agreement = rows(jobs.top_reviewers_agreement(spark, data_dir("odd")))
    assert agreement and all(summary == fact for _, summary, fact, _ in agreement)
