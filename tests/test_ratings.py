"""Predicted ratings: learned from earlier reviews only, always defined, and better than the mean."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from helpers import staged
from pyspark.sql import functions as F

from reviewlake.plans.ratings import CUTOFF, predict_review_stars


def predictions(review):
    return {r["review_id"]: r["predicted"] for r in predict_review_stars(review).collect()}


@pytest.fixture(scope="module")
def review(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/review.parquet")


def test_error_lies_below_that_of_the_mean(review):
    mean = review.where(F.col("date") < CUTOFF).agg(F.avg("stars")).first()[0]
    rows = [r for r in predict_review_stars(review).collect() if r["stars"] is not None]

    def error(guess):
        return math.sqrt(sum((guess(r) - r["stars"]) ** 2 for r in rows) / len(rows))

    assert error(lambda r: r["predicted"]) < 0.9 * error(lambda r: mean)


def test_later_stars_change_nothing(review):
    later = F.col("date") >= CUTOFF
    changed = review.withColumn("stars", F.when(later, 6 - F.col("stars")).otherwise(F.col("stars")))
    first, second = predictions(review), predictions(changed)
    assert first.keys() == second.keys()
    assert all(second[i] == pytest.approx(p, abs=1e-9) for i, p in first.items())


def rated(n, user, outlet, stars, date):
    return {"review_id": f"r{n}", "user_id": user, "business_id": outlet, "stars": stars, "date": date}


def test_unseen_and_null_ids(spark):
    early, late = "2020-05-01 00:00:00", CUTOFF
    known = [rated(n, f"u{n % 7}", f"b{n % 4}", 2.0 + n % 4 % 2, early) for n in range(40)]
    asked = [rated(100, None, None, None, late), rated(101, "new", "new", 1.0, late), rated(102, "u1", "b1", 5.0, late),
             rated(102, "u1", "b1", 5.0, late), rated(103, "u1", "b1", 5.0, "2021-13-01 00:00:00")]
    found = predict_review_stars(staged(spark, review=known + asked).review).collect()
    by_id = {r["review_id"]: r["predicted"] for r in found}
    assert len(found) == 3 and by_id["r100"] == by_id["r101"] == pytest.approx(2.5)
    assert 2.5 < by_id["r102"] <= 3.0


def test_without_known_reviews(spark):
    assert predictions(staged(spark, review=[rated(1, "u", "b", 1.0, CUTOFF)]).review) == {"r1": 3.0}
