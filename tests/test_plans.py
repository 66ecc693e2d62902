"""Physical plans: no Cartesian products or Python UDFs, top-k as a bounded sort, and
per-group limits applied before the shuffle."""

from __future__ import annotations

import pytest

from conftest import data_dir
from reviewlake import jobs
from reviewlake.plans import warehouse

QUESTIONS = ["most_reviewed_businesses", "busiest_months", "top_reviewers_summary", "best_businesses",
             "top_tippers", "busiest_months_nested", "top_reviewers_fact", "top_rated_in_band",
             "friendliest_users", "friends_liking", "top_reviewers_graph", "friend_suggestions",
             "friends_liking_all_users", "top_reviewers_per_brand", "category_report", "user_activity_profile",
             "orphan_references", "city_month_activity", "nested_review_facts"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUESTIONS)
def test_no_cartesian_product_or_python(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_top_k_is_a_bounded_sort(spark):
    text = plan(jobs.most_reviewed_businesses(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["top_reviewers_per_brand", "best_businesses_per_city", "friend_suggestions"])
def test_per_group_top_k_limits_before_the_shuffle(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark):
    df = jobs.reviews_in_star_band(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(stars), GreaterThan(stars,3.5), LessThanOrEqual(stars,5.0)]" in text
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string,stars:double,date:string>" in text


def test_fact_build_reads_only_the_review_columns_it_keeps(spark):
    from reviewlake.plans import warehouse as w
    star = jobs.shared_star(spark, data_dir("sf0.001"))
    text = plan(w.review_fact(star.staged.review, star.outlet_keys, star.dim_date))
    scans = [line for line in text.splitlines() if "review.parquet" in line or "ReadSchema" in line]
    assert "text:string" not in " ".join(scans)
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double,date:string>" in text


def test_review_edges_read_whole_review_rows_once(spark):
    """Further scans read single key columns, to count hot keys."""
    from reviewlake.plans import graph as g
    star = jobs.shared_star(spark, data_dir("sf0.001"))
    text = plan(g.review_edges(star.staged.review, star.staged.users, star.staged.business))
    wide = "ReadSchema: struct<review_id:string,user_id:string,business_id:string,stars:double>"
    assert text.count(wide) == 1


def test_stored_tables_are_not_planned_again(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = jobs.most_reviewed_businesses(spark, folder).collect()

    def planned(*_):
        raise AssertionError("a stored table was planned again")

    for name in ("surrogate_key", "join_hot_keys_apart"):
        monkeypatch.setattr(warehouse, name, planned)
    assert jobs.most_reviewed_businesses(spark, folder).collect() == first
