"""Hand-built inputs for the rules the generated tables rarely reach."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows, staged, star
from reviewlake.plans import analytics as q
from reviewlake.plans import graph as g
from reviewlake.plans import quality
from reviewlake.plans.ingest import split_dump
from reviewlake.plans.warehouse import activity_days, dim_date
from reviewlake.functions.text import category_like, category_regex, name_contains
from reviewlake.operators.relational import lookup_unwind, nested_lookup

T = "2019-03-07 10:00:00"


def outlet(bid, name, city="Merriton", state="PA", postal="15010", categories="Restaurants"):
    return dict(business_id=bid, name=name, city=city, state=state, postal_code=postal, categories=categories)


def review(rid, uid, bid, stars=5.0, date=T):
    return dict(review_id=rid, user_id=uid, business_id=bid, stars=stars, date=date)


def test_dump_kinds_and_quarantine(spark):
    # Invented records for the test: one of each kind, one check-in, and malformed lines.
    lines = [
        '{"business_id":"b1","name":"Copper Kettle","city":"Merriton","state":"PA","stars":4.5}',
        '{"user_id":"u1","name":"Stephanie","friends":"u2, u3","review_count":2}',
        '{"business_id":"b1","user_id":"u1","compliment_count":0,"text":"Go early","date":"2019-03-07 09:00:00"}',
        '{"review_id":"r1","business_id":"b1","user_id":"u2","stars":5.0,"text":"Great","date":"2019-03-07 19:30:00"}',
        '{"business_id":"b1","date":"2019-03-08 12:00:00"}',
        '{"review_id":"r2","stars":4.0,"text":',
        '',
        '{"review_id":"r3"} trailing',
        '{"review_id":"r4"}{"review_id":"r5"}',
        '[{"review_id":"r6"}]',
    ]
    df = spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    out = {k: v.collect() for k, v in split_dump(df).items()}
    assert [len(out[k]) for k in ("business", "users", "tips", "review")] == [1, 1, 1, 1]
    assert out["review"][0]["review_id"] == "r1"
    assert sorted(r["line_no"] for r in out["broken_lines"]) == [6, 7, 8, 9, 10]
    from reviewlake.sources.dump import parse_lines, unmatched_records
    assert [r["line_no"] for r in unmatched_records(parse_lines(df)).collect()] == [5]


def test_brand_takes_greatest_category_text(spark):
    s = star(spark, business=[outlet("b1", "Kettle", categories="Bars"),
                              outlet("b2", "Kettle", categories="Restaurants")],
             review=[review("r1", "u1", "b1"), review("r2", "u1", "b2")])
    assert rows(s.dim_business) == [(1, "Kettle", "Restaurants")]
    assert rows(q.most_reviewed_businesses(s, "bars")) == []


def test_case_variants_are_two_brands(spark):
    s = star(spark, business=[outlet("b1", "Cafe"), outlet("b2", "CAFE")],
             users=[dict(user_id="u1", name="Ann")],
             review=[review("r1", "u1", "b1"), review("r2", "u1", "b2")])
    assert s.dim_business.count() == 2
    assert len(rows(q.top_reviewers_summary(s, "Cafe"))) == 2
    assert rows(q.top_reviewers_fact(s, "Cafe")) == [("u1", "Ann", 1)]


def test_shared_day_is_one_date_row_but_two_activity_rows(spark):
    st = staged(spark, review=[review("r1", "u1", "b1")],
                tips=[dict(business_id="b1", user_id="u1", date="2019-03-07 18:00:00")])
    assert dim_date(st.review, st.tips).count() == 1
    review_days, tip_days = activity_days(st.review, st.tips)
    assert review_days.unionByName(tip_days).count() == 2


def test_unknown_outlet_and_unknown_user(spark):
    s = star(spark, business=[outlet("b1", "Kettle")], users=[dict(user_id="u1", name="Ann")],
             review=[review("r1", "u1", "b1"), review("r2", "ghost", "b1"), review("r3", "u1", "nowhere")])
    assert s.review_fact.count() == 2
    assert sorted(rows(q.top_reviewers_fact(s, "Kettle"))) == [("ghost", None, 1), ("u1", "Ann", 1)]
    assert rows(q.top_reviewers_summary(s, "Kettle")) == [("Ann", 1, 5.0)]
    edges = g.review_edges(s.staged.review, s.staged.users, s.staged.business)
    assert rows(g.top_reviewers_graph(s.staged.users, s.staged.business, edges, "Kettle")) == [("u1", "Ann", 1)]


def test_null_location_part_and_long_city(spark):
    s = star(spark, business=[outlet("b1", "Kettle", postal=None), outlet("b2", "Other", city="C" * 65)],
             review=[review("r1", "u1", "b1")])
    assert rows(s.review_fact.select("location_id")) == [(None,)]
    report = {(r[0], r[1], r[2]): r[3] for r in rows(quality.constraint_violations(
        {"review_fact": s.review_fact, "dim_location": s.dim_location}))}
    assert report[("review_fact", "location_id", "not_null")] == 1
    assert report[("dim_location", "city", "max_length")] == 1


def test_invalid_dates_give_null_ids(spark):
    dates = ["junk", "2019-03-07", "2019-02-30 10:00:00", " 2019-03-07 10:00:00", None]
    s = star(spark, business=[outlet("b1", "Kettle")],
             review=[review(f"r{i}", "u1", "b1", date=d) for i, d in enumerate(dates)])
    assert rows(s.review_fact.select("date_id").distinct()) == [(None,)]
    assert rows(q.busiest_months(s, "PA")) == []
    assert rows(q.busiest_months_nested(s, "PA")) == [(None, 5)]


def test_three_category_matchers(spark):
    df = spark.createDataFrame([("Restaurants, Bars",)], "c string")
    c = F.col("c")

    def hits(cond):
        return df.where(cond).count() == 1

    assert hits(category_like(c, "restaurant")) and hits(category_like(c, "r_staurant"))
    assert not hits(category_like(c, "Rest.*Bars"))
    assert hits(category_regex(c, "Rest.*Bars")) and not hits(category_regex(c, "restaurant"))
    assert not hits(category_regex(c, "r_staurant"))
    edges = g.category_edges(spark.createDataFrame([("b1", "Restaurants, Bars")], "business_id string, categories string"))
    assert edges.where(name_contains(F.col("category"), "restaurant")).count() == 1
    assert edges.where(name_contains(F.col("category"), "r_staurant")).count() == 0
    assert edges.where(name_contains(F.col("category"), "Rest.*Bars")).count() == 0


def test_rating_thresholds(spark):
    s = star(spark, business=[outlet("b1", "Four"), outlet("b2", "FourFive", categories="Restaurants")],
             review=[review("r1", "u1", "b1", 4.0), review("r2", "u1", "b2", 4.0), review("r3", "u2", "b2", 5.0)])
    assert [r[0] for r in rows(q.most_reviewed_businesses(s, "restaurant"))] == ["FourFive", "Four"]
    assert rows(q.top_rated_in_band(s, "Restaurant", "Merriton")) == []


def test_ties_are_stable_under_partitioning(spark):
    reviews = [review(f"r{i}", f"u{i:02d}", "b1") for i in range(11)]
    s = star(spark, business=[outlet("b1", "Kettle")], review=reviews)
    first = rows(q.top_reviewers_fact(s, "Kettle"))
    again = rows(q.top_reviewers_fact(star(spark, business=[outlet("b1", "Kettle")], review=reviews[::-1]), "Kettle"))
    assert first == again and [r[0] for r in first] == [f"u{i:02d}" for i in range(10)]


def test_one_brand_two_postal_codes(spark):
    s = star(spark, business=[outlet("b1", "Kettle", postal="15010"), outlet("b2", "Kettle", postal="15001")],
             review=[review("r1", "u1", "b1"), review("r2", "u1", "b2")])
    assert len(rows(q.most_reviewed_businesses(s, "restaurant"))) == 2
    assert rows(q.best_businesses(s, "Restaurant", "Merriton")) == [("Kettle", 5.0, "Merriton", "PA", "15001")]


def test_friend_counts_by_name_and_id(spark):
    users = spark.createDataFrame(
        [("s1", "Sam", "x1, x2"), ("s2", "Sam", "x1, x2, x3"), ("x1", "A", None), ("x2", "B", None), ("x3", "C", None)],
        "user_id string, name string, friends string")
    edges = g.friend_edges(users)
    assert rows(g.friendliest_users(users, edges, by="name"))[0] == ("Sam", 5)
    assert rows(g.friendliest_users(users, edges, by="user_id")) == [("s2", "Sam", 3), ("s1", "Sam", 2)]


def test_friend_list_placeholders(spark):
    users = spark.createDataFrame(
        [("u1", "None"), ("u3", ""), ("u4", None), ("u5", "u2, u2, nobody"), ("u2", " u5 ,")],
        "user_id string, friends string")
    assert sorted(rows(g.friend_edges(users))) == [("u2", "u5"), ("u5", "u2")]


def test_friends_liking_follows_edges_backwards(spark):
    users = spark.createDataFrame([("u1", "Stephanie", None), ("u2", "Bob", "u1")],
                                  "user_id string, name string, friends string")
    business = spark.createDataFrame([("b1", "Brew Hall", "Breweries, Bars")],
                                     "business_id string, name string, categories string")
    reviews = spark.createDataFrame([("u2", "r1", "b1", 5.0)], "user_id string, review_id string, business_id string, stars double")
    edges = g.friend_edges(users)
    out = g.friends_liking(users, business, edges, reviews, g.category_edges(business), "stephanie", "BREWERIES")
    assert rows(out) == [("Stephanie", "Bob", "Brew Hall")]


def test_nested_lookup_and_unwind(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "k long, w string")
    nested = {r["v"]: [x["w"] for x in r["m"]] for r in nested_lookup(left, right, "k", "k", "m", "w").collect()}
    assert nested == {"a": ["x", "y"], "b": [], "c": []}
    assert lookup_unwind(left, right.withColumnRenamed("k", "rk"), "k", "rk").count() == 2


def test_nested_state_filter_counts_only_that_state(spark):
    s = star(spark, business=[outlet("b1", "P", state="PA"), outlet("b2", "A", city="Phoenix", state="AZ")],
             review=[review("r1", "u1", "b1"), review("r2", "u1", "b2"), review("r3", "u2", "b2")])
    assert rows(q.busiest_months_nested(s, "AZ")) == [(3, 2)]


def test_empty_inputs_keep_their_schemas(spark):
    s = star(spark)
    assert s.review_fact.count() == 0 and s.dim_business.count() == 0
    out = q.most_reviewed_businesses(s)
    assert out.count() == 0 and out.columns == ["name", "city", "state", "review_count", "stars"]
    assert q.busiest_months(s).columns == ["cnt", "month"]
