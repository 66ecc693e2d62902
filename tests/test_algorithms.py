"""Operators without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import job, most_rows_sent, rows
from reviewlake.operators.keys import surrogate_key
from reviewlake.plans import graph as g


def components_by_hand(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def bfs_by_hand(edges, source):
    nbrs = defaultdict(set)
    for a, b in edges:
        nbrs[a].add(b)
        nbrs[b].add(a)
    dist, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for w in nbrs[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    return dist


def test_components_on_odd_shapes(spark):
    # A long chain, a star, a triangle with a self loop, and isolated users.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    star_edges = [("s0", f"s{i}") for i in range(1, 6)]
    tri = [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("t1", "t1")]
    edges = chain + star_edges + tri
    vertices = sorted({v for e in edges for v in e} | {"lonely", "alone"})
    users = spark.createDataFrame([(v,) for v in vertices], "user_id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in g.friend_components(users, e).collect()}
    assert got == components_by_hand(vertices, edges)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_components_and_distances_on_tables(spark, tables):
    folder = data_dir(tables)
    graph = job("shared_graph")(spark, folder)
    edges = [tuple(r) for r in graph.friend_edges.collect()]
    vertices = [r[0] for r in graph.staged.users.select("user_id").collect()]
    got = {r[0]: (r[1], r[2]) for r in job("friend_components")(spark, folder).collect()}
    assert got == components_by_hand(vertices, edges)
    source = min(vertices)
    dist = {r[0]: r[1] for r in job("friend_hop_distance")(spark, folder).collect()}
    assert dist == bfs_by_hand(edges, source)


def test_friend_suggestions_small(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "a"), ("c", "e"), ("d", "a")],
                                  "src string, dst string")
    got = rows(g.friend_suggestions(edges, 10))
    # a reaches d through b and c, but d lists a, so they are linked; e only through c.
    assert ("a", 1, "e", 1) in got and all(r[2] != "d" for r in got if r[0] == "a")


@pytest.mark.parametrize("hub_paths", [0, 60, 10**6])
def test_friend_suggestions_with_hubs(spark, hub_paths):
    """The same suggestions whether all, some or no users count as hubs."""
    chance = random.Random(4)
    edges = {(f"u{a}", f"u{b}") for a in range(70) for b in (chance.randrange(70), chance.randrange(6), chance.randrange(6))}
    edges |= {(f"u{hub}", f"u{b}") for hub in range(6) for b in chance.sample(range(70), 25)}
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    expected = set()
    for u, friends in after.items():
        via = Counter(w for v in friends for w in after.get(v, ()) if w != u and w not in friends and u not in after.get(w, ()))
        best = sorted(via.items(), key=lambda x: (-x[1], x[0]))[:4]
        expected |= {(u, rank, w, n) for rank, (w, n) in enumerate(best, 1)}
    found = rows(g.friend_suggestions(spark.createDataFrame(list(edges), "src string, dst string"), 4, hub_paths))
    assert set(found) == expected and len(found) == len(expected)


def test_paths_through_a_hub_are_not_followed_one_by_one(spark):
    """500 users list a hub that lists 500 others: 250,000 paths, but only a few users to rank."""
    edges = spark.createDataFrame([*((f"a{n}", "hub") for n in range(500)), *(("hub", f"b{n:03}") for n in range(500))],
                                  "src string, dst string")
    found = g.friend_suggestions(edges, 2, hub_paths=1000)
    assert found.count() == 1000
    assert set(found.select("rank", "other_id", "via").distinct().collect()) == {(1, "b000", 1), (2, "b001", 1)}
    assert most_rows_sent(found) < 20_000


def test_pairs_of_user_and_liked_outlet_are_not_sent(spark):
    """400 users are linked to one who likes 300 outlets."""
    edges = spark.createDataFrame([(f"u{n}", "hub") for n in range(400)] + [("hub", "u0")], "src string, dst string")
    reviews = spark.createDataFrame([("hub", f"r{n}", f"b{n}", 5.0) for n in range(300)],
                                    "user_id string, review_id string, business_id string, stars double")
    categories = spark.createDataFrame([(f"b{n}", "Breweries") for n in range(300)], "business_id string, category string")
    found = g.friends_liking_all_users(edges, reviews, categories)
    assert set(rows(found)) == {(f"u{a}", f"b{b}", 1) for a in range(400) for b in range(300)}
    assert most_rows_sent(found) < 10_000


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_surrogate_key_is_dense_and_stable(spark, slices):
    names = [f"n{i:03d}" for i in range(97)][::-1] + ["Z", "a", "é"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    out = sorted(rows(surrogate_key(df, [F.col("name")], "id", partitions=slices)), key=lambda r: r[1])
    assert [r[1] for r in out] == list(range(1, len(names) + 1))
    assert [r[0] for r in out] == sorted(names)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sketches_within_their_bounds(spark, tables):
    folder = data_dir(tables)
    star = job("shared_star")(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in star.review_fact.groupBy("business_id").agg(
        F.count(F.lit(1)), F.countDistinct("user_id")).collect()}
    for bid, reviews, reviewers in job("approx_distinct_reviewers_per_brand")(spark, folder).collect():
        assert exact[bid][0] == reviews
        assert abs(reviewers - exact[bid][1]) <= max(1, 0.05 * exact[bid][1])

    stars = defaultdict(list)
    for loc, s in star.review_fact.where("location_id IS NOT NULL AND stars IS NOT NULL").select(
            "location_id", "stars").collect():
        stars[loc].append(s)
    got = job("approx_median_stars_per_location")(spark, folder).collect()
    assert {r[0] for r in got} == set(stars)
    for loc, n, median in got:
        values = sorted(stars[loc])
        assert n == len(values)
        assert _near_position(values, median, 0.5)

    lengths = defaultdict(list)
    from reviewlake.functions.dates import valid_day
    review = spark.read.parquet(f"{folder}/review.parquet").where("text IS NOT NULL")
    for year, n in review.select(F.year(valid_day(F.col("date"))), F.length("text")).collect():
        if year is not None:
            lengths[year].append(n)
    for year, n, p50, p90, p99 in job("approx_review_length_quantiles")(spark, folder).collect():
        values = sorted(lengths[year])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _near_position(values, v, q)


def _near_position(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    return any(x == v and abs((i + 1) - target) <= slack for i, x in enumerate(values))


def test_hot_key_join_equals_plain_join(spark):
    from reviewlake.operators.skew import join_hot_keys_apart
    # One key holds a third of the rows; some keys are null or have no partner.
    big = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(500)] + [(None, i) for i in range(100)]
    small = [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(30)]
    b = spark.createDataFrame(big, "key string, n long")
    s = spark.createDataFrame(small, "skey string, label string")
    got = rows(join_hot_keys_apart(b, s, "key", "skey", rows_per_task=40).select("key", "n", "label"))
    want = rows(b.join(s, b["key"] == s["skey"]).select("key", "n", "label"))
    assert sorted(got) == sorted(want)
    assert len(got) == 300 + 380
    left = rows(join_hot_keys_apart(b, s, "key", "skey", how="left", rows_per_task=40).select("key", "n", "label"))
    assert sorted(left, key=str) == sorted(rows(b.join(s, b["key"] == s["skey"], "left").select("key", "n", "label")),
                                           key=str)
    # The same with a salt per row of the hot key, and with no salting at all.
    for per_task in (1, 10**9):
        again = rows(join_hot_keys_apart(b, s, "key", "skey", rows_per_task=per_task).select("key", "n", "label"))
        assert sorted(again) == sorted(want)


def test_salted_join_equals_plain_join(spark):
    from reviewlake.operators.skew import join_salting_hot_keys
    # Key "h" is heavy on the left, key "r" heavy on the right, "x" on neither; nulls never join.
    left = [(f"u{i}", "h") for i in range(200)] + [(f"u{i}", "r") for i in range(3)] + \
           [(f"u{i}", "x") for i in range(5)] + [("u0", None)]
    right = [("h", f"w{i}") for i in range(4)] + [("r", f"w{i}") for i in range(150)] + [("x", "w0"), (None, "w9")]
    a = spark.createDataFrame(left, "user_id string, v string")
    b = spark.createDataFrame(right, "v string, other_id string")
    got = rows(join_salting_hot_keys(a, b, "v", "user_id", "other_id", share=0.05, rows_per_task=30).select(
        "user_id", "v", "other_id"))
    want = rows(a.join(b, "v").select("user_id", "v", "other_id"))
    assert sorted(got) == sorted(want)
    assert len(got) == 200 * 4 + 3 * 150 + 5
