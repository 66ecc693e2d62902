"""Property graph over the staged tables, held as DataFrames.

Vertices: users, outlets, reviews and category names. Edges:

* ``friend_edges (src, dst)``: FRIENDS, one per distinct known user listed in a
  user's friends text; direction is kept, since friendship is often one-way;
* ``category_edges (business_id, category)``: IN_CATEGORY, one per distinct
  category name in an outlet's list (case kept; outlets, not brands, are nodes);
* ``review_edges (user_id, review_id, business_id, stars)``: WROTE and REVIEWS
  held as one table, one per distinct review whose author and outlet are known.

Graph patterns become joins: one join per hop, and "either direction" is a join
to the edge set united with its reverse.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import name_contains, split_list
from reviewlake.operators.graph import both_directions, connected_components, hop_distances, influence
from reviewlake.operators.relational import top_k, top_k_per_group
from reviewlake.operators.skew import join_hot_keys_apart, join_salting_hot_keys
from reviewlake.session import ensure_checkpoint_dir


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct (src, dst) listings whose dst is a known user; the listings of a much-listed user
    are spread over several tasks."""
    listed = users.select(F.col("user_id").alias("src"), F.explode(split_list(F.col("friends"))).alias("dst"))
    known = users.select(F.col("user_id").alias("_uid"))
    return join_hot_keys_apart(listed.distinct(), known, "dst", "_uid", how="left_semi",
                               count_from=listed.select("dst")).select("src", "dst")


def category_edges(business: DataFrame) -> DataFrame:
    return business.select("business_id", F.explode(split_list(F.col("categories"))).alias("category")).distinct()


def review_edges(review: DataFrame, users: DataFrame, business: DataFrame) -> DataFrame:
    """One row per distinct review (repeated deliveries are identical copies) with known ends.

    Copies are dropped first (combined per task, so a review delivered many times costs one row
    per task); the reviews of a busy author or outlet are then spread over several tasks.
    """
    distinct = review.select("user_id", "review_id", "business_id", "stars").dropDuplicates(["review_id"])
    by_user = join_hot_keys_apart(distinct, users.select(F.col("user_id").alias("_uid")), "user_id", "_uid",
                                  how="left_semi", count_from=review.select("user_id"))
    known = join_hot_keys_apart(by_user, business.select(F.col("business_id").alias("_bid")), "business_id",
                                "_bid", how="left_semi", count_from=review.select("business_id"))
    return known.select("user_id", "review_id", "business_id", "stars")


def vertex_tables(users: DataFrame, business: DataFrame, reviews: DataFrame, categories: DataFrame) -> dict:
    return {
        "user_vertices": users.select("user_id", "name"),
        "business_vertices": business.select("business_id", "name"),
        "review_vertices": reviews.select("review_id"),
        "category_vertices": categories.select(F.col("category").alias("name")).distinct(),
    }


def friendliest_users(users: DataFrame, edges: DataFrame, k: int = 25, by: str = "name") -> DataFrame:
    """Outgoing FRIENDS edges per user name (namesakes summed) or per user id; an edge counts
    when its friend has a name.

    Edges are counted per source user before any name is attached, so a user listing thousands
    of friends becomes one partial count per task; a much-listed friend is salted in the one
    join that looks at friends' names.
    """
    named_friends = users.where(F.col("name").isNotNull()).select(
        F.col("user_id").alias("_dst_id"), F.lit(1).alias("_named"))
    flagged = join_hot_keys_apart(edges.select("src", "dst"), named_friends, "dst", "_dst_id", how="left",
                                  count_from=edges.select("dst"))
    per_user = flagged.groupBy("src").agg(F.count("_named").alias("number_of_friends"))
    named = per_user.join(users.select(F.col("user_id").alias("src"), "name"), "src")
    if by == "name":
        counts = named.groupBy("name").agg(F.sum("number_of_friends").cast("long").alias("number_of_friends"))
        return top_k(counts, [F.desc("number_of_friends"), F.asc_nulls_first("name")], k)
    return top_k(named.withColumnRenamed("src", "user_id"), [F.desc("number_of_friends"), F.asc("user_id")],
                 k).select("user_id", "name", "number_of_friends")


def _liked_outlets(reviews: DataFrame, categories: DataFrame, term: str) -> DataFrame:
    """(user_id, business_id) of reviews above 3.5 stars to outlets with a category containing ``term``."""
    outlets = categories.where(name_contains(F.col("category"), term)).select("business_id").distinct()
    liked = reviews.where(F.col("stars") > 3.5).select("user_id", "business_id")
    return liked.join(outlets, "business_id", "left_semi").distinct()


def friends_liking(users: DataFrame, business: DataFrame, edges: DataFrame, reviews: DataFrame,
                   categories: DataFrame, user_name: str = "Stephanie", term: str = "Breweries",
                   k: int = 15) -> DataFrame:
    """(user name, friend name, outlet name) triples: outlets of a category that a friend (either
    direction) of a user with that name (ignoring case) rated above 3.5."""
    me = users.where(F.lower("name") == user_name.lower()).select(F.col("user_id").alias("me_id"),
                                                                     F.col("name").alias("user_name"))
    # Only edges touching a matching user are followed, so the whole edge table is never de-duplicated.
    outgoing = edges.join(me, edges["src"] == me["me_id"]).select("user_name", F.col("dst").alias("user_id"))
    incoming = edges.join(me, edges["dst"] == me["me_id"]).select("user_name", F.col("src").alias("user_id"))
    links = outgoing.unionByName(incoming).distinct()
    liked = _liked_outlets(reviews, categories, term).join(
        business.select("business_id", F.col("name").alias("business_name")), "business_id"
    ).select("user_id", "business_name").distinct()
    friend_names = users.select("user_id", F.col("name").alias("friend_name"))
    triples = links.join(liked, "user_id").join(friend_names, "user_id").select(
        "user_name", "friend_name", "business_name").distinct()
    return top_k(triples, [F.asc_nulls_first(c) for c in ("user_name", "friend_name", "business_name")], k)


#: Rows that are added up in one slice, on average.
ROWS_PER_SLICE = 1_000_000


def friends_liking_all_users(edges: DataFrame, reviews: DataFrame, categories: DataFrame,
                             term: str = "Breweries") -> DataFrame:
    """Per (user, outlet): distinct friends (either direction) who rated the outlet above 3.5.

    A friend with many links and many liked outlets gives rows for each pair of them, far more than there are links.
    So users are dealt out to slices, and what a friend likes is sent once to each slice with a user linked to that
    friend. The rows are made and added up within the slice and never sent.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    liked = _liked_outlets(reviews, categories, term).withColumnRenamed("user_id", "friend_id").checkpoint()
    links = both_directions(edges, distinct=False).select(F.col("a").alias("user_id"), F.col("b").alias("friend_id"))
    pairs = liked.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_liked")).join(
        links.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_links")), "friend_id")
    rows = pairs.agg(F.sum(F.col("_liked") * F.col("_links"))).first()[0] or 0
    slices = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_SLICE))

    dealt = links.withColumn("slice", F.pmod(F.xxhash64("user_id"), F.lit(slices)))
    # A friend known to many slices, or with many liked outlets, is split over several tasks.
    sent = join_salting_hot_keys(dealt.select("slice", "friend_id").distinct(), liked, "friend_id", "slice", "business_id",
                                 left_count_from=links)
    # One row per slice and friend, so that all that follows stays where the slice is.
    rows = dealt.withColumn("business_id", F.lit(None).cast("string")).unionByName(
        sent.select("slice", "friend_id", "business_id", F.lit(None).cast("string").alias("user_id")))
    friends = rows.repartition(slices, "slice").groupBy("slice", "friend_id").agg(
        F.collect_set("user_id").alias("users"), F.collect_set("business_id").alias("outlets")).where(F.size("outlets") > 0)
    joined = friends.withColumn("user_id", F.explode("users")).select("slice", "user_id", F.explode("outlets").alias("business_id"))
    # Each row is one distinct friend of the pair. Sorted rows take much less room when they are stored.
    return joined.groupBy("slice", "user_id", "business_id").agg(F.count(F.lit(1)).alias("friends")).select(
        "user_id", "business_id", "friends").sortWithinPartitions("user_id", "business_id")


def top_reviewers_graph(users: DataFrame, business: DataFrame, reviews: DataFrame,
                        business_name: str = "Bean & Barrel", k: int = 10) -> DataFrame:
    """Users with most review paths to outlets named exactly ``business_name``."""
    outlets = business.where(F.col("name") == business_name).select("business_id")
    counts = reviews.join(outlets, "business_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_of_reviews"))
    named = counts.join(users.select("user_id", "name"), "user_id")
    return top_k(named, [F.desc("num_of_reviews"), F.asc("user_id")], k).select("user_id", "name", "num_of_reviews")


def undirected_friend_pairs(edges: DataFrame) -> DataFrame:
    """Ordered pairs linked in at least one direction; mutual when both directions exist."""
    forward = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
    backward = edges.select(F.col("dst").alias("user_id"), F.col("src").alias("friend_id"))
    counted = forward.unionByName(backward).groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("_n"))
    return counted.select("user_id", "friend_id", (F.col("_n") >= 2).alias("mutual"))


def mutual_friend_counts(edges: DataFrame) -> DataFrame:
    """Per user with an edge: edges out, edges in, and other users linked both ways."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = edges.join(back, ["src", "dst"]).where(F.col("src") != F.col("dst"))
    rows = (
        edges.select(F.col("src").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i"), F.lit(0).alias("m"))
        .unionByName(edges.select(F.col("dst").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                                  F.lit(0).alias("m")))
        .unionByName(mutual.select(F.col("src").alias("user_id"), F.lit(0).alias("o"), F.lit(0).alias("i"),
                                   F.lit(1).alias("m")))
    )
    return rows.groupBy("user_id").agg(
        F.sum("o").cast("long").alias("out_edges"), F.sum("i").cast("long").alias("in_edges"),
        F.sum("m").cast("long").alias("mutual"))


#: A user with more two-hop paths through them than this is a hub.
HUB_PATHS = 1_000_000


def friend_suggestions(edges: DataFrame, k: int = 10, hub_paths: int = HUB_PATHS) -> DataFrame:
    """People you may know: users two FRIENDS hops away (u -> v -> w), not yet linked to u in either
    direction, ranked by the number of distinct middle users v.

    Paths are followed one by one only through users who aren't hubs. Hubs have as many paths as listings of them times
    users they list. But all who list the same hubs share one ranking of the users that these hubs list. Of it, a user
    needs the first ``k`` that are neither linked nor the user: at most ``k`` + 1 + the user's links from the top.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    listing = edges.groupBy(F.col("src").alias("hub")).agg(F.count(F.lit(1)).alias("_out"))
    listed = edges.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("_in"))
    hubs = listing.join(listed, "hub").where(F.col("_out") * F.col("_in") > hub_paths).select("hub").checkpoint()
    to_hubs = edges.join(hubs, edges["dst"] == hubs["hub"], "left_semi")
    from_hubs = edges.join(hubs, edges["src"] == hubs["hub"], "left_semi")
    hubs_of = to_hubs.groupBy(F.col("src").alias("user_id")).agg(F.sort_array(F.collect_set("dst")).alias("hubs"))
    linked = both_directions(edges, distinct=False).select(F.col("a").alias("user_id"), F.col("b").alias("other_id"))

    # Each path through another user also carries how many of the user's hubs list its end.
    listed_by = from_hubs.groupBy(F.col("dst").alias("other_id")).agg(F.collect_set("src").alias("listed_by"))
    first = edges.join(hubs, edges["dst"] == hubs["hub"], "left_anti").select(F.col("src").alias("user_id"), F.col("dst").alias("v"))
    second = edges.select(F.col("src").alias("v"), F.col("dst").alias("other_id"))
    paths = first.join(hubs_of, "user_id", "left").join(second.join(listed_by, "other_id", "left"), "v")
    by_hubs = F.when(F.col("hubs").isNotNull() & F.col("listed_by").isNotNull(),
                     F.size(F.array_intersect("hubs", "listed_by"))).otherwise(0).cast("long")
    no, yes = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = paths.select("user_id", "other_id", yes.alias("paths"), by_hubs.alias("by_hubs"), no.alias("linked"))
    rows = rows.unionByName(_from_shared_rankings(hubs_of, from_hubs, linked, k).select(
        "user_id", "other_id", no.alias("paths"), "by_hubs", no.alias("linked")))
    rows = rows.unionByName(linked.select("*", no.alias("paths"), no.alias("by_hubs"), yes.alias("linked")))
    # Edges are distinct, so each (user, v, other) path is counted once.
    via = rows.where(F.col("user_id") != F.col("other_id")).groupBy("user_id", "other_id").agg(
        (F.sum("paths") + F.max("by_hubs")).alias("via"), F.max("linked").alias("linked"))
    ranked = top_k_per_group(via.where("linked = 0"), ["user_id"], [F.desc("via"), F.asc("other_id")], k)
    return ranked.select("user_id", "rank", "other_id", "via")


def _from_shared_rankings(hubs_of: DataFrame, from_hubs: DataFrame, linked: DataFrame, k: int) -> DataFrame:
    """(user_id, other_id, by_hubs): the users most often listed by a user's hubs, as many as the user may need.

    How many that is, is rounded up to a power of two, so that users share the beginnings of rankings too.
    """
    links = linked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_links"))
    need = F.pow(F.lit(2.0), F.length(F.bin(F.col("_links") + k + 1))).cast("long")
    users = hubs_of.join(links, "user_id").select("user_id", "hubs", need.alias("need"))
    # A set of hubs is named after the first user who lists just these.
    sets = users.groupBy("hubs").agg(F.min("user_id").alias("set"), F.max("need").alias("most"))
    listed = sets.select("set", "most", F.explode("hubs").alias("src")).join(from_hubs, "src").repartition("set").groupBy(
        "set", F.col("dst").alias("other_id")).agg(F.count(F.lit(1)).alias("by_hubs"), F.max("most").alias("most"))
    order = Window.partitionBy("set").orderBy(F.desc("by_hubs"), F.asc("other_id"))
    rankings = listed.withColumn("place", F.row_number().over(order)).where("place <= most").drop("most")
    members = users.join(sets.select("hubs", "set"), "hubs").select("user_id", "set", "need")
    beginnings = members.select("set", "need").distinct().join(rankings, "set").where("place <= need")
    return members.join(beginnings, ["set", "need"]).select("user_id", "other_id", "by_hubs")


def friend_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Each user's connected group (undirected FRIENDS): the smallest user id in it, and its size."""
    labels = connected_components(users.select(F.col("user_id").alias("id")), edges, vertex="id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Most users are in one group, so its size is attached by a join that splits hot keys.
    sized = join_hot_keys_apart(labels, sizes.withColumnRenamed("component", "_component"), "component", "_component")
    return sized.select(F.col("id").alias("user_id"), "component", "size")


def friend_hop_distance(edges: DataFrame, source: str) -> DataFrame:
    """Fewest FRIENDS hops, either direction, from ``source`` to each reachable user."""
    return hop_distances(edges, source).select(F.col("id").alias("user_id"), "hops")


def category_report(business: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category name: outlets, distinct brand names, reviews to its outlets and their mean rating."""
    per_outlet = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("stars").alias("_sum"), F.count("stars").alias("_rated"))
    rows = categories.join(business.select("business_id", "name"), "business_id").join(
        per_outlet, "business_id", "left")
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("outlets"), F.countDistinct("name").alias("brands"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.sum("_sum").alias("_sum"), F.sum("_rated").alias("_rated"))
    return agg.select("category", "outlets", "brands", "reviews",
                      F.when(F.col("_rated") > 0, F.col("_sum") / F.col("_rated")).alias("mean_stars"))


def user_influence(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Influence of each user: being listed by influential users who list few others counts for more.

    It solves influence(v) = 0.15 + 0.85 * (S + D / N) within 0.1%, where S is the influence that users pass on to the N
    users they list, in equal parts, and D that of users who list nobody. The mean is 1.
    """
    weights = influence(edges)
    rows = users.select("user_id", "name").join(weights, users["user_id"] == weights["id"], "left").select(
        "user_id", "name", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    mean = rows.groupBy().agg(F.avg("weight").alias("mean")).scalar()
    return rows.select("user_id", "name", (F.col("weight") / mean).alias("influence"))
