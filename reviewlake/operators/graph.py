"""Graph operators over edge DataFrames ``(src, dst)``: both directions, connected
components and breadth-first distances.

The iterative operators run DataFrame rounds until nothing changes; each round's
result is stored in the session's (shared) checkpoint directory, which keeps the
lineage short and lets a lost executor recompute from the last round instead of
from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.skew import join_hot_keys_apart
from reviewlake.session import ensure_checkpoint_dir


def both_directions(edges: DataFrame, src: str = "src", dst: str = "dst", distinct: bool = True) -> DataFrame:
    """(a, b) with an edge a -> b or b -> a; ``distinct=False`` keeps a mutual pair twice, which
    is enough for membership tests such as anti-joins and saves a shuffle."""
    forward = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    backward = edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    both = forward.unionByName(backward)
    return both.distinct() if distinct else both


def _neighbours(pairs: DataFrame) -> DataFrame:
    """Distinct pairs held once as (larger, smaller) -> (u, v) in both directions. The two
    directions cannot collide, so no further de-duplication is needed."""
    return both_directions(pairs, "u", "v", distinct=False).where(F.col("a") != F.col("b")).select(
        F.col("a").alias("u"), F.col("b").alias("v"))


def _with_smallest(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach ``m`` to each pair's ``u``. A component's smallest node ends up next to all others,
    so its pairs are spread over several tasks."""
    return join_hot_keys_apart(pairs, smallest.withColumnRenamed("u", "_u"), "u", "_u").drop("_u")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's closed neighbourhood."""
    nbrs = _neighbours(pairs)
    smallest = nbrs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return _with_smallest(nbrs, smallest).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect u and its smaller-or-equal neighbours to the smallest of them."""
    directed = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v"))
    smallest = directed.groupBy("u").agg(F.min("v").alias("m"))
    to_min = _with_smallest(directed, smallest).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = smallest.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_to_min).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Number of distinct pairs and two sums over their hashes: equal for equal sets only, in practice."""
    hashes = (F.sum(F.xxhash64("u", "v", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2))
    return tuple(pairs.agg(F.count(F.lit(1)), *hashes).first())


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """Label each vertex with the smallest vertex id of its connected component (edges undirected).

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in O(log^2 n) rounds. At the fixed point every non-minimal vertex points
    straight at its component's minimum. Returns (``vertex``, component).
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    pairs = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(
        F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    pairs = pairs.checkpoint()
    seen, now = None, _fingerprint(pairs)
    while now != seen and now[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        seen, now = now, _fingerprint(pairs)
    # At convergence each edge joins a vertex u to its component minimum v < u.
    labels = pairs.groupBy("u").agg(F.min("v").alias("component"))
    ids = vertices.select(F.col(vertex).alias("u"))
    return ids.join(labels, "u", "left").select(
        F.col("u").alias(vertex), F.coalesce("component", "u").alias("component"))


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest hops from ``source`` to every reachable vertex, edges followed either way.

    Breadth-first search, one level per round, until a level is empty. Edges lead both ways, so the
    neighbours of a level lie in it, in the level before or in the next one: a new level needs comparing
    with the last two only. Each level is written once. Returns (``id``, hops).
    """
    spark = edges.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/hops-{uuid.uuid4().hex}"
    # Duplicate pairs only repeat a neighbour, which the per-level distinct removes.
    nbrs = both_directions(edges, distinct=False).repartition("a").checkpoint()
    before = spark.createDataFrame([], "id string")
    level = spark.createDataFrame([(source,)], "id string")
    hops = 0
    while True:
        level.write.parquet(f"{folder}/hops={hops}")
        stored = spark.read.schema("id string").parquet(f"{folder}/hops={hops}")
        if not stored.take(1):
            break
        step = nbrs.join(stored, nbrs["a"] == stored["id"]).select(F.col("b").alias("id")).distinct()
        before, level, hops = stored, step.join(stored.unionByName(before), "id", "left_anti"), hops + 1
    return spark.read.schema("id string, hops long").parquet(folder)


#: Rounds of influence that one stored result covers.
ROUNDS_PER_STEP = 6


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """(``id``, weight) of each vertex that an edge leads to, where weight(v) = 1 + damping * the sum, over edges
    u -> v, of weight(u) / edges from u. Every other vertex has weight 1.

    Scaled to mean 1, these weights solve the same equations with the weight of vertices without outgoing edges
    shared out among all (as in PageRank), so that share need not be summed in each round.

    Vertices pass on what they gained since they last did so. What is ``pending`` adds to later weights in the same way as
    weights come from 1. So once nothing above ``tolerance`` is pending, no weight lacks more than that share of its exact
    value, and until then only vertices with more than that pending pass it on. Most are done after a few rounds, while
    small closed groups go on. Vertices are numbered, as ids may be long, and edges are dealt out by source once, with a
    row that carries each vertex's own sums to the next round. A round shuffles one partial sum per task and vertex reached.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    numbers = ends.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    sources = edges.join(numbers.withColumnRenamed("id", "src"), "src").select(F.col("number").alias("src"), "dst")
    links = join_hot_keys_apart(sources, numbers, "dst", "id", count_from=edges.select("dst")).select(
        "src", F.col("number").alias("dst"), F.lit(False).alias("own"))
    own = numbers.select(F.col("number").alias("src"), F.col("number").alias("dst"), F.lit(True).alias("own"))
    part = F.lit(damping) / F.count_if(~F.col("own")).over(Window.partitionBy("src"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = links.union(own).repartition(slices, "src").withColumn("part", F.when(~F.col("own"), part)).persist()
    state = shares.where("not own").groupBy(F.col("dst").alias("at")).agg(F.sum("part").alias("pending")).select(
        "at", F.col("pending").alias("gained"), "pending")
    passes = F.col("pending") > tolerance
    while True:
        for _ in range(ROUNDS_PER_STEP):
            known = shares.join(state, shares["src"] == state["at"]).where(F.col("own") | passes)
            came = F.coalesce(F.sum(F.col("part") * F.col("pending")), F.lit(0.0))
            # Only a vertex's own row has these two.
            before = F.coalesce(F.max(F.when(F.col("own"), F.col("gained"))), F.lit(0.0))
            kept = F.coalesce(F.max(F.when(F.col("own") & ~passes, F.col("pending"))), F.lit(0.0))
            state = known.groupBy(F.col("dst").alias("at")).agg(
                came.alias("came"), before.alias("before"), kept.alias("kept")).select(
                "at", (F.col("before") + F.col("came")).alias("gained"), (F.col("kept") + F.col("came")).alias("pending"))
        state = state.checkpoint()
        if (state.agg(F.max("pending")).first()[0] or 0.0) <= tolerance:
            shares.unpersist()
            return state.join(numbers, state["at"] == numbers["number"]).select("id", (1 + F.col("gained")).alias("weight"))
