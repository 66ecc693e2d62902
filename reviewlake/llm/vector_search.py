"""Exact nearest neighbours by inner product, with a KD-tree for each shard of the vectors.

Vectors are cut at the median of their widest dimension until a part is small; each part keeps the tight
box around its vectors. No vector in a box can score more against a query than the best corner does, so a
query visits parts from the most promising down and stops once none can beat its k-th best score. That score
is carried on to the next shard a task searches.

Vectors are compared as integers, floor(SCALE * component), so scores are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.shared import written

SCALE = 1024
#: Vectors in a shard (one tree) and, at most, in a leaf; queries sent to all shards at a time.
SHARD_ROWS, LEAF_ROWS, QUERY_BLOCK = 16_384, 128, 20_000


class KdTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order, low, high, least = np.arange(len(ids)), [], [], []
        self.nodes: list[tuple] = []  # (start, end, left, right); leaves have no children

        def build(start: int, end: int) -> int:
            node, part = len(self.nodes), self.order[start:end]
            own = vectors[part]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            least.append(ids[part].min())
            self.nodes.append((start, end, None, None))
            spread = high[node] - low[node]
            if end - start > leaf_rows:
                middle = (end - start) // 2
                # Equal vectors are told apart by their ids, which decide ties.
                column = own[:, spread.argmax()] if spread.size and spread.max() > 0 else ids[part]
                self.order[start:end] = part[np.argpartition(column, middle)]
                self.nodes[node] = (start, end, build(start, start + middle), build(start + middle, end))
            return node

        build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.low, self.high, self.least = np.array(low), np.array(high), np.array(least)

    def search(self, queries: np.ndarray, own_ids: np.ndarray, best: list[list[tuple[int, int]]], k: int) -> None:
        """Merge each query's best (score, -id) into its heap ``best``, leaving out its own id."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, (query, own, heap, bound) in enumerate(zip(queries, own_ids.tolist(), best, bounds, strict=True)):
            open_ = [(-bound[0], int(self.least[0]), 0)]
            while open_:
                top, least, node = heapq.heappop(open_)
                if len(heap) == k and (-top, -least) <= heap[0]:
                    break  # neither this part nor a later one has a better score, or an equal one with a smaller id
                start, end, left, right = self.nodes[node]
                if left is not None:
                    for child in (left, right):
                        heapq.heappush(open_, (-bound[child], int(self.least[child]), child))
                    continue
                scores, ids = self.vectors[start:end] @ query, self.ids[start:end]
                hopeful = np.flatnonzero(scores >= heap[0][0]) if len(heap) == k else np.arange(end - start)
                for score, vec_id in zip(scores[hopeful].tolist(), ids[hopeful].tolist(), strict=True):
                    if vec_id != own:
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))


def _whole(vectors: DataFrame) -> DataFrame:
    """vec_id and vector, as integers, of the rows that have both and only finite components."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select(F.col("vec_id").cast("long"), F.transform(parts, lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest scores of each row of ``vectors`` (vec_id, embedding) that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. All rows but the query's own
    are candidates. Rows whose id or vector is null, or whose vector holds a null, NaN or infinity, take no part;
    vectors are only compared with those of their length. Rows that repeat an id count as one, the least vector.
    """
    usable = written(_whole(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    spark, shards = vectors.sparkSession, max(1, -(-usable.count() // SHARD_ROWS))
    columns = usable.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    def plant(batch: pd.DataFrame) -> pd.DataFrame:
        # A shard's rows are bounded by its hash.
        return pd.DataFrame({"size": [int(batch["size"].iloc[0])], "ids": [batch["vec_id"].to_numpy().tobytes()],
                             "vectors": [np.stack(batch["vector"]).astype("<i4").tobytes()]})

    stored = written(columns.groupBy("size", "shard").applyInPandas(plant, "size int, ids binary, vectors binary"), "vector-shards")
    picked = columns.where(is_query).select("vec_id", "vector", "size")
    blocks = -(-picked.count() // QUERY_BLOCK)
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = picked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast({  # QUERY_BLOCK bounds its size
            size: (rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)) for size, rows in own.groupby("size")})

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best = {size: [[] for _ in ids] for size, (ids, _) in sent.value.items()}
            for batch in batches:
                for size, ids, data in batch.itertuples(index=False):
                    if size in best:
                        ids = np.frombuffer(ids, dtype=np.int64)
                        tree = KdTree(ids, np.frombuffer(data, dtype="<i4").reshape(len(ids), size).astype(float))
                        query_ids, queries = sent.value[size]
                        tree.search(queries, query_ids, best[size], k)
            rows = [(q, -i, int(s)) for size, heaps in best.items() for q, heap in zip(sent.value[size][0].tolist(), heaps, strict=True) for s, i in heap]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

        found = found.unionByName(stored.mapInPandas(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
