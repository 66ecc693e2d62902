"""Exact nearest neighbours compared with all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import vector_search

ROWS = "vec_id long, embedding array<float>, size string"


def brute_force(rows, k=10):
    usable = {i: np.array([math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in usable:
        if q % 100 == 0:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("shard", [70, 16_384])
def test_all_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    chance = np.random.default_rng(2)
    rows = [(i, chance.normal(size=6).tolist(), "x") for i in range(900)]
    rows += [(i, [0.5, -0.5, 0.1, 0.0, 0.0, 0.9], "x") for i in range(900, 1300)]  # ties
    rows += [(2000, None, "x"), (2100, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (2200, [math.nan] * 6, "x"), (2300, [math.inf] * 6, "x"),
             (None, [1.0] * 6, "x"), (2400, [1.0, 2.0], "x"), (2401, [3.0, 2.0], "x"), (2500, [], "x")]
    got = vector_search.nearest(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in got.select("query_id", "rank", "vec_id", "score").collect()} == brute_force(rows)


def test_no_vectors(spark):
    assert vector_search.nearest(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
