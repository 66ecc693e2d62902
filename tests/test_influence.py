"""Influence in the friendship graph compared with solving its equations as one linear system."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from conftest import data_dir
from helpers import staged
from reviewlake import jobs
from reviewlake.plans.graph import friend_edges, user_influence


def solved(ids, edges):
    """Exact influence of each id: one row of the matrix per user."""
    n, at = len(ids), {u: k for k, u in enumerate(ids)}
    passed = np.zeros((n, n))
    for src, dst in edges:
        passed[at[dst], at[src]] = 1
    listed = passed.sum(0)
    passed = np.where(listed > 0, passed / np.maximum(listed, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15)), strict=True))


def check(users):
    edges = friend_edges(users)
    found = {r["user_id"]: r["influence"] for r in user_influence(users, edges).collect()}
    exact = solved(sorted(found), [tuple(r) for r in edges.collect()])
    assert found.keys() == exact.keys()
    assert all(abs(found[u] / exact[u] - 1) < 1e-3 for u in exact)
    assert np.mean(list(found.values())) == pytest.approx(1)


def test_made_graph(spark):
    # Pairs that list only each other keep their weight longest; "hub" is listed by all; a few list nobody or themselves.
    chance = random.Random(1)
    lists = {"hub": "None", "a": "b", "b": "a, a", "self": "self", "alone": None, "odd": "nobody"}
    lists |= {f"u{k}": ", ".join(["hub", *(f"u{chance.randrange(60)}" for _ in range(chance.randrange(5)))]) for k in range(60)}
    check(staged(spark, users=[{"user_id": u, "name": u, "friends": f} for u, f in lists.items()]).users)


def test_dirty_users(spark):
    check(jobs.load_staged(spark, data_dir("odd")).users.dropDuplicates(["user_id"]))


def test_without_friendships(spark):
    users = staged(spark, users=[{"user_id": "a"}, {"user_id": "b", "friends": "None"}]).users
    assert [r["influence"] for r in user_influence(users, friend_edges(users)).collect()] == [1.0, 1.0]


SHUFFLED = """
import random, sys
from pyspark.sql import SparkSession
from reviewlake.operators.graph import influence
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", "file://" + sys.argv[1]).getOrCreate())
chance = random.Random(2)
edges = {(f"u{k}", f"u{chance.randrange(3000)}") for k in range(3000) for _ in range(8)} | {("a", "b"), ("b", "a")}
influence(spark.createDataFrame(sorted(edges), "src string, dst string")).collect()
spark.stop()
"""


def test_few_rounds_send_all_edges(scratch_dir):
    # A pair that lists only each other needs many more rounds than the others, who should send no friends' sums in those.
    repo = str(Path(__file__).parents[1])
    path = os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", SHUFFLED, scratch_dir], check=True, env=os.environ | {"PYTHONPATH": path})
    logs = [f for f in Path(scratch_dir).rglob("*") if f.is_file() and "checkpoints" not in f.parts]
    ends = [json.loads(line) for f in logs for line in f.read_text(errors="replace").splitlines() if "SparkListenerTaskEnd" in line]
    sent = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in ends)
    assert 0 < sent < 8e6
