"""Shared test helpers: run a job by name, compare row multisets, build small stars."""

from __future__ import annotations

import math

from reviewlake import jobs
from reviewlake.plans.warehouse import Staged, Star
from reviewlake.schemas import BUSINESS, REVIEW, TIPS, USERS
from reviewlake.sources.tables import TableStore
from reviewlake.streaming import jobs as stream_jobs


def job(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_multiset(values: list[tuple]) -> list[tuple]:
    return sorted(values, key=sort_key)


def business_rows(*outlets: dict):
    """Outlet rows with every staged column; missing fields are null."""
    return [tuple(o.get(f.name) for f in BUSINESS.fields) for o in outlets]


def staged(spark, business=(), users=(), review=(), tips=()) -> Staged:
    def frame(items, schema):
        return spark.createDataFrame([tuple(i.get(f.name) for f in schema.fields) for i in items], schema)
    return Staged(frame(business, BUSINESS), frame(users, USERS), frame(review, REVIEW), frame(tips, TIPS))


def star(spark, **tables) -> Star:
    return Star(staged(spark, **tables), TableStore(spark, "test_star"))


def rows_sent(df) -> list[int]:
    """Rows that each shuffle of the plan writes, after running it."""
    df.collect()
    sent, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if name == "ShuffleExchangeExec":
                sent.append(node.metrics().apply("shuffleRecordsWritten").value())
            children = node.children()
            nodes += [children.apply(n) for n in range(children.size())]
    assert sent, "no shuffle was found"
    return sent


def most_rows_sent(df) -> int:
    return max(rows_sent(df))
