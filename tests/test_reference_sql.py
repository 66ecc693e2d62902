"""Every job and question against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir
from helpers import as_multiset, job, rows
from reviewlake.plans.reference_sql import REFERENCE_SQL

TABLES = ["business", "users", "review", "tips", "dump_lines"]
ORDERED = {"most_reviewed_businesses", "busiest_months", "top_reviewers_summary", "best_businesses", "top_tippers",
           "busiest_months_nested", "top_reviewers_fact", "sample_businesses", "sample_reviews_with_location",
           "top_rated_in_band", "friendliest_users", "friendliest_users_by_id", "friends_liking",
           "top_reviewers_graph"}


def reference(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    from helpers import norm
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    got = rows(job(name)(spark, folder))
    want = reference(folder, REFERENCE_SQL[name])
    assert as_multiset(got) == as_multiset(want)
    if name in ORDERED:
        assert got == want
