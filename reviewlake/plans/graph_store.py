"""Graph tables of one run, each written once on first use and read back."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from reviewlake.plans import graph as g
from reviewlake.plans.warehouse import Staged
from reviewlake.sources.tables import TableStore

GRAPH_TABLES = (
    "user_vertices", "business_vertices", "review_vertices", "category_vertices",
    "friend_edges", "category_edges", "review_edges",
)


class Graph:
    def __init__(self, staged: Staged, store: TableStore):
        self.staged = staged
        self.store = store

    @cached_property
    def friend_edges(self) -> DataFrame:
        return self.store.write(lambda: g.friend_edges(self.staged.users), "friend_edges", sort_within=["src"])

    @cached_property
    def category_edges(self) -> DataFrame:
        return self.store.write(lambda: g.category_edges(self.staged.business), "category_edges")

    @cached_property
    def review_edges(self) -> DataFrame:
        return self.store.write(
            lambda: g.review_edges(self.staged.review, self.staged.users, self.staged.business),
            "review_edges", sort_within=["business_id"])

    def vertices(self) -> dict[str, DataFrame]:
        built = g.vertex_tables(self.staged.users, self.staged.business, self.review_edges, self.category_edges)
        return {name: self.store.write(df, name) for name, df in built.items()}

    def all_tables(self) -> dict[str, DataFrame]:
        out = self.vertices()
        out.update(friend_edges=self.friend_edges, category_edges=self.category_edges,
                   review_edges=self.review_edges)
        return {name: out[name] for name in GRAPH_TABLES}
