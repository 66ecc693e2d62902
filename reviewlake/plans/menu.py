"""The preset questions of the user menu, answered together as one table to look answers up in."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from reviewlake.plans import analytics as q
from reviewlake.plans import graph as g
from reviewlake.plans.graph_store import Graph
from reviewlake.plans.warehouse import Star

#: Categories that the menu offers for the most reviewed businesses.
MENU_TERMS = ("restaurant", "salon", "automotive", "education", "health")
ANSWERS = "question string, argument string, position int, answer string, value double"


def menu_questions(star: Star, graph: Graph) -> Iterator[tuple[str, str, DataFrame, str, str | None]]:
    """(question, argument, its rows in order, column of the answer, column of the value)."""
    users, business = graph.staged.users, graph.staged.business
    for term in MENU_TERMS:
        yield "most_reviewed_businesses", term, q.most_reviewed_businesses(star, term), "name", "review_count"
    yield "busiest_months", "", q.busiest_months(star), "month", "cnt"
    yield "top_reviewers_summary", "", q.top_reviewers_summary(star), "name", "review_count"
    yield "top_reviewers_fact", "", q.top_reviewers_fact(star), "user_name", "review_count"
    yield "top_reviewers_graph", "", g.top_reviewers_graph(users, business, graph.review_edges), "name", "num_of_reviews"
    yield "best_businesses", "", q.best_businesses(star), "business_name", "stars"
    yield "top_tippers", "", q.top_tippers(star), "user_name", "count"
    yield ("friends_liking", "", g.friends_liking(users, business, graph.friend_edges, graph.review_edges, graph.category_edges),
           "business_name", None)
    yield "friendliest_users", "", g.friendliest_users(users, graph.friend_edges, by="name"), "name", "number_of_friends"


def menu_answers(star: Star, graph: Graph) -> DataFrame:
    """All answers. Each question has a few rows at most: its top ones, or a year's months."""
    answers = [
        (question, argument, position, None if row[answer] is None else str(row[answer]), float(row[value]) if value else None)
        for question, argument, rows, answer, value in menu_questions(star, graph)
        for position, row in enumerate(rows.collect(), 1)
    ]
    return star.store.spark.createDataFrame(answers, ANSWERS).coalesce(1)
