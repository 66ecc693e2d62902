"""One entry point per job and question, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the staged tables as ``<name>.parquet`` (business, users,
review, tips) and the raw delivery ``dump_lines.parquet`` (file, line_no, line).
Build jobs write a fresh run of their tables below the output root (see
``reviewlake.session``) and return what they wrote. Questions read the star
schema and graph of the input, which are built once for each state of the input
and then shared by all questions and sessions, as a warehouse is loaded once and
queried many times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.dates import day_parts
from reviewlake.functions.text import category_like, category_regex, name_contains
from reviewlake.plans import analytics as q
from reviewlake.plans import approx
from reviewlake.plans import graph as g
from reviewlake.plans import quality
from reviewlake.plans.competitors import nearest_competitors as closest_competitors
from reviewlake.plans.dump_profile import field_profile
from reviewlake.plans.graph_store import Graph
from reviewlake.plans.ingest import MERGE_KEYS, merge_delivery, stage_parsed, upsert_from_dump
from reviewlake.plans.menu import menu_answers
from reviewlake.plans.ratings import CUTOFF
from reviewlake.plans.ratings import predict_review_stars as predicted_stars
from reviewlake.plans.warehouse import STAR_TABLES, Staged, Star, activity_days, load_staged
from reviewlake.sources import dump
from reviewlake.sources.collections import read_collection, write_collection
from reviewlake.sources.tables import TableStore, input_fingerprint, read_table

INPUTS = ("business", "users", "review", "tips")


def shared_star(spark: SparkSession, tables_dir: str) -> Star:
    """The stored star schema of ``tables_dir`` as it is now, each table built on first use.

    Its run is named after the input's files. So every session finds the tables that an earlier one built,
    and changed input gets tables of its own.
    """
    run = input_fingerprint(spark, tables_dir, INPUTS)
    return Star(load_staged(spark, tables_dir), TableStore(spark, "warehouse", run))


def shared_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The stored graph tables of ``tables_dir`` as it is now, each built on first use."""
    run = input_fingerprint(spark, tables_dir, INPUTS)
    return Graph(load_staged(spark, tables_dir), TableStore(spark, "graph", run))


def _resumable(spark: SparkSession, job: str, run_id: str | None, tables_dir: str, *inputs: str) -> TableStore:
    """The run's tables, tied to the input that it was started on."""
    return TableStore(spark, job, run_id).bind(input_fingerprint(spark, tables_dir, inputs))


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame], label: str = "table") -> DataFrame:
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, f"{label} string, rows bigint")


# ---------------------------------------------------------------- warehouse builds

def _fresh_star(spark: SparkSession, tables_dir: str, job: str) -> Star:
    return Star(load_staged(spark, tables_dir), TableStore(spark, job))


def build_dim_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_dim_business").dim_business


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_dim_location").dim_location


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_dim_date").dim_date


def build_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_dim_user").dim_user


def build_review_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_review_fact").review_fact


def build_tips_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_tips_fact").tips_fact


def build_brand_location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_brand_location_summary").business_location_review_fact


def build_brand_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_star(spark, tables_dir, "build_brand_user_summary").business_review_fact


def _check(staged: Staged, star: Star) -> DataFrame:
    tables = {"business": staged.business, "users": staged.users, "tips": staged.tips, "review": staged.review,
              "dim_business": star.dim_business, "dim_location": star.dim_location,
              "review_fact": star.review_fact, "tips_fact": star.tips_fact}
    return quality.constraint_violations(tables)


def build_star_tables(spark: SparkSession, staged: Staged, store: TableStore) -> dict[str, DataFrame]:
    """Write all eight star tables of one run and the constraint report that must precede any load."""
    star = Star(staged, store)
    tables = {name: star.table(name) for name in STAR_TABLES}
    store.write(_check(staged, star), "constraint_violations")
    return tables


def build_warehouse(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Staged tables -> eight star tables with one consistent set of ids; rows per table."""
    store = _resumable(spark, "build_warehouse", run_id, tables_dir, *INPUTS)
    return _row_counts(spark, build_star_tables(spark, load_staged(spark, tables_dir), store))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = shared_star(spark, tables_dir)
    return _check(star.staged, star)


#: Tables that are loaded into a relational database.
LOAD_TARGETS = ("business", "users", "tips", "review", "dim_business", "dim_location", "dim_date", "review_fact", "tips_fact")


def screen_relational_load(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Write each table to load with its rows divided into folders ``accepted=true`` and ``accepted=false``.

    Rejected rows name every declared limit that they break in ``broken_rules``. No value is changed. Returns the
    number of accepted and rejected rows per table.
    """
    star = shared_star(spark, tables_dir)
    store = _resumable(spark, "screen_relational_load", run_id, tables_dir, *INPUTS)
    counts = []
    for table in LOAD_TARGETS:
        rows = quality.screened(getattr(star.staged, table) if table in INPUTS else star.table(table), table)
        store.write(rows, table, partition_by="accepted")
        stored = spark.read.schema(rows.schema).parquet(store.path(table))
        counts.append(stored.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).select(F.lit(table), "*"))
    return reduce(DataFrame.union, counts).toDF("table", "accepted", "rejected")


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and repeated keys per table, and how many of these stand on rows that contradict each other.

    The stored table ``keys`` of the run names every repeated key.
    """
    star, parsed = shared_star(spark, tables_dir), _parsed_dump(spark, tables_dir)
    tables = {"dim_business": (star.dim_business, "business_id"), "dim_location": (star.dim_location, "location_id"),
              "dim_date": (star.dim_date, "date_id")}
    for kind, key in MERGE_KEYS.items():
        tables[kind] = getattr(star.staged, kind), key
        tables["dump_reviews" if kind == "review" else f"dump_{kind}"] = dump.extract(parsed, kind), key
    report = TableStore(spark, "check_primary_keys").write(quality.key_report(tables), "keys")
    totals = report.groupBy("table").agg(
        F.sum("rows").alias("rows"), F.sum("keys").alias("keys"), F.count_if("repeated").alias("repeated_keys"),
        F.count_if(F.col("repeated") & F.col("conflict")).alias("conflicting_keys"))
    return spark.createDataFrame([(t,) for t in tables], "table string").join(totals, "table", "left").na.fill(0)


# ---------------------------------------------------------------- graph builds

def _fresh_graph(spark: SparkSession, tables_dir: str, job: str, run_id: str | None = None) -> Graph:
    return Graph(load_staged(spark, tables_dir), TableStore(spark, job, run_id))


def build_friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_graph(spark, tables_dir, "build_friend_edges").friend_edges


def build_category_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_graph(spark, tables_dir, "build_category_edges").category_edges


def build_review_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fresh_graph(spark, tables_dir, "build_review_edges").review_edges


def build_graph(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Vertex and edge tables of the graph; rows per table."""
    return _row_counts(spark, _fresh_graph(spark, tables_dir, "build_graph", run_id).all_tables())


# ---------------------------------------------------------------- ingest

def _dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def _parsed_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_lines(_dump_lines(spark, tables_dir))


def extract_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.extract(_parsed_dump(spark, tables_dir), "business")


def extract_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.extract(_parsed_dump(spark, tables_dir), "users")


def extract_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.extract(_parsed_dump(spark, tables_dir), "tips")


def extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.extract(_parsed_dump(spark, tables_dir), "review")


def broken_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.broken_lines(_parsed_dump(spark, tables_dir))


def unmatched_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.unmatched_records(_parsed_dump(spark, tables_dir))


def stage_dump(lines: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Write the four staged tables and the quarantined lines; a restart of the same run
    skips what is already written."""
    return stage_parsed(lines, store.write)


def ingest_dump(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    store = _resumable(spark, "ingest_dump", run_id, tables_dir, "dump_lines")
    return _row_counts(spark, stage_dump(_dump_lines(spark, tables_dir), store))


def ingest_files(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Ingest delivered JSON-lines files (a folder or glob) straight from storage; rows per output."""
    store = TableStore(spark, "ingest_files", run_id)
    return _row_counts(spark, stage_dump(dump.read_json_lines(spark, path), store))


def full_refresh(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Ingest the dump, then rebuild the warehouse and the graph from the freshly staged tables.

    Every step writes into the same run folder; restarting with the run's id redoes
    only the steps that had not finished, so the tables come out identical.
    """
    store = _resumable(spark, "full_refresh", run_id, tables_dir, "dump_lines")
    staged_tables = stage_dump(_dump_lines(spark, tables_dir), store)
    staged = Staged(*(staged_tables[name] for name in ("business", "users", "review", "tips")))
    written = dict(staged_tables)
    written.update(build_star_tables(spark, staged, store))
    written.update(Graph(staged, store).all_tables())
    return _row_counts(spark, written)


def profile_dump_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_profile(_parsed_dump(spark, tables_dir))


def incremental_refresh(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Merge the dump into the staged tables, then rebuild the warehouse and the graph from them; rows per table.

    All tables of a run lie in one folder. A run started again with its id keeps those that were finished.
    """
    store = _resumable(spark, "incremental_refresh", run_id, tables_dir, *INPUTS, "dump_lines")
    merged = merge_delivery({name: read_table(spark, tables_dir, name) for name in INPUTS},
                            _dump_lines(spark, tables_dir), store.write)
    staged = Staged(*(merged[name] for name in INPUTS))
    return _row_counts(spark, merged | build_star_tables(spark, staged, store) | Graph(staged, store).all_tables())


def merge_dump_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = upsert_from_dump(read_table(spark, tables_dir, "review"), _parsed_dump(spark, tables_dir),
                              "review", "review_id")
    return TableStore(spark, "merge_dump_reviews").write(merged, "review")


def merge_dump_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = upsert_from_dump(read_table(spark, tables_dir, "users"), _parsed_dump(spark, tables_dir),
                              "users", "user_id")
    return TableStore(spark, "merge_dump_users").write(merged, "users")


# ---------------------------------------------------------------- filters over staged tables

def outlets_category_like(spark: SparkSession, tables_dir: str, term: str = "restaurant") -> DataFrame:
    business = read_table(spark, tables_dir, "business")
    return business.where(category_like(F.col("categories"), term)).select("business_id", "name", "categories")


def outlets_category_regex(spark: SparkSession, tables_dir: str, pattern: str = "Restaurant") -> DataFrame:
    business = read_table(spark, tables_dir, "business")
    return business.where(category_regex(F.col("categories"), pattern)).select("business_id", "name", "categories")


def outlets_with_category_term(spark: SparkSession, tables_dir: str, term: str = "brewer") -> DataFrame:
    edges = shared_graph(spark, tables_dir).category_edges
    return edges.where(name_contains(F.col("category"), term))


def reviews_in_star_band(spark: SparkSession, tables_dir: str, low: float = 3.5, high: float = 5.0) -> DataFrame:
    review = read_table(spark, tables_dir, "review")
    return review.where((F.col("stars") > low) & (F.col("stars") <= high)).select(
        "review_id", "user_id", "business_id", "stars", "date")


def activity_days_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    review_days, tip_days = activity_days(read_table(spark, tables_dir, "review"), read_table(spark, tables_dir, "tips"))

    def parts(days: DataFrame, source: str) -> DataFrame:
        day, month, year = day_parts(F.col("day"))
        return days.select(F.lit(source).alias("source"), year.alias("year"), month.alias("month"), day.alias("day"))

    return parts(review_days, "review").unionByName(parts(tip_days, "tips"))


def repeated_review_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_review_deliveries(read_table(spark, tables_dir, "review"))


def copied_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.copied_review_texts(read_table(spark, tables_dir, "review"))


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reviewer_retention(read_table(spark, tables_dir, "review"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_staged(spark, tables_dir)
    return quality.orphan_references(s.users, s.business, s.review, s.tips)


def approx_hot_outlets(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.approx_hot_outlets(read_table(spark, tables_dir, "review"), share)


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_review_length_quantiles(read_table(spark, tables_dir, "review"))


def predict_review_stars(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return predicted_stars(read_table(spark, tables_dir, "review"), cutoff)


# ---------------------------------------------------------------- questions over the star schema

def most_reviewed_businesses(spark: SparkSession, tables_dir: str, term: str = "restaurant", k: int = 10) -> DataFrame:
    return q.most_reviewed_businesses(shared_star(spark, tables_dir), term, k)


def busiest_months(spark: SparkSession, tables_dir: str, state: str = "PA") -> DataFrame:
    return q.busiest_months(shared_star(spark, tables_dir), state)


def busiest_months_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.busiest_months_by_state(shared_star(spark, tables_dir))


def top_reviewers_summary(spark: SparkSession, tables_dir: str, business_name: str = "Bean & Barrel",
                          k: int = 10) -> DataFrame:
    return q.top_reviewers_summary(shared_star(spark, tables_dir), business_name, k)


def best_businesses(spark: SparkSession, tables_dir: str, category: str = "Restaurant", city: str = "Merriton",
                    k: int = 5) -> DataFrame:
    return q.best_businesses(shared_star(spark, tables_dir), category, city, k)


def best_businesses_per_city(spark: SparkSession, tables_dir: str, category: str = "Restaurant",
                             k: int = 5) -> DataFrame:
    return q.best_businesses_per_city(shared_star(spark, tables_dir), category, k)


def top_tippers(spark: SparkSession, tables_dir: str, category: str = "Restaurant", k: int = 10) -> DataFrame:
    return q.top_tippers(shared_star(spark, tables_dir), category, k)


def busiest_months_nested(spark: SparkSession, tables_dir: str, state: str = "PA") -> DataFrame:
    return q.busiest_months_nested(shared_star(spark, tables_dir), state)


def top_reviewers_fact(spark: SparkSession, tables_dir: str, business_name: str = "Bean & Barrel",
                       k: int = 10) -> DataFrame:
    return q.top_reviewers_fact(shared_star(spark, tables_dir), business_name, k)


def top_reviewers_per_brand(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return q.top_reviewers_per_brand(shared_star(spark, tables_dir), k)


def sample_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return q.sample_businesses(shared_star(spark, tables_dir), k)


def sample_reviews_with_location(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return q.sample_reviews_with_location(shared_star(spark, tables_dir), k)


def nested_review_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.nested_review_facts(shared_star(spark, tables_dir))


def facts_located_in_state(spark: SparkSession, tables_dir: str, state: str = "PA") -> DataFrame:
    return q.facts_located_in_state(shared_star(spark, tables_dir), state)


def review_location_unwind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.review_location_unwind(shared_star(spark, tables_dir))


def monthly_counts_array_key(spark: SparkSession, tables_dir: str, state: str = "PA") -> DataFrame:
    return q.monthly_counts_array_key(shared_star(spark, tables_dir), state)


def top_rated_in_band(spark: SparkSession, tables_dir: str, category: str = "Restaurant", city: str = "Merriton",
                      low: float = 4.5, high: float = 5.0, k: int = 5) -> DataFrame:
    return q.top_rated_in_band(shared_star(spark, tables_dir), category, city, low, high, k)


def brands_mean_above(spark: SparkSession, tables_dir: str, threshold: float = 4.5) -> DataFrame:
    return q.brands_mean_above(shared_star(spark, tables_dir), threshold)


def tips_of_category_brands(spark: SparkSession, tables_dir: str, pattern: str = "Restaurant") -> DataFrame:
    return q.tips_of_category_brands(shared_star(spark, tables_dir), pattern)


def city_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.city_month_activity(shared_star(spark, tables_dir))


def summary_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.summary_consistency(shared_star(spark, tables_dir))


def approx_distinct_reviewers_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers_per_brand(shared_star(spark, tables_dir).review_fact)


def approx_median_stars_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_median_stars_per_location(shared_star(spark, tables_dir).review_fact)


def top_reviewers_agreement(spark: SparkSession, tables_dir: str, business_name: str = "Bean & Barrel") -> DataFrame:
    star = shared_star(spark, tables_dir)
    graph = shared_graph(spark, tables_dir)
    return quality.top_reviewers_agreement(star, star.staged.business, graph.review_edges, business_name)


def brand_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.brand_rating_trend(shared_star(spark, tables_dir))


def elite_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_staged(spark, tables_dir)
    return quality.elite_user_activity(s.users, s.review)


def listed_vs_computed_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_staged(spark, tables_dir)
    return quality.listed_vs_computed_rating(s.business, s.review)


# ---------------------------------------------------------------- questions over the graph

def friendliest_users(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.friendliest_users(graph.staged.users, graph.friend_edges, k, by="name")


def friendliest_users_by_id(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.friendliest_users(graph.staged.users, graph.friend_edges, k, by="user_id")


def friends_liking(spark: SparkSession, tables_dir: str, user_name: str = "Stephanie", term: str = "Breweries",
                   k: int = 15) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.friends_liking(graph.staged.users, graph.staged.business, graph.friend_edges, graph.review_edges,
                            graph.category_edges, user_name, term, k)


def friends_liking_all_users(spark: SparkSession, tables_dir: str, term: str = "Breweries") -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.friends_liking_all_users(graph.friend_edges, graph.review_edges, graph.category_edges, term)


def top_reviewers_graph(spark: SparkSession, tables_dir: str, business_name: str = "Bean & Barrel",
                        k: int = 10) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.top_reviewers_graph(graph.staged.users, graph.staged.business, graph.review_edges, business_name, k)


def undirected_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.undirected_friend_pairs(shared_graph(spark, tables_dir).friend_edges)


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.mutual_friend_counts(shared_graph(spark, tables_dir).friend_edges)


def friend_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return g.friend_suggestions(shared_graph(spark, tables_dir).friend_edges, k)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.friend_components(graph.staged.users, graph.friend_edges)


def friend_hop_distance(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Hops from ``source``; by default from the smallest user id, so every run starts from one known user."""
    graph = shared_graph(spark, tables_dir)
    if source is None:
        source = graph.staged.users.agg(F.min("user_id")).first()[0]
    return g.friend_hop_distance(graph.friend_edges, source)


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.user_influence(graph.staged.users, graph.friend_edges)


def nearest_competitors(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return closest_competitors(graph.staged.business, graph.category_edges, k)


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    return g.category_report(graph.staged.business, graph.category_edges, graph.review_edges)


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = shared_graph(spark, tables_dir)
    s = graph.staged
    return quality.user_activity_profile(s.users, s.review, s.tips, graph.friend_edges)


def answer_menu_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to all questions of the user menu, stored for each state of the input and then only looked up."""
    star, graph = shared_star(spark, tables_dir), shared_graph(spark, tables_dir)
    return TableStore(spark, "menu_answers", star.store.run_id).write(lambda: menu_answers(star, graph), "answers")


# ---------------------------------------------------------------- document collections and SQL

COLLECTIONS = {
    "business": "dim_business", "location": "dim_location", "dates": "dim_date",
    "user": "dim_user", "review_fact": "review_fact", "tips_fact": "tips_fact",
}


def export_star_collections(star: Star, store: TableStore) -> dict[str, str]:
    """Write the six star tables as JSON-lines folders; returns collection -> folder."""
    folders = {}
    for collection, table in COLLECTIONS.items():
        folder = store.path(f"collections/{collection}")
        if not store.is_written(f"collections/{collection}"):
            write_collection(star.table(table), folder)
        folders[collection] = folder
    return folders


def _shared_export(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    star = shared_star(spark, tables_dir)
    return export_star_collections(star, TableStore(spark, "collections", star.store.run_id))


def export_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the star tables as document collections; documents per collection, read back."""
    star = shared_star(spark, tables_dir)
    folders = export_star_collections(star, TableStore(spark, "export_collections"))
    back = {name: read_collection(spark, folders[name], star.table(COLLECTIONS[name]).schema) for name in folders}
    return _row_counts(spark, back, label="collection").withColumnRenamed("rows", "documents")


def read_exported_facts(spark: SparkSession, tables_dir: str, brand_ids: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """review_fact documents of the given brands, read back as typed rows."""
    star = shared_star(spark, tables_dir)
    folder = _shared_export(spark, tables_dir)["review_fact"]
    facts = read_collection(spark, folder, star.review_fact.schema)
    return facts.where(F.col("business_id").isin(list(brand_ids)))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the staged and star tables as temporary views named after them."""
    star = shared_star(spark, tables_dir)
    named = {"business": star.staged.business, "users": star.staged.users,
             "review": star.staged.review, "tips": star.staged.tips}
    named.update({name: star.table(name) for name in STAR_TABLES})
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return list(named)


BRAND_REVIEWS_SQL = """
SELECT d.name, l.state, count(*) AS reviews, avg(f.stars) AS mean_stars
FROM review_fact f
JOIN dim_business d ON f.business_id = d.business_id
JOIN dim_location l ON f.location_id = l.location_id
WHERE d.name = :name
GROUP BY d.name, l.state
"""


def sql_over_tables(spark: SparkSession, tables_dir: str, sql: str = BRAND_REVIEWS_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run caller SQL with bound (never spliced) parameters over the registered tables."""
    register_views(spark, tables_dir)
    return spark.sql(sql, args=args if args is not None else {"name": "Bean & Barrel"})


