"""Business-review analytics on Spark DataFrames.

The library turns a delivery of mixed JSON records into staged tables, builds a
star schema (brand, location, date and user dimensions; review and tip facts;
two review summaries) and a friendship/review graph, and answers the serving
questions over them: most reviewed brands, busiest months, top reviewers and
tippers, friends' favourite places and more.

Layout:

* ``sources``    - reading and writing tables (Parquet, JSON lines, JDBC) and the dump parser
* ``functions``  - column expressions: date validation, list splitting, category matchers
* ``operators``  - reusable DataFrame operators: surrogate keys, nested lookups, top-k per group,
  connected components and breadth-first search
* ``plans``      - the warehouse, graph, ingest, validation and analytical jobs
* ``streaming``  - Structured Streaming forms of ingest and running aggregates
* ``jobs``       - one entry point per job, taking ``(spark, tables_dir)``
"""

__all__ = ["jobs"]
