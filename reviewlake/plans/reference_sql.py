"""Reference SQL (DuckDB dialect) stating what each job and question returns.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the rows with the
Spark results. ``STAR`` rebuilds the star schema and graph edges in plain SQL
from the staged tables named by its placeholders.
"""

from __future__ import annotations

from string import Template

from reviewlake.schemas import MAX_LENGTHS, NOT_NULL

_STAR = Template(r"""
review_d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
  FROM $review),
tips_d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
  FROM $tips),
dim_business AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS business_id, name, categories
  FROM (SELECT name, max(categories) AS categories FROM $business GROUP BY name)),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY state, city, postal_code) AS BIGINT) AS location_id,
         city, state, postal_code
  FROM (SELECT DISTINCT state, city, postal_code FROM $business
        WHERE state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL)),
dim_date_d AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id, d,
         CAST(day(d) AS SMALLINT) AS day, CAST(month(d) AS SMALLINT) AS month, CAST(year(d) AS SMALLINT) AS year
  FROM (SELECT d FROM review_d WHERE d IS NOT NULL UNION SELECT d FROM tips_d WHERE d IS NOT NULL)),
dim_date AS (SELECT date_id, day, month, year FROM dim_date_d),
dim_user AS (SELECT user_id, name FROM $users),
outlet AS (
  SELECT b.business_id AS outlet_id, db.business_id, l.location_id
  FROM $business b JOIN dim_business db ON b.name = db.name
  LEFT JOIN dim_location l ON b.state = l.state AND b.city = l.city AND b.postal_code = l.postal_code),
review_fact AS (
  SELECT r.user_id, o.business_id, o.location_id, dd.date_id, r.stars
  FROM review_d r JOIN outlet o ON r.business_id = o.outlet_id LEFT JOIN dim_date_d dd ON r.d = dd.d),
tips_fact AS (
  SELECT t.user_id, o.business_id, o.location_id, dd.date_id, t.text, t.compliment_count
  FROM tips_d t JOIN outlet o ON t.business_id = o.outlet_id LEFT JOIN dim_date_d dd ON t.d = dd.d),
business_location_review_fact AS (
  SELECT business_id, location_id, count(*) AS review_count, avg(stars) AS stars
  FROM review_fact GROUP BY business_id, location_id),
business_review_fact AS (
  SELECT business_id, user_id, count(*) AS review_count, avg(stars) AS stars
  FROM review_fact GROUP BY business_id, user_id),
friend_tokens AS (
  SELECT user_id AS src, unnest(string_split(friends, ',')) AS tok FROM $users WHERE friends IS NOT NULL),
friend_edges AS (
  SELECT DISTINCT src, regexp_replace(tok, '^\s+|\s+$$', '', 'g') AS dst FROM friend_tokens
  WHERE regexp_replace(tok, '^\s+|\s+$$', '', 'g') IN (SELECT user_id FROM $users)),
category_tokens AS (
  SELECT business_id, unnest(string_split(categories, ',')) AS tok FROM $business WHERE categories IS NOT NULL),
category_edges AS (
  SELECT DISTINCT business_id, regexp_replace(tok, '^\s+|\s+$$', '', 'g') AS category FROM category_tokens
  WHERE regexp_replace(tok, '^\s+|\s+$$', '', 'g') <> ''),
review_edges AS (
  SELECT user_id, review_id, business_id, stars FROM (
    SELECT user_id, review_id, business_id, stars, row_number() OVER (PARTITION BY review_id) AS rn FROM $review
    WHERE user_id IN (SELECT user_id FROM $users) AND business_id IN (SELECT business_id FROM $business))
  WHERE rn = 1),
both_ways AS (
  SELECT src AS a, dst AS b FROM friend_edges UNION SELECT dst AS a, src AS b FROM friend_edges)
""")

_DUMP = r"""
dump_obj AS (
  SELECT file, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM dump_lines),
dump_json AS (SELECT file, line_no, line, CASE WHEN ok THEN line END AS j FROM dump_obj),
dump_rec AS (
  SELECT file, line_no, line,
    j->>'business_id' AS business_id, j->>'name' AS name, j->>'address' AS address,
    j->>'city' AS city, j->>'state' AS state, j->>'postal_code' AS postal_code,
    TRY_CAST(j->>'latitude' AS DOUBLE) AS latitude, TRY_CAST(j->>'longitude' AS DOUBLE) AS longitude,
    TRY_CAST(j->>'stars' AS DOUBLE) AS stars, TRY_CAST(j->>'review_count' AS BIGINT) AS review_count,
    j->>'categories' AS categories, j->>'user_id' AS user_id, j->>'member_since' AS member_since,
    j->>'friends' AS friends, TRY_CAST(j->>'useful' AS BIGINT) AS useful,
    TRY_CAST(j->>'funny' AS BIGINT) AS funny, TRY_CAST(j->>'cool' AS BIGINT) AS cool,
    TRY_CAST(j->>'fans' AS BIGINT) AS fans, j->>'elite' AS elite,
    TRY_CAST(j->>'average_stars' AS DOUBLE) AS average_stars,
    TRY_CAST(j->>'compliment_count' AS BIGINT) AS compliment_count,
    j->>'text' AS text, j->>'date' AS date, j->>'review_id' AS review_id
  FROM dump_json WHERE j IS NOT NULL),
dump_business AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, categories
  FROM dump_rec WHERE business_id IS NOT NULL AND name IS NOT NULL AND user_id IS NULL),
dump_users AS (
  SELECT user_id, name, review_count, member_since, friends, useful, funny, cool, fans, elite, average_stars
  FROM dump_rec WHERE user_id IS NOT NULL AND business_id IS NULL),
dump_tips AS (
  SELECT business_id, user_id, compliment_count, text, date
  FROM dump_rec WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND review_id IS NULL),
dump_review_ranked AS (
  SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, file, line_no
  FROM dump_rec WHERE review_id IS NOT NULL),
dump_review AS (
  SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool FROM dump_review_ranked),
dump_broken AS (SELECT file, line_no, line FROM dump_obj WHERE NOT ok),
dump_unmatched AS (
  SELECT file, line_no, line FROM dump_rec
  WHERE NOT ((business_id IS NOT NULL AND name IS NOT NULL AND user_id IS NULL)
          OR (user_id IS NOT NULL AND business_id IS NULL)
          OR (user_id IS NOT NULL AND business_id IS NOT NULL AND review_id IS NULL)
          OR review_id IS NOT NULL))
"""

STAGED = dict(business="business", users="users", review="review", tips="tips")
DUMP_STAGED = dict(business="dump_business", users="dump_users", review="dump_review", tips="dump_tips")


def with_star(select: str, tables: dict | None = None) -> str:
    return "WITH " + _STAR.substitute(tables or STAGED) + select


def with_star_recursive(select: str) -> str:
    """Like ``with_star``, for a statement whose own CTEs are recursive."""
    return "WITH RECURSIVE " + _STAR.substitute(STAGED) + select


def with_dump(select: str) -> str:
    return "WITH " + _DUMP + "," + select


def _counts(tables: list[str], label: str = "table", value: str = "rows") -> str:
    return "\nUNION ALL ".join(f"SELECT '{t}' AS \"{label}\", count(*) AS {value} FROM {t}" for t in tables)


_STAR_NAMES = ["dim_business", "dim_location", "dim_date", "dim_user", "review_fact", "tips_fact",
               "business_location_review_fact", "business_review_fact"]


def _graph_counts() -> str:
    return ("SELECT 'user_vertices' AS \"table\", count(*) AS rows FROM $users\n"
            "UNION ALL SELECT 'business_vertices', count(*) FROM $business\n"
            "UNION ALL SELECT 'review_vertices', count(*) FROM review_edges\n"
            "UNION ALL SELECT 'category_vertices', count(DISTINCT category) FROM category_edges\n"
            "UNION ALL SELECT 'friend_edges', count(*) FROM friend_edges\n"
            "UNION ALL SELECT 'category_edges', count(*) FROM category_edges\n"
            "UNION ALL SELECT 'review_edges', count(*) FROM review_edges")


def _constraint_checks() -> str:
    parts = []
    for table in sorted(MAX_LENGTHS.keys() | NOT_NULL.keys()):
        for column in NOT_NULL.get(table, []):
            parts.append(f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {column} IS NULL) AS violations FROM {table}")
        for column, limit in MAX_LENGTHS.get(table, {}).items():
            parts.append(f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", 'max_length' AS rule, "
                         f"count(*) FILTER (WHERE length({column}) > {limit}) AS violations FROM {table}")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE violations > 0"


def _merge(kind_cte: str, staged: str, key: str, columns: str) -> str:
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY p DESC, file DESC, line_no DESC) AS rn FROM (
    SELECT {columns}, 1 AS p, file, line_no FROM {kind_cte}
    UNION ALL SELECT {columns}, 0 AS p, NULL AS file, NULL AS line_no FROM {staged}))
WHERE rn = 1"""


_REVIEW_COLS = "review_id, user_id, business_id, stars, date, text, useful, funny, cool"
_USER_COLS = "user_id, name, review_count, member_since, friends, useful, funny, cool, fans, elite, average_stars"

_NESTED = """,
nested AS (
  SELECT f.user_id, f.business_id, f.location_id, f.date_id, f.stars,
         COALESCE((SELECT list(struct_pack(location_id := l.location_id, city := l.city, state := l.state,
                                           postal_code := l.postal_code) ORDER BY l.location_id)
                   FROM dim_location l WHERE l.location_id IS NOT DISTINCT FROM f.location_id), []) AS location
  FROM review_fact f)
"""

REFERENCE_SQL: dict[str, str] = {
    # --- star schema builds
    **{f"build_{name}": with_star(f"SELECT * FROM {table}") for name, table in [
        ("dim_business", "dim_business"), ("dim_location", "dim_location"), ("dim_date", "dim_date"),
        ("dim_user", "dim_user"), ("review_fact", "review_fact"), ("tips_fact", "tips_fact"),
        ("brand_location_summary", "business_location_review_fact"),
        ("brand_user_summary", "business_review_fact")]},
    "build_warehouse": with_star(_counts(_STAR_NAMES)),
    "check_constraints": with_star(_constraint_checks()),
    # --- graph builds
    "build_friend_edges": with_star("SELECT src, dst FROM friend_edges"),
    "build_category_edges": with_star("SELECT business_id, category FROM category_edges"),
    "build_review_edges": with_star("SELECT * FROM review_edges"),
    "build_graph": with_star(Template(_graph_counts()).substitute(STAGED)),
    # --- ingest
    "extract_business": with_dump("SELECT * FROM dump_business"),
    "extract_users": with_dump("SELECT * FROM dump_users"),
    "extract_tips": with_dump("SELECT * FROM dump_tips"),
    "extract_reviews": with_dump("SELECT * FROM dump_review"),
    "broken_dump_lines": with_dump("SELECT * FROM dump_broken"),
    "unmatched_dump_records": with_dump("SELECT * FROM dump_unmatched"),
    "ingest_dump": with_dump(
        "SELECT 'business' AS \"table\", count(*) AS rows FROM dump_business "
        "UNION ALL SELECT 'users', count(*) FROM dump_users UNION ALL SELECT 'tips', count(*) FROM dump_tips "
        "UNION ALL SELECT 'review', count(*) FROM dump_review "
        "UNION ALL SELECT 'broken_lines', count(*) FROM dump_broken"),
    "merge_dump_reviews": with_dump(_merge("dump_review_ranked", "review", "review_id", _REVIEW_COLS)),
    "merge_dump_users": with_dump(_merge(
        f"(SELECT {_USER_COLS}, file, line_no FROM dump_rec WHERE user_id IS NOT NULL AND business_id IS NULL)",
        "users", "user_id", _USER_COLS)),
    "full_refresh": with_dump(_STAR.substitute(DUMP_STAGED) + (
        "SELECT 'business' AS \"table\", count(*) AS rows FROM dump_business "
        "UNION ALL SELECT 'users', count(*) FROM dump_users UNION ALL SELECT 'tips', count(*) FROM dump_tips "
        "UNION ALL SELECT 'review', count(*) FROM dump_review "
        "UNION ALL SELECT 'broken_lines', count(*) FROM dump_broken UNION ALL "
        + _counts(_STAR_NAMES) + "\nUNION ALL " + Template(_graph_counts()).substitute(DUMP_STAGED))),
    # --- filters over staged tables
    "outlets_category_like": "SELECT business_id, name, categories FROM business "
                             "WHERE lower(categories) LIKE '%restaurant%'",
    "outlets_category_regex": "SELECT business_id, name, categories FROM business "
                              "WHERE regexp_matches(categories, 'Restaurant')",
    "outlets_with_category_term": with_star("SELECT business_id, category FROM category_edges "
                                            "WHERE contains(lower(category), 'brewer')"),
    "reviews_in_star_band": "SELECT review_id, user_id, business_id, stars, date FROM review "
                            "WHERE stars > 3.5 AND stars <= 5",
    "activity_days_by_source": with_star(
        "SELECT 'review' AS source, CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month, "
        "CAST(day(d) AS SMALLINT) AS day FROM (SELECT DISTINCT d FROM review_d WHERE d IS NOT NULL) "
        "UNION ALL SELECT 'tips', CAST(year(d) AS SMALLINT), CAST(month(d) AS SMALLINT), CAST(day(d) AS SMALLINT) "
        "FROM (SELECT DISTINCT d FROM tips_d WHERE d IS NOT NULL)"),
    "repeated_review_deliveries": "SELECT review_id, count(*) AS copies FROM review GROUP BY review_id "
                                  "HAVING count(*) >= 2",
    "orphan_references": """
SELECT * FROM (
  SELECT 'review' AS "table", 'user_id' AS "column", CASE WHEN user_id IS NULL THEN 'null' ELSE 'unknown' END AS problem,
         count(*) AS rows FROM review WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'review', 'business_id', CASE WHEN business_id IS NULL THEN 'null' ELSE 'unknown' END, count(*)
         FROM review WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business) GROUP BY 3
  UNION ALL SELECT 'tips', 'user_id', CASE WHEN user_id IS NULL THEN 'null' ELSE 'unknown' END, count(*)
         FROM tips WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
  UNION ALL SELECT 'tips', 'business_id', CASE WHEN business_id IS NULL THEN 'null' ELSE 'unknown' END, count(*)
         FROM tips WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business) GROUP BY 3)
""",
    # --- questions over the star schema
    "most_reviewed_businesses": with_star("""
SELECT d.name, l.city, l.state, s.review_count, s.stars
FROM business_location_review_fact s
JOIN dim_business d ON s.business_id = d.business_id
JOIN dim_location l ON s.location_id = l.location_id
WHERE lower(d.categories) LIKE '%restaurant%' AND s.stars >= 4
ORDER BY s.review_count DESC, s.stars DESC, s.business_id, s.location_id
LIMIT 10"""),
    "busiest_months": with_star("""
SELECT count(*) AS cnt, dd.month
FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
JOIN dim_location l ON f.location_id = l.location_id JOIN dim_date dd ON f.date_id = dd.date_id
WHERE lower(l.state) = 'pa'
GROUP BY dd.month ORDER BY cnt DESC, dd.month"""),
    "busiest_months_by_state": with_star("""
SELECT lower(l.state) AS state, dd.month, count(*) AS cnt
FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
JOIN dim_location l ON f.location_id = l.location_id JOIN dim_date dd ON f.date_id = dd.date_id
GROUP BY 1, 2"""),
    "top_reviewers_summary": with_star("""
SELECT u.name, s.review_count, s.stars
FROM business_review_fact s JOIN dim_business d ON s.business_id = d.business_id
JOIN dim_user u ON s.user_id = u.user_id
WHERE lower(d.name) = lower('Bean & Barrel')
ORDER BY s.review_count DESC, u.name ASC NULLS FIRST, u.user_id, s.business_id
LIMIT 10"""),
    "best_businesses": with_star("""
SELECT business_name, stars, place.city AS city, place.state AS state, place.postal_code AS postal_code FROM (
  SELECT d.business_id, d.name AS business_name, avg(f.stars) AS stars,
         arg_min(struct_pack(city := l.city, state := l.state, postal_code := l.postal_code), l.location_id) AS place
  FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
  JOIN dim_location l ON f.location_id = l.location_id
  WHERE regexp_matches(d.categories, 'Restaurant') AND l.city = 'Merriton'
  GROUP BY d.business_id, d.name)
ORDER BY stars DESC NULLS LAST, business_id LIMIT 5"""),
    "best_businesses_per_city": with_star("""
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, business_name, stars FROM (
  SELECT city, business_id, business_name, stars,
         row_number() OVER (PARTITION BY city ORDER BY stars DESC NULLS LAST, business_id) AS rank FROM (
    SELECT l.city, d.business_id, d.name AS business_name, avg(f.stars) AS stars
    FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
    JOIN dim_location l ON f.location_id = l.location_id
    WHERE regexp_matches(d.categories, 'Restaurant')
    GROUP BY l.city, d.business_id, d.name))
WHERE rank <= 5"""),
    "top_tippers": with_star("""
SELECT t.user_id, t.business_id, t.count, u.name AS user_name, d.name AS business_name FROM (
  SELECT f.user_id, min(f.business_id) AS business_id, count(*) AS count
  FROM tips_fact f WHERE f.business_id IN (SELECT business_id FROM dim_business
                                          WHERE regexp_matches(categories, 'Restaurant'))
  GROUP BY f.user_id ORDER BY count DESC, f.user_id LIMIT 10) t
LEFT JOIN dim_user u ON t.user_id = u.user_id LEFT JOIN dim_business d ON t.business_id = d.business_id
ORDER BY t.count DESC, t.user_id"""),
    "busiest_months_nested": with_star("""
SELECT dd.month, count(*) AS count
FROM review_fact f LEFT JOIN dim_date dd ON f.date_id = dd.date_id
WHERE f.location_id IN (SELECT location_id FROM dim_location WHERE state = 'PA')
GROUP BY dd.month ORDER BY count DESC, dd.month NULLS LAST"""),
    "top_reviewers_fact": with_star("""
SELECT t.user_id, u.name AS user_name, t.review_count FROM (
  SELECT user_id, count(*) AS review_count FROM review_fact
  WHERE business_id IN (SELECT business_id FROM dim_business WHERE name = 'Bean & Barrel')
  GROUP BY user_id ORDER BY review_count DESC, user_id NULLS LAST LIMIT 10) t
LEFT JOIN dim_user u ON t.user_id = u.user_id
ORDER BY t.review_count DESC, t.user_id NULLS LAST"""),
    "top_reviewers_per_brand": with_star("""
SELECT r.business_id, CAST(r.rank AS INTEGER) AS rank, r.user_id, u.name AS user_name, r.review_count FROM (
  SELECT business_id, user_id, review_count,
         row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC, user_id NULLS LAST) AS rank
  FROM (SELECT business_id, user_id, count(*) AS review_count FROM review_fact GROUP BY business_id, user_id)) r
LEFT JOIN dim_user u ON r.user_id = u.user_id
WHERE r.rank <= 10"""),
    "sample_businesses": with_star("SELECT business_id, name, categories FROM dim_business "
                                   "ORDER BY business_id LIMIT 10"),
    "nested_review_facts": with_star(_NESTED + "SELECT * FROM nested"),
    "sample_reviews_with_location": with_star(
        _NESTED + "SELECT * FROM nested ORDER BY user_id NULLS FIRST, business_id NULLS FIRST, "
        "location_id NULLS FIRST, date_id NULLS FIRST, stars NULLS FIRST LIMIT 5"),
    "facts_located_in_state": with_star(
        _NESTED + "SELECT * FROM nested WHERE len(list_filter(location, lambda x: x.state = 'PA')) > 0"),
    "review_location_unwind": with_star("""
SELECT f.user_id, f.business_id, f.location_id, f.date_id, f.stars, l.city, l.state, l.postal_code
FROM review_fact f JOIN dim_location l ON f.location_id = l.location_id"""),
    "monthly_counts_array_key": with_star("""
SELECT months, count(*) AS count FROM (
  SELECT COALESCE((SELECT list(dd.month) FROM dim_date dd WHERE dd.date_id IS NOT DISTINCT FROM f.date_id), [])
         AS months
  FROM review_fact f JOIN dim_location l ON f.location_id = l.location_id WHERE l.state = 'PA')
GROUP BY months"""),
    "top_rated_in_band": with_star("""
SELECT d.business_id, d.name AS business_name, d.categories AS business_category, avg(f.stars) AS rating
FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
JOIN dim_location l ON f.location_id = l.location_id
WHERE regexp_matches(d.categories, 'Restaurant') AND l.city = 'Merriton'
GROUP BY d.business_id, d.name, d.categories
HAVING avg(f.stars) > 4.5 AND avg(f.stars) <= 5
ORDER BY rating DESC, business_name DESC LIMIT 5"""),
    "brands_mean_above": with_star("""
SELECT f.business_id, d.name, count(*) AS reviews, avg(f.stars) AS mean_stars
FROM review_fact f JOIN dim_business d ON f.business_id = d.business_id
GROUP BY f.business_id, d.name HAVING avg(f.stars) > 4.5"""),
    "tips_of_category_brands": with_star("""
SELECT * FROM tips_fact WHERE business_id IN (SELECT business_id FROM dim_business
                                              WHERE regexp_matches(categories, 'Restaurant'))"""),
    "city_month_activity": with_star("""
SELECT l.state, l.city, dd.year, dd.month, count(*) FILTER (WHERE x.r = 1) AS reviews,
       count(*) FILTER (WHERE x.r = 0) AS tips, avg(x.stars) AS mean_stars
FROM (SELECT location_id, date_id, stars, 1 AS r FROM review_fact
      UNION ALL SELECT location_id, date_id, NULL, 0 FROM tips_fact) x
JOIN dim_location l ON x.location_id = l.location_id JOIN dim_date dd ON x.date_id = dd.date_id
GROUP BY 1, 2, 3, 4"""),
    "summary_consistency": with_star("""
SELECT 'business_location_review_fact' AS summary, sum(review_count) AS summary_reviews,
       (SELECT count(*) FROM review_fact) AS fact_rows, count(*) AS groups FROM business_location_review_fact
UNION ALL
SELECT 'business_review_fact', sum(review_count), (SELECT count(*) FROM review_fact), count(*)
FROM business_review_fact"""),
    "top_reviewers_agreement": with_star("""
SELECT user_id, sum(s) AS summary_count, sum(f) AS fact_count, sum(g) AS graph_count FROM (
  SELECT user_id, review_count AS s, 0 AS f, 0 AS g FROM business_review_fact
  WHERE business_id IN (SELECT business_id FROM dim_business WHERE name = 'Bean & Barrel')
  UNION ALL SELECT user_id, 0, 1, 0 FROM review_fact
  WHERE business_id IN (SELECT business_id FROM dim_business WHERE name = 'Bean & Barrel')
  UNION ALL SELECT user_id, 0, 0, 1 FROM review_edges
  WHERE business_id IN (SELECT business_id FROM business WHERE name = 'Bean & Barrel'))
WHERE user_id IS NOT NULL GROUP BY user_id"""),
    # --- questions over the graph
    "friendliest_users": with_star("""
SELECT s.name, count(d.name) AS number_of_friends
FROM friend_edges e JOIN users s ON e.src = s.user_id JOIN users d ON e.dst = d.user_id
GROUP BY s.name ORDER BY number_of_friends DESC, s.name ASC NULLS FIRST LIMIT 25"""),
    "friendliest_users_by_id": with_star("""
SELECT s.user_id, s.name, count(d.name) AS number_of_friends
FROM friend_edges e JOIN users s ON e.src = s.user_id JOIN users d ON e.dst = d.user_id
GROUP BY s.user_id, s.name ORDER BY number_of_friends DESC, s.user_id LIMIT 25"""),
    "friends_liking": with_star("""
SELECT DISTINCT me.name AS user_name, fr.name AS friend_name, b.name AS business_name
FROM users me JOIN both_ways w ON w.a = me.user_id JOIN users fr ON fr.user_id = w.b
JOIN review_edges r ON r.user_id = fr.user_id AND r.stars > 3.5
JOIN business b ON b.business_id = r.business_id
WHERE lower(me.name) = lower('Stephanie')
  AND r.business_id IN (SELECT business_id FROM category_edges WHERE contains(lower(category), lower('Breweries')))
ORDER BY user_name NULLS FIRST, friend_name NULLS FIRST, business_name NULLS FIRST LIMIT 15"""),
    "friends_liking_all_users": with_star("""
SELECT w.a AS user_id, r.business_id, count(DISTINCT w.b) AS friends
FROM both_ways w JOIN review_edges r ON r.user_id = w.b AND r.stars > 3.5
WHERE r.business_id IN (SELECT business_id FROM category_edges WHERE contains(lower(category), lower('Breweries')))
GROUP BY 1, 2"""),
    "top_reviewers_graph": with_star("""
SELECT r.user_id, u.name, count(*) AS num_of_reviews
FROM review_edges r JOIN users u ON r.user_id = u.user_id
WHERE r.business_id IN (SELECT business_id FROM business WHERE name = 'Bean & Barrel')
GROUP BY r.user_id, u.name ORDER BY num_of_reviews DESC, r.user_id LIMIT 10"""),
    "undirected_friend_pairs": with_star("""
SELECT a AS user_id, b AS friend_id,
       (a = b OR (EXISTS (SELECT 1 FROM friend_edges e WHERE e.src = w.a AND e.dst = w.b)
                  AND EXISTS (SELECT 1 FROM friend_edges e WHERE e.src = w.b AND e.dst = w.a))) AS mutual
FROM both_ways w"""),
    "mutual_friend_counts": with_star("""
SELECT u AS user_id, sum(o) AS out_edges, sum(i) AS in_edges, sum(m) AS mutual FROM (
  SELECT src AS u, 1 AS o, 0 AS i, 0 AS m FROM friend_edges
  UNION ALL SELECT dst, 0, 1, 0 FROM friend_edges
  UNION ALL SELECT e.src, 0, 0, 1 FROM friend_edges e JOIN friend_edges r ON e.src = r.dst AND e.dst = r.src
  WHERE e.src <> e.dst)
GROUP BY u"""),
    "friend_suggestions": with_star("""
SELECT user_id, CAST(rank AS INTEGER) AS rank, other_id, via FROM (
  SELECT user_id, other_id, via, row_number() OVER (PARTITION BY user_id ORDER BY via DESC, other_id) AS rank
  FROM (SELECT e1.src AS user_id, e2.dst AS other_id, count(DISTINCT e1.dst) AS via
        FROM friend_edges e1 JOIN friend_edges e2 ON e1.dst = e2.src
        WHERE e1.src <> e2.dst
          AND NOT EXISTS (SELECT 1 FROM both_ways w WHERE w.a = e1.src AND w.b = e2.dst)
        GROUP BY 1, 2))
WHERE rank <= 10"""),
    "category_report": with_star("""
SELECT c.category, count(*) AS outlets, count(DISTINCT b.name) AS brands,
       COALESCE(sum(r.n), 0) AS reviews, sum(r.total) / sum(r.rated) AS mean_stars
FROM category_edges c JOIN business b ON c.business_id = b.business_id
LEFT JOIN (SELECT business_id, count(*) AS n, sum(stars) AS total, count(stars) AS rated
           FROM review_edges GROUP BY business_id) r ON r.business_id = c.business_id
GROUP BY c.category"""),
    "user_activity_profile": with_star("""
SELECT u.user_id, COALESCE(r.n, 0) AS reviews, COALESCE(t.n, 0) AS tips, COALESCE(f.n, 0) AS friends,
       r.mean_stars
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS n, avg(stars) AS mean_stars FROM
           (SELECT DISTINCT ON (review_id) review_id, user_id, stars FROM review) GROUP BY user_id) r
  ON r.user_id = u.user_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM tips GROUP BY user_id) t ON t.user_id = u.user_id
LEFT JOIN (SELECT src, count(*) AS n FROM friend_edges GROUP BY src) f ON f.src = u.user_id"""),
    # --- streams: the final tables equal these batch statements
    "stream_dedup_reviews": "SELECT DISTINCT * FROM review",
    "stream_outlet_rating_upsert": """
SELECT r.business_id, count(*) AS reviews, avg(r.stars) AS mean_stars
FROM (SELECT DISTINCT ON (review_id) * FROM review) r
WHERE r.business_id IN (SELECT business_id FROM business)
GROUP BY r.business_id""",
    "stream_review_month_counts": with_star("""
SELECT lower(b.state) AS state, CAST(year(r.d) AS SMALLINT) AS year, CAST(month(r.d) AS SMALLINT) AS month,
       count(*) AS reviews
FROM review_d r JOIN business b ON r.business_id = b.business_id
WHERE r.d IS NOT NULL AND b.state IS NOT NULL
GROUP BY 1, 2, 3"""),
    "stream_ingest_dump": with_dump(
        "SELECT 'business' AS \"table\", count(*) AS rows FROM dump_business "
        "UNION ALL SELECT 'users', count(*) FROM dump_users UNION ALL SELECT 'tips', count(*) FROM dump_tips "
        "UNION ALL SELECT 'review', count(*) FROM dump_review "
        "UNION ALL SELECT 'broken_lines', count(*) FROM dump_broken"),
    # --- collections and SQL
    "export_collections": with_star(
        "SELECT 'business' AS collection, count(*) AS documents FROM dim_business "
        "UNION ALL SELECT 'location', count(*) FROM dim_location UNION ALL SELECT 'dates', count(*) FROM dim_date "
        "UNION ALL SELECT 'user', count(*) FROM dim_user UNION ALL SELECT 'review_fact', count(*) FROM review_fact "
        "UNION ALL SELECT 'tips_fact', count(*) FROM tips_fact"),
    "read_exported_facts": with_star("SELECT * FROM review_fact WHERE business_id IN (1, 2, 3)"),
    "sql_over_tables": with_star("""
SELECT d.name, l.state, count(*) AS reviews, avg(f.stars) AS mean_stars
FROM review_fact f
JOIN dim_business d ON f.business_id = d.business_id
JOIN dim_location l ON f.location_id = l.location_id
WHERE d.name = 'Bean & Barrel'
GROUP BY d.name, l.state"""),
    "approx_hot_outlets": """
SELECT business_id, count(*) AS reviews FROM review WHERE business_id IS NOT NULL
GROUP BY business_id HAVING count(*) > 0.01 * (SELECT count(*) FROM review)""",
    "brand_rating_trend": with_star("""
SELECT f.business_id, d.name, dd.year, count(*) AS reviews, avg(f.stars) AS mean_stars
FROM review_fact f JOIN dim_date dd ON f.date_id = dd.date_id JOIN dim_business d ON f.business_id = d.business_id
GROUP BY 1, 2, 3"""),
    "listed_vs_computed_rating": """
SELECT b.business_id, b.stars AS listed_stars, b.review_count AS listed_reviews, COALESCE(r.n, 0) AS reviews,
       r.mean_stars, r.mean_stars - b.stars AS rating_gap
FROM business b LEFT JOIN (
  SELECT business_id, count(*) AS n, avg(stars) AS mean_stars
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review) GROUP BY business_id) r
ON r.business_id = b.business_id""",
    "friend_components": with_star_recursive(""",
reach(u, c) AS (
  SELECT user_id, user_id FROM users
  UNION
  SELECT w.b, r.c FROM reach r JOIN both_ways w ON w.a = r.u)
SELECT u AS user_id, min(c) AS component, count(*) OVER (PARTITION BY min(c)) AS size
FROM reach GROUP BY u"""),
    "elite_user_activity": with_star("""
SELECT e.year, count(*) AS elite_users, COALESCE(sum(r.n), 0) AS reviews, sum(r.total) / sum(r.rated) AS mean_stars
FROM (SELECT DISTINCT user_id, CAST(tok AS SMALLINT) AS year FROM (
        SELECT user_id, regexp_replace(unnest(string_split(elite, ',')), '^\\s+|\\s+$', '', 'g') AS tok
        FROM users WHERE elite IS NOT NULL)
      WHERE regexp_full_match(tok, '\\d{4}')) e
LEFT JOIN (SELECT user_id, CAST(year(d) AS SMALLINT) AS year, count(*) AS n, sum(stars) AS total,
                  count(stars) AS rated
           FROM (SELECT DISTINCT ON (review_id) * FROM review_d) WHERE d IS NOT NULL GROUP BY 1, 2) r
  ON r.user_id = e.user_id AND r.year = e.year
GROUP BY e.year"""),
    "friend_hop_distance": with_star_recursive(""",
bfs(u, hops) USING KEY (u) AS (
  SELECT min(user_id), 0 FROM users
  UNION
  SELECT w.b, min(r.hops) + 1 FROM bfs r JOIN both_ways w ON w.a = r.u
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs x WHERE x.u = w.b)
  GROUP BY w.b)
SELECT u AS user_id, CAST(hops AS BIGINT) AS hops FROM bfs"""),
}

_BUSINESS_COLS = "business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, categories"
_MERGED = {t: f"merged_{t}" for t in STAGED}


def _merged_tables() -> str:
    kinds = {"business": (_BUSINESS_COLS, "business_id IS NOT NULL AND name IS NOT NULL AND user_id IS NULL"),
             "users": (_USER_COLS, "user_id IS NOT NULL AND business_id IS NULL"),
             "review": (_REVIEW_COLS, "review_id IS NOT NULL")}
    keys = {"business": "business_id", "users": "user_id", "review": "review_id"}
    parts = [f"merged_{t} AS (" + _merge(f"(SELECT {columns}, file, line_no FROM dump_rec WHERE {test})", t, keys[t], columns) + ")"
             for t, (columns, test) in kinds.items()]
    return ",\n".join([*parts, "merged_tips AS (SELECT * FROM tips UNION ALL SELECT * FROM dump_tips)"])


def _screened() -> str:
    parts = []
    for table in ("business", "users", "tips", "review", "dim_business", "dim_location", "dim_date", "review_fact", "tips_fact"):
        broken = [f"{c} IS NULL" for c in NOT_NULL.get(table, [])]
        broken += [f"coalesce(length({c}), 0) > {n}" for c, n in MAX_LENGTHS.get(table, {}).items()]
        broken = " OR ".join(broken) or "false"
        parts.append(f"SELECT '{table}' AS \"table\", count(*) FILTER (WHERE NOT ({broken})) AS accepted, "
                     f"count(*) FILTER (WHERE {broken}) AS rejected FROM {table}")
    return "\nUNION ALL ".join(parts)


def _repeated_keys() -> str:
    keys = {"dim_business": "business_id", "dim_location": "location_id", "dim_date": "date_id", "business": "business_id",
            "users": "user_id", "review": "review_id", "dump_business": "business_id", "dump_users": "user_id",
            "dump_reviews": "review_id"}
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS \"table\", coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS keys, "
        f"count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE d > 1) AS conflicting_keys "
        f"FROM (SELECT {key}, count(*) AS n, count(DISTINCT CAST(t AS VARCHAR)) AS d "
        f"FROM {'dump_review' if table == 'dump_reviews' else table} t GROUP BY 1)" for table, key in keys.items())


def _menu() -> str:
    columns = {"busiest_months": ("month", "cnt"), "top_reviewers_summary": ("name", "review_count"),
               "top_reviewers_fact": ("user_name", "review_count"), "top_reviewers_graph": ("name", "num_of_reviews"),
               "best_businesses": ("business_name", "stars"), "top_tippers": ("user_name", '"count"'),
               "friends_liking": ("business_name", "NULL"), "friendliest_users": ("name", "number_of_friends")}
    asked = [(name, "", REFERENCE_SQL[name], *found) for name, found in columns.items()]
    asked += [("most_reviewed_businesses", term, REFERENCE_SQL["most_reviewed_businesses"].replace("restaurant", term), "name",
               "review_count") for term in ("restaurant", "salon", "automotive", "education", "health")]
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS question, '{term}' AS argument, CAST(row_number() OVER () AS INT) AS position, "
        f"CAST({answer} AS VARCHAR) AS answer, CAST({value} AS DOUBLE) AS value FROM ({sql})" for name, term, sql, answer, value in asked)


REFERENCE_SQL |= {
    "incremental_refresh": with_dump(
        _merged_tables() + "," + _STAR.substitute(_MERGED)
        + "\nUNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM merged_{t}" for t in STAGED)
        + "\nUNION ALL " + _counts(_STAR_NAMES) + "\nUNION ALL " + Template(_graph_counts()).substitute(_MERGED)),
    "screen_relational_load": with_star(_screened()),
    "check_primary_keys": with_dump(_STAR.substitute(STAGED) + _repeated_keys()),
    "answer_menu_questions": _menu(),
    "profile_dump_fields": with_dump(r"""
kinds AS (
  SELECT file, line_no, unnest(list_filter([
    CASE WHEN business_id IS NOT NULL AND name IS NOT NULL AND user_id IS NULL THEN 'business' END,
    CASE WHEN user_id IS NOT NULL AND business_id IS NULL THEN 'user' END,
    CASE WHEN user_id IS NOT NULL AND business_id IS NOT NULL AND review_id IS NULL THEN 'tip' END,
    CASE WHEN review_id IS NOT NULL THEN 'review' END,
    CASE WHEN review_id IS NULL AND user_id IS NULL AND (business_id IS NULL OR name IS NULL) THEN 'none' END],
    lambda x: x IS NOT NULL)) AS kind
  FROM dump_rec),
fields AS (SELECT file, line_no, j, unnest(json_keys(j)) AS field FROM dump_json WHERE j IS NOT NULL)
SELECT kind, field, CASE json_type(j, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
    WHEN 'NULL' THEN 'null' ELSE lower(json_type(j, '$."' || field || '"')) END AS type, count(*) AS records
FROM fields JOIN kinds USING (file, line_no) GROUP BY ALL"""),
    "copied_review_texts": r"""
SELECT text, count(DISTINCT user_id) AS users, count(DISTINCT review_id) AS reviews, count(DISTINCT business_id) AS outlets
FROM (SELECT review_id, user_id, business_id, trim(regexp_replace(lower(text), '[ \t\n\r]+', ' ', 'g')) AS text FROM review)
WHERE text <> '' GROUP BY text HAVING count(DISTINCT user_id) >= 2""",
    "reviewer_retention": with_star("""
SELECT cohort, year, any_value(cohort_users) AS cohort_users, count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, CAST(year(d) AS SMALLINT) AS year, CAST(year(min(d) OVER (PARTITION BY user_id)) AS SMALLINT) AS cohort
      FROM review_d WHERE d IS NOT NULL AND user_id IS NOT NULL)
JOIN (SELECT y AS cohort, count(*) AS cohort_users
      FROM (SELECT CAST(year(min(d)) AS SMALLINT) AS y FROM review_d WHERE d IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
      GROUP BY y) USING (cohort)
GROUP BY cohort, year"""),
    "nearest_competitors": with_star("""
SELECT business_id, CAST(rank AS INT) AS rank, competitor_id, km FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY km, competitor_id) AS rank FROM (
    SELECT DISTINCT a.business_id, b.business_id AS competitor_id, 2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM business a JOIN category_edges ac ON a.business_id = ac.business_id
    JOIN category_edges bc ON ac.category = bc.category JOIN business b ON b.business_id = bc.business_id
    WHERE a.name <> b.name AND a.latitude BETWEEN -90 AND 90 AND a.longitude BETWEEN -180 AND 180
      AND b.latitude BETWEEN -90 AND 90 AND b.longitude BETWEEN -180 AND 180
      AND NOT (a.latitude = 0 AND a.longitude = 0) AND NOT (b.latitude = 0 AND b.longitude = 0)))
WHERE rank <= 3"""),
}
