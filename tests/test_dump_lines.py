"""The dump parser: each line lands in exactly one place. All lines are made up for the test."""

from __future__ import annotations

import pytest

from reviewlake.functions.text import category_like
from reviewlake.operators.graph import hop_distances
from reviewlake.plans.ingest import split_parsed
from reviewlake.plans.warehouse import Staged, Star
from reviewlake.sources.dump import parse_lines, unmatched_records
from reviewlake.sources.tables import TableStore

OBJECTS = ['{"review_id":"r1"}', ' {"review_id":"r1","text":"a } b"} ', '{"review_id":"r1","nested":{"a":[1,{}]}}', '{"x":1}', "{}",
           '{"user_id":"u","business_id":"b"}', '{"business_id":"b","name":"n"}', '{"user_id":"é\\u00e9"}']
BROKEN = ["{'review_id':'r3'}", '{"review_id":"r\t1"}', '{"review_id":"r1"},0] x {}', '{"review_id":"r1"} {}', '{"review_id":"r1"', "",
          "[]", "1", '"x"', "null", '[{"review_id":"r1"}]', '{"review_id":NaN}', '{"review_id":"r1"}}', '{"a":1}]', None]


def test_every_line_lands_in_one_place(spark):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(OBJECTS + BROKEN)], "file string, line_no long, line string")
    parsed = parse_lines(lines)
    parts = split_parsed(parsed)
    assert {r["line"] for r in parts["broken_lines"].collect()} == set(BROKEN)
    assert {r["line"] for r in unmatched_records(parsed).collect()} == {'{"x":1}', "{}"}
    assert [parts[k].count() for k in ("review", "tips", "business", "users")] == [3, 1, 1, 1]


def test_numbers_given_as_text(spark):
    line = '{"review_id":"r","stars":"4.5","useful":3.0,"funny":"7","cool":1.5}'
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, '{"review_id":"s","stars":"good","useful":9007199254740993}')],
                                  "file string, line_no long, line string")
    got = {r["review_id"]: r for r in split_parsed(parse_lines(lines))["review"].collect()}
    assert (got["r"]["stars"], got["r"]["useful"], got["r"]["funny"], got["r"]["cool"]) == (4.5, 3, 7, None)
    assert (got["s"]["stars"], got["s"]["useful"]) == (None, 9007199254740993)


def test_an_outlet_delivered_twice_gives_one_fact_per_review(spark):
    def table(values, schema):
        return spark.createDataFrame(values, schema)

    business = table([("b1", "Old Name", "PA", "X", "1", "Bars"), ("b1", "Older Name", "NV", "Y", "2", None)],
                     "business_id string, name string, state string, city string, postal_code string, categories string")
    review = table([("r1", "u1", "b1", 4.0, "2020-01-01 10:00:00")], "review_id string, user_id string, business_id string, stars double, date string")
    tips = table([("b1", "u1", 0, "t", "2020-01-01 10:00:00")], "business_id string, user_id string, compliment_count long, text string, date string")
    star = Star(Staged(business, table([("u1", "U")], "user_id string, name string"), review, tips), TableStore(spark, "repeated_outlet"))
    fact = star.review_fact.join(star.dim_business, "business_id").join(star.dim_location, "location_id").collect()
    assert [(r["name"], r["state"]) for r in fact] == [("Older Name", "NV")]
    assert star.tips_fact.count() == 1


@pytest.mark.parametrize(("term", "found"), [("a\\b", ["a\\b c"]), ("b c", ["a\\b c", "a_b c"]), ("a_b", ["a\\b c", "a_b c"]), ("c\\", [])])
def test_backslash_in_a_category_term(spark, term, found):
    texts = spark.createDataFrame([("a\\b c",), ("a_b c",), ("x",)], "categories string")
    assert sorted(r[0] for r in texts.where(category_like(texts["categories"], term)).collect()) == sorted(found)


def test_hops_have_no_limit(spark):
    chain = spark.createDataFrame([(f"v{i}", f"v{i + 1}") for i in range(12)] + [("v3", "v1"), ("x", "y")], "src string, dst string")
    got = {r["id"]: r["hops"] for r in hop_distances(chain, "v0").collect()}
    assert got == {"v0": 0, "v1": 1, "v2": 2, "v3": 2} | {f"v{i}": i - 1 for i in range(4, 13)}
