"""Reports and tables made around a load: field types, keys, rejected rows, daily merges and stored answers."""

from __future__ import annotations

import pytest
from conftest import data_dir
from helpers import as_multiset, rows, rows_sent, staged

from reviewlake import jobs
from reviewlake.plans import quality
from reviewlake.plans.dump_profile import field_profile, written_types
from reviewlake.plans.ingest import upsert_from_dump
from reviewlake.plans.warehouse import STAR_TABLES
from reviewlake.sources.dump import parse_lines
from reviewlake.sources.tables import TableStore


def test_types_are_those_written():
    line = ('{"a":4,"b":4.0,"c":4e0,"d":"4","e":true,"f":{"x":1,"x":2},"g":[1],"h":null,"u\\u0041":-0,"big":' + "9" * 5000
            + ',"wide":1e999,"two":1,"two":"x"}')
    assert written_types(line) == {
        "a": "integer", "b": "decimal", "c": "decimal", "d": "string", "e": "boolean", "f": "object", "g": "array", "h": "null",
        "uA": "integer", "big": "integer", "wide": "decimal", "two": "string"}


def test_profile_counts_both_kinds_of_a_line(spark):
    lines = ['{"user_id":"u","review_id":1}'] * 2 + ['{"x":{}}', "{}", "[1]", '{"x":1', None]
    parsed = parse_lines(spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file string, line_no long, line string"))
    assert as_multiset(rows(field_profile(parsed))) == as_multiset([
        *((kind, field, kind_type, 2) for kind in ("user", "review") for field, kind_type in [("user_id", "string"), ("review_id", "integer")]),
        ("none", "x", "object", 1)])


def test_copies_of_a_key_conflict_only_if_they_differ(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", "x", None), ("b", None, "x"), ("b", None, "x"), ("c", "1", "2")], "id string, p string, q string")
    report = {(r["key"], r["repeated"], r["rows"], r["keys"], r["conflict"]) for r in quality.key_report({"t": (df, "id")}).collect()}
    assert report == {("a", True, 2, 1, True), ("b", True, 2, 1, False), (None, False, 1, 1, False)}


def test_rejected_rows_name_every_broken_rule(spark):
    users = staged(spark, users=[{"user_id": "u" * 33, "name": None}, {"user_id": "u", "name": "n" * 128}]).users
    found = {r["user_id"][:2]: (r["broken_rules"], r["accepted"]) for r in quality.screened(users, "users").collect()}
    assert found == {"uu": (["name not_null", "user_id max_length"], False), "u": ([], True)}


def test_screened_tables_hold_all_rows(spark):
    store = TableStore(spark, "screen_relational_load")
    jobs.screen_relational_load(spark, data_dir("odd"), run_id=store.run_id)
    stored = store.read("review")
    assert as_multiset(rows(stored.drop("broken_rules", "accepted"))) == as_multiset(rows(jobs.load_staged(spark, data_dir("odd")).review))


def test_merge_sends_whole_rows_once(spark):
    """Besides whole rows, only keys are sent, to find repeated ones. Rows without a key stay as they are."""
    users = staged(spark, users=[{"user_id": f"u{n}", "name": "old"} for n in range(300)]
                   + [{"user_id": "u1", "name": "copy"}, {"user_id": None, "name": "x"}, {"user_id": None, "name": "x"}]).users
    line = '{"user_id":"u2","name":"new","review_count":1,"yelping_since":"2020-01-01 00:00:00","friends":"None"}'
    merged = upsert_from_dump(users, parse_lines(spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string")), "users", "user_id")
    found = as_multiset((r["user_id"], r["name"]) for r in merged.collect())
    assert found == as_multiset([(None, "x")] * 2 + [(f"u{n}", {1: "copy", 2: "new"}.get(n, "old")) for n in range(300)])
    assert sum(n >= 300 for n in rows_sent(merged)) == 2


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def refreshed(spark):
    """A daily merge that ran through, and its report."""
    store = TableStore(spark, "incremental_refresh")
    return store, rows(jobs.incremental_refresh(spark, data_dir("sf0.001"), run_id=store.run_id))


@pytest.mark.parametrize("tables_before_stop", [3, 11])
def test_refresh_goes_on_after_a_stop(spark, monkeypatch, refreshed, tables_before_stop):
    """A run stopped after so many written tables and started again gives the tables of one that ran through."""
    folder = data_dir("sf0.001")
    stopped, (whole, report) = TableStore(spark, "incremental_refresh"), refreshed
    write, done = TableStore.write, []

    def counted(self, *args, **kwargs):
        if len(done) == tables_before_stop:
            raise Stopped
        done.append(1)
        return write(self, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", counted)
        with pytest.raises(Stopped):
            jobs.incremental_refresh(spark, folder, run_id=stopped.run_id)
    assert rows(jobs.incremental_refresh(spark, folder, run_id=stopped.run_id)) == report
    for name in ("business", "users", "review", "tips", "broken_lines", "friend_edges", *STAR_TABLES):
        assert as_multiset(rows(stopped.read(name))) == as_multiset(rows(whole.read(name)))


def test_answers_are_looked_up_while_the_input_stays(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = rows(jobs.answer_menu_questions(spark, folder))
    monkeypatch.setattr(jobs, "menu_answers", None)
    assert rows(jobs.answer_menu_questions(spark, folder)) == first
