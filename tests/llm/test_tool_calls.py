"""Linking of tool calls to results. All conversations here are made up for the test."""

import json

import pytest

from reviewlake.llm.tool_calls import canonical, link_tool_calls, violations

CALLS = "conv_id long, turn long, call_id string, after string, name string, arguments string, copies string"
RESULTS = "conv_id long, turn long, call_id string, content string, name string"
SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}


@pytest.mark.parametrize(("value", "schema", "expected"), [
    ({"a": 1}, SCHEMAS["add"], []),
    ({"a": 1.0}, SCHEMAS["add"], []),
    ({"a": True}, SCHEMAS["add"], ["$.a: not integer"]),
    ({}, SCHEMAS["add"], ["$.a: missing"]),
    ([1, "x"], {"type": "array", "items": {"type": "number", "maximum": 0}}, ["$[0]: above 0", "$[1]: not number"]),
    ({"b": 1}, {"additionalProperties": False}, ["$.b: unknown"]),
    ("x", {"type": ["null", "string"], "enum": ["y"]}, ["$: not an allowed value"]),
])
def test_violations(value, schema, expected):
    assert list(violations(value, schema)) == expected


def test_links_orders_and_checks(spark):
    calls = [
        (1, 9, "first", None, "add", '{"b": "é", "a": 1}', "x"),
        (1, 2, "third", "second", "add", '{"a": "no"}', "x"),
        (1, 5, "second", "first", "add", '{"a": 2}', "x"),
        (1, 5, "second", "first", "add", '{"a": 2}', "x"),
        (1, 1, "lost", "unknown", "mul", "{}", "x"),
        (2, 1, "c1", "c2", "add", '{"a": 1}', "x"),
        (2, 2, "c2", "c1", "add", '{"a": 1}', "x"),
        (3, 1, "bad", None, None, None, "x"),
        (None, 1, "nowhere", None, "add", "{}", "x"),
        (3, None, None, None, "add", "{}", "x"),
    ]
    results = [(1, 10, "first", "one", "n"), (1, 1, "second", "two", "n"), (1, 3, "third", None, "n"), (4, 1, "alone", "", "n")]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    by_id = {r["call_id"]: r for r in got}
    assert {k: r["status"] for k, r in by_id.items()} == {
        "first": "ok", "second": "early", "third": "invalid", "lost": "invalid", "c1": "circular", "c2": "circular",
        "bad": "invalid", "alone": "orphan"}
    order = [r["call_id"] for r in sorted(got, key=lambda r: r["position"]) if r["conv_id"] == 1]
    assert order == ["lost", "first", "second", "third"]
    assert by_id["second"]["copies"] == 2
    assert by_id["lost"]["problems"] == ["unknown tool"]
    assert by_id["first"]["message"] == '{"arguments":{"a":1,"b":"é"},"id":"first","name":"add","result":"one"}'
    assert all(canonical(json.loads(r["message"])) == r["message"] for r in got)


def test_a_long_chain_keeps_its_order(spark):
    calls = [(1, 0, f"c{k}", f"c{k - 1}" if k else None, "add", '{"a": 1}', "") for k in range(300)]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert [r["call_id"] for r in sorted(got, key=lambda r: r["position"])] == [f"c{k}" for k in range(300)]
    assert {r["status"] for r in got} == {"unanswered"}


def test_no_calls(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0
