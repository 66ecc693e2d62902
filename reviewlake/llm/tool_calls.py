"""Tool calls of conversations, linked to their results, in order, checked and serialised.

A call and its result are joined by conversation and call id. A call may name the call whose result it
builds on; calls are ordered so that each follows the one it builds on. Arguments are checked against the
tool's JSON schema, and each linked pair is written as one line of canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shared import written
from reviewlake.operators.keys import surrogate_key

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _is(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, _TYPES[kind])


def violations(value: object, schema: dict, at: str = "$") -> Iterator[str]:
    """How ``value`` breaks ``schema``: type, enum, minimum, maximum, required, properties, additionalProperties, items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        yield f"{at}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not an allowed value"
    if _is(value, "number"):
        if value < schema.get("minimum", value):
            yield f"{at}: below {schema['minimum']}"
        if value > schema.get("maximum", value):
            yield f"{at}: above {schema['maximum']}"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value)
        for k, v in value.items():
            if k in known:
                yield from violations(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties", True) is False:
                yield f"{at}.{k}: unknown"
    if isinstance(value, list):
        for k, v in enumerate(value):
            yield from violations(v, schema.get("items", {}), f"{at}[{k}]")


def _depths(calls: DataFrame) -> DataFrame:
    """``calls`` with depth: how many calls come before it in its chain, -1 on a circle.

    Each round doubles the length of the chains that are followed, so a chain of n calls takes log2(n) rounds.
    """
    keys = ["conv_id", "call_id"]
    known = calls.select(*keys, F.col("after").alias("parent"))
    # A call that builds on an unknown one starts a chain.
    there = known.select("conv_id", F.col("call_id").alias("parent"), F.lit(True).alias("there"))
    jumps = written(known.join(there, ["conv_id", "parent"], "left").select(
        *keys, F.when(F.col("there"), F.col("parent")).alias("parent"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")), "call-chains")
    most, length = jumps.count(), 1
    while length <= most and jumps.where("parent IS NOT NULL").take(1):
        ahead = jumps.select("conv_id", F.col("call_id").alias("parent"), F.col("parent").alias("next"), F.col("depth").alias("more"))
        jumps = written(jumps.join(ahead, ["conv_id", "parent"], "left").select(
            *keys, F.col("next").alias("parent"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-chains")
        length *= 2
    return calls.join(jumps.select(*keys, F.when(F.col("parent").isNull(), F.col("depth")).otherwise(-1).alias("depth")), keys)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call id of a conversation, whether called, answered or both.

    ``calls`` has conv_id, turn, call_id, after (the id of the call it builds on, or null), name and arguments
    (JSON); ``results`` has conv_id, turn, call_id and content; ``schemas`` gives each tool's argument schema.
    Rows without conv_id or call_id can't be linked and are left out. Of calls or results that share an id, the
    first by turn counts, and ``copies`` says how many there were.

    Returns conv_id, position (from 0, parents first, then by turn), call_id, name, copies, status, problems and message, the
    canonical JSON. Status is ``ok``, ``invalid`` (arguments break the schema, or the tool is unknown),
    ``unanswered``, ``early`` (the result comes before the call), ``circular`` or ``orphan`` (a result without call).
    """
    keys = ["conv_id", "call_id"]

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        named = rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
        return named.groupBy(*keys).agg(F.min(F.struct("turn", *columns)).alias("row"), F.count("*").alias("copies")).select(*keys, "row.*", "copies")

    asked = written(first(calls, "name", "arguments", "after"), "calls")
    answers = first(results, "content").withColumnRenamed("turn", "answered").withColumnRenamed("copies", "answers")
    linked = _depths(asked).withColumn("called", F.lit(True)).join(answers, keys, "full_outer")
    ordered = surrogate_key(linked, [F.col(c) for c in ("conv_id", "depth", "turn", "call_id")], "place")
    starts = ordered.groupBy("conv_id").agg(F.min("place").alias("start"))

    def serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                problems, arguments = [], None
                if r.called:
                    try:
                        arguments = json.loads(r.arguments or "")
                        problems = list(violations(arguments, schemas[r.name])) if r.name in schemas else ["unknown tool"]
                    except ValueError:
                        problems = ["$: not JSON"]
                status = ("orphan" if not r.called else "circular" if r.depth < 0 else "invalid" if problems
                          else "unanswered" if r.answers is None else "early" if None not in (r.answered, r.turn) and r.answered < r.turn else "ok")
                message = {"id": r.call_id, "name": r.name, "arguments": r.arguments if arguments is None else arguments, "result": r.content}
                copies = max(int(r.copies or 0), int(r.answers or 0))
                rows.append((r.conv_id, int(r.position), r.call_id, r.name, copies, status, problems, canonical(message)))
            yield pd.DataFrame(rows, columns=["conv_id", "position", "call_id", "name", "copies", "status", "problems", "message"])

    return ordered.join(starts, "conv_id").withColumn("position", F.col("place") - F.col("start")).drop("place", "start").mapInPandas(
        serialise, "conv_id long, position long, call_id string, name string, copies long, status string, problems array<string>, message string")
