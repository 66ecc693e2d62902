"""Cheapest repair of conversations whose turns are damaged, with an audit trail of the edits.

A sound conversation is empty or has an optional system turn followed by pairs of a user and an assistant turn,
told by the first letters of their roles: ``(s?(ua)+)?``. The edits, by the letter that the audit gives them:

* K keeps a turn, R gives it the role user or assistant, D deletes it, I inserts an empty turn of these roles;
* blank turns, and turns whose role and text came before, must be deleted;
* a turn that stays though it ends without ``.``, ``!`` or ``?`` costs extra.

Of the cheapest series of edits, the one with the least audit text (by ASCII) is taken. One integer per series
decides both: its high digits are the cost, and below them each edit has a digit at the place of its letter in the
audit, of fixed width, with zeros after the last letter. So the smallest integer is the answer, and a search over
the turns that keeps the smallest integer for each point it can reach is all that is needed.

A conversation is handled by one task at a time, as its hash needs all its texts in order; memory holds one
conversation. Conversations themselves are spread over all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
#: Digits of the edits, in ASCII order; 0 pads the end.
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTERS = {digit: letter for letter, digit in _DIGITS.items()}
_BITS = 3
#: What may follow: point reached so far -> role initial -> next point. "" is the start; a conversation may end at "" or "a".
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}


@dataclass(frozen=True)
class Costs:
    """Price of each edit; keeping a sound turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of each (role, text): blank, duplicate, truncated or none ('')."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _least(initials: list[str], found: list[str], costs: Costs, unit: int, digit, inserts: int | None = None) -> int:
    """Smallest sum of ``unit`` times the cost plus ``digit(letter, its place in the audit)`` over all repairs.

    A point of the search is (inserted turns, role initial reached). ``inserts`` bounds the inserted turns. Without it
    they aren't counted, for digits that don't depend on the place.
    """
    counted = inserts is not None

    def with_inserts(points: dict, row: int) -> dict:
        # More inserts in a row than there are roles only go round in a circle.
        for n in range(inserts) if counted else [0] * len(_NEXT):
            for at, step in _NEXT.items():
                if (n, at) in points:
                    weight = points[n, at] + unit * costs.insert + digit("I", row + n)
                    for initial, to in step.items():
                        if initial in _ROLES and weight < points.get((n + counted, to), weight + 1):
                            points[n + counted, to] = weight
        return points

    points = with_inserts({(0, ""): 0}, 0)
    for row, (initial, fault) in enumerate(zip(initials, found, strict=True)):
        reached: dict = {}
        stays = unit * costs.truncated if fault == "truncated" else 0
        for (n, at), weight in points.items():
            edits = [(at, unit * costs.delete + digit("D", row + n))]
            if fault not in ("blank", "duplicate"):
                for role, to in _NEXT[at].items():
                    if role == initial:
                        edits.append((to, stays + digit("K", row + n)))
                    elif role in _ROLES:
                        edits.append((to, stays + unit * costs.rerole + digit("R", row + n)))
            for to, more in edits:
                if weight + more < reached.get((n, to), weight + more + 1):
                    reached[n, to] = weight + more
        points = with_inserts(reached, row + 1)
    return min(weight for (_, at), weight in points.items() if at in _ENDS)


def cheapest_edits(initials: list[str], found: list[str], costs: Costs = Costs()) -> tuple[int, str]:
    """(cost, audit) of the best repair of turns with these role initials and faults."""
    rows = len(initials)
    # Deleting all turns is always possible, which bounds the inserts worth trying. A first search finds how many the
    # cheapest repairs use at most: each insert lowers the integer by one, too little to outweigh any cost.
    unit = rows * costs.delete // costs.insert + 1
    inserts = -_least(initials, found, costs, unit, lambda letter, _: -(letter == "I")) % unit
    width = rows + inserts
    least = _least(initials, found, costs, 1 << _BITS * width,
                   lambda letter, place: _DIGITS[letter] << _BITS * (width - 1 - place), inserts)
    digits = (least >> _BITS * (width - 1 - place) & (1 << _BITS) - 1 for place in range(width))
    return least >> _BITS * width, "".join(_LETTERS[d] for d in digits if d)


def repaired(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """(role, text) after the edits of ``audit``; the place of a changed or new turn tells its role."""
    rows, at = iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        initial = role[:1] if letter == "K" else "a" if at == "u" else "u"
        yield (role if letter == "K" else _ROLES[initial]), text
        at = initial


def _report(turns: list[tuple], costs: Costs) -> tuple:
    numbers = {t for t, _, _ in turns if t is not None}
    said = [(role or "", text or "") for _, role, text in turns]
    found = faults(said)
    initials = [role[:1] for role, _ in said]
    cost, audit = cheapest_edits(initials, found, costs)
    text = "\n".join(f"{role}:{text}" for role, text in repaired(said, audit))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(found.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in _LEGAL for a, b in itertools.pairwise(initials)), cost, audit, text)


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string"


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id``: its faults, and the cost, the audit and the text of its cheapest repair.

    Turns are taken by ``turn`` (nulls first; equal ones by role and text). gaps counts the numbers missing between
    the first and the last turn, illegal the neighbours whose roles can't follow each other; repaired holds
    ``role:text`` lines. Null roles and texts count as empty. A row whose turn, role and text are all null is no turn;
    it only names its conversation, which may be empty. Other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    dealt = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def reports(batches: Iterable) -> Iterator:
        import pyarrow as pa

        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = ((conv, *_report([r[1:] for r in group if r[1:] != (None, None, None)], costs))
                 for conv, group in itertools.groupby(rows, key=lambda row: row[0]))
        for some in iter(lambda: list(itertools.islice(found, 200)), []):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types, strict=True)], names)

    from pyspark.sql.pandas.types import to_arrow_schema

    conv_type = turns.schema["conv_id"].dataType
    out = turns.sparkSession.createDataFrame([], f"conv_id {conv_type.simpleString()}, {_REPORT}").schema
    arrow = to_arrow_schema(out)
    types, names = arrow.types, arrow.names
    return dealt.mapInArrow(reports, out)
