"""Conversation repairs compared with trying every series of edits. All turns are made up for the test."""

import itertools
import random
import re

import pytest

from reviewlake.llm.conversation_repair import Costs, cheapest_edits, faults, repair_conversations, repaired

TURNS = "conv_id long, turn long, role string, text string, cost string"


def brute_force(initials, found, costs, most_inserts):
    """Least (cost, audit) over all series of edits with at most so many inserts."""
    best = None

    def extend(row, inserted, cost, audit, roles):
        nonlocal best
        if row == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < most_inserts:
            for role in "ua":
                extend(row, inserted + 1, cost + costs.insert, audit + "I", roles + role)
        if row < len(initials):
            extend(row + 1, inserted, cost + costs.delete, audit + "D", roles)
            if found[row] in ("", "truncated"):
                more = cost + (costs.truncated if found[row] else 0)
                extend(row + 1, inserted, more, audit + "K", roles + (initials[row] or "-"))
                for role in "ua":
                    extend(row + 1, inserted, more + costs.rerole, audit + "R", roles + role)

    extend(0, 0, 0, "", "")
    return best


@pytest.mark.parametrize("costs, most_inserts", [(Costs(), 1), (Costs(rerole=3, delete=4, insert=2, truncated=1), 3)])
def test_equals_trying_every_repair(costs, most_inserts):
    chance = random.Random(2)
    for rows in [0, 1, 2, 3, 4] * 12:
        initials = [chance.choice("suuaat") for _ in range(rows)]
        found = [chance.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(rows)]
        assert cheapest_edits(initials, found, costs) == brute_force(initials, found, costs, most_inserts)


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "Hi. "), ("user", "why"), ("user", "why")]
    assert faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "duplicate"]


def test_roles_follow_from_the_audit():
    turns = [("system", "S."), ("tool", "T."), ("tool", "gone"), ("assistant", "A.")]
    assert list(repaired(turns, "KRDK")) == [("system", "S."), ("user", "T."), ("assistant", "A.")]
    assert list(repaired(turns[:1], "KII")) == [("system", "S."), ("user", ""), ("assistant", "")]


def test_reports(spark):
    rows = [
        (1, 5, "assistant", "Fine."), (1, 2, "user", "How?"), (1, 2, "user", "How?"), (1, None, "system", "Be kind."),
        (2, None, None, None), (3, None, "user", "a."), (3, None, "user", ""), (None, 1, None, "x"), (None, 2, "user", "y!"),
    ]
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS)).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KKDK", "system:Be kind.\nuser:How?\nassistant:Fine."),
        2: (0, 0, 0, 0, 0, 0, "", ""),
        3: (0, 1, 0, 0, 1, 4, "DD", ""),
        None: (0, 0, 0, 1, 1, 4, "DD", ""),
    }


def test_long_conversation(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "x") for k in range(3001)]
    (found,) = repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert (found["cost"], found["audit"]) == (2, "K" * 3000 + "D")
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
