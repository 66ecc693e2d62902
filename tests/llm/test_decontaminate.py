"""Benchmark passages in documents, with and without edits. All passages are made up for the test."""

import random

import numpy as np
import pytest

from reviewlake.llm import decontaminate
from reviewlake.llm.chars import folded

CHANCE = random.Random(3)
WORDS = ["".join(CHANCE.choice("abcdefghilmnoprstu") for _ in range(CHANCE.randrange(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(CHANCE.choice(WORDS) for _ in range(n))


PASSAGES = [(k, prose(CHANCE.randrange(15, 60)).capitalize() + ".") for k in range(30)]


def edited(text, edits):
    for _ in range(edits):
        k = CHANCE.randrange(5, len(text) - 5)
        text = text[:k] + CHANCE.choice(["", "q", "qz"[: CHANCE.randrange(1, 2)] + text[k]]) + text[k + 1 :]
    return text


def brute_force_edits(passage, text):
    """Fewest edits that turn ``passage`` into any part of ``text``, by the whole table of distances."""
    row = np.zeros(len(text) + 1, dtype=int)
    for k, c in enumerate(passage, 1):
        new = [k]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = np.array(new)
    return row.min()


def test_alignment_counts_the_fewest_edits():
    for _ in range(40):
        passage = prose(12)
        text = prose(3) + " " + edited(passage, CHANCE.randrange(5)) + " " + prose(3)
        one, two = (folded([t], digits=True)[0].astype(int) for t in (passage, text))
        edits, start, end = decontaminate.align(one, two, -3, len(text))
        assert edits == brute_force_edits(one, two) == brute_force_edits(one, two[start:end])


def test_finds_whole_and_edited_passages(spark):
    docs, planted = [], set()
    for k in range(300):
        text = prose(CHANCE.randrange(0, 200))
        if k % 3 == 0:
            item, passage = CHANCE.choice(PASSAGES)
            allowed = int(decontaminate.EDIT_RATE * (len(passage) - 1))
            text += "\n " + edited(passage, k % 2 * allowed).upper().replace(" ", " - ") + " " + prose(20)
            planted.add((k, item))
        docs.append((k, text, "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, "So: " + PASSAGES[0][1], "x"), (1002, "many " * 50_000 + PASSAGES[1][1] * 3, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*PASSAGES, PASSAGES[0], (77, None), (78, ""), (79, "the"), (80, "?!")], "item_id long, text string")
    got = decontaminate.find_passages(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == planted | {(None, 0), (1002, 1)}
    assert len([r for r in got if r["doc_id"] == 1002]) == 3
    exact = next(r for r in got if r["doc_id"] is None)
    assert (exact["start"], exact["end"], exact["edits"]) == (4, 3 + len(PASSAGES[0][1]), 0)
    clean = decontaminate.without_benchmark(table, benchmark)
    assert clean.columns == table.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, *_ in docs} - {d for d, _ in planted} - {None, 1002}


@pytest.mark.parametrize("chars", [200, 10**6])
def test_benchmark_in_blocks(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
    docs = spark.createDataFrame([(k, f"{prose(9)} {p} {prose(9)}") for k, p in PASSAGES[:8]], "doc_id long, text string")
    benchmark = spark.createDataFrame(PASSAGES[:8], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(docs, benchmark).collect()} == {(k, k) for k in range(8)}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.without_benchmark(docs.limit(0), benchmark).count() == 0
