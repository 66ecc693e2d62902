"""Lines shared by many documents, compared with counting them in plain Python."""

import random
from collections import Counter

from reviewlake.llm import line_runs

SPACE = " \t\n\v\f\r"


def plain(texts, min_docs):
    """(text, lines, dropped) of each text, by counting the keys of all lines."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    docs = [(t or "").split("\n") for t in texts]
    counts = Counter(k for lines in docs for k in {key(line) for line in lines} if k)
    kept = [[line for line in lines if counts[key(line)] < min_docs] for lines in docs]
    return [("\n".join(k), len(lines), len(lines) - len(k)) for k, lines in zip(kept, docs, strict=True)]


def made_texts(seed, n=400):
    chance = random.Random(seed)
    lines = [f"Line {k} of É text" for k in range(60)] + ["", " \t", " ", "ÀB", "àb"]
    texts = [None, "", "\n\n", "LINE 1 OF É TEXT\n" * 500]
    for _ in range(n):
        picked = [lines[min(int(chance.expovariate(0.1)), len(lines) - 1)] for _ in range(chance.randrange(1, 6))]
        texts.append("\n".join(chance.choice(["", " ", "\r"]) + chance.choice([p, p.lower()]) + chance.choice(["", "\t"]) for p in picked))
    return texts


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, row_a string, n_lines int")


def test_equals_plain_counting_over_many_batches(spark):
    texts = made_texts(3)
    rows = list(enumerate(texts))
    batches = [frame(spark, rows[k::6]) for k in range(6)]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_runs.without_common_lines(batches).collect()}
    assert found == dict(enumerate(plain(texts, 10)))


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a\nb"), (None, "a\nb"), (1, "a\nc"), (1, "a\nd")]
    found = line_runs.without_common_lines([frame(spark, rows)], min_docs=3).collect()
    assert sorted(r["text"] for r in found) == ["b", "b", "c", "d"]
    assert {r["row_a"] for r in found} == {"x"}


def test_empty_table(spark):
    assert line_runs.without_common_lines([frame(spark, [])]).collect() == []


def test_runs_are_merged_and_go_on_after_a_stop(spark, scratch_dir):
    lines = [line_runs.document_lines(frame(spark, [(k, f"shared\nonly {k}")])) for k in range(9)]
    for k, batch in enumerate(lines):  # each batch meets a new object, as after a restart
        line_runs.LineRuns(spark, scratch_dir, min_docs=3, fan_in=2).add(batch, str(k))
    runs = line_runs.LineRuns(spark, scratch_dir, min_docs=3, fan_in=2)
    runs.add(lines[0], "0")  # added before
    assert sorted(level for level, _ in runs._runs) == [0, 3]
    assert runs.common_lines().count() == 1
    assert line_runs.LineRuns(spark, scratch_dir, min_docs=10, fan_in=2).common_lines().count() == 0
