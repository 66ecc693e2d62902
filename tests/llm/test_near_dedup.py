"""Near-duplicate groups compared with all pairs of whole shingle sets."""

import os
import random
import re

import numpy as np

from reviewlake.llm import near_dedup

DOCS = "doc_id long, text string, component_id string, digest string"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """doc_id to (size of its set, smallest doc_id reachable over links), by comparing all pairs."""
    sets = {i: plain_set(t) for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            one, two = sets[a], sets[b]
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def found(spark, docs):
    rows = near_dedup.near_duplicate_groups(spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS)).collect()
    assert len(rows) == len(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows if r["doc_id"] is not None)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_groups_of_edited_copies(spark):
    chance = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    docs = []
    for _ in range(12):
        text = [chance.choice(words) for _ in range(chance.randrange(40, 400))]
        for _ in range(chance.choice([1, 2, 25])):
            copy = list(text)
            for _ in range(chance.randrange(0, max(2, len(text) // 50))):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            docs.append((len(docs), " ".join(copy)))
    chance.shuffle(docs)
    docs = [(k, t) for k, (_, t) in enumerate(docs)]
    assert found(spark, docs) == brute_force(docs)


def test_chain_of_drifting_copies(spark):
    # Each text shares enough with the next one only, so the group holds together by its links.
    docs = [(k, " ".join(f"w{n}" for n in range(10 * k, 10 * k + 120))) for k in range(40)]
    assert {c for _, c in brute_force(docs).values()} == {0}
    assert found(spark, docs) == brute_force(docs)


def test_odd_texts(spark):
    docs = [(9, None), (8, ""), (7, " \n\t"), (6, "one two"), (5, "ONE\vTWO"), (4, "one two three four"), (3, "É a b c d"),
            (2, "é a b c d"), (1, "a b c d e " * 30_000), (0, "\0 x y z w v"), (10, "one two"), (11, "a b c d e a b c d e")]
    assert found(spark, docs) == brute_force(docs)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, "a", "b"), (1, text, "a", "b"), (2, text, None, None), (None, text, "a", "b"), (None, None, "a", "b")], DOCS)
    got = sorted(map(tuple, near_dedup.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 46, 1, True), (1, 46, 1, True), (2, 46, 1, False), (None, 46, None, True), (None, 0, None, True)], key=str)
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 1]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = [(r["doc_id"], r["text"]) for r in table.collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicate_groups(table).collect()}
    assert got == brute_force(docs)


def test_tables_find_pairs_at_the_threshold():
    """Pairs of similarity 0.75 share a table nearly always; 2 * BANDS bands stand for BANDS^2 tables."""
    chance, hits = np.random.default_rng(1), 0
    for _ in range(1000):
        shingles = chance.integers(0, 2**63, 350, dtype=np.uint64)
        one, two = (near_dedup.bands(np.sort(s)).reshape(2, -1) for s in (shingles[:300], shingles[50:]))
        same = one == two
        hits += same[0].any() and same[1].any()
    assert hits >= 975  # these sets share 250 of 350, which is less than 0.75


def test_large_group_of_barely_dissimilar_copies(spark):
    # Each copy changes so many words that about half of the copies are linked with no other one.
    chance = random.Random(8)
    text = [f"w{k}" for k in range(220)]
    docs = []
    for k in range(160):
        copy = list(text)
        for place in chance.sample(range(len(copy)), chance.randrange(2, 8)):
            copy[place] = f"x{chance.randrange(4)}-{place}"
        docs.append((k, " ".join(copy)))
    expected = brute_force(docs)
    assert 5 < len({group for _, group in expected.values()}) < 160
    assert found(spark, docs) == expected


def test_parity_never_exceeds_the_difference():
    chance = np.random.default_rng(3)
    for size in (3, 300, 9000):
        a = np.unique(chance.integers(0, 1 << 62, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 5 :], chance.integers(0, 1 << 62, size // 9, dtype=np.uint64)]))
        differ = sum(int(x).bit_count() for x in (near_dedup.parity(a) ^ near_dedup.parity(b)).view(np.uint64))
        assert 0 <= differ <= len(np.setxor1d(a, b))
