"""Distances between sources compared with plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewlake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, term string, count string"


def plain(rows, min_docs, top):
    """All result rows, from whole numbers without bounds."""
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")])
            for text, lang, source in rows]
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        held[lang].update(set(terms))
    result = []
    for lang, source in sorted({(a, b) for a, b, _ in docs}):
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def share(group, term, lang=lang, kept=kept):
            total = sum(counts[lang, group][t] for t in kept)
            return 1 + 10**9 * (counts[lang, group][term] + 2) // (total + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        pairs = [(-sum(apart(share(source, t), share(other, t)) for t in kept), other)
                 for lg, other in {(a, b) for a, b, _ in docs} if lg == lang and other != source]
        terms = [(-apart(share(source, t), share(None, t)), t) for t in kept
                 if counts[lang, source][t] and share(source, t) > share(None, t)]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return result


def test_equals_plain_sums(spark):
    chance = random.Random(4)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90)] + ["Éa", "éa", "ZZ", "zz", "日本"]
    rows = [(None, None, None), ("", "x", "empty"), ("...123", "x", "marks"), ("only here", "lonely", "one")]
    for _ in range(300):
        source = min(int(chance.expovariate(0.7)), 6)
        text = chance.choice([" ", "-", "\n"]).join(chance.choice(words[source * 8 : source * 8 + 50]) for _ in range(chance.randrange(30)))
        rows.append((text, chance.choice(["x", "y", None]), f"s{source}"))
    docs = spark.createDataFrame([(k, *row, "a", "b") for k, row in enumerate(rows)], DOCS)
    found = [tuple(r) for r in divergence.source_divergence(docs, min_docs=4, top=5).collect()]
    assert sorted(found) == sorted(plain(rows, 4, 5))


def test_walk_over_blocks_of_any_shape():
    chance = np.random.default_rng(1)
    for n_rows, n_columns, share in [(1, 1, 1.0), (3, 70, 0.1), (40, 5, 0.3), (17, 300, 0.02), (5, 5, 0.0)]:
        matrix = chance.integers(1, 10**6, (n_rows, n_columns)) * (chance.random((n_rows, n_columns)) < share)
        matrix = matrix[:, matrix.any(0)]
        totals = matrix.sum(1) + 5
        rows, columns = np.nonzero(matrix)
        p = divergence.shares(matrix, totals[:, None], 400)
        expected = divergence._apart(p[:, None], p[None]).sum(-1)
        assert (divergence.pair_sums(rows, columns, matrix[rows, columns], totals, 400) == expected).all()


def test_large_counts_stay_exact():
    counts, total = 3 * 10**13, 10**15
    assert divergence.shares(np.array([counts]), np.array([total]), 7)[0] == 1 + 10**9 * (counts + 2) // (total + 14)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
