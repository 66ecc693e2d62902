"""Finding passages of evaluation benchmarks in training documents, allowing for small edits.

If a text holds a passage of m characters with at most e edits, then the two share at least
m - q + 1 - q*e substrings of q characters, and these lie on at most e + 1 neighbouring diagonals
(place in the text minus place in the passage). So shared q-grams are counted in overlapping bands of
diagonals; bands with enough of them are aligned within the band, which gives the true edit count.
Letters are compared in lower case, digits as they are, and each run of other characters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.chars import folded, groups

Q = 12
#: Edits allowed per character of a passage.
EDIT_RATE = 0.05
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_OUTSIDE = 0xFFFFFFFF


def _grams(code: np.ndarray) -> np.ndarray:
    """Hash of the Q = 12 characters from each place on."""
    if len(code) < Q:
        return np.zeros(0, dtype=np.uint64)
    one = (code.astype(np.uint64) + np.uint64(1)) * _FACTORS[0]
    two = (one[:-1] * _FACTORS[1]) + (one[1:] ^ (one[1:] >> np.uint64(31)))
    four = (two[:-2] * _FACTORS[2]) + (two[2:] ^ (two[2:] >> np.uint64(29)))
    eight = (four[:-4] * _FACTORS[3]) + (four[4:] ^ (four[4:] >> np.uint64(32)))
    return (eight[:-4] * _FACTORS[4]) ^ four[8:]


def align(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best match of ``passage`` in ``text`` on diagonals first .. first + width - 1."""
    m, unit, along = len(passage), np.int64(1) << 40, np.arange(width)
    window = np.full(m + width, _OUTSIDE, dtype=np.int64)
    a, b = max(first, 0), min(first + m + width, len(text))
    window[a - first : b - first] = text[a:b]
    # Each cell has edits * unit + start, so that the least cell also knows where its match began.
    cost = along.copy()
    for k in range(m):
        step = cost + np.where(window[k : k + width] == passage[k], 0, unit)
        np.minimum(step[:-1], cost[1:] + unit, out=step[:-1])
        cost = np.minimum.accumulate(step - along * unit) + along * unit
    best = int(cost.argmin())
    return int(cost[best] >> 40), first + int(cost[best] & (unit - 1)), first + best + m


class PassageIndex:
    """Passages by their q-grams. Passages of fewer than Q characters are too short to tell and never match."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        self.items, self.codes = [], []
        for item, text in passages:
            code = folded([text], digits=True)[0]
            code = code[int(code[0] == 32) :][:-1] if len(code) > 1 else code[:0]
            if len(code) >= Q:
                self.items.append(item)
                self.codes.append(code.astype(np.int64))
        lengths = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        grams = [_grams(c) for c in self.codes]
        every = np.concatenate([*grams, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, dtype=np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slot(every)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item, start, end, edits) of each match, places as characters of the text."""
        found = []
        for first, some in groups(texts):
            found += [(first + k, *rest) for k, *rest in self._find(some)]
        return found

    def _find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        code, number, place = folded(texts, digits=True)
        grams = _grams(code)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        low, high = (np.searchsorted(self.grams, grams[at], side=s) for s in ("left", "right"))
        times = high - low
        entry = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        at, item = np.repeat(at, times), self.item[entry]
        inside = number[at] == number[np.minimum(at + Q - 1, len(number) - 1)]
        at, item, entry = at[inside], item[inside], entry[inside]
        if not len(at):
            return []
        # Each band spans two steps, so any e + 1 neighbouring diagonals lie within one band.
        step = self.edits[item] + 1
        band = (at - self.place[entry]) // step
        keys = np.stack([np.tile(number[at], 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        bands, shared = np.unique(keys, axis=1, return_counts=True)
        matches = {}
        for doc, k, b in bands[:, shared >= self.least[bands[1]]].T.tolist():
            begin, end = np.searchsorted(number, [doc, doc + 1])
            e = int(self.edits[k])
            edits, start, past = align(self.codes[k], code[begin:end], b * (e + 1) - int(begin) - e, 4 * e + 2)
            if edits <= e:
                matches.setdefault((doc, k), []).append((start + int(begin), past + int(begin), edits))
        found = []
        for (doc, k), places in matches.items():
            kept = []
            for start, end, edits in sorted(places):
                if kept and start < kept[-1][1]:  # bands overlap, so a match may be found twice
                    kept[-1] = min(kept[-1], (start, end, edits), key=lambda m: m[2])
                else:
                    kept.append((start, end, edits))
            found += [(doc, self.items[k], int(place[s]), int(place[e - 1]) + 1, n) for s, e, n in kept]
        return found


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over blocks of the benchmark of bounded size, so that a benchmark of any size can be searched for."""
    passages = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text").distinct()
    chars = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for k in range(blocks):
        yield PassageIndex([tuple(r) for r in passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place where a text of ``docs`` (doc_id, text) holds a passage of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, start, end (characters, end exclusive) and edits. Null or empty texts hold
    none; repeated documents are all reported, repeated passages once.
    """
    schema = "doc_id long, item_id long, start int, end int, edits int"
    texts = docs.where(F.length("text") > 0).select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)  # BLOCK_CHARS bounds its size

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                rows = [(ids[k], *rest) for k, *rest in sent.value.find(batch["text"].tolist())]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(texts.mapInPandas(search, schema))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` holds no passage of ``benchmark``."""
    for index in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)  # BLOCK_CHARS bounds its size

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                clean = np.ones(len(texts), dtype=bool)
                clean[[k for k, *_ in sent.value.find(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
