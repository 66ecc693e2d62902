"""Groups of near-duplicate documents by MinHash with tensored banding, each link confirmed exactly.

A document is the set of its five-word shingles. Two small collections of MinHash bands are computed per
document; every pair of a band from the first and one from the second is the key of one table, so 2 * BANDS
bands serve BANDS^2 tables. Documents that meet in a table are candidates.

Documents with equal sets are one class from the start. Two sets can share no more shingles than each has in
common with any candidate, so candidates with too many shingles of their own are left out, which loses no link.
In each table's bucket the members are then compared with one leader, not with each other; links found so join
most groups. Where a bucket still spans several groups, each member outside its largest group is compared with
the members of other groups that it could be linked with, so no candidate pair that could join two groups is
left out. A few bits per document, set by its shingles, show for most such pairs that too many shingles differ;
only the other pairs are confirmed on their texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.chars import groups
from reviewlake.llm.shared import written
from reviewlake.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Documents are linked if their sets' intersection is so many hundredths of their union.
SIMILARITY = 75
#: MinHashes in a band, and bands in each of the two collections.
BAND_ROWS, BANDS = 2, 9
#: Words of 64 bits that show which of as many parts of a set hold an odd number of shingles.
PARITY_WORDS = 32
#: Characters whose shingles are made at a time, about; each takes some 60 bytes of a worker's memory.
GROUP_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


def _mix(x: np.ndarray) -> np.ndarray:
    """Bijection that spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, seed: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    with np.errstate(over="ignore"):
        base = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        return np.cumprod(base), np.cumprod(inverse)


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, capital letters as small ones; and which bytes separate words."""
    codes, spaces = _odd(256, 7), np.zeros(256, dtype=bool)
    codes[65:91] = codes[97:123]
    spaces[list(_SEPARATORS)] = True
    return codes, spaces


_CODES, _SPACES = _byte_codes()


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles.

    A text of fewer words gives one shingle of them all; without words the set is empty.
    """
    for _, some in groups(texts, chars=GROUP_CHARS):
        yield from _shingle_sets(some)


def _shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    power, inverse = _powers(1 << (len(data) - 1).bit_length())
    edges = np.diff(_SPACES[data].astype(np.int8))
    start, stop = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_CODES[data] * power[: len(data)])])
    word = _mix((total[stop] - total[start]) * inverse[start])
    first = np.searchsorted(start, np.concatenate([[0], ends]))
    factors, n = _odd(SHINGLE_WORDS, 11), max(0, len(word) - SHINGLE_WORDS + 1)
    shingle = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(factors):
        shingle += word[k : k + n] * factor
    shingle = _mix(shingle)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(shingle[a : b - SHINGLE_WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:  # the number of words keeps it apart from longer shingles
            yield _mix((word[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)


_MINHASHES = _odd(2 * BANDS * BAND_ROWS, 13)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The 2 * BANDS band hashes of a non-empty set: first one collection, then the other."""
    least = np.min([(shingles[k : k + 4096, None] * _MINHASHES).min(axis=0) for k in range(0, len(shingles), 4096)], axis=0)
    by_band = _mix(least.reshape(-1, BAND_ROWS) * _odd(BAND_ROWS, 17)).sum(axis=1, dtype=np.uint64)
    return _mix(by_band + np.arange(len(by_band), dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILARITY * (len(both) - shared)


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest of the whole set, and the bands of both collections, of each document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), *np.split(bands(s), 2)) if len(s) else (0, None, None, None)
                for s in shingle_sets(batch["text"].tolist())]
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "one", "two"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, one array<long>, two array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough, as edges (src, dst)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, known_set = None, None
        for batch in batches:
            keep = []
            for a, b, one, two in zip(batch["a"], batch["b"], shingle_sets(batch["text_a"].tolist()), batch["text_b"], strict=True):
                if b != known:  # rows of one leader follow each other
                    known, known_set = b, next(shingle_sets([two]))
                if similar(one, known_set):
                    keep.append((a, b))
            yield pd.DataFrame(keep, columns=["src", "dst"], dtype="int64")

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").mapInPandas(compare, "src long, dst long")


def _own_shingles(texts: DataFrame) -> DataFrame:
    """id and own (the number of its shingles that no other of ``texts`` has) of each document that has such."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"], shingle_sets(batch["text"].tolist()), strict=True):
                yield pd.DataFrame({"id": doc_id, "shingle": own.view(np.int64)})

    each = texts.mapInPandas(shingles, "id long, shingle long")
    single = each.groupBy("shingle").agg(F.count("*").alias("times"), F.min("id").alias("id")).where("times = 1")
    return single.groupBy("id").agg(F.count("*").alias("own"))


def _may_link(a: Column, b: Column) -> Column:
    """Whether two documents (n, common) have enough shingles in common with others to be linked."""
    most = F.least(a["common"], b["common"])
    return most * (100 + SIMILARITY) >= (a["n"] + b["n"]) * SIMILARITY


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each part of a set, dealt by hash: whether it holds an odd number of shingles.

    Where the bits of two sets differ, the sets differ in at least one shingle.
    """
    part = (_mix(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def _parities(texts: DataFrame) -> DataFrame:
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_marked": batch["doc_id"], "parity": [parity(s) for s in shingle_sets(batch["text"].tolist())]})

    return texts.mapInPandas(marked, "_marked long, parity array<long>")


def _may_be_close(a: str, b: str, n: Column) -> Column:
    """Whether so few parts of two sets of together ``n`` shingles differ that the documents can be linked."""
    differ = functools.reduce(Column.__add__, (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(PARITY_WORDS)))
    return differ * (100 + SIMILARITY) <= n * (100 - SIMILARITY)


def _first_shared(a: str, b: str) -> Column:
    """The first band that two documents have in common in one of the collections."""
    return F.coalesce(*(F.when(F.col(a)[k] == F.col(b)[k], F.col(a)[k]) for k in range(BANDS)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that can be reached over links, and ``kept`` marks the document
    that has it. Null and empty texts have no shingles and are linked with nothing, so they are kept. Rows
    with one doc_id count as one document; rows without a doc_id are kept, their component_id is null.
    """
    sketches = written(_sketches(docs), "shingle-sketches")
    named = sketches.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    classes = written(
        named.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                    F.first("one").alias("one"), F.first("two").alias("two")), "shingle-classes")
    entries = classes.select("id", "n", F.explode("one").alias("_one"), "two").select(
        "id", "n", "_one", F.explode("two").alias("_two")).select("id", "n", F.xxhash64("_one", "_two").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    met = written(entries.join(shared, "key"), "table-members")

    # Only documents that share a bucket are read again, with their whole texts.
    ids = met.select("id", "n").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
    texts = written(texts.dropDuplicates(["doc_id"]), "candidate-texts")
    linkable = ids.join(_own_shingles(texts), "id", "left").select(
        "id", F.struct("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")).alias("doc"),
    ).where(F.col("doc.common") * 100 >= F.col("doc.n") * SIMILARITY)
    members = written(met.select("key", "id").join(linkable, "id").select("key", "doc"), "linkable-members")
    leaders = members.groupBy("key").agg(F.min("doc").alias("leader"))
    led = members.join(leaders, "key").where((F.col("doc.id") != F.col("leader.id")) & _may_link(F.col("doc"), F.col("leader")))
    led = written(led.select(F.col("doc.id").alias("a"), F.col("leader.id").alias("b")).distinct(), "leader-pairs")
    links = written(_confirmed(led, texts), "links")
    vertices = members.select("doc.id").distinct()
    grouped = written(connected_components(vertices, links), "groups")

    placed = members.join(grouped, F.col("doc.id") == F.col("id")).select("key", "doc", "component")
    in_bucket = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    spans = in_bucket.groupBy("key").agg(F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
    sketch = classes.select(F.col("id").alias("_id"), "one", "two")
    spanning = written(placed.join(spans.where("parts > 1"), "key"), "spanning-buckets")
    parities = _parities(texts.join(spanning.select("doc.id").distinct(), F.col("doc_id") == F.col("id"), "left_semi"))
    open_ = spanning.join(sketch, F.col("doc.id") == F.col("_id")).join(parities, F.col("doc.id") == F.col("_marked"))
    open_ = written(open_.select("key", "doc", "one", "two", "parity", "component", F.col("largest.component").alias("largest")), "open-buckets")
    few = open_.where(F.col("component") != F.col("largest")).select(
        "key", F.col("doc").alias("other"), F.col("component").alias("apart"), F.col("one").alias("other_one"), F.col("two").alias("other_two"),
        F.col("parity").alias("other_parity"))
    # Of two members outside the largest group, only one is compared with the other, and each pair meets in
    # the first table that it shares.
    once = ((F.col("component") == F.col("largest")) | (F.col("other.id") > F.col("doc.id"))) & (
        F.col("key") == F.xxhash64(_first_shared("one", "other_one"), _first_shared("two", "other_two")))
    close = _may_link(F.col("other"), F.col("doc")) & once & _may_be_close("parity", "other_parity", F.col("other.n") + F.col("doc.n"))
    rest = few.join(open_, "key").where((F.col("apart") != F.col("component")) & close).select(
        F.greatest("other.id", "doc.id").alias("a"), F.least("other.id", "doc.id").alias("b")).join(led, ["a", "b"], "left_anti")
    more = written(_confirmed(rest, texts), "more-links")
    if more.take(1):
        grouped = written(connected_components(vertices, links.unionByName(more)), "groups")

    by_class = classes.join(grouped, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return sketches.join(by_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicate_groups`` keeps.

    Rows that share a doc_id stay or go together.
    """
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
