"""How far apart the vocabularies of a language's sources lie, exactly, and which terms set each source apart.

The shares of terms in two groups of documents are compared by the triangular discrimination (p - q)^2 / (p + q), in
whole billionths. Most sources lack most terms, so the matrix of groups and terms is held as a K-squared tree: it is cut
into K x K quadrants again and again, and quadrants without any count are left out. Pairs of groups walk their trees
jointly. Where both lack a quadrant, every term adds the same, known amount, so only the number of terms is noted;
the walk ends at single terms that at least one of the two has.

The matrix is dealt to tasks in blocks of terms, and the sums of the blocks are added up. Memory of a task grows with
the square of the number of a language's sources, as does the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.shared import prefer_small_batches, written
from reviewlake.operators.relational import top_k_per_group

SCALE = 1_000_000_000
K = 4
#: Counts in a block of the matrix, about.
BLOCK_CELLS = 50_000
#: Quadrant pairs that the joint walk holds at a time.
WALK_PAIRS = 1 << 13

#: A-Z in lower case; a space for all other ASCII characters but a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) of whole texts; a row without term stands for each group there is."""

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            counts: dict = {}
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total, held = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = Counter(text.encode().translate(_FOLD).split())
                total.update(terms)
                held.update(terms.keys())
            for (lang, source), (total, held) in counts.items():
                n = len(total) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                     pa.array([None, *(t.decode() for t in total)], pa.string()),
                     pa.array([0, *total.values()], pa.int64()), pa.array([0, *map(held.__getitem__, total)], pa.int64())],
                    ["lang", "source", "term", "count", "docs"])

    prefer_small_batches(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")))
    parts = filled.mapInArrow(counted, "lang string, source string, term string, count long, docs long")
    return parts.groupBy(*_GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in whole billionths, at least 1."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + 2 * vocabulary).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """``_share`` of arrays: long division by three digits at a time, so that nothing overflows."""
    rest, share = counts + 2, np.zeros_like(counts)
    below = np.maximum(total + 2 * vocabulary, 1)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        share = share * 1000 + digits
    return share + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class QuadTree:
    """K-squared tree over the cells (row, column) that hold a value.

    ``levels[d][node]`` has the K x K children of a node of depth d: their places in the next level, or -1 for a
    quadrant without cells. Each level ends with a node that has no children, so that -1 leads to -1 again. The
    last level's children are places in the list of cells, as they were given.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int):
        self.depth = 1
        while K**self.depth < max(n_rows, n_columns):
            self.depth += 1
        self.levels = []
        place, at = np.arange(len(rows)), (rows.astype(np.int64), columns.astype(np.int64))
        for _ in range(self.depth):
            up = at[0] // K, at[1] // K
            width = int(up[1].max(initial=0)) + 1
            codes, node = np.unique(up[0] * width + up[1], return_inverse=True)
            children = np.full((len(codes) + 1, K * K), -1, dtype=np.int64)
            children[node, at[0] % K * K + at[1] % K] = place
            self.levels.insert(0, children)
            place, at = np.arange(len(codes)), (codes // width, codes % width)


def pair_sums(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """Sum over all columns of how far apart each two rows are; ``totals`` has the count of every row, even an empty one."""
    n_rows, n_columns = len(totals), int(columns.max(initial=-1)) + 1
    tree = QuadTree(rows, columns, n_rows, n_columns)
    none = shares(np.zeros_like(totals), totals, vocabulary)
    share = np.append(shares(counts, totals[rows], vocabulary), 0)  # the last is for rows without the column
    sums = np.zeros((n_rows, n_rows), dtype=np.int64)
    lacking = np.zeros_like(sums)  # columns that both rows lack
    i, j, m = (a.ravel() for a in np.indices((K, K, K)))
    root = 0 if len(rows) else -1
    waiting = [(0, np.array([[root, root, 0, 0, 0]]))]  # depth, (node, node, row, row, column) of pairs of quadrants
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > WALK_PAIRS:
            waiting += [(depth, part) for part in np.array_split(pairs, len(pairs) // WALK_PAIRS + 1)]
            continue
        children, side = tree.levels[depth], K ** (tree.depth - depth - 1)
        a, b, row, other, column = (pairs[:, k, None] for k in range(5))
        walk = np.stack([children[a, i * K + m], children[b, j * K + m], row * K + i, other * K + j, column * K + m], -1).reshape(-1, 5)
        inside = (walk[:, 2] <= walk[:, 3]) & (walk[:, 3] * side < n_rows) & (walk[:, 4] * side < n_columns)
        walk = walk[inside]
        empty = (walk[:, 0] < 0) & (walk[:, 1] < 0)
        _note_lacking(lacking, walk[empty], side, n_columns)
        walk = walk[~empty]
        if side > 1:
            waiting.append((depth + 1, walk))
            continue
        a, b, row, other, _ = walk.T
        apart = _apart(np.where(a < 0, none[row], share[a]), np.where(b < 0, none[other], share[b]))
        np.add.at(sums, (row, other), apart)
    sums += lacking * _apart(none[:, None], none[None, :])
    return np.triu(sums, 1) + np.triu(sums, 1).T


def _note_lacking(lacking: np.ndarray, walk: np.ndarray, side: int, n_columns: int) -> None:
    """Add the number of columns of empty quadrant pairs to all pairs of their rows."""
    if not len(walk):
        return
    n = -(-len(lacking) // side)
    quadrants = np.zeros((n, n), dtype=np.int64)
    np.add.at(quadrants, (walk[:, 2], walk[:, 3]), np.minimum(side, n_columns - walk[:, 4] * side))
    lacking += quadrants.repeat(side, 0).repeat(side, 1)[: len(lacking), : len(lacking)]


def _sums_of_block(block):
    """Sums of one language over one block of terms; rows without a term hold the groups' totals."""
    import pandas as pd

    groups = block[block["term"].isna()].sort_values("source")
    cells = block[block["term"].notna()]
    sources = groups["source"].to_numpy()
    sums = pair_sums(np.searchsorted(sources, cells["source"].to_numpy()), pd.factorize(cells["term"])[0],
                     cells["count"].to_numpy(np.int64), groups["count"].to_numpy(np.int64), int(block["vocabulary"].max()))
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iat[0], "source": sources[one], "item": sources[other], "value": sums[one, other]})


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of each two sources of a language."""
    blocks = kept.count() // BLOCK_CELLS + 1
    totals = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("total").alias("count"),
                           "vocabulary", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    counts = kept.select("lang", "source", "term", "count", F.lit(0).cast("long").alias("vocabulary"),
                         F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    sums = totals.unionByName(counts).groupBy("lang", "block").applyInPandas(
        _sums_of_block, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each group of documents that share ``lang`` and ``source``.

    Part "pair" ranks the other sources of the language by how far their terms' shares lie from the group's, summed
    over the terms found in at least ``min_docs`` documents of the language. Part "term" has the ``top`` terms that
    are more frequent in the group than in its whole language. Ties go to the smaller item. Terms are runs of letters
    of any script, A-Z in lower case. Null texts, languages and sources count as empty ones; repeated rows count each time.
    """
    counts = written(term_counts(docs), "term-counts")
    in_lang = Window.partitionBy("lang", "term")
    kept = written(
        counts.where("term IS NOT NULL").withColumn("in_docs", F.sum("docs").over(in_lang))
        .withColumn("lang_count", F.sum("count").over(in_lang)).where(F.col("in_docs") >= min_docs)
        .select(*_GROUP, "term", "count", "lang_count"), "kept-terms")
    of_lang = kept.groupBy("lang", "term").agg(F.sum("count").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total"))
    of_group = kept.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
    groups = written(counts.where("term IS NULL").select(*_GROUP).join(of_group, _GROUP, "left").join(of_lang, "lang", "left")
                     .na.fill(0), "groups")

    p = _share(F.col("count"), F.col("total"), F.col("vocabulary"))
    q = _share(F.col("lang_count"), F.col("lang_total"), F.col("vocabulary"))
    above = kept.join(groups, _GROUP).select(*_GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = above.select(*_GROUP, "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = [F.desc("value"), F.asc("item")]
    ranked = Window.partitionBy(*_GROUP).orderBy(*order)
    parts = {"pair": _pairs(kept, groups).withColumn("rank", F.row_number().over(ranked)),
             "term": top_k_per_group(terms, _GROUP, order, top)}
    pairs, terms = (df.select(*_GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts.items())
    return pairs.unionByName(terms)
