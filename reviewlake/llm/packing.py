"""Best-fit packing of token sequences into fixed-length training sequences.

A document is tokenized, closed with an end id and, only if it is longer than the capacity, cut
into pieces. How pieces can share a sequence depends on their lengths alone, and there are at most
``capacity`` different lengths. So the driver sees just a histogram, however large the corpus is.

From the longest length down, the planner looks up by direct address which one, two or three
available lengths fill the remaining gap exactly. If none do, the longest length that fits is put
in and the search repeats on the smaller gap. A combination is used as often as its lengths last, so
each step uses up one length and the plan stays small. Pieces are then numbered within their length
in parallel, and each number maps to its place in the plan.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.shared import written
from reviewlake.llm.tokens import piece_encoder, tokenizer_json

CAPACITY = 2048
END_ID = 0
#: Pieces that one task numbers within a length.
ROWS_PER_BUCKET = 50_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is a tokenizer file's text. A null or empty text is one piece holding the end id;
    rows that repeat give repeated pieces.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                ids = memoryview(ids + end)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, _PIECES)


def _exact_fill(count: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``; ``count`` has the pieces left per length."""
    if count[gap]:
        return [gap]

    def pair(total: int, left: np.ndarray) -> list[int] | None:
        small = np.arange(1, total // 2 + 1)
        fits = (left[small] > 0) & (left[total - small] > (small == total - small))
        return [total - int(small[k]), int(small[k])] if fits[k := int(fits.argmax())] else None

    if gap > 1 and (found := pair(gap, count)):
        return found
    for first in np.flatnonzero(count[: gap - 1])[::-1] if gap > 2 else ():
        count[first] -= 1
        found = pair(gap - int(first), count)
        count[first] += 1
        if found:
            return [int(first), *found]
    return None


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(sequences, lengths in each) that together use every piece of ``histogram`` (length to pieces) once."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    for length, pieces in histogram.items():
        count[length] = pieces
    plan = []
    while count.any():
        lengths, gap, left = [], capacity, count.copy()
        while gap and left[1 : gap + 1].any():
            # The first length is the longest there is; a lone exact fit would be a full piece.
            more = _exact_fill(left, gap) if lengths else None
            more = more or [int(np.flatnonzero(left[: gap + 1])[-1])]
            for length in more:
                left[length] -= 1
                gap -= length
            lengths += more
        used = np.bincount(lengths, minlength=capacity + 1)
        times = int((count[used > 0] // used[used > 0]).min())
        count -= times * used
        plan.append((times, lengths))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset (both long) to ``pieces``, whose column length lies in 1..capacity.

    Every row gets a place, repeated rows too; places in a sequence follow each other without gaps
    from 0. ``pieces`` must read the same rows each time, as a stored table does.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, sequence = [], 0
    placed = dict.fromkeys(histogram, 0)
    for times, lengths in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, placed[length], placed[length] + times, sequence - placed[length], offset))
            placed[length] += times
            offset += length
        sequence += times
    # As large as the plan, which has a step for each length at most: bounded by the capacity.
    places = F.broadcast(
        spark.createDataFrame(runs, "run_length long, first long, past long, shift long, offset long"))

    # A third of all pieces may have one length, so each length is numbered in buckets.
    buckets = max(1, sum(histogram.values()) // ROWS_PER_BUCKET) * 64
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_rank", F.row_number().over(in_bucket) - 1).join(starts, ["length", "_bucket"])
    rank = F.col("_base") + F.col("_rank")
    return (
        ranked.join(places, (F.col("length") == F.col("run_length")) & (rank >= F.col("first")) & (rank < F.col("past")))
        .withColumn("sequence_id", rank + F.col("shift"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place of every token piece of ``docs`` in a training sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset; an empty table gives no rows.
    """
    tokenizer = tokenizer or tokenizer_json("word_bpe_49k.json")
    return pack(written(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)
