"""Token ids of a corpus as compact binary files: Simple-8b words with vectorised coding.

Each 64-bit word holds a selector in its top four bits and, below, as many ids of the selector's
width as fit. Selector 15 is an escape for values of 2^60 and more, which stand in a list of their
own. Ids are coded in blocks of ``BLOCK`` with the first word of each block on record, so that blocks
are coded side by side with NumPy and can be read alone.

A file is a row of self-contained groups, each of whole documents: header, document ids, null flags,
lengths, block offsets, words and escaped values, all little-endian.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.shared import ShardWriter, new_folder, written
from reviewlake.llm.tokens import piece_encoder, tokenizer_json

END_ID = 2
BLOCK = 1024
GROUP_IDS = 1 << 20
FILE_BYTES = 32 << 20
#: Bits per id and ids per word, by selector.
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0], dtype=np.uint64)
COUNTS = np.array([240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 15
_LIMITS = np.left_shift(np.uint64(1), WIDTHS[:ESCAPE])
_HEADER = struct.Struct("<4sIQQII")
_MAGIC = b"S8B1"


def encode_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escaped values of unsigned 64-bit ``values``."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(COUNTS.max())), dtype=np.uint64)
    grid = np.zeros(blocks * BLOCK, dtype=np.uint64)
    grid[:n] = values
    padded[:, :BLOCK] = grid.reshape(blocks, BLOCK)
    need = np.searchsorted(_LIMITS, padded.ravel(), side="right").astype(np.uint8).reshape(padded.shape)
    # For each position the selector that takes most ids from there: widen the window, narrow the width.
    selector = np.maximum(need[:, :BLOCK], ESCAPE - 1)
    widest, seen = need[:, :BLOCK].copy(), 1
    for s in range(ESCAPE - 2, -1, -1):
        for seen in range(seen, int(COUNTS[s])):
            np.maximum(widest, need[:, seen : seen + BLOCK], out=widest)
        seen = int(COUNTS[s])
        fits = widest <= s
        if not fits.any():
            break
        selector[fits] = s
    # Walk all blocks at once, a word at a time.
    at, end = np.zeros(blocks, dtype=np.int64), np.full(blocks, BLOCK)
    if blocks:
        end[-1] = n - (blocks - 1) * BLOCK
    row, steps = np.arange(blocks), []
    while (live := at < end).any():
        steps.append(np.where(live, at, -1))
        at = at + np.where(live, COUNTS[selector[row, np.minimum(at, BLOCK - 1)]], 0)
    starts = np.array(steps, dtype=np.int64).reshape(len(steps), blocks).T
    block, step = np.nonzero(starts >= 0)
    start = starts[block, step]
    chosen = selector[block, start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen != ESCAPE]):
        mine = np.flatnonzero(chosen == s)
        for k in range(int(COUNTS[s]) if WIDTHS[s] else 0):
            words[mine] |= padded[block[mine], start[mine] + k] << np.uint64(k * int(WIDTHS[s]))
    escaped = padded[block[chosen == ESCAPE], start[chosen == ESCAPE]]
    return words, np.searchsorted(block, row).astype(np.uint64), escaped


def decode_ids(words: np.ndarray, first: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_ids`` was given."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    ends = np.cumsum(counts)
    # A block's last word may have room left; later blocks start at their own multiple of BLOCK.
    start = ends - counts
    block = np.searchsorted(first, np.arange(len(words)), side="right") - 1
    start += block * BLOCK - start[first.astype(np.int64)][block]
    out = np.zeros(len(first) * BLOCK + int(COUNTS.max()), dtype=np.uint64)
    # Backwards by width would let padding overwrite ids, so padding is cut off at the block's end.
    for s in np.unique(chosen):
        mine = chosen == s
        if s == ESCAPE:
            out[start[mine]] = escaped
        elif WIDTHS[s]:
            mask, limit = (np.uint64(1) << WIDTHS[s]) - np.uint64(1), (block[mine] + 1) * BLOCK
            for k in range(int(COUNTS[s])):
                to, value = start[mine] + k, (words[mine] >> np.uint64(k * int(WIDTHS[s]))) & mask
                inside = to < limit
                out[to[inside]] = value[inside]
    return out[:n]


def pack_group(doc_ids: list[int | None], docs: list[bytes]) -> bytes:
    """One group of a file: whole documents with their ids as unsigned 32-bit integers."""
    values = np.frombuffer(b"".join(docs), dtype="<u4").astype(np.uint64)
    words, first, escaped = encode_ids(values)
    absent = np.array([d is None for d in doc_ids], dtype=np.uint8)
    keys = np.array([0 if d is None else d for d in doc_ids], dtype="<i8")
    lengths = np.array([len(d) // 4 for d in docs], dtype="<u8")
    head = _HEADER.pack(_MAGIC, len(docs), len(values), len(words), len(first), len(escaped))
    return b"".join([head, keys.tobytes(), absent.tobytes(), lengths.tobytes(),
                     *(part.astype("<u8").tobytes() for part in (first, words, escaped))])


def read_groups(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, lengths and all token ids of each group of a file."""
    at = 0
    while at < len(data):
        magic, docs, ids, words, blocks, escaped = _HEADER.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError(f"no group of token ids at byte {at}")
        at += _HEADER.size
        parts = []
        for kind, n in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", blocks), ("<u8", words), ("<u8", escaped)):
            parts.append(np.frombuffer(data, dtype=kind, count=n, offset=at))
            at += parts[-1].nbytes
        keys, absent, lengths, first, coded, raw = parts
        yield [None if a else int(k) for k, a in zip(keys, absent, strict=True)], lengths.astype(np.int64), decode_ids(coded, first, raw, ids)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) below ``folder`` in ascending doc_id order.

    A null text counts as empty; every document ends with ``end_id``. Null doc_ids come first, and rows
    with one doc_id follow each other in any order. Returns one row per file: file, partition, number, n_ids.
    """
    end = array("I", [end_id]).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, out = piece_encoder(tokenizer), ShardWriter(folder, ".s8b", FILE_BYTES)
        keys, texts, waiting, in_file = [], [], 0, 0

        def flush() -> None:
            nonlocal waiting, in_file
            if texts:
                out.write(pack_group(keys, texts))
                in_file += waiting
                keys.clear()
                texts.clear()
                waiting = 0

        def report() -> pd.DataFrame:
            nonlocal in_file
            row = pd.DataFrame({"file": [out.name], "partition": [out.partition], "number": [out.number], "n_ids": [in_file]})
            out.close()
            in_file = 0
            return row

        for batch in batches:
            found = encoder.encode(batch["text"].tolist())
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), found, strict=True):
                keys.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(ids + end)
                waiting += len(ids) // 4 + 1
                if waiting >= GROUP_IDS:
                    flush()
                    if out.full:
                        yield report()
        flush()
        if out.open:
            yield report()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInPandas(write, "file string, partition int, number int, n_ids long"), "token-files")


def read_tokens(spark: SparkSession, folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of the files that ``write_tokens`` wrote and listed in ``files``.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, unless ``with_ids``
    is false, ids.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                before = 0
                for keys, lengths, ids in read_groups(data):
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    spans = list(zip((ends - lengths).tolist(), ends.tolist(), strict=True))
                    found = pd.DataFrame({
                        "file": path.rsplit("/", 1)[-1], "doc_id": pd.array(keys, dtype="Int64"),
                        "in_file": before + ends - lengths, "n_tokens": lengths,
                        "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in spans]})
                    if with_ids:
                        found["ids"] = [ids[a:b].astype(np.int64) for a, b in spans]
                    before += int(ends[-1])
                    yield found

    schema = "file string, doc_id long, in_file long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    # One row per file of many megabytes: a small table even for a large corpus.
    earlier = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    if not files.take(1):
        return spark.createDataFrame([], schema).select(
            "doc_id", F.col("in_file").alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.s8b").load(folder)
    found = stored.select("path", "content").mapInPandas(decode, schema)
    return found.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def store_and_read(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Write the ids of ``docs`` to new files in the shared folder and read them back."""
    folder = new_folder(docs.sparkSession, "tokens")
    files = write_tokens(docs, folder, tokenizer or tokenizer_json("byte_bpe_50k.json"))
    return read_tokens(docs.sparkSession, folder, files, with_ids)
