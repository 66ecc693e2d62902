"""Tokens, their binary files, and packing: round trips and brute-force comparisons on small rows."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlake.llm import packing, token_store, tokens

TEXTS = ["", "one, two. Three", "a  b \n c\n  d", " lead and trail ", "don't, 12.5, x,. ,", "Été  là, ́x", "tab\t x\0 y,",
         "<|endoftext|> is text", "word " * 5000, "word, " * 3,
         "cafe\u0301 cafe\u0301, a=\u0338 x\u0323\u0307. \u0915\u095c. E\u0130."]


def library_ids(name, text):
    """The ids as the library gives them for the text as a whole."""
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered", [600_000, 0])
def test_pieces_give_the_library_s_ids(name, remembered, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", remembered)
    encoder = tokens.PieceEncoder(tokens.tokenizer_json(name))
    for _ in range(2):
        found = encoder.encode(TEXTS)
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library_ids(name, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_letter_and_mark_gives_the_library_s_ids(name):
    letters = [f"a{c}b {c}" for c in map(chr, range(0x110000)) if c.isalpha()]
    around = [f"ab{c} x{c}, y{c}\n{c}z.{c} \n{c}" for c in map(chr, range(0x3100))]
    encoder = tokens.PieceEncoder(tokens.tokenizer_json(name))
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [e.ids for e in t.encode_batch(letters + around, add_special_tokens=False)]
    assert [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(letters + around)] == expected


def test_words_of_letters_skip_the_library_s_slow_steps():
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, pieces, **options):
            self.seen += pieces
            return self.tokenizer.encode_batch_fast(pieces, **options)

    encoder = tokens.PieceEncoder(tokens.tokenizer_json("word_bpe_49k.json"))
    encoder._tokenizer = watched = Watched(encoder._tokenizer)
    text = "Many words, größer мир than\nthe rest. It's 12"
    (found,) = encoder.encode([text])
    assert np.frombuffer(found, "<u4").tolist() == library_ids("word_bpe_49k.json", text)
    assert sorted(watched.seen) == ["\n", " 12", " It's", ",", "."]


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def get(self, key, default=None):
            self.looked_up += 1
            return super().get(key, default)

        def __getitem__(self, key):
            self.looked_up += 1
            return super().__getitem__(key)

    encoder = tokens.PieceEncoder(tokens.tokenizer_json("byte_bpe_50k.json"))
    encoder._recent = known = Counted()
    texts = ["one two " * 5000, "two one " * 5000]
    found = [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(texts)]
    assert found == [library_ids("byte_bpe_50k.json", t) for t in texts]
    assert 0 < known.looked_up < 20


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_word_coding_round_trip(values):
    given_values = np.array(values, dtype=np.uint64)
    words, first, escaped = token_store.encode_ids(given_values)
    assert token_store.decode_ids(words, first, escaped, len(values)).tolist() == values


def test_small_ids_share_words():
    words, _, _ = token_store.encode_ids(np.ones(1024, dtype=np.uint64))
    assert len(words) == 18  # 60 to a word


def test_token_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_store, "GROUP_IDS", 50)
    monkeypatch.setattr(token_store, "FILE_BYTES", 1000)
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(None, "no id", "x"), (7, "again", "x"), (99, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = token_store.store_and_read(docs).collect()
    start = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == start
        assert r["n_tokens"] == len(r["ids"]) and r["ids"][-1] == 2
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    in_order = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
    assert in_order == [None, *sorted(i for i, _, _ in rows if i is not None)]
    of = {r["doc_id"]: r["ids"] for r in got}
    assert of[99] == [2]
    assert of[1] == [*library_ids("byte_bpe_50k.json", TEXTS[1]), 2]


def test_token_files_of_an_empty_table(spark):
    assert token_store.store_and_read(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=20))
def test_plan_uses_every_piece_once(histogram):
    used = {}
    for times, lengths in packing.plan_sequences(histogram, 40):
        assert sum(lengths) <= 40 and times > 0
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == histogram


def test_plan_fills_gaps_exactly():
    # 9 + 1, 7 + 2 + 1 and 4 + 3 + 2 + 1 fill three sequences of ten.
    assert len(packing.plan_sequences({9: 1, 7: 1, 4: 1, 3: 1, 2: 2, 1: 3}, 10)) == 3


def test_packed_documents_tile_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_BUCKET", 20)
    rows = [(i, "word " * (i % 37), 1) for i in range(300)] + [(None, "no id", 1), (5, None, 1), (5, None, 1), (1000, "long " * 500, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = packing.pack_documents(docs, capacity=64).collect()
    assert len([r for r in got if r["piece"] == 0]) == len(rows)
    assert [r["length"] for r in sorted(got, key=lambda r: r["piece"]) if r["doc_id"] == 1000] == [64] * 7 + [53]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r["length"] for r in got)
    assert len(sequences) <= -(-total // 64) + 2
    assert packing.pack_documents(docs.limit(0)).count() == 0
