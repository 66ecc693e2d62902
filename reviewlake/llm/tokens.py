"""Token ids of whole texts with a public tokenizer file, encoding each distinct piece once.

Both tokenizer kinds split a text into words before they merge characters. A space or line's end that
follows a visible character always starts a new word, as does punctuation right after a letter or digit.
Texts are cut there, each distinct piece is encoded by the tokenizers library once, and a text's ids are
its pieces' ids joined. That gives the library's own ids at several times its speed, as words repeat
within a corpus. Texts are cut and ids joined for many texts at a time, with Arrow and NumPy.
"""

from __future__ import annotations

import functools
import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from reviewlake.llm.chars import groups

#: Texts are cut in groups of about so many characters.
GROUP_CHARS = 1 << 22
_SPACE, _LINE_END = b" \n"


def _bytes_of(chars: str) -> np.ndarray:
    """Which of the 256 bytes are among these ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode()))


_BLANK = _bytes_of(string.whitespace + "\x1c\x1d\x1e\x1f")
_PLAIN = _bytes_of(string.ascii_letters + string.digits)
#: An apostrophe may belong to the letters after it, as in "don't".
_PUNCTUATION = _bytes_of(string.punctuation.replace("'", ""))
#: Byte-level tokenizers write each byte as a visible character; those that are none come from U+0100 on.
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
#: White space beyond ASCII, by its two or three bytes read as a number.
_WIDE_BLANKS = {
    n: [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace() and len(c.encode()) == n] for n in (2, 3)}
#: Pieces after which a worker process starts a new memory, keeping the last one: about 170 bytes each.
REMEMBERED_PIECES = 500_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR), read by the driver and sent to tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of ``data`` (UTF-8), apart from the starts of texts."""
    visible = ~_BLANK[data]
    for n, lead in ((2, data == 0xC2), (3, (data >= 0xE1) & (data <= 0xE3))):
        at = np.flatnonzero(lead)
        code = sum(data[at + k].astype(np.int64) << 8 * (n - 1 - k) for k in range(n))
        visible[at[np.isin(code, _WIDE_BLANKS[n])] + n - 1] = False
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = visible[:-1] & ((data[1:] == _SPACE) | (data[1:] == _LINE_END))
    starts[1:] |= _PLAIN[data[:-1]] & _PUNCTUATION[data[1:]]
    # A line's end that stands alone is a piece of its own.
    starts[2:] |= starts[1:-1] & (data[1:-1] == _LINE_END) & visible[2:] & (data[2:] < 128)
    return starts


class PieceEncoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        # A space before a word becomes a letter of its own or is dropped.
        self._space = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Words of letters go straight to the library's model, others through all its steps."""
        words = [p for p in pieces if p.removeprefix(" ").isalpha()]
        text, normalizer = " ".join([w.removeprefix(" ") for w in words]), self._tokenizer.normalizer
        forms = (normalizer.normalize_str(text) if normalizer and text else text).split(" ")
        merge, space, found = self._tokenizer.model.tokenize, self._space, {}
        for word, form in zip(words, forms, strict=bool(words)):
            if form.isalpha():  # some letters become a letter and a mark
                letters = form if form.isascii() else form.encode().decode("latin-1").translate(_BYTE_LETTERS)
                found[word] = array("I", [t.id for t in merge(space + letters if word[0] == " " else letters)]).tobytes()
        others = [p for p in pieces if p not in found]
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        return found | {p: array("I", e.ids).tobytes() for p, e in zip(others, encoded, strict=True)}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as unsigned 32-bit integers in a row."""
        for _, some in groups(texts, len(texts), GROUP_CHARS):
            yield from self._encode_group(some)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        column = pa.array(texts, pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64, count=len(texts) + 1)
        size = int(bounds[-1])
        if not size:
            yield from [b""] * len(texts)
            return
        data = column.buffers()[2]
        starts = _piece_starts(np.frombuffer(data, dtype=np.uint8, count=size))
        starts[bounds[bounds < size]] = True
        cuts = np.append(np.flatnonzero(starts), size)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        found = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = pieces.indices.to_numpy()

        # Ids of the distinct pieces stand in a row; each piece of the texts takes its own from there.
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        taken = lengths[which]
        ends = np.append(0, np.cumsum(taken))
        shift = (np.cumsum(lengths) - lengths)[which] - ends[:-1]
        joined = ids[np.repeat(shift, taken) + np.arange(ends[-1])]
        of_text = ends[np.searchsorted(cuts, bounds)]
        for start, end in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
            yield joined[start:end].tobytes()

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces, from memory where they are known."""
        found = list(map(self._recent.get, pieces))
        missing = [p for p, ids in zip(pieces, found, strict=True) if ids is None]
        if len(self._recent) + len(missing) > REMEMBERED_PIECES:
            self._older, self._recent, missing = self._recent, {}, pieces
        again = {p: ids for p in missing if (ids := self._older.get(p)) is not None}
        new = again | self._encode([p for p in missing if p not in again])
        self._recent.update(new)
        return [new[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]


@functools.lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer, so that later tasks find its pieces."""
    return PieceEncoder(definition)
