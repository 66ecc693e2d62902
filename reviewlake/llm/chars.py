"""Texts as arrays of folded character codes, for NumPy work over many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

_SPACE = 32
#: Texts are handled in groups of about so many characters.
GROUP_CHARS = 1 << 20


@functools.lru_cache(maxsize=2)
def _folding(digits: bool) -> np.ndarray:
    """Code of the lower-case form of each letter (and digit, if asked); a space for all else."""
    codes = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x20000):  # what lies beyond is nearly all ideographs, which have no case
        ch = chr(c)
        codes[c] = ord(ch.lower()[0]) if ch.isalpha() or digits and ch.isalnum() else _SPACE
    return codes


def folded(texts: list[str], digits: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, text number, place in the text) of the characters of ``texts``, one after another.

    Letters are lower-cased; each run of other characters is one space, as is the end of a text.
    """
    raw = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    number = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    code = _folding(digits)[raw]
    kept = code != _SPACE
    kept[1:] |= code[:-1] != _SPACE
    kept = np.flatnonzero(kept)
    number = number[kept]
    return code[kept], number, kept - (np.cumsum(lengths) - lengths)[number]


def groups(texts: list[str], most: int = 128, chars: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first position, texts) of consecutive groups of at most ``most`` texts and about so many characters."""
    start = size = 0
    for k, text in enumerate(texts):
        if k > start and (size + len(text) > chars or k - start == most):
            yield start, texts[start:k]
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]
