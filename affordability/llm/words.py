"""Hashes of all words of many texts at once, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text that are hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_EXACT = np.arange(256, dtype=np.uint64) + 1
_LOWER = _EXACT.copy()
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """``x`` (unsigned 64-bit) with all bits depending on one another."""
    x = x + np.uint64(salt * _BASE & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


@dataclass
class WordBlock:
    """Some texts' words in order: text number, first byte, end, and hash.

    Words are runs of characters other than ASCII white space.  Bytes count
    from the start of ``data``, where the texts lie at ``origin``.
    """

    first_text: int
    data: np.ndarray
    origin: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def word_blocks(texts: Sequence[str | None], fold_case: bool = True) -> Iterator[WordBlock]:
    """Blocks of whole texts, in order; a null text has no words.  ``fold_case`` takes A-Z as a-z."""
    pending: list[bytes] = []
    first = size = 0
    for number, text in enumerate(texts):
        data = (text or "").encode()
        if pending and size + len(data) > BLOCK_BYTES:
            yield _block(first, pending, fold_case)
            pending, first, size = [], number, 0
        pending.append(data)
        size += len(data) + 1
    if pending:
        yield _block(first, pending, fold_case)


def _block(first: int, texts: list[bytes], fold_case: bool) -> WordBlock:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    origin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    start, end = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if fold_case else _EXACT)[data] * up[:-1], out=sums[1:])
    text = np.searchsorted(origin, start, side="right") - 1
    return WordBlock(first, data, origin[:-1], text, start, end, mixed((sums[end] - sums[start]) * down[start]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; empty if there are fewer words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + words[at : at + count]
    return mixed(total)
