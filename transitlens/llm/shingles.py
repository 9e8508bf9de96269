"""Hashed sets of word shingles, made for whole texts at a time with numpy."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and turns the six kinds of ASCII white space into a space.
PLAIN = bytes(32 if c in (32, *range(9, 14)) else c + 32 if 65 <= c <= 90 else c for c in range(256))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def word_hashes(text: str, table: bytes = PLAIN) -> np.ndarray:
    """A 64-bit hash of every word, in order; ``table`` maps what parts words to a space."""
    return words_with_starts(np.frombuffer(text.encode("utf-8", "replace").translate(table), np.uint8))[0]


def words_with_starts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``raw``, which spaces part."""
    size = len(raw)
    if size > len(_powers["up"]):
        for name, step in (("up", _STEP), ("down", _BACK)):
            powers = np.full(2 * size, step)
            powers[0] = 1
            _powers[name] = np.multiply.accumulate(powers)
    edge = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
    start, stop = edge[::2], edge[1::2]
    # A word is a polynomial in its bytes: a difference of running sums, shifted to its start.
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(raw * _powers["up"][:size], out=sums[1:])
    return _mix((sums[stop] - sums[start]) * _powers["down"][start] + (stop - start).astype(np.uint64)), start


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    if not text:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(text)
    take = min(words, len(hashes))
    if not take:
        return hashes
    count = len(hashes) - take + 1
    total = np.full(count, take, np.uint64)
    for k in range(take):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return np.unique(_mix(total))
