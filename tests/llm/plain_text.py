"""Slow but simple versions of the text jobs, to compare results with."""

from __future__ import annotations

import re
from collections import defaultdict

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every document, from all pairs."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def overlap(text: str | None, items: list[tuple[int, str | None]], size: int = 13) -> tuple[int, int, list[str]]:
    """Words, words inside benchmark windows, and the items found, by trying every window everywhere."""
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = split(text), set(), defaultdict(bool)
    for item, passage in items:
        own = split(passage)
        need = min(size, len(own))
        for s in range(len(own) - need + 1) if own else ():
            for at in range(len(words) - need + 1):
                if words[at:at + need] == own[s:s + need]:
                    hit.update(range(at, at + need))
                    found[str(item)] = True
    return len(words), len(hit), sorted(found)
