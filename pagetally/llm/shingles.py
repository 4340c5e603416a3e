"""Sets of hashed five-word shingles, made for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_random = np.random.default_rng(20)
BYTE = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE[SPACE] = 0
BYTE[65:91] = BYTE[97:123]  # A-Z count as a-z
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between ASCII white space, and each text's number of words."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(place.max() + 1, STEP | np.uint64(1)))
    return mix(np.add.reduceat(BYTE[data[starts[0]:]] * powers[place], starts - starts[0])), counts


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text of fewer than five words has its whole sequence as its one
    shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    size = max(len(words) - WORDS + 1, 0)
    runs = np.zeros(size, np.uint64)
    for i in range(WORDS):
        runs = runs * STEP + words[i : i + size]
    runs = mix(runs)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= WORDS:
            sets.append(np.unique(runs[at : at + count - WORDS + 1]))
        elif count:
            total = np.uint64(count)
            for h in words[at : at + count]:
                total = total * STEP + h
            sets.append(mix(np.array([total], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += count
    return sets
