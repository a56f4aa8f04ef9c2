"""Sets of word n-grams as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_random = np.random.default_rng(20240304)
#: A random number for each byte, the same for both cases of A-Z.
BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
#: Odd factors for a byte's place in its word and a word's place in its n-gram.
PLACES = _random.integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping that spreads small differences over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in turn, and each text's number of words.

    Words are runs without ASCII white space, A-Z lower-cased.
    """
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(coded) + b" ", np.uint8)
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in coded)])))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    letters = data[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = PLACES[place % len(PLACES)]
    if lengths.max() > len(PLACES):
        factors = factors + (2 * (place // len(PLACES))).astype(np.uint64)
    return scrambled(np.add.reduceat(BYTES[letters] * factors, first) + lengths.astype(np.uint64)), counts


def joint_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * PLACES[i]
    return scrambled(total)


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its distinct n-grams, sorted; all its words as one if there are fewer than ``words``.

    Null texts and texts without words have none.
    """
    for block in blocks(texts):
        hashes, counts = word_hashes(block)
        runs = joint_hashes(hashes, words) if len(hashes) >= words else hashes[:0]
        end = 0
        for count in counts.tolist():
            start, end = end, end + count
            if count < words:
                yield joint_hashes(hashes[start:end], count) if count else hashes[:0]
                continue
            own = runs[start:end - words + 1]
            own.sort()
            new = own[1:] != own[:-1]
            yield own if new.all() else own[np.concatenate([[True], new])]


def blocks(texts: Iterable[str | None], chars: int = 100_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters, which fit a processor's cache."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    return int(scrambled(scrambled(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
