"""Vectorised 64-bit hashes of the words and word shingles of many texts.

Words are runs of bytes other than space and the control characters 9 to 13,
with A to Z lower-cased; all other bytes count as they are.  Python functions
here work on Arrow buffers and run inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_CHUNK_BYTES = 1 << 18
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    return mix(lowered + np.uint64(1))


def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[32, *range(9, 14)]] = True
    return table


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes words by a rolling sum of byte values times powers of a radix."""

    def __init__(self) -> None:
        self.values, self.spaces = _byte_values(), _is_space()
        self.up, self.down = _powers(_RADIX, _CHUNK_BYTES), _powers(_RADIX_INVERSE, _CHUNK_BYTES)

    def _chunk(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self.up):  # one word longer than a chunk
            self.up, self.down = _powers(_RADIX, n), _powers(_RADIX_INVERSE, n)
        letter = ~self.spaces[data]
        first = np.zeros(n + 1, dtype=bool)
        first[0] = first[n] = True
        first[breaks] = True
        before = np.empty(n, dtype=bool)
        before[0], before[1:] = False, letter[:-1]
        starts = np.flatnonzero(letter & (~before | first[:n]))
        after = np.empty(n, dtype=bool)
        after[-1], after[:-1] = False, letter[1:]
        ends = np.flatnonzero(letter & (~after | first[1:])) + 1
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=total[1:])
        return starts, mix((total[ends] - total[starts]) * self.down[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words begin (one more entry than texts)."""
        places, hashes = self.placed_words(data, offsets)
        return hashes, np.searchsorted(places, offsets)

    def placed_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and hash of every word."""
        places, hashes, at, end = [], [], int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = min(end, at + _CHUNK_BYTES)
            if stop < end:  # cut only between texts or before white space, so that no word is split
                inner = offsets[np.searchsorted(offsets, stop, "right") - 1]
                if inner > at:
                    stop = int(inner)
                else:
                    while stop > at and not self.spaces[data[stop]]:
                        stop -= 1
                    if stop == at:
                        stop = at + _CHUNK_BYTES
                        text_end = int(offsets[np.searchsorted(offsets, at, "right")])
                        while stop < text_end and not self.spaces[data[stop]]:
                            stop += 1
            breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
            starts, found = self._chunk(data[at:stop], breaks)
            places.append(starts + at)
            hashes.append(found)
            at = stop
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(places), np.concatenate(hashes)

    def shingle_sets(self, texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
        """For every text the sorted distinct hashes of its shingles of ``size`` words.

        A text of fewer words has one shingle, its whole word sequence;
        a null, empty or blank text has none.
        """
        for data, offsets in text_slices(texts):
            words, bounds = self.words(data, offsets)
            weights = mix(np.arange(101, 101 + size, dtype=np.uint64))
            rolled = np.zeros(0, np.uint64)
            if len(words) >= size:
                span = len(words) - size + 1
                rolled = words[:span] * weights[0]
                for k in range(1, size):
                    rolled += words[k:k + span] * weights[k]
                rolled = mix(rolled)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a >= size:
                    yield np.unique(rolled[a:b - size + 1])
                elif b > a:
                    whole = (words[a:b] * weights[:b - a]).sum(keepdims=True)
                    yield mix(whole + np.uint64(b - a))
                else:
                    yield np.zeros(0, np.uint64)


def text_slices(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of consecutive texts, about ``limit`` bytes at a time; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        base = int(offsets[at])
        yield data[base:int(offsets[stop])], offsets[at:stop + 1] - base
        at = stop
