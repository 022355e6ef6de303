"""Simple-8b word-aligned integer coding with vectorised decoding.

A 64-bit word holds a 4-bit selector and 60 bits of data: as many values as
fit at one width.  Selector 1 stands for 120 zeros, selector 0 for one value
of more than 60 bits, which is kept aside in order, so that no data word can
be mistaken for a selector.
"""

from __future__ import annotations

import numpy as np

# Values in a word and bits of each, for selectors 2 to 15.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60))
_ZERO_RUN = 120
_RUNS = sorted({_ZERO_RUN, *(c for c, _ in LAYOUTS)} - {1})
_POWERS = 2 ** np.arange(64, dtype=np.uint64)
# Bits of every value below 65,536.
_BITS = np.searchsorted(_POWERS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)
_COUNTS = np.array([1, _ZERO_RUN, *(c for c, _ in LAYOUTS)])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and oversized values of a uint64 array; each word takes as many values as can follow at one width."""
    n = len(values)
    padded = np.concatenate([values, np.zeros(_ZERO_RUN, np.uint64)])
    bits = (_BITS[padded] if padded.max() < len(_BITS) else np.searchsorted(_POWERS, padded, "right")).astype(np.uint8)
    widest = {1: bits}  # the most bits among so many values from each place on
    for count in _RUNS:
        half = max(c for c in widest if c < count and 2 * c >= count)
        both = widest[half]
        widest[count] = np.maximum(both[:len(both) - (count - half)], both[count - half:])
    selector = np.zeros(n, np.uint8)  # too wide for any layout unless one below fits
    for s in range(15, 0, -1):
        count, width = LAYOUTS[s - 2] if s > 1 else (_ZERO_RUN, 0)
        selector[widest[count][:n] <= width] = s
    jumps = (_COUNTS[selector] + np.arange(n)).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = jumps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen > 1]):
        count, bits = LAYOUTS[s - 2]
        here = np.flatnonzero(chosen == s)
        for k in range(count):
            words[here] |= padded[starts[here] + k] << np.uint64(k * bits)
    return words, values[starts[chosen == 0]]


def unpack(words: np.ndarray, oversized: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of packed words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selector])
    starts = ends - _COUNTS[selector]
    out = np.zeros(max(n, int(ends[-1]) if len(ends) else 0), np.uint64)
    for s in np.unique(selector):
        here = selector == s
        if s == 0:
            out[starts[here]] = oversized
        elif s > 1:
            count, bits = LAYOUTS[s - 2]
            mask = np.uint64((1 << bits) - 1)
            for k in range(count):
                out[starts[here] + k] = (words[here] >> np.uint64(k * bits)) & mask
    return out[:n]
