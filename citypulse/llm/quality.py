"""Text quality from a small convolutional network over bytes, in numpy.

Every byte is one of 512 symbols: its value, and whether the last four bytes
already stood within the previous few, which shows repetition.  Learned
filters slide over three symbols at a time, two places a step.  Their responses are
averaged in overlapping chunks that cover the whole text, the strongest chunk
counts for each filter, and a logistic unit combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.words import text_slices

WIDTH, STRIDE, FILTERS = 3, 2, 8
# Filter places in half a chunk.
HALF = 32
_STEP = HALF * STRIDE
# A text repeating itself within 24 bytes does so at one of these distances.
_LAGS = range(13, 25)
# Longer texts are cut into overlapping parts, to bound memory.
_PART = _STEP * 8192


@dataclass
class ByteNetwork:
    """Filters (width, symbol, filter), their offsets, and the weights of the last unit."""
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, coded: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest mean response of each filter for texts laid out by :func:`lay_out`, and the half chunk it begins in."""
        response = np.tile(self.offsets, (len(coded) // STRIDE, 1))
        for k in range(WIDTH):
            places = coded[k::STRIDE]
            response[:len(places)] += np.take(self.filters[k], places, axis=0)
        np.maximum(response, 0, out=response)
        halves = (lengths + _STEP - 1) // _STEP + 1  # with the padding after each text
        first = np.concatenate([[0], np.cumsum(halves)[:-1]])
        places = np.maximum(1, (lengths - WIDTH) // STRIDE + 1)
        for a, n, b in zip((first * HALF).tolist(), places.tolist(), ((first + halves) * HALF).tolist()):
            response[a + n:b] = 0
        sums = response.reshape(-1, HALF, FILTERS).sum(axis=1)
        sums[:-1] += sums[1:].copy()
        sizes = np.clip(np.repeat(places, halves) - HALF * (np.arange(len(sums)) - np.repeat(first, halves)), 0, 2 * HALF)
        means = sums / np.maximum(sizes, HALF // 2)[:, None]  # a last bit of text is no chunk of its own
        means[sizes == 0] = 0
        best = np.maximum.reduceat(means, first)
        hit = means == np.repeat(best, halves, axis=0)
        where = np.minimum.reduceat(np.where(hit, np.arange(len(sums))[:, None], len(sums)), first)
        return best, where

    def probabilities(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(best @ self.weights + self.bias, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of every whole text."""
        out = []
        for data, ends in text_slices(texts):
            owners, parts = [], []
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                for low in range(a, max(b, a + 1), _PART):
                    owners.append(i)
                    parts.append(data[low:min(b, low + _PART + _STEP)])
            best = np.concatenate([self.features(*lay_out(parts[k:k + 256]))[0] for k in range(0, len(parts), 256)])
            starts = np.searchsorted(owners, np.arange(len(ends) - 1))
            out.append(self.probabilities(np.maximum.reduceat(best, starts)))
        return np.concatenate(out) if out else np.zeros(0)


def lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of texts one after another, each from a half chunk's start and followed by empty space; and their lengths."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(((lengths + _STEP - 1) // _STEP + 1) * _STEP)])
    data = np.zeros(int(starts[-1]), np.uint8)
    for at, text in zip(starts.tolist(), texts):
        data[at:at + len(text)] = text
    four = np.zeros(len(data), np.uint32)
    for k in range(4):
        four[3:] |= data[k:len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    again = np.zeros(len(data), dtype=bool)
    for lag in _LAGS:
        again[lag:] |= four[lag:] == four[:-lag]
    return data + again * np.int16(256), lengths


def fit_network(sample: list[tuple[str, int]], epochs: int = 15, batch: int = 32, rate: float = 0.02,
                seed: int = 7) -> ByteNetwork:
    """Fit all weights by Adam on the log loss, both labels counting the same."""
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.3, (WIDTH, 512, FILTERS))
    weights = np.where(np.arange(FILTERS) % 2, 1.0, -1.0)
    texts = [(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), y) for t, y in sample if t]
    labels = np.array([y for _, y in texts])
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return ByteNetwork(filters.astype(np.float32), np.zeros(FILTERS, np.float32), weights * 0, 0.0)
    size = filters.size
    state = np.concatenate([filters.ravel(), np.full(FILTERS, 0.1), weights, [0.0]])
    mean, spread, step = np.zeros_like(state), np.zeros_like(state), 0
    balance = 0.5 / np.bincount(labels, minlength=2) * len(labels)

    def network() -> ByteNetwork:
        return ByteNetwork(state[:size].reshape(filters.shape).astype(np.float32),
                           state[size:size + FILTERS].astype(np.float32), state[size + FILTERS:-1], float(state[-1]))

    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            some = order[low:low + batch]
            coded, lengths = lay_out([texts[i][0] for i in some])
            net = network()
            best, where = net.features(coded, lengths)
            error = (net.probabilities(best) - labels[some]) * balance[labels[some]] / len(some)
            grad = 1e-5 * state
            grad[size + FILTERS:-1] += error @ best
            grad[-1] += error.sum()
            _pass_back(net, coded, where, error[:, None] * net.weights, grad)
            step += 1
            mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad * grad
            state = state - rate * (1 - epoch / epochs) * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return network()


def _pass_back(net: ByteNetwork, coded: np.ndarray, where: np.ndarray, pull: np.ndarray, grad: np.ndarray) -> None:
    """Add the gradient of each filter's strongest chunk to the filter's symbols and offset."""
    size = net.filters.size
    places = where[:, :, None] * _STEP + STRIDE * np.arange(2 * HALF)
    inside = places + WIDTH <= len(coded)
    places = np.minimum(places, len(coded) - WIDTH)
    which = np.arange(FILTERS)[None, :, None]
    seen = [coded[places + k].astype(np.int64) for k in range(WIDTH)]
    response = sum(net.filters[k, seen[k], which] for k in range(WIDTH)) + net.offsets[None, :, None]
    share = pull[:, :, None] * ((response > 0) & inside & (seen[0] % 256 > 0)) / (2 * HALF)
    grad[size:size + FILTERS] += share.sum(axis=(0, 2))
    for k in range(WIDTH):
        cells = (k * 512 + seen[k]) * FILTERS + which
        grad[:size] += np.bincount(cells.ravel(), share.ravel(), size)


def quality_of(text: Column, network: ByteNetwork) -> Column:
    """Score (0 to 1, higher is better) of whole texts; null texts count as empty."""
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in texts:
            yield pa.array(network.score(some), pa.float64())

    return F.arrow_udf(scores, "double")(text.cast("string"))


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and :func:`quality_of` every text; other columns are not read."""
    return documents.select(F.col("doc_id").cast("long"), quality_of(F.col("text"), network).alias("score"))
