"""Fast exact token ids of whole texts inside Spark tasks.

A byte-level BPE tokenizer never merges across a space that follows a visible
character, nor from a letter to a punctuation mark, so texts can be cut there
and encoded part by part.  Arrow finds the different parts of many texts at
once; only these are encoded, and each process keeps the ids of those it has
met.  That is several times faster than encoding every text anew and gives the
same ids.
"""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Parts used lately and before that a process keeps, each.
_KEPT_PARTS = 400_000
# Longer parts, as of texts without spaces, are not kept.
_KEPT_LENGTH = 64
# Text cut into parts at a time.
_CHUNK_BYTES = 8 << 20
_PROCESS_STATE = "citypulse_token_cache"
_LETTERS, _MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "!-&(-/:-@\\[-`{-~"  # no apostrophe
_VISIBLE, _LETTER = 1, 2


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _visible_bytes() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for every byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in plain}
    for k, b in enumerate(b for b in range(256) if b not in table):
        table[b] = chr(256 + k)
    return table


def _endings() -> np.ndarray:
    """What the last two bytes before a place tell: a letter, another visible character or neither for sure."""
    last = np.arange(1 << 16) & 255
    kinds = np.where((last > 32) & (last != 127), _VISIBLE, 0).astype(np.uint8)
    for c in map(chr, range(128, 1 << 16)):
        if c.isspace():
            kinds[int.from_bytes(c.encode()[-2:])] = 0
    for c in re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x250)))):
        if c.isascii():
            kinds[last == ord(c)] = _LETTER
        else:
            kinds[int.from_bytes(c.encode())] = _LETTER
    return kinds


def _beginnings() -> np.ndarray:
    """What must end before a byte for a part to begin with it; 0 if none does."""
    needed = np.zeros(256, np.uint8)
    needed[list(b" \t\n\v\f\r")] = _VISIBLE
    needed[[ord(c) for c in re.findall(f"[{_MARKS}]", "".join(map(chr, range(128))))]] = _LETTER
    return needed


class Remembered(dict):
    """Values computed once, as long as they stay in use."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.earlier = compute, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _KEPT_PARTS:  # what is not asked for again before the next time goes
            self.earlier = self.copy()
            self.clear()
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts to native (little-endian) 32-bit ids, remembering the ids of their parts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.visible, self.endings, self.beginnings = _visible_bytes(), _endings(), _beginnings()
        self.known = Remembered(self._part)
        # no entry of the vocabulary goes from one kind of these characters to another, so BPE needs no split first
        self.simple = re.compile(f"[ \n]?[{_LETTERS}0-9{_MARKS}]+")

    def _part(self, part: str) -> bytes:
        if self.simple.fullmatch(part):
            merged = self.model.tokenize(part.encode().decode("latin-1").translate(self.visible))
            return array("I", [p.id for p in merged]).tobytes()
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as bytes; null or empty texts have none."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as bytes, in order; null or empty texts have none."""
        if not len(texts):
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data, low = np.frombuffer(data or b"", np.uint8), 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(starts, starts[low] + _CHUNK_BYTES, "right")) - 1)
            yield from self._encode_chunk(data[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
            low = high

    def _encode_chunk(self, data: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
        """Ids of the texts that lie one after the other in ``data``, from each of ``starts`` to the next."""
        places = np.flatnonzero(self.beginnings[data[1:]]) + 1
        before = data[places - 2].astype(np.uint16) << 8 | data[places - 1]
        places = places[self.endings[before] >= self.beginnings[data[places]]]
        cuts = np.sort(np.concatenate([starts, places]), kind="stable")
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        ids = pa.array([self.known[p] if len(p) <= _KEPT_LENGTH else self._part(p) for p in parts.dictionary.to_pylist()],
                       pa.large_binary()).take(parts.indices)
        _, offsets, joined = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(cuts, starts)].tolist()
        joined = memoryview(joined or b"")
        for a, b in zip(ends, ends[1:]):
            yield bytes(joined[a:b])


def process_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, shared by all its tasks."""
    state = sys.modules.setdefault(_PROCESS_STATE, types.ModuleType(_PROCESS_STATE))
    if getattr(state, "path", None) != path:
        state.path, state.encoder = path, WordEncoder(path)
    return state.encoder


def release_encoder() -> None:
    """Free the memory of this process's encoder, for tasks that do other work and need much of their own."""
    sys.modules.pop(_PROCESS_STATE, None)
