"""Toxicity scores from a lexicon matched with spelling errors.

The lexicon is a trie of abusive words and word stems.  A Levenshtein automaton
walks the trie, and the product of both is compiled once into one table of
states, so that all words of many texts advance together, a letter at a time.
Most words leave the table after two or three letters.

Around each match a window of text tells abuse from quotation: a match inside
quotation marks, or beside a word that reports speech, weighs less.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tokens import release_encoder
from citypulse.llm.words import WordHasher, mix

THRESHOLD = 0.3
MAX_LOOKALIKES = 3
WINDOW_CHARS = 60
_CHUNK_CHARS = 1 << 19
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = re.compile(r"[^\W\d_]*")
_OPENING, _CLOSING = "\"“«„", "\"”»“"
_REPORTING = re.compile(r"\b(said|says|wrote|writes|called|quoted?|the (?:word|term)|sagte|schrieb|dijo|escribió|a dit)\b")


@dataclass
class Lexicon:
    """Abusive ``words`` and ``stems`` with the share of toxic texts among those that hold them.

    ``spared`` are harmless words that differ from a listed one by a letter or
    mark; terms in ``exact`` have so many of those that letters must be right,
    and terms in ``unmasked`` so many with digits or symbols that none may stand inside.
    ``quoted`` and ``misspelt`` scale the weight of such matches; ``rest`` is
    the score of a text without any.
    """
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    spared: frozenset[str] = frozenset()
    exact: frozenset[str] = frozenset()
    unmasked: frozenset[str] = frozenset()
    quoted: float = 0.2
    misspelt: float = 0.8
    rest: float = 0.01


class LexiconScanner:
    """The product automaton of a lexicon, applied to many texts at once.

    A term may have one letter wrong, missing, added or swapped with the next.
    A digit or symbol between letters counts as a wrong or added letter, and
    also ends a word.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.terms = [*lexicon.words, *lexicon.stems]
        letters = sorted(set("".join(self.terms)))
        self.classes = np.array([1 if chr(c).isalpha() else 0 for c in range(1 << 16)], dtype=np.uint8)
        self.spaces = np.array([chr(c).isspace() for c in range(1 << 16)])
        for k, letter in enumerate(letters):
            self.classes[ord(letter)] = k + 2
        self._compile(letters)

    def _compile(self, letters: list[str]) -> None:
        trie: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for t, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                node = trie[node][letter]
            ends.setdefault(node, t)
        n_words = len(self.lexicon.words)

        # a state holds trie nodes with the errors made so far and, after the first of two swapped letters, the other one
        def closed(pairs: set[tuple[int, int, str]]) -> frozenset[tuple[int, int, str]]:
            missing = {(child, 1, "") for node, errors, _ in pairs if errors == 0 for child in trie[node].values()}
            return frozenset(pairs | missing)

        def best(state: frozenset[tuple[int, int, str]], strict: frozenset[str]) -> tuple[int, bool, bool]:
            """Term, whether it is misspelt and whether it is a stem found already; exact matches come first."""
            met = sorted((errors, ends[node]) for node, errors, awaited in state if not awaited and node in ends)
            for errors, t in met:
                if not errors or self.terms[t] not in strict:
                    return t, errors > 0, t >= n_words
            return -1, False, False

        start = closed({(0, 0, "")})
        numbers, table, queue = {start: 1, frozenset(): 0}, [[0] * (len(letters) + 2)], [start]
        for state in queue:
            row = [0]
            for letter in [None, *letters]:
                after: set[tuple[int, int, str]] = set()
                for node, errors, awaited in state:
                    if awaited:
                        if letter == awaited:
                            after.add((node, 1, ""))
                        continue
                    child = trie[node].get(letter)
                    if child is not None:
                        after.add((child, errors, ""))
                    if errors == 0:
                        after.add((node, 1, ""))
                        after.update((c, 1, "") for c in trie[node].values())
                        after.update((trie[c][letter], 1, first) for first, c in trie[node].items()
                                     if letter in trie[c] and letter != first)
                after = {(node, e, a) for node, e, a in after if a or not (e and (node, 0, "") in after)}
                next_state = closed(after) if after else frozenset()
                if next_state not in numbers:
                    numbers[next_state] = len(numbers)
                    queue.append(next_state)
                row.append(numbers[next_state])
            table.append(row)
        order = np.array([0, *(numbers[s] for s in queue)])
        self.table = np.zeros((len(numbers), len(letters) + 2), dtype=np.int32)
        self.table[order] = table
        # a row for words of letters alone and one for words with a mark inside
        self.term = np.full((2, len(numbers)), -1)
        self.fuzzy, self.stem = np.zeros((2, len(numbers)), dtype=bool), np.zeros((2, len(numbers)), dtype=bool)
        for masked, strict in enumerate((self.lexicon.exact, self.lexicon.unmasked)):
            found = [(-1, False, False), *(best(state, strict) for state in queue)]
            self.term[masked, order], self.fuzzy[masked, order], self.stem[masked, order] = zip(*found)

    def matches(self, text: str) -> Iterator[tuple[int, int, int, bool]]:
        """Start, end, term and whether it is misspelt, for every match in a lower-case text.

        A word can match more than once, with and without what follows a mark.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.append(self.classes[np.minimum(codes, 0xFFFF)], 0)
        letter = kinds > 0
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        mark = np.zeros(len(kinds), dtype=bool)
        mark[1:-1] = ~letter[1:-1] & letter[:-2] & letter[2:]
        inner = np.flatnonzero(mark)
        mark[inner] = ~self.spaces[np.minimum(codes[inner], 0xFFFF)]
        kinds[mark] = 1
        at = np.flatnonzero(first)
        starts, states, masked = at, np.ones(len(at), dtype=np.int32), np.zeros(len(at), dtype=np.int8)
        while len(at):
            stem = self.stem[masked, states]
            for k in np.flatnonzero((~letter[at] | stem) & (self.term[masked, states] >= 0)):
                yield (int(starts[k]), int(at[k]), int(self.term[masked[k], states[k]]),
                       bool(self.fuzzy[masked[k], states[k]]))
            over = (kinds[at] == 0) | stem & ~self.fuzzy[masked, states]
            states = np.where(over, 0, self.table[states, kinds[at]])
            alive = states > 0
            masked = (masked | mark[at])[alive]
            at, starts, states = at[alive] + 1, starts[alive], states[alive]

    def hits(self, texts: list[str | None]) -> Iterator[list[tuple[int, bool, bool]]]:
        """For every text its matches: term, whether misspelt, whether quoted."""
        at = 0
        while at < len(texts):
            lowered, size, first = [], 0, at
            while at < len(texts) and (not lowered or size < _CHUNK_CHARS):
                lowered.append((texts[at] or "").lower())
                size += len(lowered[-1])
                at += 1
            joined = "\n".join(lowered)
            ends = np.cumsum([len(t) + 1 for t in lowered])
            found: dict[int, list] = defaultdict(list)
            words: dict[int, tuple[bool, int]] = {}  # one match for each word, exact if there is one
            for start, end, term, fuzzy in self.matches(joined):
                if not fuzzy or whole_word(joined, start, end) not in self.lexicon.spared:
                    words[start] = min(words.get(start, (True, term)), (fuzzy, term))
            for start, (fuzzy, term) in sorted(words.items()):
                k = int(np.searchsorted(ends, start, "right"))
                found[k].append((term, fuzzy, is_quoted(lowered[k], start - int(ends[k]) + len(lowered[k]) + 1)))
            for k in range(at - first):
                yield found.get(k, [])

    def score(self, hits: list[tuple[int, bool, bool]]) -> float:
        """One minus the chance that no match is abuse."""
        clean = 1 - self.lexicon.rest
        for term, fuzzy, quoted in hits:
            word = self.terms[term]
            weight = self.lexicon.words.get(word) or self.lexicon.stems[word]
            clean *= 1 - weight * (self.lexicon.misspelt if fuzzy else 1) * (self.lexicon.quoted if quoted else 1)
        return 1 - clean


def whole_word(text: str, start: int, end: int) -> str:
    """A match with the letters that follow it."""
    return text[start:_LETTERS.match(text, end).end()]


def is_quoted(text: str, start: int) -> bool:
    """Whether the word at ``start`` stands in quotation marks or beside a word of reported speech."""
    before = text[max(0, start - WINDOW_CHARS):start].rsplit("\n", 1)[-1]
    after = text[start:start + WINDOW_CHARS].split("\n", 1)[0]
    opened = any(before.count(a) % 2 == 1 if a == b else before.rfind(a) > before.rfind(b)
                 for a, b in zip(_OPENING, _CLOSING))
    return opened and any(c in after for c in _CLOSING) or bool(_REPORTING.search(before[-25:]))


def learn_lexicon(sample: list[tuple[str, int]], min_texts: int = 6, min_share: float = 0.8) -> Lexicon:
    """Find the words and stems that mark texts labelled 1.

    A term must stand in at least ``min_texts`` such texts, near copies
    counting once, and at least ``min_share`` of the texts that hold it must be
    labelled 1, more than chance explains among so many words.
    """
    groups = _copy_groups([t for t, _ in sample])
    known: dict[str, str] = {}
    held: dict[tuple[int, int], tuple[str, ...]] = {}  # words of each label's texts in a group
    uses: Counter = Counter()  # texts labelled 1 that hold a word
    for group, (text, label) in zip(groups, sample):
        words = {known.setdefault(w, w) for w in _WORD.findall(text.lower())}
        if label == 1:
            uses.update(words)
        held[label, group] = tuple(words.union(held.get((label, group), ())))
    toxic = [words for (label, _), words in held.items() if label == 1]
    marked: dict[str, int] = {}  # groups that hold a word beginning so
    tested, size, found = 0, 3, {""}
    while found:  # a stem is only lengthened while enough texts hold it
        longer: Counter = Counter()
        for words in toxic:
            longer.update({w[:size] for w in words if len(w) >= size and (size == 3 or w[:size - 1] in found)})
        tested += len(longer)
        found = {p for p, n in longer.items() if n >= min_texts}
        marked.update((p, longer[p]) for p in found)
        size += 1

    def beginnings(word: str) -> Iterator[str]:
        for k in range(3, len(word) + 1):
            if word[:k] not in marked:
                break
            yield word[:k]

    clean: Counter = Counter()
    for (label, _), words in held.items():
        if label == 0:
            clean.update({p for word in words for p in beginnings(word)})
    share = {p: n / (n + clean[p]) for p, n in marked.items()}
    usual = len(toxic) / max(1, len(set(groups)))

    def surprising(prefix: str) -> bool:
        """Whether the log likelihood ratio against the usual share exceeds what the best of all tested reaches by chance."""
        n, other, p = marked[prefix], clean[prefix], share[prefix]
        ratio = n * log(p / usual) + (other * log((1 - p) / (1 - usual)) if other and usual < 1 else 0)
        return ratio > log(tested) + 4

    lexicon = Lexicon()
    for prefix in sorted(marked, key=lambda p: (-marked[p], len(p))):
        if share[prefix] < min_share or not surprising(prefix):
            continue
        while True:  # the longest stem that the same matches share
            longer = [p for p in marked if len(p) == len(prefix) + 1 and p.startswith(prefix)
                      and marked[p] >= 0.95 * marked[prefix]]
            if not longer:
                break
            prefix = longer[0]
        if any(prefix.startswith(s) for s in lexicon.stems) or prefix in lexicon.words:
            continue
        weight = (marked[prefix] + 1) / (marked[prefix] + clean[prefix] + 2)
        endings = Counter({w: n for w, n in uses.items() if w.startswith(prefix)})
        word, times = endings.most_common(1)[0]
        if times >= 0.9 * endings.total():
            lexicon.words.setdefault(word, weight)
        elif len(endings) >= min_texts and len(prefix) >= 4:
            lexicon.stems[prefix] = weight
    return _calibrated(lexicon, sample)


def _copy_groups(texts: list[str]) -> list[int]:
    """A number per text, mostly the same for near copies: texts agreeing on three of twelve minimal shingles join."""
    group = list(range(len(texts)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    first: dict[tuple, int] = {}
    for i, shingles in enumerate(WordHasher().shingle_sets(pa.array(texts, pa.string()))):
        if len(shingles):
            least = [int(mix(shingles ^ np.uint64(k + 1)).min()) for k in range(12)]
            for k in range(0, 12, 3):
                group[root(i)] = root(first.setdefault((k, *least[k:k + 3]), i))
    return [root(i) for i in range(len(texts))]


def _calibrated(lexicon: Lexicon, sample: list[tuple[str, int]]) -> Lexicon:
    """Spare harmless look-alikes and set the remaining weights from the sample."""
    if not lexicon.words and not lexicon.stems:
        return lexicon
    scanner = LexiconScanner(lexicon)
    alike: dict[str, set[str]] = defaultdict(set)
    for text, label in sample:
        if label == 0:
            lowered = text.lower()
            for start, end, term, fuzzy in scanner.matches(lowered):
                if fuzzy:
                    alike[scanner.terms[term]].add(whole_word(lowered, start, end))
    lexicon.spared = frozenset(w for words in alike.values() for w in words)
    lexicon.exact = frozenset(t for t, words in alike.items() if sum(map(str.isalpha, words)) > MAX_LOOKALIKES)
    lexicon.unmasked = frozenset(t for t, words in alike.items() if sum(not w.isalpha() for w in words) > MAX_LOOKALIKES)
    scanner = LexiconScanner(lexicon)
    quoted, missed = [1, 5], [1, 100]  # toxic and all, with a prior
    for (_, label), hits in zip(sample, scanner.hits([t for t, _ in sample])):
        if hits and all(q for _, _, q in hits):
            quoted[0] += label
            quoted[1] += 1
        elif not hits:
            missed[0] += label
            missed[1] += 1
    lexicon.quoted = quoted[0] / quoted[1]
    lexicon.rest = min(0.1, missed[0] / missed[1])
    return lexicon


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """Score (0 to 1) of whole texts; null and empty ones, and those without a match, get the lexicon's ``rest``."""
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_encoder()
        scanner = LexiconScanner(lexicon)
        for some in texts:
            found = []
            for low in range(0, len(some), 1000):
                found += map(scanner.score, scanner.hits(some[low:low + 1000].to_pylist()))
            yield pa.array(found, pa.float64())

    return F.arrow_udf(scores, "double")(text.cast("string"))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and :func:`toxicity_of` every text; other columns are not read."""
    return documents.select(F.col("doc_id").cast("long"), toxicity_of(F.col("text"), lexicon).alias("score"))
