"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark items. Training texts are streamed through it word by
word; the longest matching length at each word tells which windows of the items end there.

A window is `WINDOW` consecutive words of an item, or the whole of a shorter item. Words are compared in lower
case (A-Z) and consist of letters, digits and all characters outside ASCII.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.text_arrays import WordHasher, text_bytes, text_ranges

WINDOW = 13
# Repeated passages of so many words are cut from texts that are kept. Shorter items are often everyday phrases.
CUT_WORDS = 8
BLOCK_WORDS = 100_000
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
MATCH_TYPE = "n_words long, n_hit long, items array<string>, spans array<struct<first: int, last: int>>"
MATCH_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})),
    }
)


class SuffixAutomaton:
    """All word sequences of some items; each state knows the items of the window that ends in it."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int = WINDOW):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.shortest = min((min(len(words), window) for _, words in items), default=window)
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.empty(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.names: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, set[tuple[int, str]]] = defaultdict(set)
        self._find_owners()
        for name, words in coded:
            for _, state, length in self._walk(words):
                if length >= window:
                    self.names[self.owner[state]].add(name)
            if len(words) < window:
                self.short[state].add((len(words), name))
        self._find_short_ends()

    def _add(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for exactly the longest sequence of `before` followed by `word`."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        copy = self._add(dict(self.next[target]), self.link[target], self.length[before] + 1)
        self.link[target] = copy
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _by_length(self) -> list[int]:
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def _find_owners(self) -> None:
        """For each state, the state that holds the last `window` words of its sequences."""
        self.owner = list(range(len(self.length)))
        for state in self._by_length():
            if self.length[self.link[state]] >= self.window:
                self.owner[state] = self.owner[self.link[state]]

    def _find_short_ends(self) -> None:
        """For each state, the nearest one up its links, itself included, where a short item ends; 0 if none."""
        self.short_end = [0] * len(self.length)
        for state in self._by_length():
            self.short_end[state] = state if state in self.short else self.short_end[self.link[state]]

    def _walk(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and longest matching length after each word."""
        state = length = 0
        moves, link, longest = self.next, self.link, self.length
        for place, word in enumerate(words):
            while state and word not in moves[state]:
                state = link[state]
                length = longest[state]
            if word in moves[state]:
                state = moves[state][word]
                length += 1
            yield place, state, length

    def match(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [first, last) of words inside windows of the items, and the names of those items."""
        if not len(self.vocabulary) or len(words) < self.shortest:
            return [], set()
        codes = np.searchsorted(self.vocabulary, words)
        codes[codes == len(self.vocabulary)] = 0
        known = np.concatenate([[False], self.vocabulary[codes] == words, [False]])
        turns = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        names: set[str] = set()

        def hit(first: int, last: int) -> None:
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append((first, last))

        for start, end in turns[turns[:, 1] - turns[:, 0] >= self.shortest].tolist():
            for place, state, length in self._walk(codes[start:end].tolist()):
                last = start + place + 1
                if length >= self.window:
                    hit(last - self.window, last)
                    names |= self.names[self.owner[state]]
                state = self.short_end[state]
                while state:
                    for size, name in self.short[state]:
                        if size <= length:
                            hit(last - size, last)
                            names.add(name)
                    state = self.short_end[self.link[state]]
        return spans, names


def benchmark_automata(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> list[SuffixAutomaton]:
    """One automaton for each block of items, of about `block_words` words, fetched one block at a time.

    Items are dealt to blocks by a hash of their id and text; equal rows count once. A null text has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text")).where("text IS NOT NULL").distinct()
    letters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = letters // (5 * block_words) + 1
    block = F.pmod(F.xxhash64("name", "text"), F.lit(blocks))
    hasher = WordHasher(SEPARATORS, fold_case=True)
    automata = []
    for number in range(blocks):
        rows = items.where(block == number).orderBy("name", "text").toArrow()
        hashes, _, bounds = hasher(*text_bytes(rows["text"].combine_chunks()))
        names = [name or "" for name in rows["name"].to_pylist()]
        automata.append(SuffixAutomaton((name, hashes[a:b]) for name, a, b in zip(names, bounds, bounds[1:])))
    return automata


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def benchmark_matches(benchmark: DataFrame, text: str | Column) -> Column:
    """A column (n_words, n_hit, items, spans) that says which words of a text repeat windows of the benchmark.

    `items` are the ids, sorted as strings; `spans` are word positions [first, last). A null or empty text has no
    words; an empty benchmark hits nothing. The automata reach the executors as broadcasts of bounded size.
    """
    context = benchmark.sparkSession.sparkContext
    shared = [context.broadcast(automaton) for automaton in benchmark_automata(benchmark)]

    @F.arrow_udf(MATCH_TYPE)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(SEPARATORS, fold_case=True)
        automata = [each.value for each in shared]
        for texts in batches:
            data, offsets = text_bytes(texts)
            rows = []
            for first, last in text_ranges(offsets):
                part = data[offsets[first] : offsets[last]]
                hashes, _, bounds = hasher(part, offsets[first : last + 1] - offsets[first])
                for a, b in zip(bounds[:-1], bounds[1:]):
                    found = [automaton.match(hashes[a:b]) for automaton in automata]
                    spans = merged([span for each, _ in found for span in each])
                    names = sorted(set().union(*(names for _, names in found)))
                    hit = sum(end - start for start, end in spans)
                    places = [{"first": start, "last": end} for start, end in spans]
                    rows.append({"n_words": int(b - a), "n_hit": hit, "items": names, "spans": places})
            yield pa.array(rows, MATCH_ARROW)

    return matches(text)


def is_contaminated(match: str, percent: int = 5) -> Column:
    """True where words inside benchmark windows make up at least `percent` of the text."""
    return (F.col(f"{match}.n_hit") > 0) & (100 * F.col(f"{match}.n_hit") >= percent * F.col(f"{match}.n_words"))


def score_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found (ids, digest, number) and the verdict."""
    matched = documents.select("doc_id", benchmark_matches(benchmark, "text").alias("match"))
    return matched.select(
        "doc_id",
        F.col("match.n_words").alias("n_words"),
        F.col("match.n_hit").alias("n_hit"),
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
        is_contaminated("match").alias("contaminated"),
        F.col("match.spans").alias("spans"),
    )


def without_spans(text: str, spans: list[dict[str, int]]) -> str:
    """The text without the words in some spans, given in order; all else stays, the marks around a span included."""
    words = [found.span() for found in WORD.finditer(text)]
    parts, place = [], 0
    for span in spans:
        parts.append(text[place : words[span["first"]][0]])
        place = words[span["last"] - 1][1]
    return "".join([*parts, text[place:]])


def cut_spans(text: str | Column, match: str, least_words: int = CUT_WORDS) -> Column:
    """The text without its matched spans of at least `least_words` words."""
    text = F.col(text) if isinstance(text, str) else text
    long = F.filter(f"{match}.spans", lambda span: span["last"] - span["first"] >= least_words)

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            pairs = zip(texts, spans)
            yield pa.array([without_spans(a.as_py(), b.as_py()) if a.is_valid else None for a, b in pairs], pa.string())

    return F.coalesce(cut(F.when(F.size(long) > 0, text), long), text)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents in which benchmark windows exceed the coverage limit, and cut long matches from the others."""
    # A filter on a generated column is not pushed below it, so each text is matched once.
    match = F.explode(F.array(benchmark_matches(benchmark, "text"))).alias("match")
    kept = documents.select(F.struct("*").alias("row"), match).where(~is_contaminated("match"))
    cut = cut_spans("row.text", "match")
    return kept.select(*(cut.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns))
