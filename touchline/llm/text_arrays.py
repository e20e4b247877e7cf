"""Texts of an Arrow batch as numpy arrays: bytes, ranges of bounded size and word hashes.

A batch of documents is handled as one byte array with document offsets, so the work per word is a few array
operations instead of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
ASCII_SPACE = bytes([9, 10, 11, 12, 13, 32])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text in it. Null counts as empty."""
    texts = texts.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0])), bounds - bounds[0]


def text_ranges(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into ranges [first, last) of at most `limit` bytes; a longer text has a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


class WordHasher:
    """Splits texts into words at given separator bytes and hashes each word to 64 bits."""

    def __init__(self, separators: bytes, fold_case: bool):
        codes = np.arange(256)
        if fold_case:
            codes[65:91] += 32
        mixed = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
        self.values = mixed[codes]
        self.values[np.isin(codes, list(separators))] = 0
        self.powers = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, first byte of each word, and the word offsets of each text."""
        values = self.values[data]
        inside = values != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = inside[edges]
        starts = np.flatnonzero(opens)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.empty(0, np.uint64), starts, bounds
        letters = values[inside]
        firsts = np.flatnonzero(opens[inside])
        lengths = np.diff(firsts, append=len(letters))
        if lengths.max() > len(self.powers):
            self.powers = np.cumprod(np.full(2 * int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        letters *= self.powers[np.arange(len(letters)) - np.repeat(firsts, lengths)]
        # Without this step the sum is a polynomial, and long words of a regular build can share its value.
        letters ^= letters >> np.uint64(32)
        letters *= np.uint64(0xD6E8FEB86659FD93)
        return scramble(np.add.reduceat(letters, firsts)), starts, bounds


def scramble(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection: equal results only for equal keys)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class HashIndex:
    """Maps 64-bit keys other than 0 to numbers, many at a time (open addressing with linear probing)."""

    def __init__(self, size: int = 1 << 16):
        self.used = 0
        self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        slots = scramble(keys) & mask
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], -1)
        rest = np.flatnonzero((found != keys) & (found != 0))
        while len(rest):
            slots[rest] = (slots[rest] + np.uint64(1)) & mask
            found = self.keys[slots[rest]]
            same = found == keys[rest]
            out[rest[same]] = self.values[slots[rest[same]]]
            rest = rest[~same & (found != 0)]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store keys that are all different and not yet stored."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            full = self.keys != 0
            keys, values = np.concatenate([self.keys[full], keys]), np.concatenate([self.values[full], values])
            size = 1 << (4 * len(keys)).bit_length()
            self.used, self.keys, self.values = 0, np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.used += len(keys)
        mask = np.uint64(len(self.keys) - 1)
        slots = scramble(keys) & mask
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + np.uint64(1)) & mask


def join_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places firsts[0], firsts[0] + 1, ... (counts[0] of them), then those of the next range, and so on."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
