"""Removal of byte passages that an earlier document already holds.

Fragments with a common minimiser meet in one bucket. There a suffix array brings
equal continuations together. For each position, the nearest entries before and
after it in suffix order that belong to a smaller document are those with the
longest common prefix, its longest previous factor. If that is as long as a
window, the text is a later copy. The first document keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from bookroute.llm.passages import Fragments, split_fragments, without_repeats

# Long enough that unrelated texts rarely share a gram; a multiple of eight.
GRAM_BYTES = 24
# Documents are hashed in groups of this size, which fit the processor's caches.
GROUP_BYTES = 1 << 18


def _words_at(text: bytes, count: int, offset: int, order: str) -> np.ndarray:
    """The eight bytes from each of ``count`` positions on, as numbers."""
    return np.ndarray(count, order + "u8", text, offset, (1,))


def _cut(texts: list[bytes], window: int) -> Fragments:
    joined = b"".join(texts) + bytes(GRAM_BYTES)
    ends = np.cumsum([len(t) for t in texts])
    parts, text, begin = [], 0, 0
    while text < len(texts):
        stop = min(max(int(np.searchsorted(ends, begin + GROUP_BYTES)), text) + 1, len(texts))
        size = int(ends[stop - 1]) - begin
        grams = np.zeros(size, np.uint64)
        for offset in range(begin, begin + GRAM_BYTES, 8):
            grams ^= _words_at(joined, size, offset, "<")
            grams *= np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        grams >>= np.uint64(8)
        first, last, keys = split_fragments(grams, ends[text:stop] - begin, window, GRAM_BYTES)
        parts.append((first + begin, last + begin, keys))
        text, begin = stop, begin + size
    first, last, keys = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3
    numbers = np.searchsorted(ends, first, "right")
    return Fragments(numbers, first - np.concatenate(([0], ends)).astype(np.int64)[numbers], keys.astype(np.uint64), first, last + window, joined)


def nearest_smaller(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each entry the nearest earlier one in its run with a smaller value, or -1.

    ``runs`` holds ascending run numbers. Everything between an entry and its
    candidate is at least as large as the entry, so a candidate that is not
    smaller can pass its own candidate on; distances double with each turn."""
    nearest = np.arange(-1, len(values) - 1)
    nearest[np.concatenate(([True], runs[1:] != runs[:-1]))] = -1
    while True:
        wrong = np.flatnonzero((nearest >= 0) & (values[nearest] >= values))
        if not len(wrong):
            return nearest
        nearest[wrong] = nearest[nearest[wrong]]


def earlier_copies(fragments: list[tuple[bytes, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of fragments that a fragment of a smaller document also holds."""
    lengths = np.array([len(f) for f, _ in fragments])
    joined = b"".join(f for f, _ in fragments)
    counts = lengths - window + 1
    number = np.repeat(np.arange(len(fragments)), counts)
    within = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(lengths) - lengths, counts) + within
    # Suffix order as far as a window reaches, eight bytes at a time.
    whole = len(joined) - 7
    parts = [_words_at(joined, whole, 0, ">")[at + o].astype(np.uint64) for o in [*range(0, window - 8, 8), window - 8]]
    order = np.lexsort(parts[::-1])
    differs = np.zeros(len(order), bool)
    for p in parts:
        differs[1:] |= p[order[1:]] != p[order[:-1]]
    runs = np.cumsum(differs)  # entries whose common prefix spans the window
    documents = np.array([d for _, d in fragments])[number[order]]
    before = nearest_smaller(documents, runs)
    after = nearest_smaller(documents[::-1], -runs[::-1])[::-1]
    copy = np.zeros(len(order), bool)
    copy[order] = (before >= 0) | (after >= 0)
    edge = np.concatenate(([True], number[1:] != number[:-1]))
    first = np.flatnonzero(copy & (edge | ~np.concatenate(([False], copy[:-1]))))
    last = np.flatnonzero(copy & (np.concatenate((edge[1:], [True])) | ~np.concatenate((copy[1:], [False]))))
    yield from zip(number[first].tolist(), within[first].tolist(), (within[last] + window).tolist(), strict=True)


def remove_repeated_bytes(docs: DataFrame, window_bytes: int = 50) -> DataFrame:
    """Remove each byte inside a string of ``window_bytes`` bytes that also starts
    in a document with a smaller ``doc_id``. Texts are taken as UTF-8.

    Strings are judged on the input, so the smallest document that holds a
    passage keeps all of it. Returns all columns of ``docs`` without ``text`` and
    adds ``kept`` (the bytes left; a cut may fall inside a character), ``n_bytes``
    (before), ``n_removed`` and ``spans`` (removed ranges, merged).

    A null text is empty. Rows without ``doc_id`` stay whole. Rows with one
    ``doc_id`` are one document, and none repeats another of them."""
    if window_bytes < GRAM_BYTES:
        raise ValueError(f"window_bytes must be at least {GRAM_BYTES}")

    def finish(text: bytes, ranges: list[tuple[int, int]]) -> tuple:
        edges = [0, *(e for r in ranges for e in r), len(text)]
        left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return left, len(text), len(text) - len(left), ranges

    return without_repeats(
        docs, lambda texts: _cut(texts, window_bytes), len,
        lambda f: [f[i:i + window_bytes] for i in range(len(f) - window_bytes + 1)],
        lambda fragments: earlier_copies(fragments, window_bytes), finish, "kept binary, n_bytes bigint, n_removed bigint, spans array<array<int>>")
