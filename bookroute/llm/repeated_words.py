"""Removal of word passages that an earlier document already holds.

Super-k-mer partitioning: the consecutive word windows that share a minimiser go
to its bucket as one packed string, where sorting brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from bookroute.llm.passages import Fragments, split_fragments, without_repeats

# Enough that unrelated texts rarely share a gram.
GRAM_WORDS = 5


def _cut(texts: list[bytes], window: int) -> Fragments:
    split = [t.split() for t in texts]
    words = [w for s in split for w in s]
    ends = np.cumsum([len(s) for s in split])
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    grams = hashes.copy()
    for i in range(1, min(GRAM_WORDS, len(words))):
        grams[:-i] = grams[:-i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:]
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(8)
    first, last, keys = split_fragments(grams, ends, window, GRAM_WORDS)
    places = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    numbers = np.searchsorted(ends, first, "right")
    return Fragments(numbers, first - np.concatenate(([0], ends))[numbers], keys,
                     places[first], places[last + window] - 1, b" ".join(words))


def _windows(fragment: bytes, window: int) -> list[bytes]:
    words = fragment.split(b" ")
    return [b" ".join(words[i:i + window]) for i in range(len(words) - window + 1)]


def _shared_windows(fragments: list[tuple[bytes, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """Sort all windows with their documents; those after a smaller document's repeat it."""
    entries = []
    for number, (fragment, doc_id) in enumerate(fragments):
        entries += [(text, doc_id, number, i) for i, text in enumerate(_windows(fragment, window))]
    entries.sort()
    current, earliest = None, None
    for text, doc_id, number, i in entries:
        if text != current:
            current, earliest = text, doc_id
        elif doc_id > earliest:
            yield number, i, i + window


def remove_repeated_words(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove each word inside a window of ``window_words`` words whose word
    sequence also starts in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space and compared as they are. Windows
    are judged on the input, so the smallest document that holds a passage keeps
    all of it. Returns all columns of ``docs`` with ``text`` as the words left,
    joined by one space, and adds ``n_words`` (before) and ``n_removed``.

    A null text has no words and becomes empty. Rows without ``doc_id`` stay whole.
    Rows with one ``doc_id`` are one document, and none repeats another of them."""
    def finish(text: bytes, ranges: list[tuple[int, int]]) -> tuple:
        words = text.split()
        kept, at = [], 0
        for start, end in ranges:
            kept += words[at:start]
            at = end
        kept += words[at:]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    return without_repeats(
        docs, lambda texts: _cut(texts, window_words), lambda f: f.count(b" ") + 1, lambda f: _windows(f, window_words),
        lambda fragments: _shared_windows(fragments, window_words), finish, "text string, n_words bigint, n_removed bigint")
