"""Packing whole documents into as few training sequences as possible.

Bounded-space online best-fit: a task keeps a fixed number of sequences open and puts
each piece where it fits most tightly. One bit per amount of free space says whether
an open sequence has just that much, so the tightest fit is the lowest set bit from the
piece's length on. If a new sequence is needed and no more may be open, the fullest
closes. Pieces come longest first, so that the short ones fill what the long ones leave.

Every task packs its own documents and nothing moves between tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.spaced_words import ByteVocabulary, spaced_words
from bookroute.llm.tables import map_rows

OPEN_SEQUENCES = 1 << 14
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARACTERS = 16_000_000


class ByteTokenizer:
    """Encodes text with a byte-level vocabulary and remembers the words seen."""

    def __init__(self, path: str):
        self._vocabulary = ByteVocabulary(path)
        self._known: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        first, *words = spaced_words(text or "")
        known = self._known
        if len(known) > REMEMBERED_WORDS or self._held > REMEMBERED_CHARACTERS:
            known.clear()
            self._held = 0
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
            self._held += len(word)
        return b"".join([self._ids(first), *[known[w] for w in words]])

    def _ids(self, word: str) -> bytes:
        return array("I", self._vocabulary.encode(word, special=True)).tobytes()


@lru_cache(1)
def _tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per Python worker: later tasks profit from words seen before."""
    return ByteTokenizer(path)


class OpenSequences:
    """Places pieces into sequences of ``size`` tokens, at most ``most`` of them open."""

    def __init__(self, size: int, most: int = OPEN_SEQUENCES, first: int = 0):
        self.size, self.most = size, most
        self._next = first
        self._free = 0  # bit n is set if a sequence with n free tokens is open
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens and its place there."""
        fitting = self._free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self._next
            self._next += 1
            if self._count == self.most:
                self._take((self._free & -self._free).bit_length() - 1)
        if room > length:
            self._open[room - length].append(sequence)
            self._free |= 1 << room - length
            self._count += 1
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self._open[room].pop()
        self._count -= 1
        if not self._open[room]:
            self._free ^= 1 << room
        return sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 1024,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    ``docs`` has ``doc_id`` and ``text``. A document is the tokenizer's ids for its text
    and then ``end_id``; a null or empty text still gives the end id. Only a document
    longer than a sequence is cut, into full sequences and one shorter piece, its first.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``token_ids``, ``sequence_id`` and ``offset``, its place in the
    sequence. Sequences have no gaps. Repeated rows are packed as often as they occur.
    Numbers of sequences begin with the task's number, so they differ if the table is
    read in other partitions: store the result before using it twice."""
    def tokenise(source: Iterator[dict]) -> Iterable[tuple]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for r in source:
            ids = tokenizer.encode(r["text"]) + end
            total = len(ids) // 4
            stop = total % max_tokens or max_tokens
            start = 0
            for piece in range(-(-total // max_tokens)):
                yield r["doc_id"], piece, start, stop - start, ids[4 * start:4 * stop]
                start, stop = stop, stop + max_tokens

    def place(source: Iterator[dict]) -> Iterable[tuple]:
        context = TaskContext.get()
        sequences = OpenSequences(max_tokens, open_sequences, (context.partitionId() if context else 0) << 32)
        for r in source:
            yield r["doc_id"], r["piece"], r["start"], r["token_ids"], *sequences.place(r["length"])

    pieces = map_rows(docs.select("doc_id", "text"), tokenise,
                      "doc_id bigint, piece int, start bigint, length int, token_ids binary")
    longest_first = pieces.sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return map_rows(longest_first, place, "doc_id bigint, piece int, start bigint, token_ids binary, sequence_id bigint, offset bigint")
