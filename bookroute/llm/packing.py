"""Packing tokenised documents into training sequences with a fixed mixture.

Every source of documents is a queue of tokens. Deficit round-robin serves the
queues: in each round a queue earns credit for its share of a sequence, gives as
many whole tokens as its credit allows and keeps the rest as its deficit for the
next round. The tokens served form one stream, cut into sequences, so every
sequence holds the sources in their target proportions.

A queue's credit after any number of rounds is a product, so each task works
out where its own documents fall without hearing from the others: deficits
carry over between sequences and between tasks alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroute.llm.tables import map_rows, stage

# Queues that are kept apart. Sources beyond the largest so many share one
# queue, which bounds the plan that every task gets; all their tokens are packed.
MAX_QUEUES = 1000
CREDIT_BITS = 16
_PUNCTUATION = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
# How byte-level vocabularies write each byte: visible Latin-1 characters as they
# are, all other bytes as the characters from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordTokenizer:
    """Encodes text with a tokenizer that treats white-space-separated words
    independently and ignores case, remembering the ids of words seen.

    Most words repeat, so most of a text is found by a dictionary lookup. Plain
    words go to the tokenizer's byte-level model alone; all others through the
    whole tokenizer."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._remembered = remembered

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        text = text or ""
        if "<|" in text:  # may hold a special token, which is told from text by its case
            return self._direct(text)
        if len(self._known) > self._remembered:
            self._known.clear()
        words = text.encode().translate(_LOWER).split()
        known = self._known
        for w in set(words).difference(known):
            known[w] = self._word(w)
        return b"".join([known[w] for w in words])

    def _word(self, word: bytes) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        plain = core.isalpha()  # for bytes: ASCII letters only
        letters = core.decode()
        # Below U+0130 a letter is one code point and has one lower-case letter.
        if plain or letters.isalpha() and max(letters) < "\u0130":
            if core != word:
                return self._remember(core) + self._remember(word[len(core):])
            signs = letters if plain else letters.lower().encode().decode("latin-1").translate(_BYTE_SIGNS)
            return np.array([t.id for t in self._model.tokenize(signs)], "<u4").tobytes()
        return self._direct(word.decode())

    def _remember(self, word: bytes) -> bytes:
        if word not in self._known:
            self._known[word] = self._word(word)
        return self._known[word]

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker: later tasks profit from words seen before."""
    return WordTokenizer(path)


@dataclass(frozen=True)
class RoundRobin:
    """The order in which queues are served.

    ``sizes`` are the queues' tokens and ``credits`` what each earns per round,
    in tokens times 2**CREDIT_BITS."""

    sizes: np.ndarray
    credits: np.ndarray

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has given after each number of rounds."""
        return np.minimum(self.sizes, rounds[:, None] * self.credits >> CREDIT_BITS)

    def segments(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Where tokens ``start`` to ``start + length`` of a queue go: the runs
        they are served in, as offsets from ``start``, lengths and stream positions."""
        credit = int(self.credits[queue])
        first, last = (-(-((t + 1) << CREDIT_BITS) // credit) - 1 for t in (start, start + length - 1))
        step = 1 + (1 << 20) // len(self.sizes)
        for low in range(first, last + 1, step):
            rounds = np.arange(low, min(low + step, last + 1))
            before, after = self.served(rounds), self.served(rounds + 1)
            begin = np.maximum(before[:, queue], start)
            end = np.minimum(after[:, queue], start + length)
            ahead = (after - before)[:, :queue].sum(axis=1)
            at = before.sum(axis=1) + ahead + begin - before[:, queue]
            yield from zip((begin - start).tolist(), (end - begin).tolist(), at.tolist(), strict=True)


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 4096,
                   shares: dict[str, float] | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A document is the
    tokenizer's ids for its text and then ``end_id``; a null text is empty, so
    it still gives the end id. A null source is a source of its own.

    ``shares`` gives sources' weights in each sequence. A source that it does not
    name weighs what it has of all tokens; without ``shares`` that holds for all,
    and the mixture lasts to the end. When a queue runs dry the others fill its
    place in their proportions.

    Returns one row per piece of a document: ``doc_id``, ``source``, ``start``
    (the document's tokens before the piece), ``token_ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). Each
    token is in just one piece and sequences have no gaps; all but the last are
    full. Repeated rows are packed as often as they occur."""
    def tokenise(source: Iterator[dict]) -> Iterable[tuple]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        context = TaskContext.get()
        task = context.partitionId() if context else 0
        given: dict[str | None, int] = {}
        for r in source:
            ids = tokenizer.encode(r["text"]) + end
            before = given.get(r["source"], 0)
            given[r["source"]] = before + len(ids) // 4
            yield r["doc_id"], r["source"], task, before, len(ids) // 4, _narrow(ids)

    # Staged once, because positions in a queue count what each task wrote.
    tokens = stage(map_rows(docs.select("doc_id", "source", F.col("text")), tokenise,
                            "doc_id bigint, source string, task int, before bigint, n bigint, ids binary"), "packing")
    parts = tokens.groupBy("source", "task").agg(F.sum("n").alias("n"))
    queues = _queues(parts, list(shares or ()))
    plan = _plan(queues, max_tokens, shares)
    named = {q["source"]: i for i, q in enumerate(queues) if not q["rest"]}
    numbers = docs.sparkSession.createDataFrame(
        [(s, i) for s, i in named.items()], "known string, queue int")
    numbered = parts.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("known")), "left").select(
        "source", "task", "n", F.coalesce("queue", F.lit(len(queues) - 1)).alias("queue"))
    order = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    bases = numbered.select(F.col("source").alias("_source"), F.col("task").alias("_task"), "queue",
                            F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    placed = tokens.join(bases, F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task"))).select(
        "doc_id", "source", "queue", (F.col("base") + F.col("before")).alias("at"), "n", "ids")

    def cut(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            ids = _widen(r["ids"], r["n"])
            for begin, left, at in plan.segments(r["queue"], r["at"], r["n"]):
                while left:
                    size = min(left, max_tokens - at % max_tokens)
                    yield (r["doc_id"], r["source"], begin, ids[4 * begin:4 * (begin + size)], r["n"],
                           at // max_tokens, at % max_tokens)
                    begin, left, at = begin + size, left - size, at + size

    return map_rows(placed, cut, "doc_id bigint, source string, start bigint, token_ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")


def _queues(parts: DataFrame, named: list[str]) -> list[dict]:
    """The named and the largest sources and their tokens; the others' sum as the last entry."""
    sizes = parts.groupBy("source").agg(F.sum("n").alias("n"))
    first = F.coalesce(F.col("source").isin(named), F.lit(False))
    top = sizes.orderBy(first.desc(), F.desc("n"), F.asc_nulls_first("source")).limit(MAX_QUEUES + len(named)).collect()
    rest = (sizes.agg(F.sum("n")).first()[0] or 0) - sum(r["n"] for r in top)
    return [{"source": r["source"], "n": r["n"], "rest": False} for r in top] + [{"source": None, "n": rest, "rest": True}]


def _plan(queues: list[dict], max_tokens: int, shares: dict[str, float] | None) -> RoundRobin:
    sizes = [q["n"] for q in queues]
    total = max(sum(sizes), 1)
    if shares:
        weights = [n / total if q["rest"] else shares.get(q["source"], n / total) for q, n in zip(queues, sizes, strict=True)]
        credits = [int(w / sum(weights) * max_tokens * (1 << CREDIT_BITS)) + 1 for w in weights]
    else:  # rounded up, so that every queue is empty after the last sequence's round
        credits = [-(-n * max_tokens * (1 << CREDIT_BITS) // total) for n in sizes]
    return RoundRobin(np.array(sizes, np.int64), np.array([max(c, 1) for c in credits], np.int64))


def _narrow(ids: bytes) -> bytes:
    """Ids in 16 bits each where they all fit, to halve what is stored."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _widen(ids: bytes, n: int) -> bytes:
    return ids if len(ids) == 4 * n else np.frombuffer(ids, "<u2").astype("<u4").tobytes()
