"""Aligning the tokens of two vocabularies over a corpus.

Two tokenizers cut the same text in different places. Where tokens of both end at
the same byte, the text is cut into groups, and all tokens of the two vocabularies in
one group are linked. Which links are typical is a question to the whole corpus.

The answer comes from an inverted index. For every pair of tokens a block of documents
holds one compressed bitmap of the documents that link the pair, and further bitmaps
as the binary digits of how often they link it again. Blocks hold different documents,
so merging their bitmaps adds up the set bits. The counts then return along the same
postings to each document. No row is ever made per document and pair.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroute.llm.spaced_words import ByteVocabulary, spaced_words
from bookroute.llm.tables import map_rows, stage

# Documents of a block (their places fit 16 bits) and postings that end one early.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 4_000_000
# Words of documents that are expanded into links at a time, and words remembered.
WORDS_AT_ONCE = 500_000
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARACTERS = 16_000_000
_INDEX = ("block bigint, place int, doc_id bigint, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
          "a_id int, b_id int, plane int, n_docs int, docs binary")


class WordAligner:
    """Aligns texts word by word and remembers the words seen.

    ``byte_file`` is a byte-level vocabulary of the library tokenizers (A) and
    ``piece_file`` a piece model with byte fallback (B). Neither sees special tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self._a = ByteVocabulary(byte_file)
        self._a_bytes = self._a.token_bytes
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._b_bytes = [_piece_bytes(self._b, i) for i in range(self._b.get_piece_size())]
        self._space = self._b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        """Drop all words. Numbers given out before are void."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # four per word: tokens of A and B, groups, links
        self.first = array("q", [0])  # where each word's pairs begin
        self.pairs, self.times = array("q"), array("q")
        self.held = 0  # characters of all words

    def align(self, text: str) -> list[int]:
        """The numbers of the text's words; none if the vocabularies cannot spell it."""
        first, *words = spaced_words(" " + text)
        return self._numbers([first[1:], *words] if first else words) or self._numbers([text])

    def _numbers(self, words: list[str]) -> list[int]:
        known = self.known
        new = list(set(words).difference(known))
        if new:
            for word, b in zip(new, self._b.encode(new, num_threads=1), strict=True):
                self._learn(word, self._a.encode(" " + word), b if word else [self._space])
        numbers = [known[w] for w in words]
        return [] if -1 in numbers else numbers

    def _learn(self, word: str, a_ids: list[int], b_ids: list[int]) -> None:
        a_parts, b_parts = [self._a_bytes[i] for i in a_ids], [self._b_bytes[i] for i in b_ids]
        if not b"".join(a_parts) == b"".join(b_parts) == b" " + word.encode():
            self.known[word] = -1
            return
        texts, pairs, times, n_links = [], [], [], 0
        for a, b in _groups(a_ids, list(map(len, a_parts)), b_ids, list(map(len, b_parts))):
            if len(a) == len(b) == 1:
                texts.append(f"{a[0]}|{b[0]}")
                pairs.append(a[0] << 23 | b[0])
                times.append(1)
                n_links += 1
                continue
            texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            n_links += len(a) * len(b)
            # Counted first, as a long group may repeat few tokens.
            a_times, b_times = Counter(a).items(), Counter(b).items()
            pairs += [i << 23 | j for i, _ in a_times for j, _ in b_times]
            times += [n * m for _, n in a_times for _, m in b_times]
        self.known[word] = len(self.groups)
        self.held += len(word)
        self.groups.append(";".join(texts))
        self.sizes.extend((len(a_ids), len(b_ids), len(texts), n_links))
        self.pairs.extend(pairs)
        self.times.extend(times)
        self.first.append(len(self.pairs))


def _piece_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def _groups(a_ids: list[int], a_sizes: list[int], b_ids: list[int], b_sizes: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """The ids of both sides between places where tokens of both end."""
    a_end = b_end = at = 0
    a_group: list[int] = []
    b_group: list[int] = []
    for a, size in zip(a_ids, a_sizes, strict=True):
        a_group.append(a)
        a_end += size
        while b_end < a_end:
            b_group.append(b_ids[at])
            b_end += b_sizes[at]
            at += 1
        if a_end == b_end:
            yield a_group, b_group
            a_group, b_group = [], []


@lru_cache(1)
def _aligner(byte_file: str, piece_file: str) -> WordAligner:
    """One aligner per Python worker: later tasks profit from words seen before."""
    return WordAligner(byte_file, piece_file)


class Postings:
    """The links of one block of documents, as sorted numbers made of the token pair and
    the document's place, and how often the document links the pair."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.size = 0

    def add(self, aligner: WordAligner, documents: dict[int, list[int]]) -> None:
        """Add the documents, given as the numbers of their words by place."""
        words = np.array([n for numbers in documents.values() for n in numbers], np.int64)
        if not len(words):
            return
        place = np.repeat(np.array(list(documents), np.int64), [len(numbers) for numbers in documents.values()])
        held, times = np.unique(place << 32 | words, return_counts=True)
        place, words = held >> 32, held & 0xFFFFFFFF
        first = np.array(aligner.first, np.int64)
        sizes = first[words + 1] - first[words]
        at = np.arange(sizes.sum()) + np.repeat(first[words] - np.cumsum(sizes) + sizes, sizes)
        keys = np.frombuffer(aligner.pairs, np.int64)[at] << 16 | np.repeat(place, sizes)
        times = np.frombuffer(aligner.times, np.int64)[at] * np.repeat(times, sizes)
        keys, times = _summed(keys, times)
        self.keys.append(keys)
        self.times.append(times)
        self.size += len(keys)

    def bitmaps(self, documents: int) -> Iterator[tuple[int, int, int, int, bytes]]:
        """Token ids of A and B, the bitmap's plane, its set bits, and the bitmap.

        Plane 0 marks the documents that link the pair. The others hold the binary
        digits, lowest first, of how many more links than one they have."""
        if not self.keys:
            return
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        order = np.argsort(keys)
        keys, more = keys[order], times[order] - 1
        yield from _plane(keys, 0, documents)
        for digit in range(int(more.max()).bit_length()):
            yield from _plane(keys[more >> digit & 1 == 1], digit + 1, documents)


def _plane(keys: np.ndarray, plane: int, documents: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    pairs, places = keys >> 16, (keys & 0xFFFF).astype("<u2")
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = [*starts[1:].tolist(), len(keys)]
    for pair, begin, end in zip(pairs[starts].tolist(), starts.tolist(), ends):
        yield pair >> 23, pair & 0x7FFFFF, plane, end - begin, packed(places[begin:end], documents)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(times, starts)


def packed(places: np.ndarray, documents: int) -> bytes:
    """A set of places as 16-bit numbers or, if that is shorter, as a bitmap."""
    if 2 * len(places) <= -(-documents // 8):
        return places.tobytes()
    bits = np.zeros(documents, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def unpacked(docs: bytes, n: int) -> np.ndarray:
    return np.frombuffer(docs, "<u2") if len(docs) == 2 * n else np.flatnonzero(np.unpackbits(np.frombuffer(docs, np.uint8)))


def index_links(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None) -> DataFrame:
    """Align every document and store the inverted index of the corpus.

    ``docs`` has ``doc_id`` and ``text``. The index has one row per document with its
    place in a block, its number of tokens of both vocabularies, groups and links, and
    ``groups``: the ids of A and B in each group, like ``5,17|301;9|8,77``. To store
    less than that text, give an expression of it. All other rows are bitmaps.

    A document has no tokens if its text is null, empty or changed by a vocabulary, as
    by one that writes a sign of its own for spaces. Repeated rows are documents of
    their own. Texts of any length are aligned whole."""
    def index(source: Iterator[dict]) -> Iterable[tuple]:
        aligner = _aligner(byte_file, piece_file)
        context = TaskContext.get()
        block = (context.partitionId() if context else 0) << 32
        postings, place, waiting, words = Postings(), 0, {}, 0
        for r in source:
            numbers = aligner.align(r["text"]) if r["text"] else []
            sizes = np.frombuffer(aligner.sizes, np.int64).reshape(-1, 4)[numbers].sum(axis=0) if numbers else np.zeros(4, np.int64)
            yield (block, place, r["doc_id"], ";".join([aligner.groups[n] for n in numbers]), *sizes.tolist(), *[None] * 5)
            waiting[place] = numbers
            place, words = place + 1, words + len(numbers)
            full = len(aligner.groups) > REMEMBERED_WORDS or aligner.held > REMEMBERED_CHARACTERS
            if full or words > WORDS_AT_ONCE or place == BLOCK_DOCUMENTS:
                postings.add(aligner, waiting)
                waiting, words = {}, 0
                if full:
                    aligner.forget()
            if postings.size > BLOCK_POSTINGS or place == BLOCK_DOCUMENTS:
                postings.add(aligner, waiting)
                yield from ((block, *[None] * 7, *bitmap) for bitmap in postings.bitmaps(place))
                postings, place, waiting, words, block = Postings(), 0, {}, 0, block + 1
        postings.add(aligner, waiting)
        yield from ((block, *[None] * 7, *bitmap) for bitmap in postings.bitmaps(place))

    rows = map_rows(docs.select("doc_id", "text"), index, _INDEX)
    return stage(rows if groups is None else rows.withColumn("groups", groups), "token-links")


def count_pairs(index: DataFrame) -> DataFrame:
    """Every linked pair of tokens in the corpus: ``a_id``, ``b_id``, in how many
    ``documents`` it is linked, its ``links`` altogether, and whether no other partner
    of the A token is linked in more documents (``best``)."""
    bitmaps = index.where("plane is not null").select("a_id", "b_id", "plane", "n_docs")
    counts = bitmaps.groupBy("a_id", "b_id").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs")).otherwise(0)).alias("documents"),
        F.sum(F.col("n_docs") * _weight()).alias("links"))
    # At most one row per token of the other vocabulary.
    partners = Window.partitionBy("a_id")
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(partners))


def score_documents(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """How typical each document's links are, by the pairs' counts in the corpus.

    Returns the index's columns of each document, ``n_best`` (its links to a best
    partner) and ``count_sum`` (the documents of all its links' pairs added up)."""
    bitmaps = index.where("plane is not null").select("block", "a_id", "b_id", _weight().alias("weight"), "n_docs", "docs")
    scored = bitmaps.join(pairs.select("a_id", "b_id", "documents", "best"), ["a_id", "b_id"]).select(
        "block", "n_docs", "docs", (F.col("documents") * F.col("weight")).alias("counts"),
        F.when(F.col("best"), F.col("weight")).otherwise(0).alias("best"))
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links"]
    documents = index.where("place is not null").select(F.col("block").alias("home"), "place", *columns)

    def score(links: pa.Table, docs: pa.Table) -> pa.Table:
        totals = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
        for batch in links.to_batches():
            n = batch.column("n_docs").to_numpy()
            places = [unpacked(d, k) for d, k in zip(batch.column("docs").to_pylist(), n.tolist(), strict=True)]
            places = np.concatenate(places) if places else np.zeros(0, np.int64)
            for total, name in zip(totals, ("best", "counts"), strict=True):
                np.add.at(total, places, np.repeat(batch.column(name).to_numpy(), n))
        place = docs.column("place").to_numpy()
        return docs.select(columns).append_column("n_best", pa.array(totals[0][place])).append_column(
            "count_sum", pa.array(totals[1][place]))

    schema = "doc_id bigint, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
    return scored.groupBy("block").cogroup(documents.groupBy("home")).applyInArrow(score, schema)


def _weight() -> Column:
    """How many links a set bit of a bitmap's plane stands for."""
    return F.when(F.col("plane") == 0, F.lit(1)).otherwise(F.pow(F.lit(2), F.col("plane") - 1)).cast("bigint")
