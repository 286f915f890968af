"""Document quality by a vote of the most similar labelled documents.

A document is described by the terms it uses: its words and how they are written
(case, attached signs, repetition). Latent semantic analysis turns term weights
into short vectors in which related terms fall together. Every document is
compared with every labelled vector, exactly, in blocks of matrix products; the
nearest ones vote with their labels, weighted by their similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.tables import labelled_texts, map_rows, stage

# Labelled documents that vote, chosen by a hash of their id. They are broadcast.
MAX_LABELLED = 8192
MAX_TERMS = 2048
DIMENSIONS = 64
NEIGHBOURS = 25
BLOCK = 256
# The known terms of a text, as rows of the model, and their shares of all its terms.
Known = tuple[Sequence[int], Sequence[float]]
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _terms(word: bytes) -> tuple[int, ...]:
    """Hashes of a word without case and signs, of its case and of the signs after it."""
    core = word.strip(_SIGNS)
    case = b"upper" if core.isupper() and len(core) > 1 else b"title" if core[:1].isupper() else b"lower" if core else b"none"
    found = [b"case " + case, b"word " + core.lower()]
    if not word.endswith(core) or not core:
        found.append(b"signs " + word[len(word.rstrip(_SIGNS)):])
    return tuple(xxhash.xxh64_intdigest(t) >> 1 for t in found)


_REPEATED = xxhash.xxh64_intdigest(b"same word again") >> 1


def counter() -> Callable[[str | None], Counter]:
    """A function that counts a text's terms and remembers the terms of words seen."""
    known: dict[bytes, tuple[int, ...]] = {}

    def count(text: str | None) -> Counter:
        if len(known) > 300_000:
            known.clear()
        words = (text or "").encode().split()
        terms: Counter = Counter()
        for word, n in Counter(words).items():
            if word not in known:
                known[word] = _terms(word)
            for t in known[word]:
                terms[t] += n
        if again := sum(map(eq, words, islice(words, 1, None))):
            terms[_REPEATED] = again
        return terms

    return count


@dataclass(frozen=True)
class QualityModel:
    rows: dict[int, int]
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    mean: float

    def known(self, terms: Counter) -> Known:
        return _known(terms, self.rows)

    def embed(self, texts: list[Known]) -> np.ndarray:
        """Latent vectors of length one; zero where no term is known."""
        return _unit(_weights(texts, self.idf) @ self.axes)

    def scores(self, texts: list[Known]) -> np.ndarray:
        """Similarity-weighted mean label of the nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(texts), self.mean)
        likeness = self.embed(texts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        # The fourth power lets a close match outweigh several loose ones.
        votes = np.maximum(np.take_along_axis(likeness, near, axis=1), 0).astype(float) ** 4
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), self.mean)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def _known(terms: Counter, rows: dict[int, int]) -> Known:
    total = max(sum(terms.values()), 1)
    pairs = [(rows[t], n / total) for t, n in terms.items() if t in rows]
    return [r for r, _ in pairs], [share for _, share in pairs]


def _weights(texts: list[Known], idf: np.ndarray) -> np.ndarray:
    """Weighted terms as a dense block. Shares of the text rather than counts, so
    that a document and a longer one of its kind look alike."""
    out = np.zeros((len(texts), len(idf)), np.float32)
    for i, (rows, shares) in enumerate(texts):
        out[i, rows] = shares
    return _unit(np.sqrt(out) * idf)


def fit(terms: list[tuple[int, int]], texts: list[Known], labels: np.ndarray) -> QualityModel:
    """Latent axes and labelled vectors. ``terms`` has each known term and the
    number of texts that hold it."""
    mean = float(labels.mean()) if len(labels) else 1.0
    if not terms:
        return QualityModel({}, np.zeros(0, np.float32), np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), mean)
    idf = np.log1p(len(texts) / np.array([n for _, n in terms])).astype(np.float32)
    blocks = [texts[i:i + BLOCK] for i in range(0, len(texts), BLOCK)]
    products = sum((w.T @ w for w in (_weights(b, idf) for b in blocks)), np.zeros((len(terms), len(terms)), np.float32))
    axes = np.linalg.eigh(products)[1][:, -DIMENSIONS:].astype(np.float32)
    vectors = np.concatenate([_unit(_weights(b, idf) @ axes) for b in blocks])
    return QualityModel({t: i for i, (t, _) in enumerate(terms)}, idf, axes, vectors, labels, mean)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model to documents with a ``quality`` label of 0 or 1, at most
    ``MAX_LABELLED`` of them. Without labels every text later scores 1.

    Terms are counted by Spark; the most widespread ``MAX_TERMS`` reach the driver."""
    def counted(source: Iterator[dict]) -> Iterable[tuple]:
        count = counter()
        for r in source:
            terms = count(r["text"])
            yield r["doc_id"], list(terms.keys()), list(terms.values()), r["label"]

    sample = stage(map_rows(labelled_texts(docs, labels, "quality", MAX_LABELLED), counted,
                            "doc_id bigint, terms array<bigint>, counts array<int>, label int"), "quality")
    spread = sample.select(F.explode("terms").alias("term")).groupBy("term").count().where("count > 1")
    terms = [(r["term"], r["count"]) for r in spread.orderBy(F.desc("count"), "term").limit(MAX_TERMS).collect()]

    def known(source: Iterator[dict]) -> Iterable[tuple]:
        rows = {t: i for i, (t, _) in enumerate(terms)}
        for r in source:
            yield r["doc_id"], *_known(Counter(dict(zip(r["terms"], r["counts"], strict=True))), rows), r["label"]

    found = map_rows(sample, known, "doc_id bigint, rows array<int>, shares array<float>, label int").collect()
    found.sort(key=lambda r: (r.doc_id, r.rows))
    texts = [(np.array(r.rows, np.int64), np.array(r.shares, np.float32)) for r in found]
    return fit(terms, texts, np.array([r.label for r in found], float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1, judged by the whole ``text`` alone.

    Null and empty texts, and texts without a known term, get the mean label. An
    existing column ``quality_score`` is replaced."""
    keep = [f for f in docs.schema.fields if f.name != "quality_score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(source: Iterator[dict]) -> Iterable[tuple]:
        count, model = counter(), shared.value
        while block := [(tuple(r[f.name] for f in keep), model.known(count(r["text"]))) for r in islice(source, BLOCK)]:
            scores = model.scores([terms for _, terms in block])
            yield from ((*row, float(s)) for (row, _), s in zip(block, scores, strict=True))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return map_rows(docs.select(*[f"`{f.name}`" for f in keep]), rows, f"{columns}, quality_score double")
