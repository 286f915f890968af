"""Toxicity scores from a factorization machine over hashed terms.

A linear model weighs each term alone. A factorization machine also gives each
term a short vector, and a pair of terms in one text adds the product of their
vectors. So it learns that two words together are an insult, without a weight for
every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.tables import labelled_texts, map_rows, stage

# Labelled texts that training reads at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
# Terms that the model keeps: those that tell the labels apart best.
MAX_TERMS = 1 << 14
FACTORS = 8
PREFIXES = (4, 5)
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _hash(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term) >> 1


def _terms(word: bytes) -> set[int]:
    """Hashes of a word and of its beginnings, in bytes."""
    return {_hash(word), *(_hash(b"^" + word[:n]) for n in PREFIXES if len(word) > n)}


def terms_of(text: str | None) -> set[int]:
    """The terms of a text's different words, with A-Z lower-cased."""
    return set().union(*map(_terms, set((text or "").encode().translate(_LETTERS).split())))


@dataclass(frozen=True)
class ToxicityModel:
    rows: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        """A function for the chance of the label 1, which remembers words seen."""
        known: dict[bytes, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            if len(known) > 1_000_000:
                known.clear()
            words = set((text or "").encode().translate(_LETTERS).split())
            for w in words.difference(known):
                known[w] = tuple(self.rows[h] for h in _terms(w) if h in self.rows)
            present = sorted({r for w in words for r in known[w]})
            return float(_sigmoid(self.bias + self._margin(np.array(present, np.int64))))

        return score

    def _margin(self, present: np.ndarray) -> float:
        v = self.factors[present]
        return self.weights[present].sum() + ((v.sum(axis=0) ** 2).sum() - (v * v).sum()) / 2


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _select_terms(sample: DataFrame) -> list[int]:
    """The terms in at least three texts whose presence depends most on the label.

    Counted by Spark; at most ``MAX_TERMS`` terms reach the driver."""
    n, share = sample.agg(F.count("*"), F.avg("label")).first()
    if not n or share in (0, 1):
        return []
    counts = sample.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("positive")).where("n >= 3")
    chi = F.pow(F.col("positive") - F.col("n") * share, F.lit(2)) / (F.col("n") * (share * (1 - share)))
    # Chance alone rarely gets a term as far as 20.
    best = counts.withColumn("chi", chi).where("chi > 20").orderBy(F.desc("chi"), "term").limit(MAX_TERMS)
    return sorted(r["term"] for r in best.collect())


def fit(terms: list[int], found: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 0.1, shrink: float = 1e-4) -> ToxicityModel:
    """Fit the model by stochastic gradients with per-weight steps. ``found`` has for
    each text the places in ``terms`` of those that it holds."""
    if not terms:  # nothing tells the labels apart
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    rng = np.random.default_rng(0)
    share = labels.mean()
    bias, bias_seen = float(np.log(share / (1 - share))), 1.0
    w, v = np.zeros(len(terms)), rng.normal(scale=0.01, size=(len(terms), FACTORS))
    w_seen, v_seen = np.full(len(terms), 1e-2), np.full((len(terms), FACTORS), 1e-2)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            f = found[i]
            total = v[f].sum(axis=0)
            margin = bias + w[f].sum() + ((total ** 2).sum() - (v[f] ** 2).sum()) / 2
            error = _sigmoid(margin) - labels[i]
            bias_seen += error ** 2
            bias -= rate * error / np.sqrt(bias_seen)
            if len(f):
                step = error + shrink * w[f]
                w_seen[f] += step ** 2
                w[f] -= rate * step / np.sqrt(w_seen[f])
                step = error * (total - v[f]) + shrink * v[f]
                v_seen[f] += step ** 2
                v[f] -= rate * step / np.sqrt(v_seen[f])
    return ToxicityModel({t: i for i, t in enumerate(terms)}, bias, w, v)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to documents with a ``toxic`` label of 0 or 1.

    Reads at most ``MAX_LABELLED`` of them, whose terms are hashed on the executors.
    Without labels, or with one label only, every text later gets the labels' mean."""
    def hashed(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            yield r["doc_id"], sorted(terms_of(r["text"])), r["label"]

    sample = stage(map_rows(labelled_texts(docs, labels, "toxic", MAX_LABELLED), hashed,
                            "doc_id bigint, terms array<bigint>, label int"), "toxicity")
    terms = _select_terms(sample)

    def known(source: Iterator[dict]) -> Iterable[tuple]:
        places = {t: i for i, t in enumerate(terms)}
        for r in source:
            yield r["doc_id"], [places[t] for t in r["terms"] if t in places], r["label"]

    rows = map_rows(sample, known, "doc_id bigint, terms array<int>, label int").collect()
    rows.sort(key=lambda r: (r.doc_id, r.terms))
    return fit(terms, [np.array(r.terms, np.int64) for r in rows], np.array([r.label for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, judged by the whole ``text`` alone.

    Null and empty texts have no terms and get the model's base rate. An existing
    column ``toxicity`` is replaced."""
    keep = [f for f in docs.schema.fields if f.name != "toxicity"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(source: Iterator[dict]) -> Iterable[tuple]:
        score = shared.value.scorer()
        for r in source:
            yield (*(r[f.name] for f in keep), score(r["text"]))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return map_rows(docs.select(*[f"`{f.name}`" for f in keep]), rows, f"{columns}, toxicity double")

