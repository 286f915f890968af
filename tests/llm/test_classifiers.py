"""The words that count as toxic here are invented for the tests."""
import random

import pytest

from bookroute.llm.quality import score_quality, train_quality
from bookroute.llm.toxicity import score_toxicity, train_toxicity

WORDS = [a + b for a in "ba ko lu mi ne ra so ti vu".split() for b in "ble nd rst tion ver we".split()]


def labelled(spark, rows, name):
    return spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], f"doc_id bigint, {name} int")


def prose(rng, n=60):
    return [rng.choice(WORDS).title() if i % 9 == 0 else rng.choice(WORDS) for i in range(n)]


def test_toxicity_learns_a_pair_that_single_words_do_not_show(spark, docs_of):
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        words, first, second = prose(rng, 12), i % 2, i // 2 % 2
        words += ["zorgs"] * first + ["quippish"] * second
        rng.shuffle(words)
        rows.append((" ".join(words), first & second))
    docs, labels = docs_of([t for t, _ in rows]), labelled(spark, rows, "toxic")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where("doc_id < 900"))).orderBy("doc_id").collect()
    wrong = [r.doc_id for r in scored[900:] if (r.toxicity >= 0.7) != rows[r.doc_id][1]]
    assert len(wrong) <= 9


def test_quality_tells_kinds_of_documents_apart(spark, docs_of):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = prose(rng, rng.randrange(20, 200))
        if i % 5 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + rng.choice(["%%%", "&&&"]) for w in words]
        rows.append((" ".join(words), int(i % 5 > 0)))
    docs, labels = docs_of([t for t, _ in rows]), labelled(spark, rows, "quality")
    scored = score_quality(docs, train_quality(docs, labels.where("doc_id < 300"))).orderBy("doc_id").collect()
    assert all((r.quality_score >= 0.3) == rows[r.doc_id][1] for r in scored[300:])


@pytest.mark.parametrize("train, score, label, column", [
    (train_toxicity, score_toxicity, "toxic", "toxicity"), (train_quality, score_quality, "quality", "quality_score")])
def test_odd_rows_and_missing_labels(spark, docs_of, train, score, label, column):
    docs = docs_of([None, "", "a word", "a word", "x" * 100_000, "é " * 5000], [1, 2, 3, 3, 4, 5]).withColumnRenamed("lang", column)
    none = spark.createDataFrame([], f"doc_id bigint, {label} int")
    some = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (5, None), (None, 1), (9, 1), (2, 0)], f"doc_id bigint, {label} int")
    for labels in (none, some):
        rows = score(docs, train(docs, labels)).collect()
        assert len(rows) == 6 and all(0 <= getattr(r, column) <= 1 for r in rows)
    assert score(docs.limit(0), train(docs.limit(0), none)).collect() == []
