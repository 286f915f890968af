import math
import random

import numpy as np

from bookroute.llm.queries import embedding_codes
from bookroute.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """K-means over each part with every distance computed, in whole numbers."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            taken = {}
            for v in cut.values():
                taken.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for n, xs in taken.items():
                books[p][n] = [sum(c) // len(xs) for c in zip(*xs)]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_balls_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(1)
    for spread in (3, 40, 5000):
        part, book = rng.integers(-spread, spread, (300, 3)), rng.integers(-spread, spread, (16, 3))
        book[5] = book[9]
        every = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        best, distance = nearest_entries(part, rng.integers(0, 16, 300).astype(np.uint8), book)
        assert best.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_codes_match_plain_k_means(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    vectors = {i: [c + rng.gauss(0, 0.2) for c in rng.choice(centres)] for i in range(3, 260)}
    vectors[400] = vectors[401] = vectors[7]
    rows = [(i, v, i % 3 or None) for i, v in vectors.items()]
    odd = [(0, None, 1), (1, [1.0] * 15 + [None], 1), (2, [float("nan")] * 16, 1), (-1, [float("inf")] * 16, 2),
           (990, [1.0], 2), (991, [1e9] * 16, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").repartition(3)
    codes, books = compress_vectors(table, keep=("label",))
    want, want_books = plain_codes(vectors)
    assert [b.tolist() for b in books] == want_books
    got = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    assert all(r.label == (r.vec_id % 3 or None) for r in got)


def test_few_vectors_and_none(spark):
    schema = "vec_id bigint, embedding array<float>, error string"
    few = spark.createDataFrame([(5, [0.5] * 9, "x"), (5, [0.5] * 9, "y"), (6, [1.5] * 9, "z")], schema)
    codes, books = compress_vectors(few)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == [(5, bytes(8), 0), (5, bytes(8), 0), (6, bytes([2] * 8), 0)]
    assert [b.shape for b in books] == [(3, 2)] + [(3, 1)] * 7
    assert compress_vectors(few.limit(0))[0].collect() == []


def test_errors_are_summed_by_label(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.random() for _ in range(8)], None if i % 4 == 0 else i % 4) for i in range(50)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert len(got) == 50 and len({r.codebooks_sha256 for r in got.values()}) == 1
    for i, r in got.items():
        assert r.label_error == sum(o.error for j, o in got.items() if j % 4 == i % 4) and len(r.code) == 16
