import numpy as np

from bookroute.llm import neighbours
from bookroute.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label string"


def brute(vectors, query_ids, k):
    ids = sorted(vectors)
    table = np.array([vectors[i] for i in ids], np.float64)
    norms = np.sqrt((table * table).sum(axis=1))
    out = {}
    for q in query_ids:
        v = np.array(vectors[q], np.float64)
        scores = (table * v).sum(axis=1) / (norms * np.sqrt((v * v).sum()))
        out[q] = [(i, s) for s, i in sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:k]]
    return out


def test_recall_on_vectors_without_structure(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 64 * 1500)
    monkeypatch.setattr(neighbours, "QUERY_GROUP", 50)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(4000, 64)).astype(np.float32))}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    rows = nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    want = brute(vectors, range(0, 4000, 50), 5)
    assert len(rows) == 400
    assert sum(r.vec_id in [i for i, _ in want[r.query_id]] for r in rows) >= 0.9 * 400
    assert all(abs(r.score - s) < 1e-12 for r in rows for i, s in [(i, -s) for i, s in want[r.query_id]] if i == r.vec_id)


def test_copies_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], None) for i in range(40, 10, -1)] + [(5, [2.0, -1.0], "a"), (7, [1.0, 0.0, 0.0], "b")]
    odd = [(100, None, ""), (101, [], ""), (102, [0.0, 0.0], ""), (103, [nan, 1.0], ""), (104, [inf, 1.0], ""), (105, [None, 1.0], "")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = {}
    for r in nearest_neighbours(df, df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {5, *range(11, 41)}
    assert got[5] == got[30] == [11, 12, 13, 14, 15] and got[12] == [11, 13, 14, 15, 16]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
