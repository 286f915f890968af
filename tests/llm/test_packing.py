import os
import random

import numpy as np
import pytest

from bookroute.llm import packing
from bookroute.llm.packing import RoundRobin, WordTokenizer, pack_sequences

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")

ODD_TEXTS = [None, "", "  \n", "It's THE cat's, isn't it?!", "x<|endoftext|>y <|ENDOFTEXT|>", "a\x1cb\x85c\xa0d  e",
             "İstanbul ΣΑΣ éte ́x", "12 a1b2, (foo). bar)), don't.", "Éau\tÀ\x0b\x0cz ퟿\U0001f600!!",
             "the,the;the'the \"quoted\" ''s 's"]


@needs_tokenizer
def test_word_lookup_gives_the_tokenizer_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    fast = WordTokenizer(TOKENIZER, remembered=5)
    rng = random.Random(3)
    made = ["".join(rng.choice("ab'SsTt. ,<|é\n1") for _ in range(60)) for _ in range(300)]
    made += ["".join(rng.choice("abÄßéÿªµİıçñ. ,A\u0301") for _ in range(60)) for _ in range(300)]
    for text in ODD_TEXTS + made:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == want, repr(text)


def test_segments_match_serving_the_queues_one_by_one():
    sizes, credits = [700, 0, 55, 3, 2000], [int(c * 65536) + 1 for c in (25.4, 0.1, 2.01, 0.11, 72.4)]
    plan = RoundRobin(np.array(sizes), np.array(credits))
    stream, given, credit = [], [0] * 5, [0] * 5
    while len(stream) < sum(sizes):
        for q in range(5):
            credit[q] += credits[q]
            n = min(credit[q] >> 16, sizes[q] - given[q])
            credit[q] -= n << 16 if given[q] + n < sizes[q] else 0
            stream += [(q, given[q] + i) for i in range(n)]
            given[q] += n
    place = {t: i for i, t in enumerate(stream)}
    for q, start, length in [(0, 0, 700), (4, 13, 900), (2, 54, 1), (3, 0, 3), (4, 1999, 1)]:
        got = [(begin + i, at + i) for begin, n, at in plan.segments(q, start, length) for i in range(n)]
        assert got == [(i, place[q, start + i]) for i in range(length)]


def unpacked(rows):
    """Every document's ids put together again, and each sequence's places."""
    documents, places = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids and r.start == len(documents.setdefault(r.doc_id, []))
        documents[r.doc_id] += ids
        places.setdefault(r.sequence_id, []).extend(range(r.offset, r.offset + len(ids)))
    return documents, places


@needs_tokenizer
@pytest.mark.parametrize("queues", [1000, 2])
def test_round_trip_and_mixture(spark, monkeypatch, queues):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "MAX_QUEUES", queues)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["lorem ipsum " * rng.randrange(400) for _ in range(120)]
    sources = [None if i % 20 == 3 else "big" if i % 3 else f"s{i % 4}" for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, s, 1) for i, (t, s) in enumerate(zip(texts, sources))],
                                 "doc_id bigint, text string, source string, start int").repartition(5)
    rows = pack_sequences(docs, TOKENIZER, 2, 64).collect()
    documents, places = unpacked(rows)
    plain = Tokenizer.from_file(TOKENIZER)
    assert documents == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    total = sum(map(len, documents.values()))
    assert sorted(places) == list(range(-(-total // 64)))
    assert all(sorted(p) == list(range(64)) for s, p in places.items() if s < total // 64)
    share = sum(len(documents[i]) for i, s in enumerate(sources) if s == "big") / total
    for sequence in range(total // 64):
        got = sum(len(r.token_ids) // 4 for r in rows if r.sequence_id == sequence and r.source == "big")
        assert abs(got - 64 * share) <= 3


@needs_tokenizer
def test_given_shares_hold_until_a_queue_is_empty(spark):
    docs = spark.createDataFrame([(i, "word " * 99, "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    rows = pack_sequences(docs, TOKENIZER, 2, 100, {"a": 3, "b": 1}).collect()
    of_a = [sum(len(r.token_ids) // 4 for r in rows if r.sequence_id == s and r.source == "a") for s in range(40)]
    assert all(73 <= n <= 77 for n in of_a[:26]) and sum(of_a) == 2000 and not any(of_a[28:])


@needs_tokenizer
def test_a_small_source_with_a_share_has_its_own_queue(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    sizes = spark.createDataFrame([("a", 90), ("b", 50), ("c", 40), ("small", 1), (None, 3)], "source string, n bigint")
    assert [(q["source"], q["n"]) for q in packing._queues(sizes, ["small"])] == [("small", 1), ("a", 90), (None, 93)]


def test_empty_table(docs_of):
    assert pack_sequences(docs_of([]), TOKENIZER, 2).collect() == []
