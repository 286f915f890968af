import random

import numpy as np
import pytest

from bookroute.llm import passages, repeated_bytes, repeated_words
from bookroute.llm.passages import sliding_min
from bookroute.llm.repeated_bytes import nearest_smaller, remove_repeated_bytes
from bookroute.llm.repeated_words import remove_repeated_words


def brute(items, window):
    """Covered units of each item, by a table of every window's smallest id."""
    first = {}
    for i, units in items.items():
        for s in range(len(units) - window + 1):
            first[tuple(units[s:s + window])] = min(i, first.get(tuple(units[s:s + window]), i))
    gone = {}
    for i, units in items.items():
        gone[i] = {s + k for s in range(len(units) - window + 1) if first[tuple(units[s:s + window])] < i for k in range(window)}
    return gone


def corpus(seed):
    """Texts with copies, near copies, shared passages, inner repeats and odd rows."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "é", "Ünder", "x"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(40)
    texts = [None, "", " ", "short text", prose(13), prose(12), "of " * 300, "a" * 120, "of " * 40]
    for _ in range(25):
        base = prose(rng.randrange(5, 150))
        texts += [base, base, base.replace("w1", "w2", 1), prose(9) + "\n" + passage + "\t " + prose(9)]
    ids = rng.sample(range(-50, 5000), len(texts))
    return texts, ids


@pytest.mark.parametrize("small", [False, True])
def test_words_match_a_search_of_all_windows(docs_of, monkeypatch, small):
    if small:  # many blocks and buckets
        monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
        monkeypatch.setattr(passages, "BUCKET_BYTES", 700)
        monkeypatch.setattr(passages, "KEY_BUCKET_BYTES", 900)
    texts, ids = corpus(1)
    items = {i: (t or "").encode().split() for i, t in zip(ids, texts)}
    gone = brute(items, 13)
    rows = remove_repeated_words(docs_of(texts, ids).repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept = [w for k, w in enumerate(items[r.doc_id]) if k not in gone[r.doc_id]]
        assert (r.text, r.n_words, r.n_removed) == (b" ".join(kept).decode(), len(items[r.doc_id]), len(gone[r.doc_id]))


@pytest.mark.parametrize("small", [False, True])
def test_bytes_match_a_search_of_all_strings(docs_of, monkeypatch, small):
    if small:
        monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
        monkeypatch.setattr(passages, "BUCKET_BYTES", 700)
        monkeypatch.setattr(passages, "KEY_BUCKET_BYTES", 900)
    texts, ids = corpus(2)
    items = {i: (t or "").encode() for i, t in zip(ids, texts)}
    gone = brute(items, 50)
    rows = remove_repeated_bytes(docs_of(texts, ids).repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept = bytes(b for k, b in enumerate(items[r.doc_id]) if k not in gone[r.doc_id])
        assert (bytes(r.kept), r.n_bytes, r.n_removed) == (kept, len(items[r.doc_id]), len(gone[r.doc_id]))
        assert {k for s, e in r.spans for k in range(s, e)} == gone[r.doc_id]


@pytest.mark.parametrize("module, compare, remove, gram, window", [
    (repeated_words, "_shared_windows", remove_repeated_words, 5, 13), (repeated_bytes, "earlier_copies", remove_repeated_bytes, 24, 50)])
def test_a_common_phrase_in_other_text_spreads_over_buckets(docs_of, monkeypatch, module, compare, remove, gram, window):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"{rng.randrange(16 ** 4):04x}" for _ in range(n))
    # The phrase with the lowest hash is the minimiser of every window around it.
    phrase = min((prose(5) for _ in range(3000)), key=lambda p: int(module._cut([p.encode()], gram).keys[0]))
    texts = [f"{prose(15)} {phrase} {prose(15)}" for _ in range(400)]
    texts += texts[:20]
    original = getattr(module, compare)

    def bounded(fragments, window):
        assert sum(len(f) for f, _ in fragments) < 16_000
        return original(fragments, window)

    monkeypatch.setattr(module, compare, bounded)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 8_000)
    units = [t.encode().split() if gram == 5 else t.encode() for t in texts]
    gone = brute(dict(enumerate(units)), window)
    assert {r.doc_id: r.n_removed for r in remove(docs_of(texts)).collect()} == {i: len(g) for i, g in gone.items()}


def test_rows_without_or_with_one_id(docs_of):
    text = " ".join(f"w{i}" for i in range(30))
    docs = docs_of([text, text, text, text + " end"], [None, 4, 4, 9])
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(docs).collect()) == [(0, 0), (4, 0), (4, 0), (9, 30)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(docs).collect()) == [(0, 0), (4, 0), (4, 0), (9, len(text))]


def test_helpers_match_plain_loops():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 9, 300)
    for width in (1, 2, 7, 39):
        assert sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(300)]
    runs = np.sort(rng.integers(0, 12, 300))
    want = [max((j for j in range(i) if runs[j] == runs[i] and values[j] < values[i]), default=-1) for i in range(300)]
    assert nearest_smaller(values, runs).tolist() == want


def test_empty_tables(docs_of):
    assert remove_repeated_words(docs_of([])).collect() == []
    assert remove_repeated_bytes(docs_of([])).collect() == []
