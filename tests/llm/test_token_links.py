import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from bookroute.llm import token_links
from bookroute.llm.token_links import WordAligner, count_pairs, index_links, packed, score_documents, unpacked

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(BYTES), reason="TOKENIZER_DIR names no vocabulary")

ODD_TEXTS = [None, "", " ", "   ", "\n", " \n  x", "a▁b", "<|endoftext|> <s> </s> <0x0A>", "a\x1cb \x85 c\xa0 d\r\n e \t f",
             "naïve 東京タワー \U0001f600\U0001f600 ß", "x " * 50, "é ﻿ ﬁ \x00 z", "it's  'll ''s 　 w", "word \n",
             "a" * 3000, "1234567890" * 30]


@lru_cache
def models():
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(BYTES)
    a_model.encode_special_tokens = True
    return a_model, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def plain_groups(text):
    """The groups of a whole text, from the two libraries' own output."""
    a_model, b_model = models()
    visible = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    signs = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def ends(ids, spell):
        out, at = {}, 0
        for n, i in enumerate(ids):
            at += len(spell(i))
            out[at] = n + 1
        return out

    def a_bytes(i):
        return bytes(signs[c] for c in a_model.id_to_token(i))

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    if not text:
        return []
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    if not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
        return []
    a_ends, b_ends = ends(a, a_bytes), ends(b, b_bytes)
    cuts = [(0, 0), *[(a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys())]]
    return [(a[i:j], b[k:m]) for (i, k), (j, m) in zip(cuts, cuts[1:])]


def texts():
    rng = random.Random(6)
    made = ["".join(rng.choice("ab'sé \n\t.,()1東<|▂") for _ in range(rng.randrange(80))) for _ in range(150)]
    words = ["time", "hello", "toxin,", "naïve", "unbelievably", "the", "xqzt", "12:30", "don't"]
    return ODD_TEXTS + made + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]


@pytest.mark.parametrize("small", [False, True])
def test_documents_match_the_definition(docs_of, monkeypatch, small):
    if small:  # many blocks, short batches and a memory that is often cleared
        monkeypatch.setattr(token_links, "REMEMBERED_WORDS", 40)
        monkeypatch.setattr(token_links, "WORDS_AT_ONCE", 90)
        monkeypatch.setattr(token_links, "BLOCK_POSTINGS", 300)
    given = texts()
    held, partners = [], defaultdict(Counter)
    for text in given:
        groups = plain_groups(text)
        held.append((groups, Counter((i, j) for a, b in groups for i in a for j in b)))
        for i, j in held[-1][1]:
            partners[i][j] += 1
    index = index_links(docs_of(given).repartition(3), BYTES, PIECES)
    pairs = {(r.a_id, r.b_id): r for r in count_pairs(index).collect()}
    assert {k: r.documents for k, r in pairs.items()} == {(i, j): n for i, js in partners.items() for j, n in js.items()}
    total = sum((links for _, links in held), Counter())
    assert {k: r.links for k, r in pairs.items()} == dict(total)
    rows = {r.doc_id: r for r in score_documents(index, count_pairs(index)).collect()}
    assert len(rows) == len(given)
    for i, (groups, links) in enumerate(held):
        r = rows[i]
        want = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert r.groups == want, repr(given[i])
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r.n_links == links.total() and r.count_sum == sum(n * partners[a][b] for (a, b), n in links.items())
        assert r.n_best == sum(n for (a, b), n in links.items() if partners[a][b] == max(partners[a].values()))


def test_bitmaps_are_as_short_as_they_can_be():
    import numpy as np

    for n in (1, 62, 63, 64, 900):
        places = np.sort(np.random.default_rng(n).choice(1000, n, replace=False)).astype("<u2")
        docs = packed(places, 1000)
        assert unpacked(docs, n).tolist() == places.tolist() and len(docs) == min(2 * n, 125)


def test_words_are_forgotten(monkeypatch):
    aligner = WordAligner(BYTES, PIECES)
    first = [aligner.groups[n] for n in aligner.align("some words here")]
    aligner.forget()
    assert not aligner.known and [aligner.groups[n] for n in aligner.align("some words here")] == first


def test_empty_table(docs_of):
    index = index_links(docs_of([]), BYTES, PIECES)
    assert score_documents(index, count_pairs(index)).collect() == []
