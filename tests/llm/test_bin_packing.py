import os
import random
from collections import defaultdict

import numpy as np
import pytest

from bookroute.llm import bin_packing
from bookroute.llm.bin_packing import ByteTokenizer, OpenSequences, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")

ODD_TEXTS = [None, "", " ", "  \n", " \n  x  ", "it's 'll  's", "x<|endoftext|>y <|endoftext|>  z", "a\x1cb \x85 c\xa0 d\r\n e",
             "東京タワー \U0001f600 ß", "word " * 300, "a" * 2000]


@needs_tokenizer
def test_word_lookup_gives_the_tokenizer_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bin_packing, "REMEMBERED_WORDS", 20)
    plain, fast = Tokenizer.from_file(TOKENIZER), ByteTokenizer(TOKENIZER)
    rng = random.Random(3)
    made = ["".join(rng.choice("ab's \n\t\x1c　.,é1<|") for _ in range(60)) for _ in range(400)]
    for text in ODD_TEXTS + made:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == want, repr(text)


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_each_piece_goes_to_the_tightest_open_sequence(most):
    rng = random.Random(most)
    sequences, room = OpenSequences(50, most), {}
    for _ in range(3000):
        length = rng.randint(1, 50)
        fitting = [free for free in room.values() if free >= length]
        sequence, offset = sequences.place(length)
        if fitting:
            assert room[sequence] == min(fitting) == 50 - offset
        else:
            assert sequence not in room and offset == 0
            if len(room) == most:  # the fullest has closed, whichever of equals it was
                tightest = min(room.values())
                closed = next(s for s in reversed(room) if room[s] == tightest)
                del room[closed]
        room.pop(sequence, None)
        if offset + length < 50:
            room[sequence] = 50 - offset - length


@needs_tokenizer
@pytest.mark.parametrize("most", [3, 1000])
def test_round_trip(spark, most):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = ODD_TEXTS + ["lorem ipsum " * rng.randrange(90) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, piece int").repartition(3)
    rows = pack_documents(docs, TOKENIZER, 2, 64, most).collect()
    plain, documents, places = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.start == len(documents[r.doc_id]) and (r.piece == 0 or len(ids) == 64)
        documents[r.doc_id] += ids
        places[r.sequence_id] += range(r.offset, r.offset + len(ids))
    assert documents == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert all(sorted(p) == list(range(len(p))) and len(p) <= 64 for p in places.values())
    for i, ids in documents.items():
        assert sum(r.doc_id == i for r in rows) == -(-len(ids) // 64)
    if most == 1000:
        assert len(places) <= 1.02 * sum(map(len, documents.values())) / 64 + 3


@needs_tokenizer
def test_empty_table(docs_of):
    assert pack_documents(docs_of([]), TOKENIZER, 2).collect() == []
