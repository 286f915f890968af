import random

from bookroute.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, near_links


def brute_groups(items, near):
    """Smallest id reachable from each item, by comparing all pairs."""
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for i in items:
            for j in items:
                if near(items[i], items[j]) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_every_near_pair_meets_under_some_mask():
    masks = covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(64):
            flipped = 1 << i | 1 << j
            assert any(not m & flipped for m in masks)


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(63)
        values.add(base)
        for _ in range(6):
            base ^= 1 << rng.randrange(63)
            values.add(base)
    fps = spark.createDataFrame([(v,) for v in values], "fp bigint")
    links = [(r.a, r.b) for r in near_links(fps).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    linked = set(links) | {(b, a) for a, b in links}
    items = {v: v for v in values}
    by_links = brute_groups(items, lambda a, b: (a, b) in linked)
    assert by_links == brute_groups(items, lambda a, b: (a ^ b).bit_count() <= 2)


def test_groups_match_comparing_all_documents(docs_of):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "two words", "TWO\twords", "é ü", "\x1c  x"]
    for _ in range(30):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 400))]
        texts += [" ".join(base), " ".join(base), "\n".join(base[:-1] + ["end"])]
    ids = rng.sample(range(10_000), len(texts))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicate_groups(docs_of(texts, ids)).collect()}
    prints = {i: fingerprint(t, 3) for i, t in zip(ids, texts)}
    want = brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert got == {i: (prints[i], want[i]) for i in ids}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    words = "the cat sat on the Mat and sat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("the  cat sat on\nthe Mat and sat", 3) == want
    assert fingerprint("x" + " y" * 700, 3).bit_count() > 0


def test_empty_table(docs_of):
    assert near_duplicate_groups(docs_of([])).collect() == []
