"""Near-duplicate documents by SimHash fingerprints and covering hashing.

Each document gets a 64-bit fingerprint: the majority, bit by bit, of the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Candidates come from covering locality-sensitive hashing: a fixed set of bit
masks built so that any two fingerprints within the radius agree on all bits
that at least one mask keeps. No pair within the radius is missed, unlike with
random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.components import connected_components
from bookroute.llm.tables import map_rows, stage

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned number.

    Words are separated by ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; a text without words gets 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    xxh64 = xxhash.xxh64_intdigest
    hashes = np.array([xxh64(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:])]
                      or [xxh64(joined, SEED)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Blocks of 255 rows cannot overflow one byte per bit.
    ones = np.add.reduceat(bits, range(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(bits), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def rows(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            value = fingerprint(r["text"], shingle_words)
            yield r["doc_id"], value - (value >> 63 << 64)

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id bigint, fp bigint")


def covering_masks(radius: int) -> list[int]:
    """Masks such that fingerprints within ``radius`` bits agree under at least one.

    Each bit position gets a non-zero code of ``radius + 1`` bits. The mask for
    a non-zero vector v keeps the positions whose code has an odd overlap with
    v. For any ``radius`` positions some v has an even overlap with all their
    codes, so that mask ignores every one of them."""
    count = (1 << radius + 1) - 1
    codes = [1 + i % count for i in range(BITS)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, count + 1)]


def near_links(fps: DataFrame, radius: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) within ``radius`` bits.

    Returns ``a`` and ``b``; their connected components are those of all pairs
    within the radius, without listing all pairs of a large group. Fingerprints
    that meet no other one under any mask are dropped first. The others are
    compared exactly: two fingerprints differ in at most two bits just if both
    lie within one bit of a common point, and at most 65 fingerprints lie that
    near to a point, so each comparison group is small whatever the data."""
    if radius != 2:
        raise ValueError("the exact comparison is built for a radius of 2 bits")
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(_signed(m)).alias("kept"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = fps.select("fp", F.explode(tables).alias("t")).select("fp", "t.mask", "t.kept")
    shared = (keyed.groupBy("mask", "kept").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low <> high").select("mask", "kept"))
    candidates = stage(keyed.join(shared, ["mask", "kept"], "left_semi").select("fp").distinct(), "simhash")
    points = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(_signed(1 << i)) for i in range(BITS)])
    near = candidates.select("fp", F.explode(points).alias("point"))
    groups = near.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return (groups.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a"))
            .where("a <> b").select("a", "b").distinct())


def _signed(value: int):
    return F.lit(value - (value >> 63 << 64)).cast("bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group (its own
    for a document without near copies). Null and empty texts share fingerprint
    0 and so form a group. Equal texts are one fingerprint before any comparing,
    so a large group of copies costs one entry. Other columns are ignored."""
    found = stage(fingerprints(docs, shingle_words), "simhash")
    firsts = found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("fp")))
    rooted = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.join(groups, "root").select("fp", "component_id")
    return found.join(labelled, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
