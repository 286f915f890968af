"""Benchmark passages inside training documents.

Benchmark items are cut into windows of consecutive words. One Aho-Corasick
automaton over all windows then reads each document once and finds every
window it holds; matches are mapped back to positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.tables import map_rows, stage

# Words are runs of digits, letters a-z and all characters beyond ASCII; every
# other byte separates words. A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))

# Bytes of benchmark text that go into one automaton, and so into each Python
# worker's memory and through the driver at once.
AUTOMATON_BYTES = 4 << 20


def item_windows(text: str | None, window_words: int) -> set[bytes]:
    """The windows of a benchmark item; a shorter item is one window."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    last = max(len(words) - window_words, 0)
    return {b" ".join(words[i:i + window_words]) for i in range(last + 1)} if words else set()


class PassageFinder:
    """Finds the windows of some benchmark items in texts."""

    def __init__(self, items: list[tuple[str, str | None]], window_words: int):
        import ahocorasick

        owners: dict[bytes, set[str]] = {}
        for item_id, text in items:
            for window in item_windows(text, window_words):
                owners.setdefault(window, set()).add(item_id)
        self._automaton = ahocorasick.Automaton()
        for window, ids in owners.items():
            # Latin-1 keeps one character per byte, so matches can be compared
            # byte by byte. The outer spaces bind a match to whole words.
            self._automaton.add_word(f" {window.decode('latin-1')} ", (len(window), ids))
        if owners:
            self._automaton.make_automaton()
        self._empty = not owners

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive, merged) that windows cover, and the items found."""
        if self._empty or not words:
            return [], set()
        line = b" " + b" ".join(words) + b" "
        hits = [(end - length, end, ids) for end, (length, ids) in self._automaton.iter(line.decode("latin-1"))]
        if not hits:
            return [], set()
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        first = np.searchsorted(gaps, [h[0] - 1 for h in hits])
        after = np.searchsorted(gaps, [h[1] for h in hits])
        return merge_ranges(zip(first.tolist(), after.tolist(), strict=True)), set().union(*(h[2] for h in hits))


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character positions in ``text`` (end exclusive) of ranges of its words."""
    if not ranges:
        return []
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(raw.tobytes().translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [(int(characters[edges[2 * a]]), int(characters[edges[2 * b - 1]])) for a, b in ranges]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Measure for each document which of its words repeat a benchmark passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Adds to every column of ``docs``:

    - ``n_words``: words of the document;
    - ``n_hit``: words inside an occurrence of a benchmark window;
    - ``hit_spans``: those passages as character ranges of the original text;
    - ``item_ids``: items with a window in the document, sorted as strings.

    Null, empty and wordless texts and items match nothing; repeated items count
    once. Columns of ``docs`` with these names are replaced.

    Benchmark text beyond ``AUTOMATON_BYTES`` is spread over further automata,
    and the documents are read once for each, so memory stays bounded."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    keep = [c for c in docs.columns if c not in ("n_words", "n_hit", "hit_spans", "item_ids")]
    found = docs.select(*keep, F.array().cast("array<array<int>>").alias("_ranges"),
                        F.array().cast("array<string>").alias("item_ids"), F.lit(0).cast("bigint").alias("n_words"))
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        found = _scan(found, [tuple(r) for r in block.collect()], window_words, last=part == parts - 1)
        if part < parts - 1:
            found = stage(found, "contamination")
    spans = F.transform("_ranges", lambda r: F.struct(r[0].alias("start"), r[1].alias("end")))
    return found.select(*keep, "n_words", "n_hit", spans.alias("hit_spans"), F.array_sort("item_ids").alias("item_ids"))


def _scan(found: DataFrame, items: list[tuple[str, str | None]], window_words: int, last: bool) -> DataFrame:
    """Add the matches of one block of items to the word ranges found so far;
    after the last block, turn word ranges into character ranges."""
    carried = [f for f in found.schema.fields if f.name not in ("_ranges", "item_ids", "n_words", "n_hit")]
    shared = found.sparkSession.sparkContext.broadcast(items)

    def rows(source: Iterator[dict]) -> Iterable[tuple]:
        finder = PassageFinder(shared.value, window_words)
        for r in source:
            text = r["text"] or ""
            words = text.encode().translate(_WORD_BYTES).split()
            ranges, ids = finder.find(words)
            ranges = merge_ranges([*ranges, *map(tuple, r["_ranges"])])
            yield (*(r[f.name] for f in carried),
                   original_spans(text, ranges) if last else ranges,
                   sorted(ids.union(r["item_ids"])), len(words), sum(b - a for a, b in ranges))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried),
                        "_ranges array<array<int>>, item_ids array<string>, n_words bigint, n_hit bigint"])
    return map_rows(found, rows, schema)
