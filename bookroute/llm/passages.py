"""Exchange of overlapping text fragments, so that equal windows meet.

To find every window (so many consecutive words or bytes) that two documents
share, equal windows must reach the same task. Sending each window alone would
multiply the data by the window's length. Instead each window is sent to the
bucket of its minimiser, the smallest hash among the short grams inside it.
Neighbouring windows mostly share their minimiser and travel as one fragment.

Most text is unique. So minimisers travel first, in a few bytes each, and only
fragments whose minimiser also occurs in another document follow as text.

Equal fragments are one entry from the start: once per block of documents before
the shuffle, and once per bucket after it. So a passage with very many copies
costs its bucket time in proportion to the blocks, and memory only once.

A common phrase with other text around it in each document gives one minimiser
more different fragments than a bucket holds. Those are cut into single windows,
which spread over all buckets by a hash of the whole window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.tables import map_rows, stage

# Text of a block of documents, which is stored and moved as one row.
BLOCK_BYTES = 4 << 20
# Text per bucket of minimisers and per bucket of fragments.
KEY_BUCKET_BYTES = 64 << 20
BUCKET_BYTES = 4 << 20

# A fragment's key and smallest document, then the rows and starts where that holds it.
Held = dict[bytes, list[int]]


class Fragments(NamedTuple):
    """Fragments of some texts: text number, start in it (in units), minimiser, and
    place in ``buffer``."""

    texts: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    buffer: bytes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values; the last few see fewer."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.concatenate((np.minimum(values[:-step], values[step:]), values[-step:]))
        covered += step
    return values


def split_fragments(grams: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of concatenated documents into runs with one minimiser.

    Returns the runs' first windows, last windows and minimisers.
    ``grams[i]`` is the hash of the ``gram`` units from unit i on, and ``ends``
    are the documents' ends. Windows do not cross documents."""
    if not len(grams):
        return grams.astype(np.int64), grams.astype(np.int64), grams
    least = sliding_min(grams, window - gram + 1)
    inside = np.ones(len(grams), bool)
    for end in ends.tolist():
        inside[max(end - window + 1, 0):end] = False
    previous = 0
    for end in ends.tolist():  # documents shorter than a window
        if end - previous < window:
            inside[previous:end] = False
        previous = end
    turn = np.concatenate(([True], (least[1:] != least[:-1]) | ~inside[:-1]))
    first = np.flatnonzero(inside & turn)
    last = np.flatnonzero(inside & np.concatenate((turn[1:] | ~inside[1:], [True])))
    return first, last, least[first]


def _compress(*parts: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts))


def _decompress(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _pack(fragments: dict[bytes, list[int]]) -> bytes:
    """Fragments and, for each, a key and its (row, start) pairs, compressed."""
    places = list(fragments.values())
    counts = np.array([len(p) // 2 for p in places], "<u4")
    flat = np.array([x for p in places for x in p[1:]], "<u4").reshape(-1, 2)
    return _compress(np.array([len(counts), len(flat)], "<u4"), np.array([len(f) for f in fragments], "<u4"), counts,
                     np.array([p[0] for p in places], "<u4"), flat[:, 0].copy(), flat[:, 1].copy(), b"".join(fragments))


def _unpack(packed: bytes) -> Iterator[tuple[bytes, int, list[tuple[int, int]]]]:
    raw = _decompress(packed)
    n, total = np.frombuffer(raw, "<u4", 2).tolist()
    numbers = np.frombuffer(raw, "<u4", 3 * n + 2 * total, 8).tolist()
    lengths, counts, keys = (numbers[i * n:(i + 1) * n] for i in range(3))
    places = list(zip(numbers[3 * n:3 * n + total], numbers[3 * n + total:], strict=True))
    at, seen = 8 + 4 * len(numbers), 0
    for length, count, key in zip(lengths, counts, keys, strict=True):
        yield raw[at:at + length], key, places[seen:seen + count]
        at, seen = at + length, seen + count


def _blocks(docs: DataFrame, keep: list) -> DataFrame:
    """Documents in blocks: their other columns as a list, their texts compressed."""
    def rows(source: Iterator[dict]) -> Iterable[tuple]:
        context = TaskContext.get()
        number = (context.partitionId() if context else 0) << 32
        others, texts, size = [], [], 0
        for r in source:
            others.append({f.name: r[f.name] for f in keep})
            texts.append(r["text"] or b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES or len(texts) >= 50_000:
                yield number, size, others, [len(t) for t in texts], _compress(*texts)
                number, others, texts, size = number + 1, [], [], 0
        if texts:
            yield number, size, others, [len(t) for t in texts], _compress(*texts)

    columns = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in keep)
    source = docs.select(*[f"`{f.name}`" for f in keep], F.col("text").cast("binary").alias("text"))
    return map_rows(source, rows, f"block bigint, size bigint, others array<struct<{columns}>>, sizes array<int>, texts binary")


def _texts(row: dict) -> list[bytes]:
    raw, ends = _decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


def without_repeats(docs: DataFrame, cut: Callable[[list[bytes]], Fragments], units: Callable[[bytes], int],
                    windows: Callable[[bytes], list[bytes]],
                    compare: Callable[[list[tuple[bytes, int]]], Iterator[tuple[int, int, int]]],
                    finish: Callable[[bytes, list[tuple[int, int]]], tuple], added: str) -> DataFrame:
    """Treat parts of texts whose windows also start in a document with a smaller id.

    - ``cut`` splits texts into fragments;
    - ``units(fragment)`` is a fragment's length in the units of starts and ends;
    - ``windows(fragment)`` lists a fragment's windows, each a fragment itself;
    - ``compare([(fragment, doc_id), ...])`` yields (fragment number, start, end)
      of the parts that fragments with smaller ids also hold;
    - ``finish(text, ranges)`` gives the values of the columns ``added`` from a
      text and its repeated ranges, sorted and merged.

    Returns the columns of ``docs`` but ``text``, and those of ``added``. Rows
    without a ``doc_id`` have no repeated ranges and repeat nothing."""
    new = [c.split()[0] for c in added.split(", ")]
    keep = [f for f in docs.schema.fields if f.name != "text" and f.name not in new]
    blocks = stage(_blocks(docs, keep), "blocks")
    size, n_blocks = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    most = BUCKET_BYTES
    key_buckets, buckets = 1 + size // KEY_BUCKET_BYTES, 1 + size // BUCKET_BYTES

    def fragments_of(row: dict) -> tuple[list[int | None], Fragments]:
        ids = [r["doc_id"] for r in row["others"]]
        return ids, cut([b"" if i is None else t for i, t in zip(ids, _texts(row), strict=True)])

    def send_keys(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            ids, found = fragments_of(r)
            # A key in two documents of the block is sent twice, any other once.
            documents = np.unique(np.array([i or 0 for i in ids]), return_inverse=True)[1]
            order = np.lexsort((documents[found.texts], found.keys))
            keys, owners = found.keys[order], documents[found.texts][order]
            same, change = np.zeros((2, len(keys)), bool)
            same[1:], change[1:] = keys[1:] == keys[:-1], owners[1:] != owners[:-1]
            large = large_keys(found, order, np.flatnonzero(~same))
            keys = np.concatenate((keys[~same], np.unique(keys[same & change])))
            for bucket, local in _split(keys, key_buckets):
                yield bucket, r["block"], _compress(np.diff(np.sort(local), prepend=np.uint32(0))), large.get(bucket, [])

    def large_keys(found: Fragments, order: np.ndarray, first: np.ndarray) -> dict[int, list[dict[str, int]]]:
        """Per bucket the keys with more than a block's share of ``most`` bytes in
        different fragments, and those bytes. What all blocks leave out of one key
        is less than ``most``."""
        large: dict[int, list[dict[str, int]]] = {}
        sizes = np.add.reduceat((found.ends - found.begins)[order], first) if len(first) else first
        stops = np.append(first[1:], len(order))
        for i in np.flatnonzero(sizes * n_blocks > most).tolist():
            own = order[first[i]:stops[i]]
            different = {found.buffer[a:b] for a, b in zip(found.begins[own].tolist(), found.ends[own].tolist(), strict=True)}
            if (total := sum(map(len, different))) * n_blocks > most:
                key = found.keys[own[:1]]
                large.setdefault(int(key[0]) % key_buckets, []).append({"key": int(_local(key, key_buckets)[0]), "bytes": total})
        return large

    def meet_keys(source: Iterator[dict]) -> Iterable[tuple]:
        for bucket, rows in _runs(source, "bucket"):
            parts, totals = [], Counter()
            for r in rows:
                parts.append((r["block"], np.cumsum(np.frombuffer(_decompress(r["keys"]), "<u4"), dtype="<u4")))
                for entry in r["large"]:
                    totals[entry["key"]] += entry["bytes"]
            spread = np.array([key for key, total in totals.items() if total > most], "<u4")
            values = np.sort(np.concatenate([k for _, k in parts]))
            common = values[1:][values[1:] == values[:-1]]
            for block, keys in parts if len(common) else ():
                near = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                if len(shared := np.unique(keys[common[near] == keys])):
                    yield block, bucket, _compress(np.diff(shared, prepend=np.uint32(0))), np.intersect1d(shared, spread).tolist()

    def send(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            if not r["shared"]:
                continue
            ids, found = fragments_of(r)
            wanted, spread = np.zeros((2, len(found.keys)), bool)
            place, local = found.keys % np.uint64(key_buckets), _local(found.keys, key_buckets)
            for entry in r["shared"]:
                mine = np.flatnonzero(place == entry["bucket"])
                wanted[mine] = np.isin(local[mine], np.cumsum(np.frombuffer(_decompress(entry["keys"]), "<u4"), dtype="<u4"))
                if entry["spread"]:
                    spread[mine] = np.isin(local[mine], entry["spread"])
            packets: dict[int, dict[bytes, list[int]]] = {}

            def add(bucket: int, key: int, fragment: bytes, text: int, start: int) -> None:
                packet = packets.setdefault(bucket, {})
                places = packet.get(fragment)
                if places is None:
                    packet[fragment] = [key, text, start]
                else:
                    places += (text, start)

            whole = Fragments(*(a[wanted & ~spread] for a in found[:5]), found.buffer)
            for text, start, bucket, key, a, b in zip(
                    whole.texts.tolist(), whole.starts.tolist(), (whole.keys % np.uint64(buckets)).tolist(),
                    _local(whole.keys, buckets).tolist(), whole.begins.tolist(), whole.ends.tolist(), strict=True):
                add(bucket, key, found.buffer[a:b], text, start)
            for i in np.flatnonzero(wanted & spread).tolist():
                for offset, window in enumerate(windows(found.buffer[found.begins[i]:found.ends[i]])):
                    number = int.from_bytes(blake2b(window, digest_size=8).digest())
                    add(number % buckets, number // buckets & 0xFFFFFFFF, window, int(found.texts[i]), int(found.starts[i]) + offset)
            while packets:
                bucket, packet = packets.popitem()
                rows = sorted({t for places in packet.values() for t in places[1::2]})
                yield bucket, r["block"], rows, [ids[t] for t in rows], _pack(packet)

    def receive(source: Iterator[dict]) -> Iterable[tuple]:
        for _, rows in _runs(source, "bucket"):
            held: Held = {}
            for r in rows:
                ids, block = dict(zip(r["rows"], r["ids"], strict=True)), r["block"]
                for fragment, key, places in _unpack(r["fragments"]):
                    own = held.get(fragment)
                    for row, start in places:
                        doc_id = ids[row]
                        if own is None:
                            own = held[fragment] = [key, doc_id, block, row, start]
                        elif doc_id == own[1]:
                            own += (block, row, start)
                        elif doc_id > own[1]:
                            yield block, row, start, start + units(fragment)
                        else:  # a smaller document: the one held so far is a later copy
                            for i in range(2, len(own), 3):
                                yield own[i], own[i + 1], own[i + 2], own[i + 2] + units(fragment)
                            own[1:] = [doc_id, block, row, start]
            yield from partial(held)

    def partial(held: Held) -> Iterator[tuple]:
        """Different fragments that share some windows; they have one minimiser."""
        seen: dict[int, int] = {}
        for own in held.values():
            seen[own[0]] = seen.get(own[0], 0) + 1
        rivals = [(fragment, own) for fragment, own in held.items() if seen[own[0]] > 1]
        for number, start, end in compare([(fragment, own[1]) for fragment, own in rivals]) if rivals else ():
            own = rivals[number][1]
            for i in range(2, len(own), 3):
                yield own[i], own[i + 1], own[i + 2] + start, own[i + 2] + end

    def write(source: Iterator[dict]) -> Iterable[tuple]:
        for r in source:
            ranges: dict[int, list[tuple[int, int]]] = {}
            for row, start, end in zip(r["rows"] or (), r["starts"] or (), r["ends"] or (), strict=True):
                ranges.setdefault(row, []).append((start, end))
            for i, (other, text) in enumerate(zip(r["others"], _texts(r), strict=True)):
                yield (*(other[f.name] for f in keep), *finish(text, merged(ranges.get(i, []))))

    keys = map_rows(blocks, send_keys, "bucket int, block bigint, keys binary, large array<struct<key: bigint, bytes: bigint>>")
    shared = map_rows(keys.repartition("bucket").sortWithinPartitions("bucket"), meet_keys,
                      "block bigint, bucket int, keys binary, spread array<bigint>")
    wanted = shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "keys", "spread")).alias("shared"))
    # Both joins keep all blocks, so that Spark shuffles the blocks once for the two.
    sent = map_rows(blocks.join(wanted, "block", "left"), send,
                    "bucket int, block bigint, rows array<int>, ids array<bigint>, fragments binary")
    ranges = map_rows(sent.repartition("bucket").sortWithinPartitions("bucket"), receive, "block bigint, row int, start int, end int")
    by_block = ranges.groupBy("block").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("row", "start", "end")])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return map_rows(blocks.join(by_block, "block", "left"), write, ", ".join(filter(None, [columns, added])))


def _local(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What tells the keys of one bucket apart, in 32 bits; a rare clash only sends
    or compares some text in vain."""
    return (keys // np.uint64(buckets)).astype("<u4")


def _split(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    place = keys % np.uint64(buckets)
    order = np.argsort(place, kind="stable")
    numbers, first = np.unique(place[order], return_index=True)
    yield from zip(numbers.tolist(), np.split(_local(keys, buckets)[order], first[1:])) if len(keys) else ()


def _runs(source: Iterator[dict], column: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Consecutive rows with one value, without holding them."""
    return groupby(source, key=itemgetter(column))


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges sorted, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
