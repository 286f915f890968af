"""Nearest neighbours by cosine, with collision-counting hashing.

Each hash function is one random projection, and its table simply the vectors
sorted by it. A query opens a window around its own value in every table. A
vector that lies in many of these windows is likely near and is verified exactly.
Windows are centred on the query and widen step by step (virtual rehashing)
until the vectors found are nearer than anything that could still be missing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
# Collisions asked of a vector: those that nine in ten vectors at the current
# radius have. A window reaches as far as the radius, one deviation of a
# projection, which a vector at that radius stays within with a chance of 0.683.
THRESHOLD = math.floor(PROJECTIONS * 0.683 - 1.3 * math.sqrt(PROJECTIONS * 0.683 * 0.317))
WIDENING = 1.2
# Numbers that a task holds of indexed vectors, and queries it answers.
BLOCK_NUMBERS = 1 << 19
QUERY_GROUP = 20_000


class CollisionIndex:
    """Sorted projections of some vectors, all of length one."""

    def __init__(self, units: np.ndarray, seed: int = 7):
        self.units = units
        dims = units.shape[1]
        rng = np.random.default_rng(seed)
        # Whole rotations spread better than independent directions.
        turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))]
        self.directions = np.concatenate(turns, axis=1)[:, :PROJECTIONS] * math.sqrt(dims)
        values = (units @ self.directions).T
        order = np.argsort(values, axis=1)
        # All tables as one sorted array: each stands apart from the one before.
        self.apart = np.arange(len(values)) * (4 * np.abs(values).max() + 8)
        self.values = (np.take_along_axis(values, order, axis=1) + self.apart[:, None]).ravel()
        # Each vector's place in every table: it lies in a window if its place does.
        self.places = np.empty(order.shape, np.uint16 if len(units) < 1 << 16 else np.uint32)
        np.put_along_axis(self.places, order, np.arange(len(units), dtype=self.places.dtype)[None], axis=1)
        self._above, self._inside = np.empty_like(self.places), np.empty(order.shape, bool)
        self.radius = 0.2

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the vectors to verify, the ``k`` nearest most likely among them.

        Begins a step below the radius that the query before needed."""
        centre = query @ self.directions
        checked = np.zeros(len(self.units), bool)
        distances = np.full(len(self.units), np.inf)
        radius = max(self.radius / WIDENING, 0.2)
        while radius < 2:
            fresh = np.flatnonzero((self.collisions(centre, radius) >= THRESHOLD) & ~checked)
            checked[fresh] = True
            distances[fresh] = np.sqrt(np.maximum(2 - 2 * (self.units[fresh] @ query), 0))
            # No vector further away than the k-th found so far is of interest.
            reach = np.partition(distances, k - 1)[k - 1] if len(distances) >= k else np.inf
            if reach <= radius:
                self.radius = radius
                return np.flatnonzero(checked)
            radius = min(radius * WIDENING, reach)
        return np.arange(len(self.units))

    def collisions(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """In how many of the windows around ``centre`` each vector lies."""
        first = np.arange(len(centre)) * len(self.units)
        low = np.searchsorted(self.values, self.apart + centre - radius) - first
        high = np.searchsorted(self.values, self.apart + centre + radius, "right") - first
        kind = self.places.dtype
        # Places below the window wrap around to large numbers, so one comparison is enough.
        np.subtract(self.places, low.astype(kind)[:, None], out=self._above)
        np.less(self._above, (high - low).astype(kind)[:, None], out=self._inside)
        return self._inside.view(np.uint8).sum(axis=0, dtype=np.uint8)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, apart from itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the exact cosine in double precision; ties go
    to the smaller ``vec_id``. Fewer than ``k`` rows come back only if there are
    fewer other vectors. A near vector can be missed, see the tests for recall.

    Vectors that are null, empty, zero or hold null or non-finite components take
    no part. Only vectors of equal length are compared. Of equal vectors only the
    ``k + 1`` with the smallest ids can ever be returned, so no more are indexed,
    however many there are. Every block of vectors answers every group of queries."""
    valid, asked = _valid(vectors), _valid(queries)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    numbers = valid.agg(F.sum(F.size("embedding"))).first()[0] or 0
    blocks, groups = 1 + numbers // BLOCK_NUMBERS, 1 + asked.count() // QUERY_GROUP

    def placed(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("dims"),
                         F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own_count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    keys = ["dims", "block", "group"]
    indexed = placed(kept, "block", blocks, "group", groups).groupBy(*keys)
    asking = placed(asked, "group", groups, "block", blocks).groupBy(*keys)
    found = indexed.cogroup(asking).applyInArrow(lambda v, q: _answer(v, q, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _valid(vectors: DataFrame) -> DataFrame:
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", numbers.alias("embedding")).where("vec_id is not null")
            .where(sound & F.exists("embedding", lambda x: x != 0)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("embedding").combine_chunks()
    return table.column("vec_id").to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _answer(indexed: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    rows: list[tuple] = []
    if len(indexed) and len(asking):
        ids, vectors = _matrix(indexed)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        index = CollisionIndex(vectors / lengths[:, None])
        for query_id, query in zip(*_matrix(asking), strict=True):
            length = np.sqrt((query * query).sum())
            near = index.candidates(query / length, k + 1)
            near = near[ids[near] != query_id]
            # Summed row by row, so that equal vectors get equal scores.
            scores = (vectors[near] * query).sum(axis=1) / (lengths[near] * length)
            best = np.lexsort((ids[near], -scores))[:k]
            rows += zip([int(query_id)] * len(best), ids[near][best].tolist(), scores[best].tolist())
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})
