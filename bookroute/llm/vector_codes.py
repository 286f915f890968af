"""Compressing vectors into short codes by product quantisation with ball k-means.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook. The codebooks are learned by k-means over all
vectors, in whole numbers, so every cluster computes the same codes.

Each entry and the parts assigned to it form a ball. A part whose distance to its
entry is less than half the way from there to another entry cannot be nearer to
that one. So only entries within reach of the ball's radius are its neighbours,
parts in the stable core skip all of them, and a part in a ring further out is
compared only with the neighbours that the ring reaches. Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroute.session import job_dir

SCALE = 4096
# Beyond this size the squared distances of long vectors would not fit 64 bits.
LARGEST = 1 << 14


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn ``parts`` codebooks of ``entries`` entries and encode all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components count as
    floor(4096 * x). The codebooks start with the vectors of the smallest ids and are
    improved in ``rounds`` rounds; ties go to the entry with the lower number.

    Returns the codes and the codebooks, one array of whole numbers per part. The
    codes have ``vec_id``, the columns of ``keep``, ``code`` (one byte per part) and
    ``error``, the squared distance to the entries in units of 1 / 4096.

    Vectors that are null or hold null, non-finite or very large components (over
    2**14) are left out, and so are those that differ in length from the one with
    the smallest id. If the length is no multiple of ``parts``, the first parts are
    longer by one. Repeated rows count and come back as often as they occur. With
    fewer vectors than entries the codebooks are smaller; an empty table gives none."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    valid = vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", *keep, whole.alias("values"))
    length = valid.agg(F.min_by(F.size("values"), "vec_id")).first()[0] or 0
    valid = valid.where(F.size("values") == length)
    seeds = valid.orderBy(F.asc_nulls_last("vec_id"), "values").select("values").limit(entries).collect()
    books = np.array_split(np.array([s["values"] for s in seeds], np.int64).reshape(len(seeds), length), parts, axis=1)
    spark, path = vectors.sparkSession, None
    state = valid.withColumn("code", F.lit(bytes(parts)))
    for turn in range(rounds + 1):
        old, path = path, job_dir(spark, f"vector-codes-{turn}")
        assigned = _assign(state, books)
        assigned.write.parquet(path)
        state = spark.read.schema(assigned.schema).parquet(path)
        if turn < rounds:
            books = _moved(books, state)
            state = state.where("sums is null").drop("sums", "error")
        if old:
            _remove(spark, old)
    return state.where("sums is null").select("vec_id", *keep, "code", "error"), books


def _assign(state: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``state`` with new codes and errors. Each task adds one row that has only
    ``sums``: per entry its parts' number and sum, in the order of ``books``."""
    fields = [*state.schema.fields, T.StructField("error", T.LongType()), T.StructField("sums", T.ArrayType(T.LongType()))]
    target = T.StructType([T.StructField(f.name, f.dataType) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(target)
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.int64)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(n, -1)
            new, error = np.empty_like(codes), np.zeros(n, np.int64)
            begin = 0
            for p, book in enumerate(books):
                part = values[:, begin:begin + book.shape[1]]
                begin += book.shape[1]
                new[:, p], distance = nearest_entries(part, codes[:, p], book)
                error += distance
                np.add.at(totals[p], new[:, p], np.column_stack([np.ones(n, np.int64), part]))
            added = {"code": pa.array([c.tobytes() for c in new], pa.binary()), "error": pa.array(error),
                     "sums": pa.nulls(n, schema.field("sums").type)}
            yield pa.RecordBatch.from_arrays(
                [added[f.name] if f.name in added else batch.column(f.name).cast(f.type) for f in schema], schema=schema)
        sums = np.concatenate([t.ravel() for t in totals]).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([sums if f.name == "sums" else None], f.type) for f in schema], schema=schema)

    return state.mapInArrow(run, target)


def nearest_entries(part: np.ndarray, held: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``part`` and its squared distance,
    starting from the balls in which the rows are ``held``."""
    best, distance = held.copy(), ((part - book[held]) ** 2).sum(axis=1)
    gaps = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    own = distance.copy()
    for ball in np.unique(held):
        members = np.flatnonzero(held == ball)
        reach = 4 * own[members]
        neighbours = np.flatnonzero(gaps[ball] <= reach.max())
        neighbours = neighbours[neighbours != ball]
        for other in neighbours[np.argsort(gaps[ball][neighbours], kind="stable")]:
            ring = reach >= gaps[ball, other]  # rows further in are nearer to their own entry
            members, reach = members[ring], reach[ring]
            d = ((part[members] - book[other]) ** 2).sum(axis=1)
            nearer = (d < distance[members]) | (d == distance[members]) & (other < best[members])
            best[members[nearer]], distance[members[nearer]] = other, d[nearer]
    return best, distance


def _moved(books: list[np.ndarray], state: DataFrame) -> list[np.ndarray]:
    """The codebooks with every used entry moved to the mean of its parts, rounded down."""
    added = state.where("sums is not null").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    sums = np.array([r["n"] for r in sorted(added.collect(), key=lambda r: r["at"])], np.int64)
    moved, begin = [], 0
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        table = sums[begin:begin + size].reshape(len(book), -1) if len(sums) else np.zeros((len(book), book.shape[1] + 1), np.int64)
        begin += size
        used = table[:, :1] > 0
        moved.append(np.where(used, table[:, 1:] // np.maximum(table[:, :1], 1), book))
    return moved


def _remove(spark: SparkSession, path: str) -> None:
    """Delete the codes of an earlier round, which this run wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
