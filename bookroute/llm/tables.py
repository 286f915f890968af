"""Reading, staging and batching helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.session import job_dir

# Bytes of text that one Arrow batch hands to a Python worker. Documents differ
# in length by orders of magnitude, so a row count alone does not bound memory.
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared folder and read it
    back: later steps neither repeat the work nor depend on any executor."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterable[tuple]], schema: str,
             out_rows: int = 20_000) -> DataFrame:
    """Apply ``rows`` to each partition, one dict per input row in and one tuple
    per output row out, moved as Arrow batches of bounded size."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)

        def batch(block: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*block, strict=True)) or [[] for _ in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        source = (row for b in batches for row in b.to_pylist())
        block: list[tuple] = []
        size = 0
        for row in rows(source):
            block.append(row)
            size += sum(len(x) for x in row if isinstance(x, (bytes, str)))
            if len(block) >= out_rows or size >= BATCH_BYTES:
                yield batch(block)
                block, size = [], 0
        yield batch(block)

    return df.mapInArrow(run, target)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents.

    Chosen by a hash of the id, so the choice is stable. Only the ids and labels
    are broadcast, whose number is bounded by ``most``."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int"))
