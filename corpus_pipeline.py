"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept and returns documents again; the last returns the pieces of
documents in each training sequence. ``run`` stores every stage's result in the
cluster's shared folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.llm.contamination import find_contamination
from bookroute.llm.packing import pack_sequences
from bookroute.llm.queries import END_ID, TOXIC_FROM, tokenizer_path
from bookroute.llm.secrets import find_secrets, mask_secrets
from bookroute.llm.simhash import near_duplicate_groups
from bookroute.llm.tables import read_table, stage
from bookroute.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on ``labels``, rejects."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a ``benchmark`` item."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask every secret; the documents stay."""
    masked = mask_secrets(find_secrets(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences that mix the sources evenly."""
    return pack_sequences(docs, tokenizer_path(), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, work in STAGES:
        docs = stage(work(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
