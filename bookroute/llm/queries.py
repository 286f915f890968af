"""The document operators applied to whole tables.

Each function takes the session and a folder with the tables (``documents``,
``benchmark``, ``labels``, ``embeddings``) and returns one digest row per result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroute.llm.bin_packing import pack_documents
from bookroute.llm.contamination import find_contamination
from bookroute.llm.neighbours import nearest_neighbours
from bookroute.llm.packing import pack_sequences
from bookroute.llm.pseudonyms import pseudonymise
from bookroute.llm.quality import score_quality, train_quality
from bookroute.llm.repeated_bytes import remove_repeated_bytes
from bookroute.llm.repeated_words import remove_repeated_words
from bookroute.llm.secrets import KINDS, find_secrets
from bookroute.llm.simhash import near_duplicate_groups
from bookroute.llm.tables import read_table
from bookroute.llm.token_links import count_pairs, index_links, score_documents
from bookroute.llm.toxicity import score_toxicity, train_toxicity
from bookroute.llm.vector_codes import compress_vectors

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers and dates replaced by pseudonyms.

    The key is the setting ``spark.bookroute.pseudonymKey``. Set a secret one to
    keep pseudonyms from being undone; without it a public default is used."""
    key = spark.conf.get("spark.bookroute.pseudonymKey", "public-default-key")
    return pseudonymise(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_pseudonyms")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path(), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the labels is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _in_fold(3, 1)
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the word passages of earlier ones."""
    kept = remove_repeated_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the byte passages of earlier ones."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _in_fold(5, 0)
    model = train_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label,
    and a checksum of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies' tokens line up in each document, and how typical that is."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    index = index_links(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_FILE), tokenizer_path(PIECE_FILE), digest)
    return score_documents(index, count_pairs(index)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in sequences that cut only long documents."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_FILE), END_ID)
    return pieces.select("doc_id", "piece", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
