"""The corpus operators applied to the tables under a root folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import encode_byte_pairs
from marketlens.llm.leaks import leaked_items
from marketlens.llm.lexical import ranked_documents
from marketlens.llm.line_runs import drop_repeated_lines
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.pieces import encode_pieces
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.resampling import resample
from marketlens.llm.shards import assign_shards
from marketlens.llm.tables import documents
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.top_k import top_inner_products
from marketlens.llm.toxicity import fit_toxicity, toxicity_scores
from marketlens.session import job_dir

TOXIC_FROM = 0.7


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and describe each document as read back from them."""
    folder = job_dir(spark, "llm/token-files")
    manifest = write_token_files(documents(spark, root), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with the sentence-piece model, as checksums."""
    return encode_pieces(documents(spark, root), tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines of ten or more characters that an earlier document has."""
    return drop_repeated_lines(documents(spark, root)).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("doc.text", 256).alias("kept_sha256")
    )


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign all documents to eight shards of near equal bytes."""
    return assign_shards(documents(spark, root), shards=8)


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return leaked_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur elsewhere."""
    return remove_repeats(documents(spark, root), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(documents(spark, root), width=4, percent=80)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a network that has not seen the held-out third of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    network = fit_toxicity(documents(spark, root), labels)
    return toxicity_scores(documents(spark, root), network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=10)


def resampling(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read like the benchmark more likely."""
    return resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=5, seed=42)


def byte_pair_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with the byte-level vocabulary, as checksums."""
    return encode_byte_pairs(documents(spark, root), tokenizer_path("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
