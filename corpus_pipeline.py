"""Prepare a document corpus for training: drop toxic, repeated and leaked text, then encode what is left.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` writes every stage's result to the
cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import leaks, line_runs, near_duplicates, pieces, toxicity
from marketlens.llm.queries import TOXIC_FROM, tokenizer_path
from marketlens.llm.tables import documents, packed, settled, text_of


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the toxicity network, trained on the labelled ones, rejects."""
    network = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.without_toxic(docs, network, TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each longer line only in the first document that has it."""
    return line_runs.drop_repeated_lines(docs).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Rows sharing an id are documents of their own unless their texts are alike;
    rows without an id all stay.
    """
    rows = packed(docs).withColumn("hash", F.xxhash64(text_of()))
    texts = rows.where("doc.doc_id IS NOT NULL").select(F.col("doc.doc_id").alias("id"), "hash").distinct()
    # Numbers that ascend with the id, one for each text under it.
    keys = settled(texts.orderBy("id", "hash").withColumn("key", F.monotonically_increasing_id()), "text-keys")
    keys = keys.withColumnRenamed("hash", "text_hash")
    same = (F.col("doc.doc_id") == F.col("id")) & (F.col("hash") == F.col("text_hash"))
    rows = settled(rows.join(keys, same, "left").select("doc", "key"), "keyed-documents")
    keyed = rows.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = near_duplicates.near_duplicate_groups(keyed, width=5, percent=80)
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("key")).distinct()
    rows = rows.withColumn("apart", F.when(F.col("key").isNull(), F.monotonically_increasing_id()))
    return rows.join(copies, "key", "left_anti").dropDuplicates(["key", "apart"]).select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that contain benchmark items."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn the remaining texts into piece ids (32-bit little-endian) and decode them again."""
    return pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
