"""Drawing documents whose word runs look like those of a target collection.

Runs of one to three words are counted in hashed buckets, over all documents
and over the target.  A document's weight is the sum of its runs' log ratios;
random noise added to the weights turns the highest scores into a draw without
replacement.  The lowest score that is drawn is found by a distributed
quickselect: random pivots, exact counts of the rows above and at each pivot,
and again between the two pivots that enclose the wanted place.  Only the rows
drawn are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.run_hashes import run_checksums
from marketlens.llm.tables import NO_ID, settled
from marketlens.llm.words import text_blocks

BUCKETS = 10_000
WIDTH = 3
PIVOTS = 15


def run_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                for checksums, _ in run_checksums(data, offsets, WIDTH):
                    totals += np.bincount(checksums % BUCKETS, minlength=BUCKETS)
        bucket = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(bucket), pa.array(totals[bucket])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, floor(1000 ln) of its share in the target over its share in the corpus, one run added to each bucket."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (word runs) and weight (the sum of their gains) of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                sizes, weights = [], np.zeros(end - first, np.int64)
                for checksums, ends in run_checksums(data, offsets, WIDTH):
                    sums = np.concatenate([[0], np.cumsum(gains[checksums % BUCKETS])])
                    weights += sums[ends[1:]] - sums[ends[:-1]]
                    sizes.append(np.diff(ends))
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, end - first), pa.array(sizes[0]), pa.array(sum(sizes)), pa.array(weights)],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """floor(-1000 ln(-ln u)) with a u between 0 and 1 that only depends on the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(u)))


def _before(pivot: tuple[int, int]) -> Column:
    """Whether a row comes before a (score, ident) key: higher scores first, then smaller ids."""
    score, ident = pivot
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("ident") < ident))


def key_at(rows: DataFrame, place: int) -> tuple[int, int]:
    """The (score, ident) key at a place, counted from 1 in descending order of score, of a table with at least that many rows.

    Each round counts the rows before and at ``PIVOTS`` random keys in one pass
    over those left, so a few rounds suffice at any size; repeated keys are
    counted, not assumed away.
    """
    left, turn = rows.select("score", "ident"), 0
    while True:
        turn += 1
        drawn = left.orderBy(F.xxhash64(F.lit(turn), "score", "ident")).limit(PIVOTS).distinct().collect()
        pivots = sorted(((r.score, r.ident) for r in drawn), key=lambda p: (-p[0], p[1]))
        counts = left.agg(
            *[F.count_if(_before(p)).alias(f"before{i}") for i, p in enumerate(pivots)],
            *[F.count_if((F.col("score") == p[0]) & (F.col("ident") == p[1])).alias(f"at{i}") for i, p in enumerate(pivots)],
        ).first()
        passed, condition = 0, F.lit(True)
        for i, pivot in enumerate(pivots):
            before, at = counts[f"before{i}"], counts[f"at{i}"]
            if place <= before:
                condition &= _before(pivot)
                break
            if place <= before + at:
                return pivot
            passed, condition = before + at, ~_before(pivot) & ~((F.col("score") == pivot[0]) & (F.col("ident") == pivot[1]))
        left, place = left.where(condition), place - passed


def numbered(rows: DataFrame) -> DataFrame:
    """``rank`` from 1 by descending score and ascending id: sorted by ranges, numbered by prefix sums over the ranges."""
    place = F.monotonically_increasing_id()
    ordered = settled(rows.orderBy(F.desc("score"), "ident").withColumn("place", place), "drawn-documents")
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank).drop("part", "place", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, min_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like the target's texts more likely.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Returns for every document doc_id, n_features (runs of one to
    three words, repeats counted), weight, score (weight and noise) and rank
    (1 for the highest score, equal ones by smaller id; missing for documents
    not drawn).  The draw depends on the seed and the tables only.

    Missing and empty texts have no features and weight 0.  Repeated rows are
    documents of their own, with ranks of their own; rows without an id come
    last among equals.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(run_counts(docs), run_counts(target))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise(seed))
    scored = settled(scored.withColumn("ident", F.coalesce("doc_id", F.lit(NO_ID))), "scored-documents")
    eligible = F.col("n_words") >= min_words
    wanted = percent * scored.where(eligible).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, ident = last = key_at(scored.where(eligible), wanted)
    drawn = eligible & (_before(last) | ((F.col("score") == score) & (F.col("ident") == ident)))
    # Rows that share the last key are alike; those past the wanted number stay undrawn.
    winners = numbered(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(winners.select(*columns, "rank"))
