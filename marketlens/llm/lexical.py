"""Ranked search of all documents for the terms of short items.

A term's impact on a document depends on how often it occurs there, on the
document's length and on how rare the term is.  Each document's impacts are
folded into a sketch: terms are dealt to a fixed number of slots, and a slot
keeps the greatest impact dealt to it.  The slots of an item's terms, looked up
for all documents of a block at once, add up to at least the document's score.
Documents are then scored exactly in descending order of these bounds, until
the next bound is below the item's k-th score.

Items travel to the documents in blocks of bounded size; documents are never
shuffled, and each task returns its best k for each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import NO_ID, settled
from marketlens.llm.words import SIGNS, mix, text_blocks, word_hashes

SLOTS = 1024
STEP = 32
BLOCK_ROWS = 2000
FILTER_BITS = 20
FOUND = "item int, doc_id long, score long"


@dataclass
class Postings:
    """Which terms of the items the documents of a block hold, ordered by document and term."""

    keys: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


@dataclass
class ItemTerms:
    """The distinct terms of a block of items: their sorted hashes, and for each item the places of its own in them."""

    hashes: np.ndarray
    items: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> ItemTerms:
        own = []
        for _, _, data, offsets in text_blocks(texts):
            hashes, ends = word_hashes(data, offsets, SIGNS)
            own.extend(np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:]))
        hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *own]))
        return cls(hashes, [np.searchsorted(hashes, terms) for terms in own])

    def __post_init__(self) -> None:
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> Postings:
        hashes, ends = word_hashes(data, offsets, SIGNS)
        maybe = np.flatnonzero(self.known[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        place = np.searchsorted(self.hashes, hashes[maybe])
        hit = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[maybe]
        row = np.searchsorted(ends, maybe[hit], "right") - 1
        keys, times = np.unique(row * len(self.hashes) + place[hit], return_counts=True)
        rows, terms = np.divmod(keys, len(self.hashes))
        return Postings(keys, rows, terms, times, np.diff(ends))


def term_statistics(docs: DataFrame, terms: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Over all documents: how many have any term, how many terms they have in all, and how many hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        holders = np.zeros(len(terms.hashes) + 2, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                found = terms.postings(data, offsets)
                holders[:-2] += np.bincount(found.terms, minlength=len(terms.hashes))
                holders[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        place = np.flatnonzero(holders)
        yield pa.record_batch([pa.array(place), pa.array(holders[place])], ["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms.hashes) + 2, np.int64)
    found = counts.toArrow()
    totals[found["place"].to_numpy()] = found["n"].to_numpy()
    shared.unpersist()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


@dataclass
class Ranking:
    """Scores documents for a block of items; all numbers but the term weights are exact integers."""

    terms: ItemTerms
    n_docs: int
    n_terms: int
    holders: np.ndarray

    def __post_init__(self) -> None:
        total = 2 * self.n_docs + 2
        self.weights = np.array([math.floor(1000 * math.log(total / (2 * df + 1))) for df in self.holders.tolist()], np.int64)
        self.slots = (mix(self.terms.hashes) % np.uint64(SLOTS)).astype(np.int64)

    def impacts(self, found: Postings) -> np.ndarray:
        """What each term adds to its document's score."""
        size = np.array([10 + 90 * n * self.n_docs // max(1, self.n_terms) for n in found.lengths.tolist()], np.int64)
        return self.weights[found.terms] * (1_000_000_000 * found.times // (1000 * found.times + 8 * size[found.rows]))

    def add_block(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
        """Let the documents of a block compete with the best (ids, scores) of each item."""
        found = self.terms.postings(data, offsets)
        if not len(found.keys):
            return
        impacts = self.impacts(found)
        sketches = np.zeros((SLOTS, len(ids)), np.int64)
        np.maximum.at(sketches, (self.slots[found.terms], found.rows), impacts)
        for item, own in enumerate(self.terms.items):
            bounds = sketches[self.slots[own]].sum(axis=0)
            held_ids, held = best[item]
            worst = int(held[-1]) if len(held) == k else 1
            rows = np.flatnonzero(bounds >= max(worst, 1))
            rows = rows[np.argsort(-bounds[rows], kind="stable")]
            for first in range(0, len(rows), STEP):
                part = rows[first : first + STEP]
                if len(held) == k and bounds[part[0]] < held[-1]:
                    break
                wanted = part[:, None] * len(self.terms.hashes) + own
                place = np.minimum(np.searchsorted(found.keys, wanted), len(found.keys) - 1)
                scores = np.where(found.keys[place] == wanted, impacts[place], 0).sum(axis=1)
                held_ids = np.concatenate([held_ids, ids[part[scores > 0]]])
                held = np.concatenate([held, scores[scores > 0]])
                order = np.lexsort((held_ids, -held))[:k]
                held_ids, held = held_ids[order], held[order]
            best[item] = held_ids, held


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 4 << 20) -> DataFrame:
    """The ``k`` documents that match each item best, by the terms they share.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  With N documents that have terms, L terms in all of them, n in
    one document, df documents holding a term and tf occurrences in the
    document, a shared term adds w * (10^9 tf div (1000 tf + 8 m)), where w is
    floor(1000 ln((2N + 2) / (2 df + 1))) and m is 10 + 90 n N div L.  Terms are
    compared by 64-bit hashes.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by
    smaller doc_id.  Only scores above 0 count, so an item may have fewer rows
    or none.  Missing, empty and blank texts match nothing.  Every row of
    either table counts by itself: repeated documents are found side by side,
    repeated items give repeated results; rows without an id come last among
    equals and keep no id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = rows.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / block_chars))
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        terms = ItemTerms.of(chosen["text"].combine_chunks())
        if not len(terms.hashes):
            continue
        shared = spark.sparkContext.broadcast(Ranking(terms, *term_statistics(docs, terms)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ranking = shared.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ranking.terms.items)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = batch.slice(start, BLOCK_ROWS)
                    ids = rows["doc_id"].to_numpy()
                    for first, end, data, offsets in text_blocks(rows["text"]):
                        ranking.add_block(ids[first:end], data, offsets, best, k)
            sizes = [len(scores) for _, scores in best]
            yield pa.record_batch(
                [
                    pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
                    pa.array(np.concatenate([ids for ids, _ in best])),
                    pa.array(np.concatenate([scores for _, scores in best])),
                ],
                ["item", "doc_id", "score"],
            )

        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = docs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            [(n, item_id) for n, item_id in enumerate(chosen["item_id"].to_pylist())], "item int, item_id long"
        )
        found = ranked.join(names, "item").select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), "score")
        results = results.unionByName(settled(found, "ranked-documents"))
        shared.unpersist()
    return results
