"""Finding benchmark items inside training documents.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is how much of the item the document contains.  Items are
divided into size classes.  Each class has a MinHash sketch, the smallest
shingle hashes of an item, of a length that suits its sizes; the share of a
sketch found among a document's shingles estimates the containment.  Items that
pass are verified on their full shingle sets.  Documents are only read, never
shuffled, and items are compared in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import shingle_hashes, shingle_sets, text_blocks, word_hashes

FILTER_BITS = 20


def sketch_length(size: int) -> int:
    """Sketch length of an item's size class: all of a small item, a quarter of a large one."""
    lowest = 1 << (size.bit_length() - 1)
    return size if lowest <= 16 else max(16, lowest // 4)


def needed_hits(size: int, length: int, percent: int) -> int:
    """Hits from which an item is verified: five standard deviations below the expected number."""
    share = percent / 100
    if length == size:
        return max(1, math.ceil(share * size - 1e-9))
    return max(1, math.floor(share * length - 5 * math.sqrt(share * (1 - share) * length)))


@dataclass
class ItemIndex:
    """The sketches of a block of items, sorted by hash, and their full shingle sets."""

    width: int
    percent: int
    item_ids: list
    sets: list[np.ndarray]

    def __post_init__(self) -> None:
        lengths = [sketch_length(len(s)) for s in self.sets]
        hashes = np.concatenate([np.empty(0, np.uint64), *(s[:n] for s, n in zip(self.sets, lengths))])
        items = np.repeat(np.arange(len(self.sets)), lengths)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.needed = np.array([needed_hits(len(s), n, self.percent) for s, n in zip(self.sets, lengths)])
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item number, shared shingles) for each item that a text contains."""
        for first, _, data, offsets in text_blocks(texts):
            shingles, ends = shingle_hashes(*word_hashes(data, offsets), self.width)
            maybe = np.flatnonzero(self.known[shingles & np.uint64((1 << FILTER_BITS) - 1)])
            low = np.searchsorted(self.hashes, shingles[maybe])
            count = np.searchsorted(self.hashes, shingles[maybe], "right") - low
            maybe, low, count = maybe[count > 0], low[count > 0], count[count > 0]
            if not len(maybe):
                continue
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            row = np.searchsorted(ends, np.repeat(maybe, count), "right") - 1
            hits = np.unique(row * len(self.hashes) + entry)  # a shingle counts once for each text
            pairs, found = np.unique(
                hits // len(self.hashes) * len(self.sets) + self.items[hits % len(self.hashes)], return_counts=True
            )
            last, own = -1, None
            for pair in pairs[found >= self.needed[pairs % len(self.sets)]].tolist():
                row, item = divmod(pair, len(self.sets))
                if row != last:
                    last, own = row, np.unique(shingles[ends[row] : ends[row + 1]])
                shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                if 100 * shared >= self.percent * len(self.sets[item]):
                    yield first + row, item, shared


def item_indexes(items: DataFrame, width: int, percent: int, block_chars: int) -> Iterator[ItemIndex]:
    """Read the items in blocks of about ``block_chars`` characters and index each.

    Items of fewer than ``width`` words have indexes of their own, with shingles as long as the item.
    """
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / block_chars))
    for number in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        texts = found["text"].combine_chunks()
        ids = found["item_id"].to_pylist()
        words = [np.diff(word_hashes(data, offsets)[1]) for _, _, data, offsets in text_blocks(texts)]
        widths = np.minimum(np.concatenate([np.empty(0, np.int64), *words]), width)
        for own in np.unique(widths[widths > 0]).tolist():
            chosen = np.flatnonzero(widths == own)
            sets = [s for _, _, data, offsets in text_blocks(texts.take(pa.array(chosen))) for s in shingle_sets(data, offsets, own)]
            yield ItemIndex(own, percent, [ids[i] for i in chosen], sets)


def leaked_items(
    docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, block_chars: int = 32 << 20
) -> DataFrame:
    """Pairs of a document and a benchmark item of whose word shingles it contains at least ``percent``.

    Returns doc_id, item_id, n_shingles (of the item), n_shared and
    containment.  Items of fewer than ``width`` words match documents that
    contain all their words in a row.  Missing and blank texts match nothing; repeated
    rows of either table give repeated pairs; missing ids stay missing.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, n_shingles long, n_shared long, containment double"
    found = spark.createDataFrame([], schema)
    for index in item_indexes(items, width, percent, block_chars):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = list(index.matches(batch["text"]))
                sizes = [len(index.sets[item]) for _, item, _ in rows]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array([row for row, _, _ in rows], pa.int64())),
                        "item_id": pa.array([index.item_ids[item] for _, item, _ in rows], pa.int64()),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "n_shared": pa.array([n for _, _, n in rows], pa.int64()),
                        "containment": pa.array([n / size for (_, _, n), size in zip(rows, sizes)], pa.float64()),
                    }
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema))
    return found


def without_leaks(
    docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, block_chars: int = 32 << 20
) -> DataFrame:
    """The rows of ``docs``, all columns kept, that contain no benchmark item; see ``leaked_items``."""
    for index in item_indexes(items, width, percent, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in shared.value.matches(batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
