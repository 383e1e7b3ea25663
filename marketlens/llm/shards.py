"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Equal texts fall into one of ``cells`` cells by their hash.  The cells, in hash
order, are the atomic groups of a minimax contiguous partition: a binary search
finds the smallest capacity with which a greedy sweep needs no more shards than
asked for, and the shards are cut there.  Only the cell sizes, a bounded list,
reach the driver; a row's shard follows from its text alone.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import id_of, packed, settled, text_of


def greedy_cuts(sums: list[int], lo: int, hi: int, capacity: int) -> list[int]:
    """Ends of the shards that a greedy sweep over groups lo..hi fills up to ``capacity``; sums has a leading 0."""
    ends = []
    while lo < hi:
        lo = min(hi, bisect_right(sums, sums[lo] + capacity) - 1)
        ends.append(lo)
    return ends


def smallest_capacity(sums: list[int], lo: int, hi: int, shards: int) -> int:
    low = max((sums[i + 1] - sums[i] for i in range(lo, hi)), default=0)
    high = sums[hi] - sums[lo]
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sums, lo, hi, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sums: list[int], lo: int, hi: int, shards: int) -> list[int]:
    """Where to end each shard so that the largest is as small as possible.

    If one group alone sets the capacity, it gets a shard of its own and the
    groups on either side are cut anew among the others, so that a hot group
    does not leave shards empty.
    """
    capacity = smallest_capacity(sums, lo, hi, shards)
    largest = max(range(lo, hi), key=lambda i: sums[i + 1] - sums[i], default=lo)
    if lo < hi and sums[largest + 1] - sums[largest] == capacity and capacity * shards > sums[hi] - sums[lo]:
        sides = [(lo, largest), (largest + 1, hi)]
        options = [
            (left, shards - 1 - left)
            for left in range(shards)
            if all(n > 0 or sums[a] == sums[b] for n, (a, b) in zip((left, shards - 1 - left), sides))
        ]
        if options:
            worst = lambda option: max(smallest_capacity(sums, a, b, n) for n, (a, b) in zip(option, sides) if n)
            left, right = min(options, key=worst) if shards > 1 else (0, 0)
            before = minimax_cuts(sums, lo, largest, left) if left else []
            after = minimax_cuts(sums, largest + 1, hi, right) if right else []
            return before + [largest + 1 if after else hi] + after
    ends = greedy_cuts(sums, lo, hi, capacity)
    return ends + [hi] * (shards - len(ends))


def byte_size(text: Column) -> Column:
    """What a document takes up: its UTF-8 bytes and an end mark."""
    return F.octet_length(text).cast("long") + 1


@dataclass(frozen=True)
class ShardPlan:
    """The cells at which shards end; ``shard`` needs no join and no shuffle."""

    cells: int
    ends: tuple[int, ...]

    def shard(self, text: Column) -> Column:
        cell = cell_of(text, self.cells)
        return sum((F.when(cell >= end, 1).otherwise(0) for end in self.ends[:-1]), F.lit(0)).cast("int")


def cell_of(text: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(cells))


def plan_shards(sizes: DataFrame, shards: int, cells: int) -> ShardPlan:
    """Plan from (cell, size) rows; they are summed before anything is shuffled."""
    found = sizes.groupBy("cell").agg(F.sum("size").alias("size")).collect()  # at most ``cells`` rows
    by_cell = [0] * cells
    for row in found:
        by_cell[row["cell"]] = row["size"]
    return ShardPlan(cells, tuple(minimax_cuts([0, *accumulate(by_cell)], 0, cells, shards)))


def assign_shards(docs: DataFrame, shards: int = 8, cells: int = 1 << 16, pieces: int = 512) -> DataFrame:
    """Give each document a shard of nearly equal bytes and a gapless place in it.

    Returns doc_id, size, text_crc32, law (``bytes``: what the shards balance),
    shard, slot and grown_shard (null: adding a shard moves documents).  Equal
    texts share a shard.  A missing text takes the size of an empty one.  Rows
    without an id and repeated rows each get a slot of their own; an empty
    table gives no rows.  Slots are counted in ``pieces`` parts of each shard
    by id, so no task holds a whole shard.
    """
    rows = packed(docs)
    narrow = settled(
        rows.select(
            F.col("doc.doc_id").alias("doc_id"),
            byte_size(text_of()).alias("size"),
            F.crc32(text_of().cast("binary")).alias("text_crc32"),
            cell_of(text_of(), cells).alias("cell"),
            F.pmod(F.xxhash64(id_of(), F.when(F.col("doc.doc_id").isNull(), text_of())), F.lit(pieces)).alias("piece"),
        ),
        "document-sizes",
    )
    plan = plan_shards(narrow, shards, cells)
    shard = sum((F.when(F.col("cell") >= end, 1).otherwise(0) for end in plan.ends[:-1]), F.lit(0)).cast("int")
    placed = narrow.withColumn("shard", shard)
    counts = placed.groupBy("shard", "piece").count()  # at most shards * pieces rows
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "piece"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
