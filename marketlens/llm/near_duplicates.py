"""Groups of near-duplicate documents: banded MinHash candidates, checked with odd sketches and then exactly.

Each document gets MinHash samples of its word shingles.  Bands of samples
propose candidates; an odd sketch, the samples folded into a bitmap by parity,
tells from the number of differing bits how alike two documents are, which is
precise for high similarities; pairs that pass are confirmed on their full
shingle sets.

Work stays near the number of documents, not of pairs.  Documents with equal
sets are one class from the start.  Within a band, all classes are first
compared with the smallest one only.  In bands that still hold several groups,
documents outside the largest one are then compared with all others, in blocks
of bounded size that return no more links than it takes to join the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import component_labels
from marketlens.llm.tables import settled
from marketlens.llm.words import mix, shingle_sets, text_blocks

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
BLOCK_ROWS, BLOCK_CHARS = 1500, 16 << 20

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)

SIGNATURE = (
    "doc_id long, text_hash long, n_shingles long, s1 long, s2 long, bands array<long>, sketch binary, n_chars long"
)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the odd sketches of two sets of this similarity differ, as expected.

    Sets of similarity J differ in 2 * SAMPLES * (1 - J) samples, each of which
    flips one of the bits.
    """
    flips = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * flips / SKETCH_BITS)))


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketches of non-empty shingle sets."""
    everything = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    samples = np.empty((len(sets), SAMPLES), np.uint64)
    for i, factor in enumerate(_FACTORS):
        samples[:, i] = np.minimum.reduceat(everything * factor, starts)
    salted = mix(samples ^ _SALTS)
    bands = salted[:, ::ROWS].copy()
    for row in range(1, ROWS):
        bands = mix(bands * np.uint64(31) + salted[:, row::ROWS])
    bits = (salted >> np.uint64(54)).astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
    return bands, np.packbits(parity.astype(np.uint8).reshape(len(sets), SKETCH_BITS), axis=1)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                sets = list(shingle_sets(data, offsets, width))
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                sketches = [None] * len(sets)
                if filled:
                    found, bitmaps = signatures([sets[i] for i in filled])
                    for i, b, s in zip(filled, found.view(np.int64), bitmaps):
                        bands[i], sketches[i] = b, s.tobytes()
                sums = [(int(s.sum()), int(mix(s + np.uint64(7)).sum())) for s in sets]
                signed = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(first, end - first),
                        "text_hash": batch["text_hash"].slice(first, end - first),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "s1": pa.array(signed[:, 0]),
                        "s2": pa.array(signed[:, 1]),
                        "bands": pa.array(bands, pa.list_(pa.int64())),
                        "sketch": pa.array(sketches, pa.binary()),
                        "n_chars": pa.array(np.diff(offsets)),
                    }
                )

    return sign


def _alike(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def _against_pivot(width: int, percent: int, limit: int):
    """Compare the rows of each (a, part) with its first row, the pivot; rows arrive in that order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pivots = None, []
        for batch in batches:
            a, part, node = (batch[name].to_pylist() for name in ("a", "part", "node"))
            member, sketch = batch["member"].to_pylist(), batch["sketch"].to_pylist()
            found = []
            for first, _, data, offsets in text_blocks(batch["text"]):
                for row, own in enumerate(shingle_sets(data, offsets, width), first):
                    bits = np.frombuffer(sketch[row], np.uint64)
                    if key != (a[row], part[row]):
                        key, pivots = (a[row], part[row]), []
                    if not member[row]:
                        pivots.append((own, bits))
                        continue
                    for other, other_bits in pivots:
                        if np.bitwise_count(bits ^ other_bits).sum() <= limit:
                            shared = len(np.intersect1d(own, other, assume_unique=True))
                            if _alike(shared, len(own), len(other), percent):
                                found.append((a[row], node[row]))
                                break
            yield pa.record_batch(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], ["a", "b"]
            )

    return compare


def _within_block(width: int, percent: int, limit: int):
    """Link the groups that meet in one block; groups already joined are not compared again."""

    def compare(table: pa.Table) -> pa.Table:
        node, label, side = (table[name].to_numpy() for name in ("node", "label", "side"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        sets = []
        for _, _, data, offsets in text_blocks(table["text"].combine_chunks()):
            sets.extend(shingle_sets(data, offsets, width))
        sizes = np.array([len(s) for s in sets])
        hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        names, group = np.unique(label, return_inverse=True)
        main = np.bincount(group).argmax()
        found = []
        for row in np.flatnonzero(group != main):
            near = (group != group[row]) & (side != side[row])
            near &= np.bitwise_count(sketches ^ sketches[row]).sum(axis=1) <= limit
            if not near.any():
                continue
            low, high = np.searchsorted(hashes, sets[row]), np.searchsorted(hashes, sets[row], "right")
            spans = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
            shared = np.bincount(owners[spans + np.arange(len(spans))], minlength=len(sets))
            for other in np.flatnonzero(near & _alike(shared, sizes[row], sizes, percent)):
                if group[other] != group[row]:
                    found.append((node[row], node[other]))
                    group[group == group[row]] = group[other]
        return pa.table(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], ["a", "b"]
        )

    return compare


def _open_blocks(labelled: DataFrame) -> DataFrame:
    """Deal the rows of bands that hold several groups into blocks (band, i, j) of two sides to compare.

    One side holds documents outside the band's largest group, the other any
    documents of the band.  Two members of the largest group never need to
    meet, so where nearly all are linked, nearly every row is sent once.
    """
    groups = labelled.groupBy("band", "label").agg(F.count("*").alias("n"), F.sum("n_chars").alias("chars"))

    def blocks(rows: str, chars: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / BLOCK_ROWS), F.ceil(F.col(chars) / BLOCK_CHARS), F.lit(1)).cast("int")

    bands = groups.groupBy("band").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("chars").alias("chars"),
        F.max(F.struct("n", "label", "chars")).alias("main"),
    ).where("groups > 1").withColumns({"rest": F.col("n") - F.col("main.n"), "rest_chars": F.col("chars") - F.col("main.chars")})
    bands = bands.select("band", F.col("main.label").alias("main"), blocks("rest", "rest_chars").alias("is"), blocks("n", "chars").alias("js"))
    rows = labelled.join(bands, "band")
    one = rows.where("label <> main").select(
        "band", F.pmod(F.xxhash64("node"), F.col("is")).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("js") - 1)).alias("j"), F.lit(True).alias("side"), "node", "label",
    )
    other = rows.select(
        "band", F.explode(F.sequence(F.lit(0), F.col("is") - 1)).alias("i"),
        F.pmod(F.xxhash64("node"), F.col("js")).cast("int").alias("j"), F.lit(False).alias("side"), "node", "label",
    )
    return one.unionByName(other)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` on ``width``-word shingles.

    Returns for every row doc_id, n_shingles (distinct ones), component_id (the
    smallest id that can be reached over links) and kept (whether that is the
    document itself).  Missing, empty and blank texts have no shingles and no
    links.  Texts of fewer words have one shingle of them all.  Rows sharing an
    id count as one document; rows without an id are linked with nothing, have
    no component and are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    signed = settled(hashed.mapInArrow(_sign(width), SIGNATURE), "signatures")
    comparable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Written first, so that Spark can split the join where one text has very many copies.
    classes = settled(comparable.groupBy("s1", "s2").agg(F.min("doc_id").alias("node")), "set-classes")
    members = comparable.select("doc_id", "s1", "s2").join(classes, ["s1", "s2"])
    nodes = comparable.join(classes.withColumnRenamed("node", "doc_id"), ["s1", "s2", "doc_id"]).dropDuplicates(
        ["s1", "s2", "doc_id"]
    )
    nodes = settled(nodes.select(F.col("doc_id").alias("node"), "text_hash", "bands", "sketch", "n_chars"), "classes")

    bands = nodes.select("node", "n_chars", F.explode("bands").alias("band"))
    pivots = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    shared = settled(bands.join(pivots.select("band", "pivot"), "band"), "shared-bands")
    wanted = shared.select("node").distinct()
    texts = nodes.select("node", "text_hash", "sketch").join(wanted, "node").join(
        hashed.select(F.col("doc_id").alias("node"), "text_hash", "text"), ["node", "text_hash"]
    )
    texts = settled(texts.dropDuplicates(["node", "text_hash"]), "candidate-texts")

    limit = most_differing_bits(percent / 100 - 0.2)
    pairs = shared.where("node > pivot").select(F.col("pivot").alias("a"), "node").distinct()
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).cast("int").alias("parts"))
    compared = (
        pairs.join(parts, "a")
        .select("a", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node", F.lit(True).alias("member"))
        .unionByName(
            parts.select(
                "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("node"), F.lit(False).alias("member")
            )
        )
        .join(texts, "node")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "member")
    )
    links = settled(compared.mapInArrow(_against_pivot(width, percent, limit), "a long, b long"), "links")
    # An id that occurs with several texts ties their classes together.
    same_id = members.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    links = links.unionByName(same_id.select("a", "b"))

    labels = component_labels(links)
    labelled = shared.join(labels, "node", "left").select(
        "band", "node", "n_chars", F.coalesce("component", "node").alias("label")
    )
    labelled = settled(labelled, "labelled-bands")
    blocks = _open_blocks(labelled).join(texts, "node")
    more = blocks.groupBy("band", "i", "j").applyInArrow(_within_block(width, percent, limit), "a long, b long")
    more = settled(more.distinct(), "links")
    if not more.isEmpty():
        labels = component_labels(labels.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more))

    final = members.groupBy("doc_id").agg(F.min("node").alias("node")).join(labels, "node", "left")
    final = final.select("doc_id", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
    )
