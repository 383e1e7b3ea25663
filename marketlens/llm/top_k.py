"""Exact search for the highest inner products with two cover trees.

Queries and candidates are indexed alike: a tree whose nodes have a centre and
a covering radius, the distance of the farthest vector below.  Both trees are
descended together.  For a pair of nodes, centres and radii bound every inner
product between them; if the bound stays below the worst k-th score of the
queries in the node, the pair is dropped unseen.

Candidates stay where Spark reads them; each task keeps its best k for each
query.  Queries travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import settled

LEAF, BRANCHES = 64, 16
NONE = np.iinfo(np.int64).min
SCHEMA = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """A centre, the distance of the farthest vector under it, and either children or vectors."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Split vectors among centres picked farthest first, so that centres lie apart and cover what is under them."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    distance = np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
    node = Node(vectors[centre], float(distance.max()) * (1 + 1e-12), rows)
    if len(rows) <= LEAF or not 0 < node.radius < math.inf:
        return node
    centres, owner = [centre], np.zeros(len(rows), np.int64)
    while len(centres) < BRANCHES and distance.max() > node.radius / 2:
        centres.append(rows[distance.argmax()])
        nearer = np.linalg.norm(vectors[rows] - vectors[centres[-1]], axis=1)
        owner[nearer < distance] = len(centres) - 1
        distance = np.minimum(distance, nearer)
    node.children = [cover_tree(vectors, rows[owner == i], c) for i, c in enumerate(centres)]
    return node


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: as floats while no sum can pass 2**53, then as 64-bit and at last as Python integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    if largest < 2**62 and max(np.abs(queries).max(), np.abs(vectors).max()) < 2**62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    whole = np.frompyfunc(int, 1, 1)
    scores = whole(queries) @ whole(vectors).T
    if max(scores.max(), -scores.min()) >= 2**63:
        raise ValueError("a score does not fit 64 bits")
    return scores.astype(np.int64)


@dataclass
class Best:
    """The best k candidates of each query so far, ordered by score and then id."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    floor: np.ndarray

    @classmethod
    def empty(cls, query_ids: np.ndarray, floor: np.ndarray, k: int) -> Best:
        return cls(query_ids, np.zeros((len(query_ids), k), np.int64), np.full((len(query_ids), k), NONE), floor)

    def worst(self, rows: np.ndarray) -> np.ndarray:
        """The k-th score that a candidate must reach."""
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.worst(rows)[:, None]) & (ids[None, :] != self.query_ids[rows][:, None])
        for i in np.flatnonzero(good.any(axis=1)):
            row = rows[i]
            all_scores = np.concatenate([self.scores[row], scores[i, good[i]]])
            all_ids = np.concatenate([self.ids[row], ids[good[i]]])
            order = np.lexsort((all_ids, ~all_scores))
            order = order[: self.scores.shape[1]]
            self.scores[row], self.ids[row] = all_scores[order], all_ids[order]


def search(queries: np.ndarray, query_tree: Node, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Descend both trees from pair to pair, the most promising first."""
    pairs = [(query_tree, cover_tree(vectors))]
    while pairs:
        q, v = pairs.pop()
        bound = q.centre @ v.centre + q.radius * np.linalg.norm(v.centre) + v.radius * np.linalg.norm(q.centre)
        bound += q.radius * v.radius
        if bound + 1 + abs(bound) * 1e-9 < best.worst(q.rows).min():
            continue
        if not q.children and not v.children:
            best.add(q.rows, ids[v.rows], products(queries[q.rows], vectors[v.rows]))
        elif v.children and (not q.children or v.radius >= q.radius):
            pairs += [(q, child) for child in sorted(v.children, key=lambda c: q.centre @ c.centre)]
        else:
            pairs += [(child, v) for child in q.children]


def quantised(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(1024 x) of every usable vector, as whole floats, and the rows they come from."""
    lists = column.cast(pa.large_list(pa.float64()))
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), max(dimensions, int(sizes.max(initial=0)))))
    place = np.arange(len(values[offsets[0] : offsets[-1]])) - np.repeat(offsets[:-1] - offsets[0], sizes)
    out[np.repeat(np.arange(len(lists)), sizes), place] = values[offsets[0] : offsets[-1]]
    out = np.floor(out * 1024)
    rows = np.flatnonzero(np.isfinite(out).all(axis=1) & lists.is_valid().to_numpy(zero_copy_only=False))
    return out[rows], rows


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 8192, seeds: int = 4096
) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and embedding; components count as floor(1024 x).  Returns
    query_id, rank (from 1), vec_id and score; equal scores go by smaller
    vec_id, and a query never finds rows with its own id.  Vectors that are
    missing or hold missing or non-finite components take no part, nor do rows
    without an id.  A shorter vector counts as ending in zeros.  Scores are
    exact; one that does not fit 64 bits stops the search with an error.  Of
    usable queries sharing an id the smallest vector is used.  With fewer than k
    candidates there are fewer rows.

    ``block`` queries at a time meet all vectors.  The k-th score among
    ``seeds`` vectors is where each query's pruning starts.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    vectors = vectors.select(columns).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))  # NaN is above infinity
    queries = queries.select(columns).where(F.col("vec_id").isNotNull() & usable)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    dimensions = vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(seeds).toArrow().combine_chunks()
    blocks = math.ceil(queries.count() / block)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        if not len(chosen):
            continue
        points, rows = quantised(chosen["embedding"].combine_chunks(), dimensions)
        if not len(rows):
            continue
        query_ids = chosen["vec_id"].to_numpy()[rows]
        start = Best.empty(query_ids, np.full(len(rows), NONE), k)
        seed_points, seed_rows = quantised(sample["embedding"].combine_chunks(), dimensions)
        # Repeated rows of the sample are candidates of their own, so every score counts.
        start.add(np.arange(len(rows)), sample["vec_id"].to_numpy()[seed_rows], products(points, seed_points))
        shared = spark.sparkContext.broadcast((points, cover_tree(points), query_ids, start.scores[:, -1]))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            points, tree, query_ids, floor = shared.value
            best = Best.empty(query_ids, floor, k)
            for batch in batches:
                own, rows = quantised(batch["embedding"], points.shape[1])
                if len(rows):
                    search(points, tree, own, batch["vec_id"].to_numpy()[rows], best)
            row, place = np.nonzero(best.scores > NONE)
            yield pa.record_batch(
                [pa.array(query_ids[row]), pa.array(best.ids[row, place]), pa.array(best.scores[row, place])],
                ["query_id", "vec_id", "score"],
            )

        ranked = vectors.mapInArrow(find, SCHEMA).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results = results.unionByName(settled(ranked.select(results.columns), "inner-products"))
        shared.unpersist()
    return results
