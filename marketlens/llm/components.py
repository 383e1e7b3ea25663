"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import settled


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: neighbours of a node move to the smallest node around it.

    With ``larger`` the greater neighbours move (large star), otherwise the
    node itself and its smaller neighbours do (small star).  Both keep the
    components and bring links closer to one star for each.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select("b", "least")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        moved = links.join(least, "b").select(F.col("a").alias("b"), "least").unionByName(least.select("b", "least"))
    return moved.where("b > least").select(F.col("least").alias("a"), "b").distinct()


def _tangled(links: DataFrame) -> bool:
    """Whether the links are not yet separate stars: a node hangs on two others, or is hung on and hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(0).alias("hangs")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(1).alias("hangs"))
    )
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("least"))
    return not nodes.where("times > 1 OR (times = 1 AND least = 0)").isEmpty()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named after its smallest node.

    ``links`` has long columns a and b in any order; loops and repeats are
    fine.  The links never leave the executors; each step is written out, so
    the plan stays short and a lost executor costs one step.
    """
    ordered = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    current = settled(ordered, "components")
    while _tangled(current):
        current = settled(_hook(_hook(current, larger=True), larger=False), "components")
    members = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionByName(current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
