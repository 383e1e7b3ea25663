"""Dropping lines that an earlier document already has, with a store of sorted line-hash runs.

Documents arrive in batches of ascending ids.  The store keeps, for every line
seen so far, its 128-bit hash and the smallest document holding it, as runs:
tables bucketed and sorted by hash.  A new batch is merge-joined against the
runs where they lie (only the batch is shuffled), what the runs lack becomes a
new run, and runs of one level are compacted into one run of the next level, so
that a batch meets few runs however many came before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import NO_ID, id_of, packed, settled, text_of
from marketlens.session import job_dir

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["k1", "k2"]


def line_key(line: Column) -> Column:
    """A line as compared: without outer ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), UPPER, LOWER)


@dataclass
class LineRuns:
    """Levelled runs of (line hash, smallest document id), one owner for each line."""

    spark: SparkSession
    fanout: int = 3
    buckets: int = 0
    levels: list[list[str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = job_dir(self.spark, "llm/line-runs")

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH)
            .sortBy(*HASH)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _compact(self) -> None:
        """Turn a full level into one run of the next; a line has one owner, so runs never overlap."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self.spark.table(runs[0])
                for name in runs[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                self._write(merged, level + 1)
                for name in runs:
                    self.spark.sql(f"DROP TABLE {name}")
                self.levels[level] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (k1, k2, ident, ...) rows and return those of lines another document owns.

        Batches must come in ascending order of ``ident``.
        """
        keys = lines.groupBy(*HASH).agg(F.min("ident").alias("owner"), F.max("ident").alias("last"))
        keys = settled(keys, "batch-lines")
        unseen, owned = keys, keys.where("owner < last").select(*HASH, "owner")
        for name in [name for runs in self.levels for name in runs]:
            run = self.spark.table(name)
            owned = owned.unionByName(run.join(keys.select(*HASH), HASH, "left_semi"))
            unseen = unseen.join(run.select(*HASH), HASH, "left_anti")
        owned = owned.groupBy(*HASH).agg(F.min("owner").alias("owner"))
        repeated = settled(lines.join(owned, HASH).where("ident > owner").drop("owner"), "repeated-lines")
        self._write(unseen.select(*HASH, "owner"), 0)
        self._compact()
        return repeated

    def close(self) -> None:
        for name in [name for runs in self.levels for name in runs]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def drop_repeated_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10, fanout: int = 3) -> DataFrame:
    """Keep each line of at least ``min_chars`` characters only in the smallest document that has it.

    Lines are compared by ``line_key``; a document that owns a line keeps all
    its copies.  Returns ``doc`` (the input row with the remaining lines as its
    text), ``n_lines`` (before dropping) and ``n_dropped``.  A missing or empty
    text is one empty line.  Rows without an id count as one document with the
    greatest id, and rows that share an id as one document; none of them is
    lost.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    rows = packed(docs).select("doc", id_of().alias("ident"), F.xxhash64(text_of()).alias("text_hash"))
    cuts = rows.select("ident").approxQuantile("ident", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("ident") > min(int(cut), NO_ID), 1).otherwise(0) for cut in cuts), F.lit(0))
    key = line_key(F.col("line"))
    lines = (
        rows.select("ident", "text_hash", batch.alias("batch"), F.posexplode(F.split(text_of(), "\n")).alias("pos", "line"))
        .select("ident", "text_hash", "batch", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("ident", "text_hash", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"), "batch")
    )
    lines = settled(lines, "lines", partition_by="batch")

    runs = LineRuns(spark, fanout)
    repeated = None
    try:
        for number in range(len(cuts) + 1):
            found = runs.add(lines.where(F.col("batch") == number).drop("batch"))
            repeated = found if repeated is None else repeated.unionByName(found)
    finally:
        runs.close()

    dropped = (
        repeated.distinct().groupBy("ident", "text_hash").agg(F.sort_array(F.collect_list("pos")).alias("dropped"))
    )
    found = rows.join(dropped.hint("shuffle_hash"), ["ident", "text_hash"], "left")
    # One-element array: its lambda variable holds the split text, which is then made once for each row.
    split = F.transform(
        F.array(
            F.struct(
                F.split(text_of(), "\n").alias("lines"),
                F.concat(F.array(F.lit(-1)), F.coalesce("dropped", F.array().cast("array<int>"))).alias("cuts"),
            )
        ),
        lambda x: F.struct(
            F.size(x.lines).alias("n_lines"),
            F.array_join(
                F.flatten(
                    F.transform(
                        x.cuts,
                        lambda cut, i: F.slice(
                            x.lines,
                            cut + 2,
                            F.coalesce(F.get(x.cuts, i + 1), F.size(x.lines)) - cut - 1,
                        ),
                    )
                ),
                "\n",
            ).alias("text"),
        ),
    )[0]
    return found.select("doc", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), split.alias("kept")).select(
        F.col("doc").withField("text", F.col("kept.text")).alias("doc"),
        F.col("kept.n_lines").cast("long").alias("n_lines"),
        F.greatest("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
