"""Shared conventions of the corpus operators: whole rows kept as one struct, and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import job_dir

NO_ID = 2**63 - 1


def text_of(column: str = "doc.text") -> Column:
    """The text of a document; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def id_of(column: str = "doc.doc_id") -> Column:
    """The id used for keys and order: rows without one count as the greatest id."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one struct ``doc``, so that working columns never clash with them."""
    return docs.select(F.struct("*").alias("doc"))


def settled(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared store and read it back.

    What follows no longer depends on the tasks that made the rows, so a
    lost executor costs a re-read instead of a recomputation.
    """
    path = job_dir(df.sparkSession, f"llm/{job}")
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the shuffle files of each finished write go at once instead of when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Interim:
    """A table between two steps of a job, settled like others, whose folder goes once nothing reads it any more."""

    def __init__(self, df: DataFrame, job: str) -> None:
        self._spark, self._path = df.sparkSession, job_dir(df.sparkSession, f"llm/{job}")
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
