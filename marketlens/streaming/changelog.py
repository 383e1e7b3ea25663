"""Exactly-once sinks for streaming jobs.

Each micro-batch has its own folder, ``<path>/batch_id=<n>``, and replaces only
that.  A batch replayed after a failure writes the same rows again, and no
earlier batch is ever touched, so a stop at any point loses nothing.  It suits
facts as well as running totals, whose current value is that of the latest
batch holding the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing that folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_values(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current totals: per key, the row of the latest batch that updated it."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    values = [c for c in schema.names if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*[F.col(f"latest.{c}").alias(c) if c in values else F.col(c) for c in schema.names])


def run_to_end(query_builder):
    """Start a stream with ``availableNow`` and wait until all input is processed."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
