"""Streaming landing of API payloads with the batch landing's rows.

Both payload streams are read from arriving files and landed per
micro-batch with the same operators as the batch job; each batch writes
its own ``batch_id=`` folders, so a replayed batch replaces its output and
a payload is landed exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import payloads as pl
from marketlens.streaming import changelog


def landing_writer(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        visits = batch.where(F.col("endpoint") == "visits").drop("endpoint")
        audience = batch.where(F.col("endpoint") == "audience").drop("endpoint")
        changelog.write_batch(pl.land_all(visits, audience), f"{base}/entries", batch_id)
        landed = batch.sparkSession.read.parquet(f"{base}/entries/batch_id={batch_id}")
        changelog.write_batch(landed.where(F.col("status") != "ok"), f"{base}/quarantine", batch_id)
        failed = pl.outcomes_all(visits, audience).where((F.col("outcome") != "ok") | F.col("error").isNotNull())
        changelog.write_batch(failed, f"{base}/failed_fetches", batch_id)

    return write


def payload_stream(spark: SparkSession, visits_source: str, audience_source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    def read(source: str, endpoint: str) -> DataFrame:
        return (
            spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(source)
            .withColumn("endpoint", F.lit(endpoint))
        )

    return read(visits_source, "visits").unionByName(read(audience_source, "audience"))


def start_landing(stream: DataFrame, base: str, available_now: bool = True, name: str = "payload_stream_landing"):
    builder = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(landing_writer(base))
    )
    if available_now:
        return changelog.run_to_end(builder)
    return builder.trigger(processingTime="1 second").start()


def landed_entries(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/entries").select(*pl.ENTRY_COLUMNS)


def payload_stream_landing_of(
    spark: SparkSession, visits_source: str, audience_source: str, schema: T.StructType, base: str, files_per_batch: int = 16
) -> DataFrame:
    start_landing(payload_stream(spark, visits_source, audience_source, schema, files_per_batch), base)
    return landed_entries(spark, base)
