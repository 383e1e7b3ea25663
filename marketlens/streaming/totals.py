"""Running download and rating totals over arriving files.

Both streams aggregate without a watermark: a late row, however late,
updates its own key.  State is keyed by (month, company) or (date, brand,
store), which grows with the calendar and the company list, not with the
rows.  Every micro-batch publishes the totals it updated, and progress lives in
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import stream_session
from marketlens.streaming import changelog

STAR_COLUMNS = ("one", "two", "three", "four", "five")


def downloads_totals(stream: DataFrame) -> DataFrame:
    """Monthly downloads (NULL if all NULL) and input rows per company."""
    return stream.groupBy("month", "company").agg(
        F.sum("downloads").alias("downloads"), F.count(F.lit(1)).alias("rows")
    )


DOWNLOAD_KEY = ("month", "company")
RATING_KEY = ("date", "brand", "store")


def rating_totals(stream: DataFrame) -> DataFrame:
    """Daily sums of the five star counts and input rows per brand and store."""
    return stream.groupBy("date", "brand", "store").agg(
        *[F.sum(c).alias(c) for c in STAR_COLUMNS], F.count(F.lit(1)).alias("rows")
    )


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """Parquet files under ``source`` as a stream, oldest file first."""
    return (
        stream_session(spark).readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def publish_totals(
    totals: DataFrame, out: str, checkpoint: str, name: str, available_now: bool = True
):
    """Publish updated totals below ``out`` each micro-batch; see ``changelog.latest_values`` for reading them.

    With ``available_now`` the query processes what has arrived and returns
    when done; otherwise it keeps running and the started query is returned.
    """
    builder = (
        totals.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, out, batch_id))
    )
    if available_now:
        return changelog.run_to_end(builder)
    return builder.trigger(processingTime="1 second").start()


def downloads_stream_totals_of(spark: SparkSession, source: str, schema: T.StructType, base: str, files_per_batch: int = 8) -> DataFrame:
    stream = read_arrivals(spark, source, schema, files_per_batch)
    totals = downloads_totals(stream)
    publish_totals(totals, f"{base}/totals", f"{base}/checkpoint", "downloads_stream_totals")
    return changelog.latest_values(spark, f"{base}/totals", DOWNLOAD_KEY, totals.schema)


def ratings_shard_stream_of(spark: SparkSession, source: str, schema: T.StructType, base: str, files_per_batch: int = 32) -> DataFrame:
    stream = read_arrivals(spark, source, schema, files_per_batch)
    totals = rating_totals(stream)
    publish_totals(totals, f"{base}/totals", f"{base}/checkpoint", "ratings_shard_stream")
    return changelog.latest_values(spark, f"{base}/totals", RATING_KEY, totals.schema)
