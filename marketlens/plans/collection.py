"""Collecting API payloads with retries, so that a collection that stopped goes on where it stopped.

Requests go out in blocks.  The responses of a block are landed together in a
new folder before the next block starts; what is landed is the record of what
has been sent, so nothing else has to be kept in step with it.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import payloads as pl

TRIES = 3
BLOCK = 10_000
ENDPOINTS = {endpoint.name: endpoint for endpoint in (pl.VISITS, pl.AUDIENCE)}


def landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Every response landed so far, with its outcome."""
    columns = [field.name for field in pl.FETCH_SCHEMA.fields]
    try:
        landed = spark.read.schema(pl.FETCH_SCHEMA).parquet(f"{path}/*")
    except AnalysisException:
        landed = spark.createDataFrame([], pl.FETCH_SCHEMA)
    outcome = F.lit(None).cast("string")
    for name, endpoint in ENDPOINTS.items():
        outcome = F.when(F.col("endpoint") == name, pl.payload_outcome(landed, endpoint)).otherwise(outcome)
    return landed.select(*columns, outcome.alias("outcome"))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per endpoint and domain: requests sent, the last one's outcome, and the response that answered with ok."""
    ok = F.col("outcome") == "ok"
    # A request is repeated until it is answered with ok, so an ok is always the last outcome.
    last = F.max_by("outcome", F.struct(ok, "fetched_at"))
    return responses.groupBy("endpoint", "domain").agg(
        F.count("*").cast("int").alias("requests"), last.alias("outcome"), F.max(F.when(ok, F.col("fetch_id"))).alias("fetch_id")
    )


def open_requests(requests: DataFrame, responses: DataFrame, tries: int) -> DataFrame:
    """Requests neither answered with ok nor sent ``tries`` times, with ``sent``, the number of times so far."""
    sent = request_outcomes(responses).select("endpoint", "domain", F.col("requests").alias("sent"), "outcome")
    left = requests.join(sent, ["endpoint", "domain"], "left").withColumn("sent", F.coalesce("sent", F.lit(0)))
    return left.where((F.col("sent") < tries) & ~F.coalesce(F.col("outcome") == "ok", F.lit(False))).drop("outcome")


def collect_payloads(
    requests: DataFrame, fetch: pl.Fetch, path: str, tries: int = TRIES, block: int = BLOCK, concurrency: int = 8,
    blocks: int | None = None,
) -> DataFrame:
    """Send each request until it is answered with ok, ``tries`` times at most, and return :func:`request_outcomes`.

    ``requests`` has one row for each endpoint and domain (see
    :func:`marketlens.operators.payloads.request_keys`).  ``path`` may hold the
    responses of a collection that stopped: only what is missing is sent.  A
    stop loses at most the responses of the block under way.  With ``blocks``
    the collection ends after so many of them, to be continued later.
    """
    spark = requests.sparkSession
    done = 0
    while blocks is None or done < blocks:
        left = open_requests(requests, landed_responses(spark, path), tries)
        waiting = left.count()
        if not waiting:
            break
        part = F.pmod(F.xxhash64("endpoint", "domain"), F.lit(math.ceil(waiting / block)))
        chosen = left.withColumn("part", part)
        chosen = chosen.where(F.col("part") == chosen.agg(F.min("part")).first()[0]).drop("part")
        pl.fetch_payloads(chosen, fetch, concurrency).write.parquet(f"{path}/block-{uuid.uuid4().hex}")
        done += 1
    return request_outcomes(landed_responses(spark, path))
