"""Download totals kept up to date by daily ingestion batches.

A batch is a calendar day of ``ingested_at``.  Its totals are written once, to
a folder of their own (``batch=2025-12-03``), and never touched again: the
folders present are the record of what has been merged.  When a month is over,
its days are combined into one folder (``batch=2025-12``), which counts instead
of them; the folders of those days may then be deleted.  Readers add up the
folders that count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ("month", "country", "company", "store", "app_id")
TOTALS = ("downloads", "rows", "last_ingested_at")
SCHEMA = (
    "month string, country string, company string, store string, app_id string, "
    "downloads bigint, rows bigint, last_ingested_at timestamp_ntz, batch string"
)
UNDATED = "undated"


def _added(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by, *KEY).agg(
        F.sum("downloads").alias("downloads"), F.sum("rows").alias("rows"), F.max("last_ingested_at").alias("last_ingested_at")
    )


def _month(batch: Column) -> Column:
    return F.substring(batch, 1, 7)


def stored_batches(spark: SparkSession, path: str) -> tuple[DataFrame | None, list[str]]:
    """The stored folders as a table, and the names of those that count (bounded by the calendar)."""
    try:
        table = spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException:
        return None, []
    names = {r.batch for r in table.select("batch").distinct().collect()}
    return table, sorted(name for name in names if len(name) <= 7 or name[:7] not in names)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals over all merged batches."""
    table, counting = stored_batches(spark, path)
    table = spark.createDataFrame([], SCHEMA) if table is None else table.where(F.col("batch").isin(counting))
    return _added(table).select(*KEY, *TOTALS)


def merge_batches(spark: SparkSession, rows: DataFrame, path: str, until: dt.date | None = None) -> dt.date | None:
    """Merge every day up to ``until`` that is not stored yet; returns the last merged day, None if nothing is stored.

    Days must be complete when they are merged.  A day that is stored is not
    read again, so a re-run changes nothing.  Spark puts the folders in place
    one after the other, each as a whole; after a stop, the next run merges
    those that are missing.  Months that are over are written as one folder.
    Rows without ``ingested_at`` are a batch of their own, merged once by the
    first run without ``until``.
    """
    table, counting = stored_batches(spark, path)
    day = F.coalesce(F.date_format("ingested_at", "yyyy-MM-dd"), F.lit(UNDATED))
    pending = rows.withColumn("batch", day).where(~F.col("batch").isin(counting) & ~_month(F.col("batch")).isin(counting))
    if until is not None:
        pending = pending.where(F.to_date("ingested_at") <= F.lit(until))
    new = _added(pending.withColumns({"rows": F.lit(1), "last_ingested_at": F.col("ingested_at")}), "batch")
    if table is not None:
        days = [name for name in counting if len(name) == 10]
        new = new.unionByName(table.where(F.col("batch").isin(days)).select(new.columns))
    new = new.checkpoint(eager=True)
    newest = new.where(F.col("batch") != UNDATED).agg(F.max("batch")).first()[0]
    if newest is not None or not new.isEmpty():
        over = (F.col("batch") != UNDATED) & (_month(F.col("batch")) < F.lit((newest or "")[:7]))
        kept = new.where(over | ~F.col("batch").isin(counting)).withColumn("batch", F.when(over, _month(F.col("batch"))).otherwise(F.col("batch")))
        (
            _added(kept, "batch").repartition("batch").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
        )
    table, counting = stored_batches(spark, path)
    return None if table is None else table.agg(F.to_date(F.max("last_ingested_at"))).first()[0]
