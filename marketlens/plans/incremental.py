"""Incremental download totals maintained by merging daily ingestion batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import merge
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.session import job_dir
from marketlens.sources.tables import scan_table


def incremental_downloads_merge(
    spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None
) -> DataFrame:
    """Merge all pending daily batches of ``app_downloads`` and return the stored totals."""
    path = out or f"{job_dir(spark, 'incremental_downloads_merge')}/totals"
    merge.merge_batches(spark, scan_table(spark, root, "app_downloads"), path)
    return merge.read_totals(spark, path)


INCREMENTAL_DOWNLOADS_MERGE_SQL = """
SELECT month, country, company, store, app_id, CAST(SUM(downloads) AS BIGINT) AS downloads, COUNT(*) AS rows,
       MAX(ingested_at) AS last_ingested_at
FROM app_downloads GROUP BY month, country, company, store, app_id
"""
