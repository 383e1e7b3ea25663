"""Table scans (whole tables, date-sharded tables and parameterised SQL)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of the reporting warehouse, each stored as ``<root>/<name>.parquet``.
REPORT_TABLES = (
    "app_downloads",
    "app_ratings",
    "web_traffic",
    "brand_domains",
    "visit_payloads",
    "audience_payloads",
    "catalog_entries",
    "workbooks",
    "export_files",
    "report_jobs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = REPORT_TABLES) -> None:
    """Expose the warehouse tables to SQL under their own names."""
    for name in names:
        scan_table(spark, root, name).createOrReplaceTempView(name)


def scan_shards(df: DataFrame, start: str, end: str, suffix: str | Column = "shard") -> DataFrame:
    """Rows of the shards whose ``yyyyMMdd`` suffix lies in ``[start, end]``.

    The suffix is compared as text, as a wildcard table's suffix is.  When
    the suffix is a partition or a stored column the range becomes a pushed
    filter, so shards outside the window are never read.
    """
    col = F.col(suffix) if isinstance(suffix, str) else suffix
    return df.where(col.between(F.lit(start), F.lit(end)))


def scan_shard_files(spark: SparkSession, pattern: str, start: str, end: str, fmt: str = "parquet") -> DataFrame:
    """Date-sharded files read through one glob (``prefix*``).

    The shard suffix is taken from each file's name, so a table split into
    ``prefix_YYYYMMDD`` files behaves like a wildcard table.
    """
    df = spark.read.format(fmt).load(pattern)
    # the shard's yyyyMMdd suffix ends the table's file name or its folder name
    suffix = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{8})(?:\.[A-Za-z0-9.]+)?(?:/[^/]*)?$", 1)
    return df.withColumn("_shard", suffix).where(F.col("_shard").between(start, end))


def run_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL with named parameters (``:start_date``) bound, never pasted in."""
    return spark.sql(sql, args=dict(params or {}))
