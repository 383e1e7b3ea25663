"""Exported snapshot files: structural checks, month-over-month counts, typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import coercion
from marketlens.operators.csv_text import csv_records, csv_shape
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.session import job_dir
from marketlens.sinks.files import write_table
from marketlens.sinks.texts import write_typed_files
from marketlens.sources.tables import scan_table


def csv_files(files: DataFrame) -> DataFrame:
    """Export files whose path ends in ``.csv``, with their parsed records."""
    return files.where(F.col("path").endswith(".csv")).withColumn("records", csv_records("content"))


def csv_file_validation(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Header width, record count and mis-shaped records of every exported CSV file."""
    parsed = csv_files(scan_table(spark, root, "export_files"))
    shape = csv_shape(F.col("records"))
    return parsed.select(
        "file_id", "path", (F.col("content") == "").alias("empty"),
        shape["header_columns"].alias("header_columns"), shape["data_rows"].alias("data_rows"),
        shape["bad_rows"].alias("bad_rows"),
    )


def snapshot_month_over_month(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Record counts of last month's and this month's snapshot of each (project, dataset)."""
    prev, now = run.previous_stamp, run.stamp
    files = scan_table(spark, root, "export_files")
    pattern = r"^/exports/([^/]+)/(\d{6})/(\d{6})_([a-z0-9_]+)\.csv$"
    snap = files.select(
        "project", "path", "content",
        F.regexp_extract("path", pattern, 1).alias("__project"), F.regexp_extract("path", pattern, 2).alias("stamp"),
        F.regexp_extract("path", pattern, 3).alias("__stamp2"), F.regexp_extract("path", pattern, 4).alias("dataset"),
    ).where(
        (F.col("stamp").isin(prev, now)) & (F.col("__stamp2") == F.col("stamp")) & (F.col("__project") == F.col("project"))
    )
    counted = snap.withColumn("records", csv_records("content")).select(
        "project", "dataset", "stamp", csv_shape(F.col("records"))["data_rows"].alias("n")
    )
    g = counted.groupBy("project", "dataset").agg(
        F.max(F.when(F.col("stamp") == prev, F.col("n"))).alias("rows_prev"),
        F.max(F.when(F.col("stamp") == now, F.col("n"))).alias("rows_now"),
    )
    return g.select("project", "dataset", "rows_prev", "rows_now", (F.col("rows_now") - F.col("rows_prev")).alias("change"))


def column_checks(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """Every header column of every file with what its fields have in common.

    All fields of all files are brought into one long form and checked in one
    aggregation.  Returns ``key``, column_name, ordinal, rows (data records)
    and ``checks`` with the results of :func:`coercion.type_checks` and the
    first and last day; a column without fields has no checks.
    """
    header = parsed.select(
        key, (F.size("records") - 1).cast("bigint").alias("rows"), F.posexplode(F.get("records", F.lit(0))).alias("i", "column_name")
    )
    records = parsed.select(key, F.posexplode("records").alias("n", "r")).where(F.col("n") > 0)
    fields = records.select(key, F.posexplode("r").alias("i", "v"))
    day = coercion.parse_day(F.col("v"))
    checks = fields.groupBy(key, "i").agg(
        *[check.alias(name) for name, check in coercion.type_checks(F.col("v")).items()],
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
    )
    names = [c for c in checks.columns if c not in (key, "i")]
    checks = checks.select(key, "i", F.struct(*names).alias("checks"))
    return header.join(checks, [key, "i"], "left").select(
        key, "column_name", (F.col("i") + 1).cast("int").alias("ordinal"), "rows", "checks"
    )


def extract_schemas(parsed: DataFrame) -> DataFrame:
    """Per (file, column): inferred type, non-empty count and data row count."""
    columns = column_checks(parsed)
    spark_type = coercion.fitting_type(F.col("checks"), F.col("column_name").isin(*coercion.DATE_COLUMNS))
    return columns.join(parsed.select("file_id", "path"), "file_id").select(
        "file_id", "path", "column_name", "ordinal", spark_type.alias("spark_type"),
        F.coalesce("checks.non_null", F.lit(0)).cast("bigint").alias("non_null"), "rows",
    )


def write_extracts(parsed: DataFrame, schemas: DataFrame, path: str, key: str = "file_id") -> DataFrame:
    """Write one typed Parquet extract per file and return the row counts read back.

    An extract is named after its file's key: ``file_id=<id>/extract.parquet``
    for numbers, ``<key>/extract.parquet`` for names.
    """
    layouts = schemas.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "spark_type"))).alias("columns"))
    folder = F.concat(F.lit("file_id="), F.col(key).cast("string")) if key == "file_id" else F.col(key)
    files = parsed.select(key, "records").join(layouts, key).select(
        F.concat(folder, F.lit("/extract.parquet")).alias("target"),
        F.col("columns.column_name").alias("names"), F.col("columns.spark_type").alias("types"), "records",
    )
    write_table(write_typed_files(files, path), f"{path}/_written")
    name = F.regexp_replace("target", "^file_id=|/extract.parquet$", "")
    return parsed.sparkSession.read.parquet(f"{path}/_written").select(name.cast(dict(parsed.dtypes)[key]).alias(key), "rows")


def typed_extracts(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Infer each CSV snapshot's column types, write typed extracts and check them.

    Returns one row per (file, column).  Raises when an extract read back
    does not hold its file's data rows.
    """
    parsed = csv_files(scan_table(spark, root, "export_files")).where(F.col("content") != "").persist()
    schemas = extract_schemas(parsed).persist()
    path = out or job_dir(spark, "typed_extracts")
    written = write_extracts(parsed, schemas, path)
    expected = schemas.select("file_id", F.col("rows").alias("want")).distinct()
    check = expected.join(written, "file_id", "left").where(F.coalesce(F.col("rows"), F.lit(0)) != F.col("want"))
    bad = check.limit(1).collect()
    if bad:
        raise RuntimeError(f"extract of file {bad[0]['file_id']} holds {bad[0]['rows']} rows, expected {bad[0]['want']}")
    parsed.unpersist()
    return schemas.select("path", "column_name", "ordinal", "spark_type", "non_null", "rows")
