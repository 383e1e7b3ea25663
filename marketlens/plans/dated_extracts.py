"""Exported snapshot files read back from their folders, with the columns that rules select turned into dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import coercion
from marketlens.operators.csv_text import csv_records
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.plans.snapshots import column_checks, write_extracts
from marketlens.session import job_dir
from marketlens.sinks.files import write_table
from marketlens.sinks.texts import write_texts
from marketlens.sources.files import scan_texts
from marketlens.sources.tables import scan_table

# Column name -> project prefix -> parts of the names of the files in which the column holds dates.
DATE_RULES = {
    "date": {
        "key_brands": ("app_ratings", "app_report", "web_report", "web_traffic"),
        "market_share": ("app", "web"),
        "hotels": ("app",),
        "loyalty": ("app",),
    },
    "report_date": {"key_brands": ("app_ratings",), "hotels": ("web",), "loyalty": ("web",)},
    "month": {"hotels": ("web", "referral"), "loyalty": ("web", "referral")},
}
EXPORT_PATH = r"^/exports/([^/]+/[^/]+/[^/]+\.csv)$"

REPORT = "path string, column_name string, non_null bigint, converted boolean, first_date date, last_date date"

Rules = Mapping[str, Mapping[str, Sequence[str]]]


def unpack_exports(files: DataFrame, folder: str) -> int:
    """Write archived export files to ``folder/<project>/<stamp>/<name>.csv``; returns their number.

    Of rows that share a path the latest counts, then that with the greatest
    file_id; empty files are left out.
    """
    filled = files.where(F.col("content") != "").withColumn("target", F.regexp_extract("path", EXPORT_PATH, 1))
    newest = filled.where(F.col("target") != "").groupBy("target").agg(
        F.max_by("content", F.struct("modified_at", "file_id")).alias("content")
    )
    return write_texts(newest, folder)


def ruled_dates(rules: Rules, project: Column, name: Column) -> Column:
    """The columns that the rules make dates in a file, as an array of names."""

    def selects(projects: Mapping[str, Sequence[str]]) -> Column:
        found = F.lit(False)
        for prefix, parts in projects.items():
            for part in parts:
                found = found | (project.startswith(prefix) & name.contains(part))
        return found

    return F.array_compact(F.array(*[F.when(selects(projects), F.lit(column)) for column, projects in rules.items()]))


def dated_extracts(spark: SparkSession, folder: str, out: str, rules: Rules = DATE_RULES) -> DataFrame:
    """Find the CSV files under ``folder/<project>/<stamp>/``, write a typed extract of each and report the ruled columns.

    A ruled column, the first of its name, becomes a date column if all its
    non-empty fields are real dates, written yyyy-MM-dd or yyyyMMdd; one other
    field leaves the whole column text.  Other columns get the type that fits
    all their fields.  Extracts go to ``<out>/<project>/<stamp>/<name>.csv``,
    a folder for each file.
    """
    parts = F.split("path", "/")
    files = scan_texts(spark, folder, "*.csv").select(
        F.array_join(F.slice(parts, -3, 3), "/").alias("file"), csv_records("content").alias("records")
    )
    folders = F.split("file", "/")
    name = F.regexp_replace(folders[2], r"\.csv$", "")
    ruled = F.array_contains(ruled_dates(rules, folders[0], name), F.col("column_name"))
    columns = column_checks(files, "file").withColumn("ruled", ruled)
    first = F.min(F.when(F.col("ruled"), F.struct("ordinal"))).over(Window.partitionBy("file", "column_name"))["ordinal"]
    columns = columns.withColumn("ruled", F.coalesce(F.col("ordinal") == first, F.lit(False)))
    dates = F.coalesce("checks.date", F.lit(True))
    typed = F.when(F.col("ruled") & ~dates, "string").otherwise(coercion.fitting_type(F.col("checks"), F.col("ruled")))
    write_table(columns.withColumn("spark_type", typed), f"{out}/_columns")
    columns = spark.read.parquet(f"{out}/_columns")
    write_extracts(files, columns, out, "file")
    filled = F.coalesce("checks.non_null", F.lit(0)).cast("bigint")
    return columns.where("ruled").select(
        F.concat(F.lit("/exports/"), "file").alias("path"), "column_name", filled.alias("non_null"), dates.alias("converted"),
        F.when(dates, F.col("checks.first_day")).alias("first_date"), F.when(dates, F.col("checks.last_day")).alias("last_date"),
    )


def rule_dated_extracts(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Unpack the archived exports into their folders, then read them from there and date their ruled columns."""
    path = out or job_dir(spark, "rule_dated_extracts")
    if not unpack_exports(scan_table(spark, root, "export_files"), f"{path}/exports"):
        return spark.createDataFrame([], REPORT)
    return dated_extracts(spark, f"{path}/exports", f"{path}/extracts")
