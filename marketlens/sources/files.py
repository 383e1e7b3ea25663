"""File sources: CSV snapshots, snapshot inventories, JSON catalogs and workbook folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import naming
from marketlens.operators import coercion

CATALOG_FIELDS = ("caption", "federated_name", "textscan_name", "object_id", "twb_file", "file_type", "file_path")


def scan_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = (), infer: bool = True) -> DataFrame:
    """CSV files with a header row: values read as text, then typed by their content.

    Quoted fields may hold commas, doubled quotes and line breaks.  Only the
    empty field is NULL unless ``null_tokens`` adds more (so the country code
    ``NA`` stays text).  Types come from one aggregation over all values
    (see :func:`marketlens.operators.coercion.infer_types`); dates stay
    text until :func:`marketlens.operators.coercion.coerce_dates`.
    """
    df = (
        spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').option("quote", '"')
        .option("inferSchema", "false").option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(path)
    )
    if null_tokens:
        df = df.select(*[F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])
    if not infer:
        return df
    return coercion.normalize_types(df, coercion.infer_types(df, date_columns=()))


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files under ``root/<project>/<stamp>/<name>`` as inventory rows.

    Only file paths are listed (the binary content is never read).  Returns
    ``project, stamp, dataset, caption, file_type, file_path`` and the
    ``report_stamp``, the largest stamp found.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    name = naming.file_name(F.col("path"))
    parts = F.split(F.col("path"), "/")
    stamp, dataset = naming.parse_snapshot_name(name)
    rows = files.select(
        F.element_at(parts, -3).alias("project"), stamp.alias("stamp"), dataset.alias("dataset"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("caption"),
        F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("file_type"), F.col("path").alias("file_path"),
    ).where(F.col("stamp").isNotNull())
    return rows.withColumn("report_stamp", rows.select(F.max("stamp")).scalar())


def scan_texts(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Files anywhere under ``root`` whose name matches ``glob``, one row each: ``path`` and ``content`` (UTF-8 text)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    return files.select("path", F.decode("content", "UTF-8").alias("content"))


def scan_catalog(spark: SparkSession, path: str, fields: Sequence[str] = CATALOG_FIELDS, lines: bool = False) -> DataFrame:
    """JSON catalogs ``{project: {dataset: {field: value}}}`` as one row per dataset.

    Every file is a document, which may spread over several lines; with
    ``lines`` every line is one.
    """
    value_type = "struct<" + ", ".join(f"{f}: string" for f in fields) + ">"
    doc = spark.read.text(path, wholetext=not lines).select(
        F.from_json("value", f"map<string, map<string, {value_type}>>").alias("doc")
    )
    projects = doc.select(F.explode("doc").alias("project", "datasets"))
    rows = projects.select("project", F.explode("datasets").alias("dataset", "v"))
    return rows.select("project", "dataset", *[F.col(f"v.{f}").alias(f) for f in fields])


def scan_workbooks(spark: SparkSession, root: str, glob: str = "*.twb") -> DataFrame:
    """Workbook documents in ``[project] Title, yyyy-MM`` folders below ``root``.

    Folders without a bracketed project or a month are skipped.  Returns
    ``project, folder, path, xml``.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
        .select("path", "content")
    )
    folder = F.element_at(F.split(F.col("path"), "/"), -2)
    project, year_month, _ = naming.parse_report_label(folder)
    out = files.select(
        project.alias("project"), folder.alias("folder"), "path", F.decode("content", "UTF-8").alias("xml"),
        year_month.alias("__ym"),
    )
    return out.where(F.col("project").isNotNull() & F.col("__ym").isNotNull()).drop("__ym")
