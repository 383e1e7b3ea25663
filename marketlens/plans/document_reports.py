"""Workbook document reports: extraction, matching, resolution, roll-forward, rebinding.

Workbooks are one row per document; every report parses the XML once with
``from_xml`` and works on the tree with higher-order functions, so a long
document is handled in one task without being copied per element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import naming, periods
from marketlens.operators import catalog as cat
from marketlens.operators import documents as doc
from marketlens.plans.catalog_reports import FIELD_CHANGE_MAP_SQL
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.session import job_dir
from marketlens.sinks.files import write_table
from marketlens.sources.tables import scan_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return doc.parse_workbooks(scan_table(spark, root, "workbooks"))


def datasource_extraction(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """One row per top-level data source of each well-formed workbook."""
    return doc.extract_sources(_parsed(spark, root))


def report_labels(workbooks: DataFrame) -> DataFrame:
    """Folder label parts per workbook: project, year_month, title."""
    project, year_month, title = naming.parse_report_label(F.col("folder"))
    return workbooks.select("workbook_id", project.alias("project"), year_month.alias("year_month"), title.alias("title"))


def report_label_parse(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Project, report month and title of each workbook folder label."""
    return report_labels(scan_table(spark, root, "workbooks"))


def report_classify(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Report type from keywords in the file name, and the type-prefixed label."""
    name = naming.file_name(F.col("path"))
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    rtype = naming.classify_report(name)
    return scan_table(spark, root, "workbooks").select(
        "workbook_id", rtype.alias("report_type"), F.concat(F.lit("["), rtype, F.lit("] "), stem).alias("label")
    )


def expected_sources(workbooks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sources whose caption is the snapshot a job of the folder's project makes next month.

    The expected caption is ``<folder month + 1>_<job dataset>``, with or
    without ``.csv``.  The match is an equi-join on (project, dataset) with
    the stamp checked on the joined rows.
    """
    labels = report_labels(workbooks)
    month = periods.parse_month(F.col("year_month"))
    labels = labels.where(F.col("project").isNotNull() & month.isNotNull()).select(
        "workbook_id", "project", F.date_format(F.add_months(month, 1), "yyyyMM").alias("stamp")
    )
    sources = doc.extract_sources(doc.parse_workbooks(workbooks)).select("workbook_id", "pos", "caption")
    base = F.regexp_replace(F.col("caption"), r"\.csv$", "")
    cand = sources.join(labels, "workbook_id").select(
        "workbook_id", "pos", "project", "caption", "stamp",
        F.substring(base, 1, 7).alias("__head"), F.expr("substring(regexp_replace(caption, '\\\\.csv$', ''), 8)").alias("dataset"),
    )
    wanted = jobs.select("project", naming.pattern_dataset(F.col("filename_pattern")).alias("dataset")).distinct()
    matched = cand.join(wanted, ["project", "dataset"]).where(F.col("__head") == F.concat(F.col("stamp"), F.lit("_")))
    return matched.select("workbook_id", "pos", "project", "dataset", "caption")


def expected_source_match(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Data sources matching a configured job's next-month snapshot name."""
    return expected_sources(scan_table(spark, root, "workbooks"), scan_table(spark, root, "report_jobs"))


def resolved_sources(workbooks: DataFrame, jobs: DataFrame, match: str = "exact") -> DataFrame:
    ids = doc.resolve_ids(doc.parse_workbooks(workbooks), match)
    wanted = expected_sources(workbooks, jobs).select("workbook_id", "pos", "project", "dataset")
    return wanted.join(ids, ["workbook_id", "pos"])


def identifier_resolution(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, match: str = "exact") -> DataFrame:
    """Connection name and object id of each matched data source (``match``: exact or contains)."""
    r = resolved_sources(scan_table(spark, root, "workbooks"), scan_table(spark, root, "report_jobs"), match)
    return r.select("workbook_id", "pos", "caption", "federated_name", "textscan_name", "object_id")


def found_sources(workbooks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Expected sources with resolved ids and, as ``twb_file``, the path of the workbook that holds each."""
    paths = workbooks.select("workbook_id", F.col("path").alias("twb_file"))
    return resolved_sources(workbooks, jobs).join(paths, "workbook_id").select(
        "project", "dataset", *cat.ID_FIELDS, "twb_file", "pos"
    )


def merge_found(found: DataFrame, stored: DataFrame) -> DataFrame:
    """``found`` sources upserted newest-wins into ``stored``.

    Candidates of one (project, dataset) are compared with the stored row;
    among them the last by (path, position) is taken.
    """
    newest = found.groupBy("project", "dataset").agg(
        F.max_by(F.struct(*cat.ID_FIELDS), F.struct("twb_file", "pos")).alias("v")
    ).select("project", "dataset", "v.*")
    return cat.upsert_newest(stored, newest)


def workbook_catalog_extraction(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Extract expected sources with resolved ids and upsert them into the stored catalog.

    Candidates of one (project, dataset) are compared with the stored row;
    among accepted ones the last by (path, position) wins.  The merged
    catalog replaces the stored one.
    """
    stored, _ = cat.split_catalogs(scan_table(spark, root, "catalog_entries"))
    merged = merge_found(found_sources(scan_table(spark, root, "workbooks"), scan_table(spark, root, "report_jobs")), stored)
    path = out or job_dir(spark, "workbook_catalog_extraction")
    write_table(merged, f"{path}/catalog")
    return spark.read.parquet(f"{path}/catalog")


def month_filter_roll(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Month filters before and after rolling to the latest report months; writes rolled documents."""
    ctx = periods.report_context(run.stamp)
    months = [periods.ym(m) for m in ctx.last_months]
    path = out or job_dir(spark, "month_filter_roll")
    write_table(doc.roll_filters(_parsed(spark, root), months), f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    write_rolled(scan_table(spark, root, "workbooks"), changes, None, path)
    return changes.select("workbook_id", "worksheet", "filter_pos", "old_members", "new_members", "changed")


def axis_roll(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Monthly column axes before and after moving the origin; writes rolled documents."""
    ctx = periods.report_context(run.stamp)
    path = out or job_dir(spark, "axis_roll")
    write_table(doc.roll_axes(_parsed(spark, root), ctx.axis_origin_text), f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    write_rolled(scan_table(spark, root, "workbooks"), None, changes, path)
    return changes.select("workbook_id", "worksheet", "rule_pos", "old_origin", "new_origin", "changed")


def write_rolled(workbooks: DataFrame, filters: DataFrame | None, axes: DataFrame | None, path: str) -> None:
    """Write the documents that have a change, edited, as (workbook_id, path, xml).

    Filter and axis changes are gathered per workbook (bounded by its
    worksheets) and applied together, one edit per document.
    """
    f_type = "array<struct<ws_pos:int,filter_pos:int,new_members:array<string>>>"
    a_type = "array<struct<ws_pos:int,rule_pos:int,new_origin:string>>"
    f = None if filters is None else filters.where("changed").groupBy("workbook_id").agg(
        F.collect_list(F.struct("ws_pos", "filter_pos", "new_members")).alias("filters")
    )
    a = None if axes is None else axes.where("changed").groupBy("workbook_id").agg(
        F.collect_list(F.struct("ws_pos", "rule_pos", "new_origin")).alias("axes")
    )
    if f is None:
        changes = a.withColumn("filters", F.lit(None).cast(f_type))
    elif a is None:
        changes = f.withColumn("axes", F.lit(None).cast(a_type))
    else:
        changes = f.join(a, "workbook_id", "full_outer")
    docs = workbooks.select("workbook_id", "path", "xml").join(changes, "workbook_id")
    write_table(doc.rewrite_documents(docs).select("workbook_id", "path", "xml"), f"{path}/documents")


def refresh_counters(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per project: month filters rolled, axes changed and current catalog entries."""
    ctx = periods.report_context(run.stamp)
    workbooks = scan_table(spark, root, "workbooks")
    parsed = doc.parse_workbooks(workbooks, keep=("workbook_id", "project"))
    filters = doc.roll_filters(parsed, [periods.ym(m) for m in ctx.last_months], keep=("workbook_id", "project"))
    axes = doc.roll_axes(parsed, ctx.axis_origin_text, keep=("workbook_id", "project"))
    f = filters.groupBy("project").agg(F.count(F.lit(1)).alias("filters_updated"))
    a = axes.where("changed").groupBy("project").agg(F.count(F.lit(1)).alias("axes_changed"))
    _, current = cat.split_catalogs(scan_table(spark, root, "catalog_entries"))
    c = current.groupBy("project").agg(F.count(F.lit(1)).alias("catalog_entries"))
    projects = workbooks.select("project").union(current.select("project")).distinct()
    out = projects.join(f, "project", "left").join(a, "project", "left").join(c, "project", "left")
    return out.select(
        "project", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("filters_updated", "axes_changed", "catalog_entries")]
    )


def _rules(spark: SparkSession, root: str) -> DataFrame:
    template, current = cat.split_catalogs(scan_table(spark, root, "catalog_entries"))
    return doc.rule_arrays(cat.change_map(template, current))


def workbook_rebind(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Each workbook's text with its replacement rules applied in order; writes changed documents."""
    docs = scan_table(spark, root, "workbooks").join(_rules(spark, root), F.col("path") == F.col("twb_file"))
    path = out or job_dir(spark, "workbook_rebind")
    write_table(doc.replace_all(docs).select("workbook_id", "path", "hits", "xml"), f"{path}/results")
    rebound = spark.read.parquet(f"{path}/results")
    write_table(rebound.where(F.col("hits") > 0), f"{path}/documents")
    return rebound


def rebind_dry_run(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Per workbook and rule: hits of old and new in the untouched text."""
    docs = scan_table(spark, root, "workbooks").join(_rules(spark, root), F.col("path") == F.col("twb_file"))
    return doc.count_hits(docs).select("workbook_id", "__c.*")


def workbook_validation(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Per workbook: well-formedness, source and sheet counts, label checks; quarantines bad documents."""
    workbooks = scan_table(spark, root, "workbooks")
    parsed = doc.parse_workbooks(workbooks, keep=("workbook_id", "project", "folder"))
    project, year_month, _ = naming.parse_report_label(F.col("folder"))
    ok = F.col("well_formed")
    out_df = parsed.select(
        "workbook_id", ok.alias("well_formed"),
        F.when(ok, F.coalesce(F.size("doc.datasources.datasource"), F.lit(0))).cast("int").alias("datasources"),
        F.when(ok, F.coalesce(F.size("doc.worksheets.worksheet"), F.lit(0))).cast("int").alias("worksheets"),
        (project.isNotNull() & year_month.isNotNull()).alias("label_ok"),
        F.coalesce(project == F.col("project"), F.lit(False)).alias("project_match"),
    )
    path = out or job_dir(spark, "workbook_validation")
    write_table(out_df, f"{path}/checks")
    checks = spark.read.parquet(f"{path}/checks")
    bad = checks.where(~F.col("well_formed")).select("workbook_id")
    write_table(workbooks.join(bad, "workbook_id", "left_semi").select("workbook_id", "project", "path", "xml"), f"{path}/quarantine")
    return checks


# Reference SQL (DuckDB) ---------------------------------------------------

REPORT_LABEL_PARSE_SQL = """
SELECT workbook_id,
       CASE WHEN regexp_matches(folder, '^\\[[^\\]]*\\]') THEN regexp_extract(folder, '^\\[([^\\]]*)\\]', 1) END AS project,
       NULLIF(regexp_extract(folder, '(\\d{4}-\\d{2})', 1), '') AS year_month,
       CASE WHEN regexp_matches(folder, '^\\[[^\\]]*\\]') THEN regexp_replace(folder, '^\\[[^\\]]*\\]\\s*', '') ELSE folder END AS title
FROM workbooks
"""

REPORT_CLASSIFY_SQL = """
WITH n AS (SELECT workbook_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM workbooks),
t AS (
  SELECT workbook_id, name,
         CASE WHEN contains(lower(name), 'ecommerce') THEN 'ecommerce' WHEN contains(lower(name), 'brands') THEN 'key_brands'
              WHEN contains(lower(name), 'market share') THEN 'market_share' ELSE 'unknown' END AS report_type
  FROM n
)
SELECT workbook_id, report_type, '[' || report_type || '] ' || regexp_replace(name, '\\.[^.]*$', '') AS label FROM t
"""

REBIND_DRY_RUN_SQL = """
WITH rules AS ({change_map})
SELECT w.workbook_id, r.ord, r.old, r.new,
       CASE WHEN length(r.old) > 0 THEN CAST((length(w.xml) - length(replace(w.xml, r.old, ''))) // length(r.old) AS BIGINT) ELSE 0 END AS old_hits,
       CASE WHEN length(r.new) > 0 THEN CAST((length(w.xml) - length(replace(w.xml, r.new, ''))) // length(r.new) AS BIGINT) ELSE 0 END AS new_hits
FROM workbooks w JOIN rules r ON r.twb_file = w.path
""".format(change_map=FIELD_CHANGE_MAP_SQL)
