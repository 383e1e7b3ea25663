"""The monthly dashboard refresh as one job.

Steps, in order: typed extracts of the exported snapshots; the stored
catalog updated from the workbooks (newest wins); the new catalog from the
snapshot inventory; the reconciliation of last month's and this month's
catalogs; rebinding of the workbooks to the new identifiers; and the month
roll-forward of filters and axes.  Every step writes its own output under
one folder, and the job returns what each step did per project.  A project
list restricts every input table, so the work shrinks with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import periods
from marketlens.operators import catalog as cat
from marketlens.operators import documents as doc
from marketlens.operators.csv_text import csv_records
from marketlens.plans import catalog_reports, document_reports, snapshots
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.session import job_dir
from marketlens.sinks.files import write_table
from marketlens.sources.tables import scan_table


def _per_project(df: DataFrame, step: str) -> DataFrame:
    return df.groupBy("project").agg(F.count(F.lit(1)).alias("items")).select(F.lit(step).alias("step"), "project", "items")


def bindings(found: DataFrame, template: DataFrame, stored: DataFrame) -> DataFrame:
    """The identifiers to replace in each workbook: a row per source and workbook that uses it.

    A workbook holds the identifiers found in it.  One that the template names
    may also hold those of the template or, where a newer source took their
    place in the stored catalog, the newer ones.
    """
    columns = ["project", "dataset", *cat.ID_FIELDS, "twb_file"]
    named = template.select("project", "dataset", "twb_file").distinct()
    newer = stored.where(F.col("source") == "incoming").distinct().join(named, ["project", "dataset"])
    return found.select(columns).unionByName(template.select(columns)).unionByName(newer.select(columns)).distinct()


def refresh_sources(
    spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None,
    projects: tuple[str, ...] | None = None, dry_run: bool = False,
) -> DataFrame:
    """Run the refresh chain and return ``(step, project, items)`` rows.

    With ``dry_run`` no workbook is rewritten: the rebinding step reports
    the rules whose old value occurs in a workbook instead.
    """
    base = out or job_dir(spark, "source_refresh")

    def table(name: str) -> DataFrame:
        t = scan_table(spark, root, name)
        return t if projects is None else t.where(F.col("project").isin(list(projects)))

    files, workbooks, entries, jobs = table("export_files"), table("workbooks"), table("catalog_entries"), table("report_jobs")
    template, _ = cat.split_catalogs(entries)

    # typed extracts
    parsed = files.withColumn("records", csv_records("content")).where(
        F.col("path").endswith(".csv") & (F.col("content") != "")
    ).persist()
    schemas = snapshots.extract_schemas(parsed)
    snapshots.write_extracts(parsed, schemas, f"{base}/extracts")
    extracts = schemas.select("file_id").distinct().join(files.select("file_id", "project"), "file_id")

    # catalogs
    write_table(document_reports.found_sources(workbooks, jobs), f"{base}/found_sources")
    found = spark.read.parquet(f"{base}/found_sources")
    write_table(document_reports.merge_found(found, template), f"{base}/stored_catalog")
    stored = spark.read.parquet(f"{base}/stored_catalog")
    write_table(catalog_reports.snapshot_catalog_of(files, run.salt), f"{base}/new_catalog")
    new_catalog = spark.read.parquet(f"{base}/new_catalog")
    new = (
        new_catalog.where(F.col("stamp") == F.col("report_stamp"))
        .groupBy("project", "dataset")
        .agg(F.max_by(F.struct(*cat.ID_FIELDS), "file_id").alias("v"))
        .select("project", "dataset", "v.*")
    )
    differences = cat.reconcile_keys(stored, new)

    # rebinding
    rules = doc.rule_arrays(cat.change_map(bindings(found, template, stored), new))
    docs = workbooks.join(rules, F.col("path") == F.col("twb_file"))
    if dry_run:
        rebound = doc.count_hits(docs).where(F.col("__c.old_hits") > 0)
        updated = workbooks
    else:
        write_table(doc.replace_all(docs).select("workbook_id", "project", "path", "hits", "xml"), f"{base}/rebind")
        rebound = spark.read.parquet(f"{base}/rebind").where(F.col("hits") > 0)
        new_text = rebound.select("workbook_id", F.col("xml").alias("new_xml"))
        updated = workbooks.join(new_text, "workbook_id", "left").withColumn("xml", F.coalesce("new_xml", "xml"))

    # month roll-forward of the rebound documents
    ctx = periods.report_context(run.stamp)
    planned = doc.plan_changes(
        updated, [periods.ym(m) for m in ctx.last_months], ctx.axis_origin_text, keep=("workbook_id", "project", "path")
    )
    write_table(planned if dry_run else doc.finish_documents(planned), f"{base}/{'planned' if dry_run else 'documents'}")
    documents = spark.read.parquet(f"{base}/{'planned' if dry_run else 'documents'}")
    if not dry_run:
        rolled = F.exists("filters", lambda f: f["changed"]) | F.exists("axes", lambda a: a["changed"])
        write_table(documents.where(rolled).select("workbook_id", "path", "xml"), f"{base}/rolled/documents")
    filters = documents.select("project", F.explode("filters"))
    axes = documents.select("project", F.explode("axes").alias("axis")).where("axis.changed")

    steps = [
        _per_project(extracts, "typed_extracts"),
        _per_project(stored, "stored_catalog"),
        _per_project(new_catalog, "new_catalog"),
        _per_project(differences, "catalog_differences"),
        _per_project(rebound, "rebind_rules_hit" if dry_run else "documents_rebound"),
        _per_project(filters, "filters_updated"),
        _per_project(axes, "axes_changed"),
    ]
    summary = steps[0]
    for s in steps[1:]:
        summary = summary.unionByName(s)
    out_path = f"{base}/summary"
    write_table(summary, out_path)
    parsed.unpersist()
    return spark.read.parquet(out_path)


def source_refresh(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """The monthly refresh over all projects."""
    return refresh_sources(spark, root, run)


def shown_content(parsed: DataFrame, current: DataFrame, months: list[str]) -> DataFrame:
    """What parsed workbooks show: their sources, told apart by ``current``, filter months and axis origins.

    ``current`` holds this month's sources as (project, federated_name).  A
    source is current if its workbook's project has its name there.
    """
    filters = doc.filter_changes(F.col("doc"), months)
    month = F.transform(F.flatten(F.transform(filters, lambda c: c["months"])), lambda m: F.regexp_extract(m, r"(\d{4}-\d{2})", 1))
    origins = F.transform(doc.axis_changes(F.col("doc"), ""), lambda c: c["old_origin"])
    months_and_axes = parsed.select(
        "workbook_id", "path", F.array_sort(F.array_distinct(F.array_remove(month, ""))).alias("filter_months"),
        F.array_sort(F.array_distinct(F.array_compact(origins))).alias("axis_origins"),
    )
    names = current.select("project", F.col("federated_name").alias("name"), F.lit(True).alias("is_current")).distinct()
    sources = doc.extract_sources(parsed, keep=("workbook_id", "project")).where(F.col("caption").isNotNull())

    def captions(kept: Column) -> Column:
        in_order = F.array_sort(F.collect_list(F.when(kept, F.struct("pos", "caption"))))
        return F.transform(in_order, lambda s: s["caption"])

    by_workbook = sources.join(names, ["project", "name"], "left").groupBy("workbook_id").agg(
        captions(F.col("is_current").isNotNull()).alias("current_sources"), captions(F.col("is_current").isNull()).alias("stale_sources")
    )
    none = F.array().cast("array<string>")
    return months_and_axes.join(by_workbook, "workbook_id", "left").select(
        "workbook_id", "path", F.coalesce("current_sources", none).alias("current_sources"),
        F.coalesce("stale_sources", none).alias("stale_sources"), "filter_months", "axis_origins",
    )


def finish_workbooks(workbooks: DataFrame, entries: DataFrame, run: ReportRun, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns and the finished ``xml`` of every workbook.

    A finished document has this month's source identifiers, the latest months
    in its filters and the new origin on its monthly axes.
    """
    ctx = periods.report_context(run.stamp)
    rules = doc.rule_arrays(cat.change_map(*cat.split_catalogs(entries)))
    bound = doc.replace_all(workbooks.join(rules, F.col("path") == F.col("twb_file"), "left"))
    planned = doc.plan_changes(bound, [periods.ym(m) for m in ctx.last_months], ctx.axis_origin_text, keep=keep)
    return doc.finish_documents(planned).select(*keep, "xml")


def refreshed_workbooks(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Deliver every workbook as one finished document and report what it shows.

    ``documents`` below ``out`` holds one for each workbook, ``rejected`` lists
    those that are not well-formed.  The report is read from the finished
    documents.
    """
    path = out or job_dir(spark, "refreshed_workbooks")
    months = [periods.ym(m) for m in periods.report_context(run.stamp).last_months]
    entries = scan_table(spark, root, "catalog_entries")
    keep = ("workbook_id", "project", "path")
    write_table(finish_workbooks(scan_table(spark, root, "workbooks"), entries, run, keep), f"{path}/documents")
    finished = doc.parse_workbooks(spark.read.parquet(f"{path}/documents"), keep=keep)
    write_table(finished.where(~F.col("well_formed")).select(*keep), f"{path}/rejected")
    return shown_content(doc.well_formed_only(finished), cat.split_catalogs(entries)[1], months)
