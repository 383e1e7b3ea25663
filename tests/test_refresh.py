from pyspark.sql import functions as F

from marketlens.plans import document_reports, refresh
from marketlens.sources.tables import scan_table, table_path


def test_refresh_reports_every_step(spark, sf, scratch):
    rows = refresh.refresh_sources(spark, sf, out=scratch).collect()
    steps = {r.step for r in rows}
    assert {"typed_extracts", "stored_catalog", "new_catalog", "filters_updated", "documents_rebound"} <= steps
    assert all(r.items > 0 for r in rows)
    dry = refresh.refresh_sources(spark, sf, out=f"{scratch}/dry", dry_run=True, projects=("hotels_emea_00001",)).collect()
    assert {r.project for r in dry} == {"hotels_emea_00001"}


def test_steps_build_on_each_other(spark, sf, scratch):
    """A refreshed document holds the identifiers of the new catalog and its months are rolled forward."""
    refresh.refresh_sources(spark, sf, out=scratch)
    documents = {r.workbook_id: r.xml for r in spark.read.parquet(f"{scratch}/documents").collect()}
    rebound = {r.workbook_id: r.xml for r in spark.read.parquet(f"{scratch}/rebind").where("hits > 0").collect()}
    new_ids = {r.object_id for r in spark.read.parquet(f"{scratch}/new_catalog").where("stamp = report_stamp").collect()}
    rolled = {r.workbook_id for r in spark.read.parquet(f"{scratch}/documents").where("exists(filters, f -> f.changed)").collect()}
    assert rebound.keys() <= documents.keys()
    assert rebound.keys() & rolled
    for workbook in rebound:
        assert any(i in documents[workbook] for i in new_ids)
    assert any(documents[w] != rebound[w] for w in rebound.keys() & rolled)


def test_every_workbook_of_a_source_is_rebound(spark, sf, scratch):
    """One project's workbooks are known from template rows only, the others' from their own sources only."""
    entries, workbooks, jobs = (scan_table(spark, sf, t) for t in ("catalog_entries", "workbooks", "report_jobs"))
    found = document_reports.found_sources(workbooks, jobs).persist()
    named = F.col("project") == "loyalty_latam_00000"
    template = found.where(named).drop("pos").withColumn("catalog", F.lit("template"))
    tables = {
        "catalog_entries": entries.where("catalog = 'current'").unionByName(template, allowMissingColumns=True),
        "workbooks": workbooks.withColumn("folder", F.when(named, "no label").otherwise(F.col("folder"))),
        "report_jobs": jobs,
        "export_files": scan_table(spark, sf, "export_files"),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(f"{scratch}/tables", name))
    refresh.refresh_sources(spark, f"{scratch}/tables", out=f"{scratch}/out")
    new = spark.read.parquet(f"{scratch}/out/new_catalog").where("stamp = report_stamp").select("project", "dataset")
    old_ids = {(r.twb_file, r.object_id) for r in found.join(new, ["project", "dataset"]).where("object_id <> ''").collect()}
    documents = {r.path: r.xml for r in spark.read.parquet(f"{scratch}/out/rebind").collect()}
    sources = [r for r in template.groupBy("dataset").agg(F.countDistinct("twb_file").alias("n")).collect() if r.n > 1]
    assert sources and {path for path, _ in old_ids} <= documents.keys()
    assert not [path for path, old in old_ids if old in documents[path]]
