"""Finished workbooks against the single reports and a plain reading of the finished text."""

import re
import xml.etree.ElementTree as ET

from marketlens.functions import periods
from marketlens.operators import documents as doc
from marketlens.plans import document_reports, refresh
from marketlens.plans.config import CURRENT_RUN
from marketlens.sources.tables import scan_table


def _shows(text, names):
    """(current, stale, months, origins) as ElementTree sees the document."""
    root = ET.fromstring(text)
    sources = [(d.get("caption"), d.get("name")) for d in root.findall("datasources/datasource") if d.get("caption") is not None]
    months, origins = set(), set()
    for sheet in root.findall("worksheets/worksheet"):
        for f in sheet.findall("table/view/filter"):
            if f.get("class") != "categorical":
                continue
            union = next((g for g in f.findall("groupfilter") if g.get("function") == "union"), f)
            for g in union.findall("groupfilter"):
                if g.get("member") is not None and ":month:" in g.get("level", ""):
                    months.add(re.search(r"\d{4}-\d{2}", g.get("member"))[0])
        for rule in sheet.findall("table/style/style-rule"):
            first = rule.find("encoding")
            wanted = {"attr": "space", "type": "space", "major-units": "months", "scope": "cols"}
            if rule.get("element") == "axis" and first is not None and all(first.get(k) == v for k, v in wanted.items()):
                origins.add(first.get("major-origin"))
    return ([c for c, n in sources if n in names], [c for c, n in sources if n not in names], sorted(months), sorted(origins))


def test_finished_documents_hold_all_changes(spark, sf, scratch):
    found = {r.workbook_id: r for r in refresh.refreshed_workbooks(spark, sf, out=scratch).collect()}
    documents = {r.workbook_id: r for r in spark.read.parquet(f"{scratch}/documents").collect()}
    rejected = {r.workbook_id for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    workbooks = {r.workbook_id: r.xml for r in scan_table(spark, sf, "workbooks").collect()}
    assert documents.keys() == workbooks.keys() and found.keys() == workbooks.keys() - rejected
    names = {}
    for r in scan_table(spark, sf, "catalog_entries").where("catalog = 'current'").collect():
        names.setdefault(r.project, set()).add(r.federated_name)
    for i, r in found.items():
        shows = _shows(documents[i].xml, names.get(documents[i].project, set()))
        assert (r.current_sources, r.stale_sources, r.filter_months, r.axis_origins) == shows
        assert set(r.filter_months) <= {"2025-09", "2025-10", "2025-11"}
    assert any(r.current_sources for r in found.values()) and any(r.filter_months for r in found.values())
    rebound = {r.workbook_id: r.xml for r in document_reports.workbook_rebind(spark, sf, out=f"{scratch}/rebind").collect()}
    for i in rejected:
        assert documents[i].xml == rebound.get(i, workbooks[i])

    # A second refresh of the finished documents changes nothing.
    ctx = periods.report_context(CURRENT_RUN.stamp)
    planned = doc.plan_changes(
        spark.read.parquet(f"{scratch}/documents"), [periods.ym(m) for m in ctx.last_months], ctx.axis_origin_text, keep=("workbook_id",)
    )
    assert {r.workbook_id: r.xml for r in doc.finish_documents(planned).collect()} == {i: r.xml for i, r in documents.items()}


def test_only_doubtful_documents_need_a_second_parser(spark):
    """The documents are made up for the test."""
    texts = {
        "<w><a/></w>": True, "<?xml version='1.0'?>\n<!-- </w> -->\n<w a='>'>x</w >\n": True, "<w/>": True, "<w/></w>": False,
        "<w></w><w></w>": False, "<w></w>x": False, "<w></w><!-- end -->": True, "<w><b></w>": False, "": False, "<w>": False,
    }
    rows = spark.createDataFrame(list(enumerate(texts)) + [(99, None)], "workbook_id long, xml string")
    found = {r.workbook_id: r.well_formed for r in doc.parse_workbooks(rows).select("workbook_id", "well_formed").collect()}
    assert found == dict(enumerate(texts.values())) | {99: False}
