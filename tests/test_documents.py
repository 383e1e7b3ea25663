"""Workbook reports against brute-force readings of the documents with ElementTree."""

import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from marketlens.plans import document_reports as dr
from tests.helpers import spark_rows


def _workbooks(root):
    return pq.read_table(os.path.join(root, "workbooks.parquet")).to_pylist()


def _parse(xml):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _sources(root_el):
    ds_parent = root_el.find("datasources")
    return [] if ds_parent is None else ds_parent.findall("datasource")


def expected_sources(wbs):
    out = []
    for wb in wbs:
        r = _parse(wb["xml"])
        if r is None:
            continue
        for pos, ds in enumerate(_sources(r)):
            names = [n.get("name") for n in ds.iter("named-connection")]
            recs = list(ds.iter("metadata-record"))
            pn = [None if rec.find("parent-name") is None else rec.find("parent-name").text for rec in recs]
            oi = [None if rec.find("object-id") is None else rec.find("object-id").text for rec in recs]
            out.append((wb["workbook_id"], pos, ds.get("caption"), ds.get("name"), tuple(names), tuple(pn), tuple(oi)))
    return out


def test_datasource_extraction(spark, root):
    got = sorted(spark_rows(dr.datasource_extraction(spark, root)))
    assert got == sorted(expected_sources(_workbooks(root)))


def _last_months(stamp="202512"):
    y, m = int(stamp[:4]), int(stamp[4:])
    idx = y * 12 + m - 1 - 1
    return [f"{(idx - k) // 12:04d}-{(idx - k) % 12 + 1:02d}" for k in (2, 1, 0)]


def expected_filters(wbs):
    months = _last_months()
    out = []
    for wb in wbs:
        r = _parse(wb["xml"])
        if r is None:
            continue
        for ws in r.iter("worksheet"):
            view = ws.find("table/view")
            filters = [] if view is None else view.findall("filter")
            for fpos, f in enumerate(filters):
                if f.get("class") != "categorical":
                    continue
                union = next((g for g in f.findall("groupfilter") if g.get("function") == "union"), None)
                parent = union if union is not None else f
                members = [g for g in parent.findall("groupfilter") if g.get("member") is not None]
                month = [g for g in members if ":month:" in (g.get("level") or "")]
                if not month:
                    continue
                n = min(len(month), 3)
                hashed = month[0].get("member").startswith("#")
                latest = [f"#{m}-01#" if hashed else f'"{m}"' for m in months[3 - n:]]
                old = [g.get("member") for g in members]
                new = [g.get("member") for g in members if ":month:" not in (g.get("level") or "")] + latest
                out.append((wb["workbook_id"], ws.get("name"), fpos, tuple(old), tuple(new), old != new))
    return out


def test_month_filter_roll(spark, root):
    got = sorted(spark_rows(dr.month_filter_roll(spark, root)))
    assert got == sorted(expected_filters(_workbooks(root)))


def expected_axes(wbs, origin="#2023-11-01 00:00:00#"):
    out = []
    for wb in wbs:
        r = _parse(wb["xml"])
        if r is None:
            continue
        for ws in r.iter("worksheet"):
            style = ws.find("table/style")
            rules = [] if style is None else style.findall("style-rule")
            for pos, rule in enumerate(rules):
                enc = rule.find("encoding")
                if rule.get("element") != "axis" or enc is None:
                    continue
                want = {"attr": "space", "type": "space", "major-units": "months", "scope": "cols"}
                if any(enc.get(k) != v for k, v in want.items()):
                    continue
                old = enc.get("major-origin")
                out.append((wb["workbook_id"], ws.get("name"), pos, old, origin, old != origin))
    return out


def test_axis_roll(spark, root):
    got = sorted(spark_rows(dr.axis_roll(spark, root)), key=repr)
    assert got == sorted(expected_axes(_workbooks(root)), key=repr)


def test_rolled_documents_are_written(spark, root, scratch):
    dr.axis_roll(spark, root, out=scratch)
    written = spark.read.parquet(f"{scratch}/documents").collect()
    changed = {r[0] for r in expected_axes(_workbooks(root)) if r[5]}
    assert {r.workbook_id for r in written} == changed
    for r in written:
        doc = ET.fromstring(r.xml)
        assert not any(
            rule.find("encoding").get("scope") == "cols" and rule.find("encoding").get("major-origin") != "#2023-11-01 00:00:00#"
            for rule in doc.iter("style-rule") if rule.get("element") == "axis" and rule.find("encoding") is not None
            and rule.find("encoding").get("major-units") == "months" and rule.find("encoding").get("attr") == "space"
            and rule.find("encoding").get("type") == "space"
        )


def test_workbook_validation(spark, root):
    want = []
    for wb in _workbooks(root):
        r = _parse(wb["xml"])
        m = re.match(r"^\[([^\]]*)\]", wb["folder"])
        label_ok = bool(m) and re.search(r"\d{4}-\d{2}", wb["folder"]) is not None
        want.append((
            wb["workbook_id"], r is not None,
            None if r is None else len(_sources(r)), None if r is None else len(list(r.iter("worksheet"))),
            label_ok, bool(m) and m.group(1) == wb["project"],
        ))
    assert sorted(spark_rows(dr.workbook_validation(spark, root))) == sorted(want)


def test_report_label_and_classify(spark, root):
    labels, kinds = [], []
    for wb in _workbooks(root):
        f = wb["folder"]
        m = re.match(r"^\[([^\]]*)\]\s*", f)
        ym = re.search(r"\d{4}-\d{2}", f)
        labels.append((wb["workbook_id"], m.group(1) if m else None, ym.group(0) if ym else None, f[m.end():] if m else f))
        name = wb["path"].rsplit("/", 1)[-1]
        low = name.lower()
        kind = "ecommerce" if "ecommerce" in low else "key_brands" if "brands" in low else (
            "market_share" if "market share" in low else "unknown")
        stem = name.rsplit(".", 1)[0] if "." in name else name
        kinds.append((wb["workbook_id"], kind, f"[{kind}] {stem}"))
    assert sorted(spark_rows(dr.report_label_parse(spark, root))) == sorted(labels)
    assert sorted(spark_rows(dr.report_classify(spark, root))) == sorted(kinds)


def _pattern_dataset(p):
    if p.startswith("yyyymm_"):
        return p[7:]
    return "_".join(t for t in p.split("_") if t not in ("yyyy", "mm", "yyyymm")).strip("_")


def expected_matches(root):
    jobs = pq.read_table(os.path.join(root, "report_jobs.parquet")).to_pylist()
    out, resolved = [], []
    for wb in _workbooks(root):
        r = _parse(wb["xml"])
        m = re.match(r"^\[([^\]]*)\]", wb["folder"])
        ym = re.search(r"(\d{4})-(\d{2})", wb["folder"])
        if r is None or not m or not ym or not (1 <= int(ym.group(2)) <= 12):
            continue
        project = m.group(1)
        idx = int(ym.group(1)) * 12 + int(ym.group(2))
        stamp = f"{idx // 12:04d}{idx % 12 + 1:02d}"
        datasets = {_pattern_dataset(j["filename_pattern"]) for j in jobs if j["project"] == project}
        sources = _sources(r)
        all_named = [n for ds in sources for n in ds.iter("named-connection")]
        all_recs = [rec for ds in sources for rec in ds.iter("metadata-record")]
        for pos, ds in enumerate(sources):
            cap = ds.get("caption")
            for d in datasets:
                exp = f"{stamp}_{d}"
                if cap in (exp, exp + ".csv"):
                    out.append((wb["workbook_id"], pos, project, d, cap))
                    base = cap[:-4] if cap.endswith(".csv") else cap

                    def rec_ok(rec):
                        p = rec.find("parent-name")
                        if p is None or p.text is None:
                            return False
                        t = p.text
                        if t.startswith("[") and t.endswith("]"):
                            t = t[1:-1]
                        if t.endswith(".csv"):
                            t = t[:-4]
                        return t == base

                    own = [n.get("name") for n in ds.iter("named-connection") if "textscan" in (n.get("name") or "")]
                    wbn = [n.get("name") for n in all_named if "textscan" in (n.get("name") or "") and n.get("caption") == cap]
                    own_r = [rec.find("object-id").text for rec in ds.iter("metadata-record") if rec_ok(rec) and rec.find("object-id") is not None]
                    wb_r = [rec.find("object-id").text for rec in all_recs if rec_ok(rec) and rec.find("object-id") is not None]
                    resolved.append((wb["workbook_id"], pos, cap, ds.get("name"), (own or wbn or [""])[0], (own_r or wb_r or [""])[0]))
    return out, resolved


def test_expected_source_match_and_resolution(spark, root):
    matches, resolved = expected_matches(root)
    assert sorted(spark_rows(dr.expected_source_match(spark, root))) == sorted(matches)
    assert sorted(spark_rows(dr.identifier_resolution(spark, root))) == sorted(resolved)


def test_label_classify_and_dry_run_match_sql(spark, root):
    from tests.helpers import assert_same_rows, duck_connection

    duck = duck_connection(root)
    assert_same_rows(dr.report_label_parse(spark, root), duck, dr.REPORT_LABEL_PARSE_SQL)
    assert_same_rows(dr.report_classify(spark, root), duck, dr.REPORT_CLASSIFY_SQL)
    assert_same_rows(dr.rebind_dry_run(spark, root), duck, dr.REBIND_DRY_RUN_SQL)


def test_refresh_counters(spark, root):
    wbs = _workbooks(root)
    project_of = {w["workbook_id"]: w["project"] for w in wbs}
    entries = pq.read_table(os.path.join(root, "catalog_entries.parquet")).to_pylist()
    projects = {w["project"] for w in wbs} | {e["project"] for e in entries if e["catalog"] == "current"}
    want = {p: [0, 0, 0] for p in projects}
    for r in expected_filters(wbs):
        want[project_of[r[0]]][0] += 1
    for r in expected_axes(wbs):
        if r[5]:
            want[project_of[r[0]]][1] += 1
    for e in entries:
        if e["catalog"] == "current":
            want[e["project"]][2] += 1
    got = {r.project: [r.filters_updated, r.axes_changed, r.catalog_entries] for r in dr.refresh_counters(spark, root).collect()}
    assert got == want


def test_rolled_documents_keep_declaration_and_other_content(spark, scratch):
    from marketlens.operators import documents as docops

    xml = ("<?xml version='1.0' encoding='utf-8' ?>\n<workbook><worksheets><worksheet name='s'><table><view>"
           "<filter class='categorical'><groupfilter function='member' level='[none:month:nk]' member='\"2024-01\"'/>"
           "</filter></view></table></worksheet></worksheets><extra a='1'>text</extra></workbook>")
    df = spark.createDataFrame(
        [(1, xml, [(0, 0, ['"2025-11"'])], None)],
        "workbook_id bigint, xml string, filters array<struct<ws_pos:int,filter_pos:int,new_members:array<string>>>, "
        "axes array<struct<ws_pos:int,rule_pos:int,new_origin:string>>",
    )
    out = docops.rewrite_documents(df).collect()[0].xml
    assert out.startswith("<?xml version='1.0' encoding='utf-8' ?>")
    tree = ET.fromstring(out.split("?>", 1)[1])
    assert [g.get("member") for g in tree.iter("groupfilter")] == ['"2025-11"']
    assert tree.find("extra").text == "text"


def test_refresh_applies_filter_and_axis_changes_together(spark, root, scratch):
    from marketlens.plans import refresh

    summary = refresh.refresh_sources(spark, root, out=scratch)
    steps = {r.step for r in summary.collect()}
    assert {"filters_updated", "stored_catalog", "new_catalog"} <= steps
    rolled = {r.workbook_id: r.xml for r in spark.read.parquet(f"{scratch}/rolled/documents").collect()}
    want_f = {r[0] for r in expected_filters(_workbooks(root)) if r[5]}
    want_a = {r[0] for r in expected_axes(_workbooks(root)) if r[5]}
    assert set(rolled) == want_f | want_a
    for wid, xml in rolled.items():
        again = {r[0] for r in expected_filters([{"workbook_id": wid, "xml": xml}]) if r[5]}
        again |= {r[0] for r in expected_axes([{"workbook_id": wid, "xml": xml}]) if r[5]}
        assert not again, wid


def test_contains_matching_finds_at_least_the_exact_ids(spark, root):
    exact = {(r.workbook_id, r.pos): r.object_id for r in dr.identifier_resolution(spark, root).collect()}
    loose = {(r.workbook_id, r.pos): r.object_id for r in dr.identifier_resolution(spark, root, match="contains").collect()}
    assert exact.keys() == loose.keys()
    assert all(loose[k] != "" for k, v in exact.items() if v != "")
