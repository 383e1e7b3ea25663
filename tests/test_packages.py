"""Report packages against a plain reading of the finished documents and the exported files."""

import os
import re
import xml.etree.ElementTree as ET
import zipfile

from pyspark.sql import functions as F

from marketlens.plans import packages, refresh
from marketlens.sinks.archives import write_archives
from marketlens.sources.tables import scan_table


def _expected(workbooks, finished, rejected, files):
    """{(project, package): (documents, data files, missing files)} without Spark."""
    newest = {}
    for f in files:
        found = re.fullmatch(r"/exports/([^/]+)/202512/([^/]*\.csv)", f.path)
        if found and (found.groups() not in newest or newest[found.groups()][:2] < (f.modified_at, f.file_id)):
            newest[found.groups()] = (f.modified_at, f.file_id, f.content)
    out = {}
    for w in sorted(workbooks, key=lambda w: w.workbook_id):
        package = re.sub(r"^\[[^\]]*\]\s*", "", w.folder) + ".twbx"
        held = out.setdefault((w.project, package), {})
        if w.workbook_id not in rejected:
            held[w.path.rsplit("/", 1)[1]] = finished[w.workbook_id]
    return {
        key: (held, {name: text for (project, name), (_, _, text) in newest.items() if project == key[0]})
        for key, held in out.items()
    }


def _compare(spark, root, scratch):
    rows = packages.report_packages(spark, root, out=f"{scratch}/packed").collect()
    refresh.refreshed_workbooks(spark, root, out=f"{scratch}/finished")
    finished = {r.workbook_id: r.xml for r in spark.read.parquet(f"{scratch}/finished/documents").collect()}
    rejected = {r.workbook_id for r in spark.read.parquet(f"{scratch}/finished/rejected").collect()}
    assert {r.workbook_id for r in spark.read.parquet(f"{scratch}/packed/rejected").collect()} == rejected
    tables = [scan_table(spark, root, name).collect() for name in ("workbooks", "export_files")]
    expected = _expected(tables[0], finished, rejected, tables[1])
    assert sorted((r.project, r.package) for r in rows) == sorted(expected)
    for r in rows:
        documents, data = expected[r.project, r.package]
        needed = {c.get("filename") for text in documents.values() for c in ET.fromstring(text).iter("connection")} - {None}
        assert (r.documents, r.data_files, r.missing_files) == (sorted(documents), sorted(data), sorted(needed - set(data)))
    archives = {}
    for folder, _, names in os.walk(f"{scratch}/packed/packages"):
        for name in names:
            if not name.startswith("."):
                with zipfile.ZipFile(f"{folder}/{name}") as archive:
                    content = {entry: archive.read(entry) for entry in archive.namelist()}
                archives[tuple(sorted(content.items()))] = name
    for documents, data in expected.values():
        content = documents | {f"Data/202512-csv/{name}": text for name, text in data.items()}
        assert tuple(sorted((name, text.encode()) for name, text in content.items())) in archives
    return rows


def test_packages_hold_finished_workbooks_and_data(spark, sf, scratch):
    rows = _compare(spark, sf, scratch)
    assert any(r.documents for r in rows) and any(r.data_files for r in rows)
    again = packages.report_packages(spark, sf, out=f"{scratch}/again").collect()
    assert sorted(again) == sorted(rows)


def test_odd_names_and_broken_workbooks(spark, sf, scratch):
    """The workbooks and files are made up for the test."""
    connection = "<w><connection filename='a b.csv'/><x><connection filename='é.csv'/><connection/></x></w>"
    books = [
        (1, "p", "[p] A/B_100%, 2025-10", "/r/same.twb", "<w/>"),
        (2, "p", "[p] A/B_100%, 2025-10", "/q/same.twb", connection),
        (3, "p", "_only broken", "/r/broken.twb", "<w>"),
        (4, "q", "[q] ", "/r/.hidden", "<w/>"),
        (5, "q", "no prefix +", "/r/_x y+%41.twb", "<w/>"),
    ]
    exports = [
        (1, "p", "/exports/p/202512/a b.csv", "2025-12-02", "old"), (2, "p", "/exports/p/202512/a b.csv", "2025-12-02", 'x,"ü"\r\n'),
        (3, "p", "/exports/p/202512/.csv", "2025-12-01", ""), (4, "p", "/exports/p/202512/sub/c.csv", "2025-12-01", "c"),
        (5, "p", "/exports/p/202511/d.csv", "2025-12-01", "d"), (6, "p", "/exports/p/202512/e.csv\n", "2025-12-01", "e"),
    ]
    root = f"{scratch}/tables"
    spark.createDataFrame(books, "workbook_id long, project string, folder string, path string, xml string").write.parquet(
        f"{root}/workbooks.parquet"
    )
    files = spark.createDataFrame(exports, "file_id long, project string, path string, modified_at string, content string")
    files.withColumn("modified_at", F.to_timestamp("modified_at")).write.parquet(f"{root}/export_files.parquet")
    scan_table(spark, sf, "catalog_entries").write.parquet(f"{root}/catalog_entries.parquet")
    rows = {(r.project, r.package): r for r in _compare(spark, root, scratch)}
    assert rows["p", "A/B_100%, 2025-10.twbx"].missing_files == ["é.csv"]
    assert rows["p", "_only broken.twbx"].documents == [] and rows["q", ".twbx"].data_files == []


def test_no_workbooks_and_no_exports(spark, sf, scratch):
    for name in ("workbooks", "export_files", "catalog_entries"):
        scan_table(spark, sf, name).limit(0).write.parquet(f"{scratch}/tables/{name}.parquet")
    assert packages.report_packages(spark, f"{scratch}/tables", out=f"{scratch}/packed").collect() == []


def test_a_failing_archive_does_not_stop_the_others(spark, scratch):
    os.makedirs(f"{scratch}/from")
    with open(f"{scratch}/from/a.txt", "w") as file:
        file.write("text")
    members = "target string, members array<struct<entry: string, source: string>>"
    rows = spark.createDataFrame([("good.zip", [("a", "a.txt")]), ("bad.zip", [("a", "a.txt"), ("b", "gone.txt")])], members)
    outcomes = {r.target: r.error for r in write_archives(rows, f"{scratch}/from", f"{scratch}/to").collect()}
    assert outcomes["good.zip"] is None and "gone.txt" in outcomes["bad.zip"]
    assert os.path.exists(f"{scratch}/to/good.zip") and not os.path.exists(f"{scratch}/to/bad.zip")
