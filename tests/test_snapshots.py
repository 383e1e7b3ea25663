"""Snapshot file reports against Python's csv module and hand-made files."""

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from marketlens.operators.csv_text import csv_records
from marketlens.plans import snapshots
from marketlens.sinks.texts import ARROW_TYPES, usable_names
from tests.helpers import spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _files(root):
    return pq.read_table(os.path.join(root, "export_files.parquet")).to_pylist()


def _records(text):
    return [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""))]


CSV_CASES = [
    "", "a,b\n", 'a,b\n"x\ny",2\n\nz', 'h\n"say ""hi"", ok"\n', "a\n\n", "a,,b\n,\n", 'ab"c,d\n',
    'x,"a\nb,c",d\ne\n', '"",""\n', "only", "\n", "a,b\r\n",
]


def test_records_match_the_csv_module(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CSV_CASES)], "i int, t string")
    got = {r.i: r.r for r in df.select("i", csv_records("t").alias("r")).collect()}
    for i, text in enumerate(CSV_CASES):
        assert got[i] == _records(text), repr(text)


def test_broken_quoting_is_kept_as_text(spark):
    df = spark.createDataFrame([('"ab"c,d\n',), ('"abc\n',)], "t string")
    assert [r.r for r in df.select(csv_records("t").alias("r")).collect()] == [[['"ab"c', "d"]], [['"abc']]]


def test_csv_file_validation(spark, root):
    want = []
    for f in _files(root):
        if not f["path"].endswith(".csv"):
            continue
        recs = _records(f["content"]) if f["content"] else []
        head = len(recs[0]) if recs else 0
        want.append((f["file_id"], f["path"], f["content"] == "", head, max(len(recs) - 1, 0),
                     sum(1 for r in recs[1:] if len(r) != head)))
    assert sorted(spark_rows(snapshots.csv_file_validation(spark, root))) == sorted(want)


def test_snapshot_month_over_month(spark, root):
    counts = {}
    for f in _files(root):
        m = re.match(r"^/exports/([^/]+)/(\d{6})/(\d{6})_([a-z0-9_]+)\.csv$", f["path"])
        if not m or m.group(2) != m.group(3) or m.group(2) not in ("202511", "202512") or m.group(1) != f["project"]:
            continue
        n = max(len(_records(f["content"])) - 1, 0) if f["content"] else 0
        counts.setdefault((f["project"], m.group(4)), {})[m.group(2)] = n
    want = []
    for (p, d), c in counts.items():
        prev, now = c.get("202511"), c.get("202512")
        want.append((p, d, prev, now, None if prev is None or now is None else now - prev))
    assert sorted(spark_rows(snapshots.snapshot_month_over_month(spark, root)), key=repr) == sorted(want, key=repr)


def _infer(name, values):
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"

    def real_day(v):
        import datetime as dt
        for fmt, rx in (("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"), ("%Y%m%d", r"^\d{8}$")):
            if re.match(rx, v):
                try:
                    dt.datetime.strptime(v, fmt)
                    return True
                except ValueError:
                    return False
        return False

    if name in ("date", "report_date") and all(real_day(v) for v in vals):
        return "date"
    if all(re.match(r"^-?(0|[1-9][0-9]*)$", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.match(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$", v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


def test_typed_extracts(spark, root, scratch):
    want = []
    for f in _files(root):
        if not f["path"].endswith(".csv") or not f["content"]:
            continue
        recs = _records(f["content"])
        header, data = recs[0], recs[1:]
        for i, name in enumerate(header):
            values = [r[i] if i < len(r) else "" for r in data]
            want.append((f["path"], name, i + 1, _infer(name, values), sum(1 for v in values if v != ""), len(data)))
    got = spark_rows(snapshots.typed_extracts(spark, root, out=scratch))
    assert sorted(got) == sorted(want)
    for path_ordinals in {(f["path"], f["file_id"]) for f in _files(root) if f["path"].endswith(".csv") and f["content"]}:
        extract = pq.read_schema(f"{scratch}/file_id={path_ordinals[1]}/extract.parquet")
        types = [t for p, _, _, t, _, _ in sorted(want, key=lambda w: w[2]) if p == path_ordinals[0]]
        assert [ARROW_TYPES[t] for t in types] == extract.types


def test_extract_column_names_are_unique():
    assert usable_names(["a", "", "A", "b", "file_id"]) == ["a", "column_2", "A_3", "b", "file_id_5"]


def test_extract_of_awkward_header(spark, scratch):
    # made-up file for the test: a repeated and an empty header name
    files = spark.createDataFrame(
        [(1, "p", "/exports/p/202512/202512_x.csv", "a,a,,date\n1,2,3,2025-01-01\n,5,6,20250102\n")],
        "file_id bigint, project string, path string, content string",
    )
    from marketlens.operators.csv_text import csv_records
    from pyspark.sql import functions as F

    parsed = files.withColumn("records", csv_records("content")).where(F.col("content") != "")
    schemas = snapshots.extract_schemas(parsed)
    written = snapshots.write_extracts(parsed, schemas, f"{scratch}/x").collect()
    assert [(r.file_id, r.rows) for r in written] == [(1, 2)]
    back = spark.read.parquet(f"{scratch}/x")
    assert dict(back.dtypes)["date"] == "date" and dict(back.dtypes)["a"] == "bigint"


def test_files_with_only_a_header_have_an_extract_without_rows(spark, scratch):
    # made-up files for the test
    from marketlens.operators.csv_text import csv_records

    files = spark.createDataFrame([(1, "/p/a.csv", "a,b\n"), (2, "/p/b.csv", "c\n1\n")], "file_id bigint, path string, content string")
    parsed = files.withColumn("records", csv_records("content"))
    written = snapshots.write_extracts(parsed, snapshots.extract_schemas(parsed), f"{scratch}/header-only").orderBy("file_id").collect()
    assert [(r.file_id, r.rows) for r in written] == [(1, 0), (2, 1)]
